"""Models trained on sales lines: return risk, segmentation, demand and recommendations."""
