"""Jobs that build and update the warehouse, and their shared steps."""
