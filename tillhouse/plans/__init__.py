"""Retail business logic as lazy DataFrame plans. Jobs decide what to persist and where."""
