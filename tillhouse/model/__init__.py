"""Declarative definitions of the retail data model: feeds, dimensions and warehouse tables."""
