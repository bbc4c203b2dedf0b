"""Dimensional loading: dimensions are loaded before facts to ensure referential integrity."""
