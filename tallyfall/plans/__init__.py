"""Warehouse model definitions, their dependencies, and the logic to build and validate them."""
