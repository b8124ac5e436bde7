"""Schemas, table loading and catalog jobs."""
