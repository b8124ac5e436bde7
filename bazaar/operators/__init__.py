"""Analyses over the marketplace tables; each returns a lazy DataFrame."""
