"""Structured Streaming jobs that keep marketplace totals current."""
