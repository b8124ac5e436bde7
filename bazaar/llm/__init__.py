"""Preparing web-scale text for language-model training."""
