"""Preparation of training text on Spark: filters, near-duplicates, packing and formatting."""
