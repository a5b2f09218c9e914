"""Pipelines composed from the operators: curation, analytics and the daily refresh."""
