"""Warehouse models, analyses, ingest jobs and quality rules composed from the operators."""
