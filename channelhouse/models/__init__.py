"""Transformations from scraped payloads to the star schema, and data quality checks."""
