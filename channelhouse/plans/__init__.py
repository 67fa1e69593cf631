"""Batch ETL jobs: the refresh stages and maintenance jobs."""
