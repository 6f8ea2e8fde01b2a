"""Warehouse operations: source ingestion, nightly loads and cross-domain data quality checks."""
