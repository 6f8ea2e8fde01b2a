"""Bed census daily history, occupancy reports, and data quality checks on the source feed."""
