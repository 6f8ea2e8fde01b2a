"""Spark jobs for a hospital group's reporting warehouse: receivables, denials, staffing and beds."""

__version__ = "0.1.0"
