"""Staffing metrics: expected staff hours per pay date for nine hospital activities."""
