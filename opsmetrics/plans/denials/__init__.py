"""Insurance denials: the fact table, source data quality checks, reports and predictions."""
