"""Running totals of billed units for dashboards."""
