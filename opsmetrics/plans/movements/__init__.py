"""Patient movement metrics from the ADT feed of admissions, discharges, transfers and leaves of absence."""
