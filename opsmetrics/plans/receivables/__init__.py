"""Receivables: the aging metric, its load checks, and reports on the underlying snapshots."""
