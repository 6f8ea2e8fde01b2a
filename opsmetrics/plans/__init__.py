"""Warehouse loads and reports, with one package per subject area.

In each package, the transformation modules take and return DataFrames, ``queries`` connects them to a
directory of source tables, and ``sql`` provides the equivalent queries in plain SQL.
"""
