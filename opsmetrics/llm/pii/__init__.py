"""Detect and redact e-mail addresses, IP addresses, card numbers and phone numbers using only SQL expressions.

``candidates`` generates overlapping spans, ``model`` scores them with boosted trees and calibrates the thresholds, and
``redaction`` selects and replaces them. ``examples`` generates training texts when no annotated data is available.
"""
