"""Tests for the corpus operators. All text, insults and personal data that they generate are synthetic."""
