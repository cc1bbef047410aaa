"""Data quality checks on the books and reports.

Each audit returns the failing rows, so an empty result means the check passed.
"""
