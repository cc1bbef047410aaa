"""Analyses built on the reports. Amounts are never summed across currencies."""
