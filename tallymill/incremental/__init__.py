"""Incremental updates of stored tables from newly landed data, avoiding full rebuilds."""
