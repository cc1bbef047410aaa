"""Scalar and aggregate Spark SQL expression strings for ``selectExpr``, ``where`` and ``expr``.

A SQL string of any length is sent to the JVM in one Py4J call, whereas every Column operation needs
a separate call. That overhead is noticeable on reports with sixty columns.
"""
