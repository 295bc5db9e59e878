"""Data tests, audits and reconciliations.

Each takes `(spark, source)`, where `source` is a built warehouse or a folder of landing tables.
"""
