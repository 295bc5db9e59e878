"""Scalar SQL expression builders.

Each takes Spark SQL expression strings and returns one, so they can be nested, including inside
lambdas, and passed to `selectExpr`, `where` and `expr`. All run in the JVM, and none depends on the
session time zone. As a string, a large expression also takes one Py4J call instead of hundreds.
"""
