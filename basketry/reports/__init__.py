"""Business reports.

Every report takes `(spark, source)`, where `source` is a built warehouse or a folder of landing
tables. Sums and rounded values are exact, and ties are rounded away from zero.
"""
