"""Structured Streaming jobs that update tables incrementally.

Each job takes one or more streaming DataFrames and a `Follower`, and starts a query. The final
table contents do not depend on batch boundaries, arrival order or restarts.
"""
