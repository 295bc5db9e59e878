"""Load plans: jobs that write the warehouse through full or incremental loads.

Jobs that take `(spark, source, target)` read the landing tables in `source`, write their output
to the warehouse at `target` and return what they wrote. Without a target they do a dry run
in scratch space.
"""
