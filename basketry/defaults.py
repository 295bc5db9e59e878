"""Defaults for the 2023 trading year. Every job that uses one takes it as a parameter."""

from datetime import date, datetime, timedelta

# Reference time that a build uses to determine whether a promotion is active.
AS_OF_TIME = datetime(2023, 12, 15)

# Time of the first load in a two-load replay.
INITIAL_LOAD_TIME = datetime(2023, 10, 1, 12)

# Ingestion-time cutoffs that split a log into batches for a three-load replay.
LOAD_CUTOFFS = (datetime(2023, 7, 1), INITIAL_LOAD_TIME)

# A row is late-arriving if it lands more than this long after its event time.
LATE_ARRIVAL_THRESHOLD = timedelta(hours=48)

YEAR_START = date(2023, 1, 1)
MID_YEAR = date(2023, 7, 1)
LAST_QUARTER_START = date(2023, 10, 1)
LAST_MONTH_START = date(2023, 12, 1)
YEAR_END = date(2024, 1, 1)

# Default item for history tracing: the best seller.
TRACED_ITEM_KEY = "c49477796c0b9cb6a032b6fc3900d62c"
