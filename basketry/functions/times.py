"""Date and time expressions for TIMESTAMP_NTZ values in UTC.

`date_format`, `date_trunc` and `timestampdiff` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import date, datetime, timedelta


def literal(moment: date | datetime) -> str:
    """Format a date or a naive UTC datetime as a SQL literal."""
    return (
        f"TIMESTAMP_NTZ'{moment}'"
        if isinstance(moment, datetime)
        else f"DATE'{moment}'"
    )


def as_date(moment: date | datetime) -> date:
    return moment.date() if isinstance(moment, datetime) else moment


def interval(duration: timedelta) -> str:
    return f"INTERVAL '{duration.total_seconds():f}' SECOND"


def cast_to_date(time: str) -> str:
    return f"CAST({time} AS DATE)"


def in_date_range(date_expr: str, start: date | None, end: date | None) -> str:
    """Build a predicate for the date range [`start`, `end`). Pass None to leave either side unbounded."""
    conditions = [
        f"{date_expr} {op} {literal(bound)}"
        for op, bound in ((">=", start), ("<", end))
        if bound
    ]
    return " AND ".join(conditions) or "true"


def truncate_to_month(time: str) -> str:
    """Return the first day of the month."""
    return f"trunc({cast_to_date(time)}, 'MONTH')"


def hour_of(time: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"(CAST({cast_to_date(time)} AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({time})))"


def epoch_micros(time: str) -> str:
    return f"CAST(CAST({time} - TIMESTAMP_NTZ'1970-01-01' AS DECIMAL(18,6)) * 1000000 AS BIGINT)"


def format_date_key(date_expr: str) -> str:
    """Format a date as yyyyMMdd."""
    return f"replace(CAST({date_expr} AS STRING), '-', '')"


def second_digits(time: str) -> str:
    """Format a timestamp as yyyyMMddHHmmss."""
    return f"translate(substring_index(CAST({time} AS STRING), '.', 1), '-: ', '')"


def format_year_month(date_expr: str) -> str:
    """Format a date as yyyy-MM."""
    return f"substring_index(CAST({date_expr} AS STRING), '-', 2)"
