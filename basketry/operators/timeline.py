"""As-of join: look up the values that were valid for a key at a point in time.

Change events become disjoint validity intervals, so a fact matches at most one row and needs no
ranking afterwards. Facts are joined to intervals on the key and a time slice, then range-checked
against every interval in that slice.

For most keys the slice is just the quarter of the year. That would be quadratic for a hot key with
both many change events and many facts. For such keys, intervals are built in hourly buckets and dense
months are split into slices of a few intervals each, which also distributes their facts across tasks.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from basketry.functions.times import epoch_micros, hour_of, truncate_to_month
from basketry.operators.joins import (
    estimate_memory_bytes,
    fits_broadcast,
    lookup_join,
    salt_join_inputs,
    with_join_hint,
)
from basketry.sources.scratch import materialize, materialize_all

LONG_HISTORY_THRESHOLD = 256
DENSE_MONTH_THRESHOLD = 16
INTERVALS_PER_SLICE = 4

# Sentinel for open intervals, later than any parseable timestamp.
_OPEN_END_TIMESTAMP = "TIMESTAMP_NTZ'+10000-01-01'"


@dataclass(frozen=True)
class Timeline:
    """Disjoint `intervals` (key, valid_from, valid_to, values...) with a time-slice index for as-of joins.

    `sliced_intervals` is backed by a materialized table, and `size_in_bytes` is its measured size.
    """

    key: str
    intervals: DataFrame
    sliced_intervals: DataFrame
    size_in_bytes: int
    crowded_months: DataFrame | None = None

    def at(
        self,
        facts: DataFrame,
        time_col: str,
        key_counts: Callable[[], DataFrame] | None = None,
    ) -> DataFrame:
        """Join each fact to the values valid as of its `time_col`, or nulls before the key's first event.

        If the timeline is too large to broadcast, keys with many facts per interval are salted. In that case
        `key_counts` can supply estimated fact counts as (key, count) rows to avoid an extra scan of the facts.
        """
        enriched_facts = facts
        slice_key = f"pmod({_quarter_index_sql(time_col)}, 4)"
        if self.crowded_months is not None:
            enriched_facts = _with_slice_params(
                facts, self.crowded_months, self.key, time_col
            )
            slice_key = (
                f"coalesce({_slice_start_sql(epoch_micros(time_col))}, {slice_key})"
            )
        sliced_facts = enriched_facts.selectExpr(
            *facts.columns, f"{slice_key} AS slice"
        )
        intervals = self.sliced_intervals
        join_keys = [self.key, "slice"]
        if not fits_broadcast(facts.sparkSession, self.size_in_bytes):
            fact_counts = (
                key_counts() if key_counts else facts.groupBy(self.key).count()
            )
            interval_counts = intervals.groupBy(self.key).agg(
                count("*").alias("intervals")
            )
            facts_per_interval = fact_counts.join(
                interval_counts, self.key, "left"
            ).selectExpr(self.key, "count / nvl(intervals, 1) AS count")
            sliced_facts, intervals = salt_join_inputs(
                sliced_facts, intervals, self.key, time_col, facts_per_interval
            )
            join_keys.append("salt")
        range_condition = f"valid_from <= {time_col} AND {time_col} < valid_to"
        joined = lookup_join(
            sliced_facts,
            with_join_hint(intervals, self.size_in_bytes),
            join_keys,
            where=range_condition,
        )
        return joined.drop(*join_keys[1:], "valid_from", "valid_to")


def build_timeline(
    events: DataFrame,
    key: str,
    agg_exprs: Mapping[str, str],
    latest: Sequence[str] = (),
    event_keys: DataFrame | None = None,
) -> Timeline:
    """Build a timeline from events with a `key` and a `valid_from` timestamp.

    `agg_exprs` maps each value column to the aggregate expression that resolves events with the same
    timestamp; null results are forward-filled. Columns named in `latest` also appear as
    `latest_<column>`, with the key's final value. `event_keys` can supply the events' keys
    from a cheaper source.
    """
    event_counts = (events if event_keys is None else event_keys).groupBy(key).count()
    hot_keys = event_counts.filter(
        f"count > {LONG_HISTORY_THRESHOLD} AND {key} IS NOT NULL"
    ).select(key)
    if hot_keys.isEmpty():
        deduped_events = _aggregate_by_timestamp(
            events.repartition(key), key, agg_exprs
        )
        intervals = materialize(
            _short_history_intervals(deduped_events, key, agg_exprs, latest), "timeline"
        )
        sliced = _explode_by_quarter(intervals)
        return Timeline(key, intervals, sliced, estimate_memory_bytes(sliced))

    deduped_events, hot_keys = materialize_all(
        instants=_aggregate_by_timestamp(events, key, agg_exprs), long_keys=hot_keys
    )
    hot_keys = with_join_hint(hot_keys, estimate_memory_bytes(hot_keys))
    short_histories = _short_history_intervals(
        deduped_events.join(hot_keys, key, "left_anti"), key, agg_exprs, latest
    )
    long_histories = materialize(
        _long_history_intervals(
            deduped_events.join(hot_keys, key, "left_semi"), key, agg_exprs, latest
        ),
        "intervals",
    )
    dense_months = materialize(
        _find_dense_months(long_histories, key), "crowded-months"
    )
    dense_months = with_join_hint(dense_months, estimate_memory_bytes(dense_months))
    sliced = materialize(
        _explode_by_quarter(short_histories).unionByName(
            _explode_by_slice(long_histories, dense_months, key)
        ),
        "timeline",
    )
    return Timeline(
        key,
        short_histories.unionByName(long_histories),
        sliced,
        estimate_memory_bytes(sliced),
        dense_months,
    )


def _aggregate_by_timestamp(
    events: DataFrame, key: str, agg_exprs: Mapping[str, str]
) -> DataFrame:
    return events.groupBy(key, "valid_from").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )


def _short_history_intervals(
    events: DataFrame, key: str, value_cols: Collection[str], latest: Sequence[str]
) -> DataFrame:
    """Build validity intervals with a per-key window, skipping events that change no value."""
    key_window = f"PARTITION BY {key} ORDER BY valid_from"
    state = f"struct({', '.join(value_cols)})"
    return (
        events.selectExpr(
            key,
            "valid_from",
            *(
                f"{_last_non_null_sql(name, key_window, 'CURRENT ROW')} AS {name}"
                for name in value_cols
            ),
            *(
                f"{_last_non_null_sql(name, key_window, 'UNBOUNDED FOLLOWING')} AS latest_{name}"
                for name in latest
            ),
        )
        .selectExpr("*", f"{state} <=> lag({state}) OVER ({key_window}) AS is_repeat")
        .filter("NOT is_repeat")
        .selectExpr(
            key,
            "valid_from",
            f"coalesce(lead(valid_from) OVER ({key_window}), {_OPEN_END_TIMESTAMP}) AS valid_to",
            f"* EXCEPT ({key}, valid_from, is_repeat)",
        )
    )


def _long_history_intervals(
    events: DataFrame, key: str, value_cols: Collection[str], latest: Sequence[str]
) -> DataFrame:
    events = events.selectExpr("*", f"{hour_of('valid_from')} AS hour")
    last_values = (
        F.expr(f"max_by({name}, IF({name} IS NULL, NULL, valid_from)) AS {name}")
        for name in value_cols
    )
    key_window = f"PARTITION BY {key} ORDER BY hour"
    hourly_state = (
        events.groupBy(key, "hour")
        .agg(F.min("valid_from").alias("opening"), *last_values)
        .selectExpr(
            key,
            "hour",
            f"lead(opening) OVER ({key_window}) AS next_opening",
            *(
                f"{_last_non_null_sql(name, key_window, '1 PRECEDING')} AS carried_{name}"
                for name in value_cols
            ),
            *(
                f"{_last_non_null_sql(name, key_window, 'UNBOUNDED FOLLOWING')} AS latest_{name}"
                for name in latest
            ),
        )
    )
    hour_window = f"PARTITION BY {key}, hour ORDER BY valid_from"
    return events.join(hourly_state.hint("merge"), [key, "hour"]).selectExpr(
        key,
        "valid_from",
        f"coalesce(lead(valid_from) OVER ({hour_window}), next_opening, {_OPEN_END_TIMESTAMP}) AS valid_to",
        *(
            f"coalesce({_last_non_null_sql(name, hour_window, 'CURRENT ROW')}, carried_{name}) AS {name}"
            for name in value_cols
        ),
        *(f"latest_{name}" for name in latest),
    )


def _last_non_null_sql(column: str, window: str, frame_end: str) -> str:
    return f"last({column}, true) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"


def _find_dense_months(intervals: DataFrame, key: str) -> DataFrame:
    """Return the time range covered by each dense month's intervals, with a slice width sized to their density.

    Each range starts and ends on interval boundaries, so no interval partially overlaps a range.
    """
    origin = epoch_micros("stretch_start")
    return (
        intervals.filter(
            f"{truncate_to_month('valid_from')} = {truncate_to_month('valid_to')}"
        )
        .groupBy(key, F.expr(f"{truncate_to_month('valid_from')} AS stretch_month"))
        .agg(
            *map(
                F.expr,
                [
                    "min(valid_from) AS stretch_start",
                    "max(valid_to) AS stretch_end",
                    "count(*) AS n",
                ],
            )
        )
        .filter(f"n > {DENSE_MONTH_THRESHOLD}")
        .selectExpr(
            "* EXCEPT (n)",
            f"{origin} AS slice_origin",
            f"({epoch_micros('stretch_end')} - {origin}) * {INTERVALS_PER_SLICE} DIV n + 1 AS slice_width",
        )
    )


def _with_slice_params(
    df: DataFrame, dense_months: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Add the slice origin and width of the dense range containing each row's `time_col`, if any."""
    with_month = df.selectExpr("*", f"{truncate_to_month(time_col)} AS stretch_month")
    range_condition = f"stretch_start <= {time_col} AND {time_col} < stretch_end"
    return lookup_join(
        with_month, dense_months, [key, "stretch_month"], where=range_condition
    )


def _explode_by_quarter(intervals: DataFrame) -> DataFrame:
    return intervals.selectExpr("*", f"explode({_overlapping_quarters_sql()}) AS slice")


def _explode_by_slice(
    intervals: DataFrame, dense_months: DataFrame, key: str
) -> DataFrame:
    """Explode each interval into one row per overlapping slice of its dense range, falling back to quarters."""
    first_slice = _slice_start_sql(epoch_micros("valid_from"))
    last_slice = _slice_start_sql(f"{epoch_micros('valid_to')} - 1")
    return _with_slice_params(intervals, dense_months, key, "valid_from").selectExpr(
        *intervals.columns,
        f"explode(coalesce(sequence({first_slice}, {last_slice}, slice_width), {_overlapping_quarters_sql()})) AS slice",
    )


def _slice_start_sql(micros: str) -> str:
    return f"slice_origin + ({micros} - slice_origin) DIV slice_width * slice_width"


def _overlapping_quarters_sql() -> str:
    first_quarter = _quarter_index_sql("valid_from")
    last_quarter = _quarter_index_sql("valid_to")
    return f"slice(array(0, 1, 2, 3, 0, 1, 2), pmod({first_quarter}, 4) + 1, least(abs({last_quarter} - {first_quarter}) + 1, 4))"


def _quarter_index_sql(time_col: str) -> str:
    return f"(4 * year({time_col}) + quarter({time_col}))"
