"""As-of joins and cumulative aggregates over the events before or after each row of a key.

A range join would pair each of a key's rows with all of its events. Instead, rows and events are
unioned, sorted and scanned once. Regular keys use a single window. A hot key, such as a shared
account, is never processed in a single task: it is pre-aggregated per timestamp and per hour, only
those aggregates are sorted, and the results are joined back to its rows on key and timestamp. The
sort size per task is therefore bounded by the time range, regardless of the key's row count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillback.functions.times import MICROSECOND, floor_time_slot
from tillback.operators.relational import lookup_join, split_hot_keys, union_all

# Maximum number of rows plus events per key for a single window. Larger keys are treated as hot.
WINDOW_LIMIT = 10_000

# Maps each event column to its aggregate function: F.sum, F.min or F.max.
Measures = Mapping[str, Callable[[str], Column]]


def with_cumulative_measures(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    measures: Measures,
    later: bool = False,
    same_time: bool = False,
) -> DataFrame:
    """Add each measure, aggregated over the key's events before the row, or after it if ``later``.

    Both inputs must have the ``key`` and ``time`` columns. ``same_time`` includes events at the
    row's own timestamp. A null key or time never matches, and a measure is null if no event does.
    """
    has_key_and_time = f"`{key}` IS NOT NULL AND `{time}` IS NOT NULL"
    combined_df = union_all(
        [
            rows.filter(has_key_and_time).withColumn("_is_row", F.lit(True)),
            events.filter(has_key_and_time).select(
                key, time, *measures, F.lit(False).alias("_is_row")
            ),
        ]
    )
    direction = F.desc if later else F.asc
    # On timestamp ties, events are in a row's window frame only if they sort before it.
    order = [direction(time), F.asc("_is_row") if same_time else F.desc("_is_row")]

    regular_df, hot_df = split_hot_keys(combined_df, key, WINDOW_LIMIT)
    cumulative_df = _with_running_totals(
        regular_df, Window.partitionBy(key).orderBy(*order), measures
    )
    parts = [cumulative_df.filter("_is_row"), rows.filter(f"NOT ({has_key_and_time})")]
    if hot_df is not None:
        hot_totals = _totals_per_timestamp(
            hot_df, key, time, measures, direction, order
        )
        parts.append(
            lookup_join(
                hot_df.filter("_is_row").drop(*measures), hot_totals, [key, time]
            )
        )
    return union_all(parts).select(*rows.columns, *measures)


def next_event(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    event_time: str,
    within: timedelta | None = None,
    same_time: bool = False,
) -> DataFrame:
    """Add the columns of the key's earliest event after each row, or nulls if there is none.

    Ties are broken by the lowest values in the event's other columns. ``within`` is the maximum
    time gap, and ``same_time`` allows a match at the row's own timestamp.
    """
    return _asof_join(
        rows, events, key, time, event_time, within, same_time, later=True
    )


def previous_event(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    event_time: str,
    within: timedelta | None = None,
    same_time: bool = False,
) -> DataFrame:
    """Add the columns of the key's latest event before each row, or nulls if there is none.

    The backward counterpart of :func:`next_event`. Ties are broken by the highest values.
    """
    return _asof_join(
        rows, events, key, time, event_time, within, same_time, later=False
    )


def count_events_in_window(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    bounds: tuple[timedelta, timedelta],
    name: str,
) -> DataFrame:
    """Add the count of the key's events in a time window relative to each row.

    ``bounds`` holds the inclusive start and end offsets from the row's time. The count is a running
    sum: each event adds +1 at the first row time that includes it and -1 just after the last.
    """
    start, end = bounds
    deltas = F.stack(
        F.lit(2),
        F.col(time) - F.lit(end),
        F.lit(1),
        F.col(time) - F.lit(start - MICROSECOND),
        F.lit(-1),
    )
    delta_events = events.select(key, deltas.alias(time, name))
    return with_cumulative_measures(
        rows, delta_events, key, time, {name: F.sum}, same_time=True
    ).fillna(0, [name])


def _asof_join(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    time: str,
    event_time: str,
    within: timedelta | None,
    same_time: bool,
    later: bool,
) -> DataFrame:
    payload_cols = [name for name in events.columns if name not in (key, event_time)]
    event_structs = events.select(
        key,
        F.col(event_time).alias(time),
        F.struct(event_time, *payload_cols).alias("_event"),
    )
    measures = {"_event": F.min if later else F.max}
    matched = with_cumulative_measures(
        rows, event_structs, key, time, measures, later, same_time
    )
    if within is not None:
        time_gap = F.abs(F.col("_event")[event_time] - F.col(time))
        matched = matched.withColumn(
            "_event", F.when(time_gap <= F.lit(within), F.col("_event"))
        )
    return matched.select(*rows.columns, "_event.*")


def _with_running_totals(
    rows: DataFrame, window: WindowSpec, measures: Measures, frame_end: int = 0
) -> DataFrame:
    frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
    return rows.withColumns(
        {name: agg_fn(name).over(frame) for name, agg_fn in measures.items()}
    )


def _totals_per_timestamp(
    combined_df: DataFrame,
    key: str,
    time: str,
    measures: Measures,
    direction: Callable[[str], Column],
    order: list[Column],
) -> DataFrame:
    """Compute the cumulative measures for each key and timestamp that has input rows."""
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in measures.items()]
    per_timestamp = (
        combined_df.groupBy(key, time, "_is_row")
        .agg(*agg_exprs)
        .withColumn("_hour", floor_time_slot(time, timedelta(hours=1)))
    )
    per_hour = per_timestamp.groupBy(key, "_hour").agg(*agg_exprs)
    carryover = _with_running_totals(
        per_hour, Window.partitionBy(key).orderBy(direction("_hour")), measures, -1
    )
    # Sort the carryover row, the only one with a null time, first so it seeds each hour's totals.
    hour_window = Window.partitionBy(key, "_hour").orderBy(
        F.col(time).isNotNull(), *order
    )
    cumulative_df = _with_running_totals(
        union_all([per_timestamp, carryover]), hour_window, measures
    )
    return cumulative_df.filter("_is_row").select(key, time, *measures)
