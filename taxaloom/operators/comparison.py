"""Diff two versions of a table and track changes across a series of versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from taxaloom.functions.columns import is_true


def join_versions(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Full outer join two versions into (key, old, new), with each version's row as a struct, or null if absent.

    The key must be unique in both versions.
    """
    old_structs = old.select(key, struct("*").alias("old"))
    return old_structs.join(new.select(key, struct("*").alias("new")), key, "full")


def changed_cells(column_pairs: Mapping[str, tuple[Column, Column]]) -> Column:
    """Return an array of (column_name, old_value, new_value) for the string columns that differ (null-safe)."""
    changes = (
        when(
            ~old.eqNullSafe(new),
            struct(
                lit(name).alias("column_name"),
                old.alias("old_value"),
                new.alias("new_value"),
            ),
        )
        for name, (old, new) in column_pairs.items()
    )
    return array_compact(array(*changes))


def diff_rows(
    old: DataFrame,
    new: DataFrame,
    key: str,
    compare_cols: Sequence[str],
    sides: tuple[str, str] = ("old", "new"),
) -> DataFrame:
    """Return the rows of either version that are missing from the other or differ in `compare_cols`.

    Adds the `side` and `key_on_other_side` columns. Columns are compared individually with null-safe equality.
    """
    before, after = (
        struct(*(f"{side}.{name}" for name in (key, *compare_cols)))
        for side in ("old", "new")
    )
    changed = join_versions(old, new, key).filter(before != after)
    flagged = changed.withColumn(
        "key_on_other_side", isnotnull("old") & isnotnull("new")
    )
    renamed = flagged.withColumnsRenamed(dict(zip(("old", "new"), sides)))
    unpivoted = renamed.unpivot("key_on_other_side", list(sides), "side", "row").dropna(
        subset="row"
    )
    return unpivoted.select("side", "row.*", "key_on_other_side")


def build_scd2_history(
    snapshots: DataFrame, key: str, version: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 rows (key, first_version, last_version, tracked_cols...), one per contiguous unchanged run.

    `snapshots` has at most one row per key and version, so window partitions are bounded by the number of versions.
    """
    window = Window.partitionBy(key).orderBy(version)
    state = struct(*tracked_cols)
    continues_run = (lag(version).over(window) == col(version) - 1) & (
        lag(state).over(window) == state
    )
    with_run_starts = snapshots.withColumn(
        "first_version", when(~is_true(continues_run), col(version))
    )
    forward_filled = with_run_starts.withColumn(
        "first_version", F.max("first_version").over(window)
    )
    intervals = forward_filled.groupBy(key, "first_version", *tracked_cols).agg(
        F.max(version).alias("last_version")
    )
    return intervals.select(key, "first_version", "last_version", *tracked_cols)


def derive_change_events(
    df: DataFrame, key: str, version: str, tracked_cols: Sequence[str], latest: int
) -> DataFrame:
    """Return one change event (version, key, old, new) for each key that a version inserts, updates or deletes.

    `old` and `new` are structs of the tracked columns, null where the key is absent. Versions are
    numbered from 1 to `latest`. Version 1 is the baseline and produces no events.
    """
    window = Window.partitionBy(key).orderBy(version)
    version_no, state = col(version), col("state")
    windowed = df.select(
        key, version, struct(*tracked_cols).alias("state")
    ).withColumns(
        {
            "before": when(
                lag(version).over(window) == version_no - 1, lag(state).over(window)
            ),
            "stays": is_true(lead(version).over(window) == version_no + 1)
            | (version_no == latest),
        }
    )
    upsert_event = struct(
        version_no.alias(version), col("before").alias("old"), state.alias("new")
    )
    delete_event = struct(
        (version_no + 1).alias(version), state.alias("old"), lit(None).alias("new")
    )
    events = array(
        when((version_no > 1) & ~state.eqNullSafe(col("before")), upsert_event),
        when(~col("stays"), delete_event),
    )
    return windowed.select(key, inline(array_compact(events))).select(
        version, key, "old", "new"
    )
