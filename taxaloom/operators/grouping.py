"""Per-key deduplication and top-N selection. Rows are reduced map-side first, so hot keys add no extra cost."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    min_by,
    row_number,
    sha2,
    struct,
    to_json,
)

from taxaloom.functions.columns import ColumnOrName, nulls_last_key


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggs: Column,
) -> DataFrame:
    """Return the first row per key by `order_by`, nulls last. `aggs` sets columns to per-key aggregates."""
    return _pick_per_key(df, keys, min_by, nulls_last_key(*order_by), aggs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the row with the greatest `order_by` value per key. `aggs` sets columns to per-key aggregates."""
    return _pick_per_key(df, keys, max_by, struct(*order_by), aggs)


def first_per_key_with_conflicts(
    df: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the first row per key, with the key's row count (`copies`) and a `conflicting` flag.

    Duplicates conflict if they differ in any of `compare_cols` (null-safe). They are compared by
    SHA-256 digest to avoid shuffling long strings for the comparison.
    """
    digest = sha2(to_json(struct(*compare_cols)), 256)
    conflicting = F.min("_digest") != F.max("_digest")
    hashed = df.withColumn("_digest", digest)
    return first_per_key(
        hashed, [key], order_by, copies=count("*"), conflicting=conflicting
    ).drop("_digest")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based rank in `rank_col`.

    Spark turns the rank filter into a limit before the shuffle, so a task sends at most `n` rows per group.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("bigint")
    )


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    selector: Callable[[Column, Column], Column],
    sort_key: Column,
    aggs: dict[str, Column],
) -> DataFrame:
    columns = [name for name in df.columns if name not in aggs]
    selected_row = selector(
        struct(*(name for name in columns if name not in keys)), sort_key
    ).alias("_picked")
    aggregated = df.groupBy(*keys).agg(
        selected_row, *(agg.alias(name) for name, agg in aggs.items())
    )
    return aggregated.select(
        *(name if name in keys else f"_picked.{name}" for name in columns), *aggs
    )
