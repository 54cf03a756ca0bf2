"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned into slices at sampled boundaries. Each slice is its own window partition,
offset by the totals of the preceding slices. Boundaries are literals in the query plan, so slice
assignment is deterministic across task retries. They cover the full sort key, including tie-breakers,
so a skewed value is spread across many slices.

Inputs are evaluated several times. Materialise them first if they are expensive or non-deterministic.
All sort orders are ascending with nulls last.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from taxaloom.functions.columns import bigint_array, count_below, nulls_last_key
from taxaloom.operators.joins import lookup
from taxaloom.session import shuffle_partitions
from taxaloom.sources.scratch import checkpoint, materialise

# Slices are hash-partitioned, so use several per partition to even out collisions.
SLICES_PER_PARTITION = 4
MAX_SLICES = 32_768
SAMPLED_KEYS_PER_SLICE = 20

MAX_INLINED_MARKS = 20_000

_SLICE_COLUMN = "_slice"


def range_slice_id(
    df: DataFrame, order: Sequence[str], slices: int, row_count: int
) -> Column:
    """Return a slice ID expression, in [0, `slices`), that splits rows into roughly equal ranges by `order`."""
    if slices == 1:
        return lit(0)
    sort_key = nulls_last_key(*order)
    keys_df = df.select(sort_key.alias("key"))
    sample_size = SAMPLED_KEYS_PER_SLICE * slices
    sample_df = (
        keys_df.sample(sample_size / max(row_count, sample_size), seed=0)
        .orderBy("key")
        .limit(2 * sample_size)
    )
    sampled_keys = [row[0] for row in sample_df.select(to_json("key")).collect()]
    boundary_keys = (
        [sampled_keys[len(sampled_keys) * i // slices] for i in range(1, slices)]
        if sampled_keys
        else []
    )
    bounds = from_json(
        lit(f"[{','.join(boundary_keys)}]"), ArrayType(keys_df.schema["key"].dataType)
    )
    return count_below(bounds, len(boundary_keys), sort_key)


@dataclass(frozen=True)
class OrderedScan:
    """Running integer aggregates over a global sort order. Chained aggregates share a single shuffle."""

    sliced: DataFrame
    order: Sequence[str]
    slices: int

    @classmethod
    def over(cls, df: DataFrame, order: Sequence[str]) -> OrderedScan:
        """Create a scan over `df`, sorted by `order`."""
        slices = min(
            SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession), MAX_SLICES
        )
        slice_id = range_slice_id(df, order, slices, df.count())
        return cls(df.withColumn(_SLICE_COLUMN, slice_id), order, slices)

    @property
    def rows(self) -> DataFrame:
        """The input DataFrame with the aggregate columns added so far."""
        return self.sliced.drop(_SLICE_COLUMN)

    def running_sum(self, name: str, value: Column) -> OrderedScan:
        """Add the running sum of `value`, including the current row."""
        local_sum = coalesce(F.sum(value).over(_cumulative_window(self.order)), lit(0))
        return self._with(
            name, self._carried(value, F.sum, operator.add, 0) + local_sum
        )

    def running_max(self, name: str, value: Column, start: int) -> OrderedScan:
        """Add the running maximum of `value`, seeded with `start`, including the current row and ignoring nulls."""
        local_max = F.max(value).over(_cumulative_window(self.order))
        return self._with(
            name, greatest(self._carried(value, F.max, max, start), local_max)
        )

    def _with(self, name: str, value: Column) -> OrderedScan:
        return replace(self, sliced=self.sliced.withColumn(name, value))

    def _carried(
        self,
        value: Column,
        agg_func: Callable[[Column], Column],
        combine_func: Callable[[int, int], int],
        start: int,
    ) -> Column:
        """Return the aggregate of all preceding slices. Collects one value per slice to the driver."""
        totals = dict(
            self.sliced.filter(value.isNotNull())
            .groupBy(_SLICE_COLUMN)
            .agg(agg_func(value))
            .collect()
        )
        prefix_totals = accumulate(
            (totals.get(i, start) for i in range(self.slices)),
            combine_func,
            initial=start,
        )
        return get(bigint_array(prefix_totals), col(_SLICE_COLUMN))


def number_rows(df: DataFrame, order: Sequence[str], name: str = "row_no") -> DataFrame:
    """Prepend a bigint column of 1-based row numbers, ordered by `order`."""
    return (
        OrderedScan.over(df, order)
        .running_sum(name, lit(1))
        .rows.select(name, *df.columns)
    )


def sort_and_number(
    df: DataFrame, order: Sequence[str], name: str = "row_no"
) -> DataFrame:
    """Number rows like `number_rows`, but checkpoint them sorted so every export keeps the order without a shuffle."""
    sorted_df = checkpoint(df.orderBy(*map(asc_nulls_last, order)))
    partition_id = spark_partition_id()
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    local_index = monotonically_increasing_id() - shiftleft(
        partition_id.cast("long"), 33
    )
    return sorted_df.select(
        (get(bigint_array(offsets), partition_id) + local_index).alias(name), "*"
    )


def running_sum_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    name: str,
    value: Column,
) -> DataFrame:
    """Add a running sum per group. Groups can span slices, so they may be of any size."""
    sliced_df = OrderedScan.over(df, [*group_cols, *order]).sliced
    totals_df = sliced_df.groupBy(_SLICE_COLUMN, *group_cols).agg(
        F.sum(value).alias("_carried")
    )
    prefix_window = (
        Window.partitionBy(*group_cols)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a group that spans a slice's lower boundary needs an offset, so there are at most MAX_SLICES rows.
    offsets_df = totals_df.withColumn(
        "_carried", F.sum("_carried").over(prefix_window)
    ).dropna(subset="_carried")
    summed_df = sliced_df.withColumn(
        name, F.sum(value).over(_cumulative_window(order, group_cols))
    )
    summed_df = lookup(
        summed_df, broadcast(offsets_df), [_SLICE_COLUMN, *group_cols], null_safe=True
    )
    return summed_df.withColumn(name, zeroifnull(name) + zeroifnull("_carried")).drop(
        _SLICE_COLUMN, "_carried"
    )


def number_rows_by_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add 1-based row numbers within each group, ordered by `order`."""
    return running_sum_by_group(df, group_cols, order, name, lit(1))


def count_marks_below(
    df: DataFrame, order: Sequence[str], marks: DataFrame, name: str
) -> DataFrame:
    """Add the count of values in `marks` that are less than each row's non-null value in `order[0]`.

    `marks` has one integer column and may contain duplicates. If it is small, it is inlined in the query
    plan to avoid shuffling `df`. Otherwise it is unioned with `df` and counted by a running sum in one shuffle.
    """
    position_col, *tie_breakers = order
    marks = marks.toDF(position_col).dropna()
    values = [mark for (mark,) in marks.take(MAX_INLINED_MARKS + 1)]
    if len(values) <= MAX_INLINED_MARKS:
        return df.withColumn(
            name,
            count_below(
                bigint_array(sorted(values)), len(values), col(position_col)
            ).cast("bigint"),
        )

    counts_df = materialise(marks.groupBy(position_col).agg(count("*").alias("_marks")))
    combined_df = df.unionByName(counts_df, allowMissingColumns=True).withColumn(
        "_after", isnotnull("_marks")
    )
    scan = OrderedScan.over(combined_df, [position_col, "_after", *tie_breakers])
    return (
        scan.running_sum(name, col("_marks"))
        .rows.filter(~col("_after"))
        .drop("_marks", "_after")
    )


def _cumulative_window(
    order: Sequence[str], group_cols: Sequence[str] = ()
) -> WindowSpec:
    window = Window.partitionBy(_SLICE_COLUMN, *group_cols).orderBy(
        *map(asc_nulls_last, order)
    )
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
