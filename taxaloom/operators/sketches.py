"""Approximate aggregates using fixed-size sketches, computed in one scan without shuffling the raw values."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from taxaloom.operators.schema import union_tables

# Sketches of 2^14 entries have a standard error of about 0.8%, and are nearly exact for small sets.
SKETCH_BITS = 14


def estimate_distinct_counts(
    df: DataFrame, group_col: str, **columns: str
) -> DataFrame:
    """Return (is_total, <group_col>, rows, ...) with approximate distinct counts per group and as a grand total.

    `columns` maps each output column name to the input column to count. Nulls are not counted.
    """
    # Hash the values first because the sketch would skip empty strings.
    hashes = {
        name: when(isnotnull(column), xxhash64(column))
        for name, column in columns.items()
    }
    sketches = (
        hll_sketch_agg(value, SKETCH_BITS).alias(name) for name, value in hashes.items()
    )
    groups = df.groupBy(group_col).agg(count("*").alias("rows"), *sketches)
    merged = (hll_union_agg(name).alias(name) for name in columns)
    total = groups.agg(
        zeroifnull(F.sum("rows")).alias("rows"), *merged, lit(True).alias("is_total")
    )
    rollup = union_tables([groups.withColumn("is_total", lit(False)), total])
    return rollup.select(
        "is_total",
        group_col,
        "rows",
        *(hll_sketch_estimate(name).alias(name) for name in columns),
    )


def estimate_overlaps(sets: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate (set_a, set_b, size_a, size_b, jaccard) for every pair of the named single-column DataFrames."""
    sketches = (
        df.agg(theta_sketch_agg(df.columns[0], SKETCH_BITS).alias(name))
        for name, df in sets.items()
    )
    sketch_row = union_tables(sketches).agg(
        *(first(name, ignorenulls=True).alias(name) for name in sets)
    )
    return sketch_row.select(
        inline(
            array(*(_overlap_struct(a, b) for a, b in combinations(sorted(sets), 2)))
        )
    )


def _overlap_struct(a: str, b: str) -> Column:
    union = theta_union(a, b, SKETCH_BITS)
    # Intersecting with the union bases both estimates on the same sample, which keeps the ratio within [0, 1].
    intersection = theta_intersection(theta_intersection(a, b), union)
    jaccard = try_divide(
        theta_sketch_estimate(intersection), theta_sketch_estimate(union)
    )
    return struct(
        lit(a).alias("set_a"),
        lit(b).alias("set_b"),
        theta_sketch_estimate(a).alias("size_a"),
        theta_sketch_estimate(b).alias("size_b"),
        coalesce(jaccard, lit(0.0)).alias("jaccard"),
    )
