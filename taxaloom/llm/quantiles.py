"""Mergeable quantile sketches as count tables (Masson, Rim and Lee, "DDSketch", 2019), using only built-in functions.

A sketch counts a group's values in logarithmically spaced buckets. Merging sums the counts, so it is exact: the result
does not depend on partitioning, task retries, or whether the sketch is built in one batch or incrementally.
The bucket is part of the shuffle key, which mitigates skew. Ratios of 32-bit counts fill at most 4,300 buckets.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    ceil,
    col,
    count,
    isnotnull,
    lit,
    ln,
    when,
    zeroifnull,
)

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_quantile_sketch(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return (group_cols..., bucket, n) for finite, non-negative values. Nulls are skipped; zero gets a null bucket."""
    bucket = ceil(ln(value_col) / math.log(_BUCKET_GROWTH_FACTOR)).cast("int")
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*group_cols, bucket.alias("bucket"))
        .agg(count("*").alias("n"))
    )


def merge(sketches_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge all sketches of each group, or of its subgroups, into one sketch per group."""
    return sketches_df.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("n"))


def quantiles(
    sketches_df: DataFrame, group_cols: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Merge the sketches and return approximate quantiles as (group_cols..., n, quantiles).

    Each estimate is within `RELATIVE_ERROR` of the smallest value whose empirical CDF is at least the given probability.
    """
    window = Window.partitionBy(*group_cols)
    cdf = F.sum("n").over(window.orderBy(asc_nulls_first("bucket"))) / F.sum("n").over(
        window
    )
    bucket_value = zeroifnull(
        2 * F.pow(lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    estimates = (
        F.min(when(col("reached") >= probability, bucket_value))
        for probability in probabilities
    )
    cumulative_df = merge(sketches_df, group_cols).withColumn("reached", cdf)
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("n").alias("n"), array(*estimates).alias("quantiles")
    )
