"""Data quality profiling that evaluates any number of columns or rules in a single scan."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    posexplode,
)

from taxaloom.functions.columns import all_matching_labels, any_of
from taxaloom.operators.schema import union_with_source_label


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each named table, using a single job."""
    labelled_df = union_with_source_label(
        {name: df.select() for name, df in tables.items()}, "name"
    )
    return dict.fromkeys(tables, 0) | dict(
        labelled_df.groupBy("name").count().collect()
    )


def count_conditions(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return one (name, place, matching, total) row per condition, even if no rows match.

    `place` is the condition's 1-based index.
    """
    counts_df = df.agg(
        count("*").alias("total"),
        array(*(count_if(condition) for condition in conditions.values())).alias(
            "counts"
        ),
    )
    names = array(*map(lit, conditions))
    index = col("place")
    return counts_df.select(
        posexplode("counts").alias("place", "matching"), "total"
    ).select(
        get(names, index).alias("name"), (index + 1).alias("place"), "matching", "total"
    )


def count_filled(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the non-null values in each column, with the same output schema as `count_conditions`."""
    return count_conditions(df, {name: isnotnull(f"`{name}`") for name in columns})


def rows_per_condition(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Return each row once per condition it satisfies, with the condition's name in `label_col`."""
    return df.filter(any_of(conditions.values())).withColumn(
        label_col, explode(all_matching_labels(conditions))
    )


def repeated_values(
    df: DataFrame, columns: Sequence[str], include_null_cols: Collection[str] = ()
) -> DataFrame:
    """Return (column_name, duplicate_value, occurrences) for each duplicated value, cast to string.

    Nulls are ignored except in the columns listed in `include_null_cols`.
    """
    strings_df = df.select(*(col(name).cast("string") for name in columns))
    unpivoted_df = strings_df.unpivot(
        [], list(columns), "column_name", "duplicate_value"
    )
    filtered_df = unpivoted_df.filter(
        isnotnull("duplicate_value") | col("column_name").isin(*include_null_cols)
    )
    counts_df = filtered_df.groupBy("column_name", "duplicate_value").agg(
        count("*").alias("occurrences")
    )
    return counts_df.filter(col("occurrences") > 1)


def orphan_values(
    df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return (orphan_value, orphan_rows) for each non-null foreign key value missing from `parent_df`.

    Values are cast to string. `parent_key` is assumed to be unique.
    """
    grouped = df.filter(isnotnull(foreign_key)).groupBy(
        col(foreign_key).cast("string").alias("orphan_value")
    )
    counts_df = grouped.agg(count("*").alias("orphan_rows"))
    return counts_df.join(
        parent_df.select(parent_key).toDF("orphan_value"), "orphan_value", "left_anti"
    )
