"""Schema inference for tables whose columns were read as strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    expr,
    format_string,
    greatest,
    least,
    length,
    lit,
    ltrim,
    posexplode,
    split_part,
    substring_index,
    when,
    zeroifnull,
)

from taxaloom.functions.columns import first_matching_label
from taxaloom.functions.numbers import (
    INTEGER_PATTERN,
    UNSIGNED_DECIMAL_PATTERN,
    normalise_decimal,
)
from taxaloom.functions.text import full_match

MAX_DECIMAL_DIGITS = 38

# Fractional digits to reserve when a column's values exceed the maximum decimal precision.
RESERVED_SCALE = 18


def infer_types(df: DataFrame) -> DataFrame:
    """Return one row per column: column_no, name, inferred_type, spark_type, overflows, filled_cells and total_rows.

    Nulls and empty strings count as missing. A column is 'integer' if every row contains an integer, 'numeric' if
    every non-missing value is a decimal number, and 'text' otherwise. All rows are examined in a single scan.
    """
    cell, number = col("cell"), col("number")
    unpivoted = df.select(
        posexplode(array("*")).alias("place", "cell"), lit(1).alias("row")
    )
    # Add a placeholder per column so that every column appears in the result even if the input is empty.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).toDF("place")
    column_stats = (
        unpivoted.withColumn(
            "number", when(full_match(cell, f"-?{UNSIGNED_DECIMAL_PATTERN}"), cell)
        )
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy((col("place") + 1).cast("int").alias("column_no"))
        .agg(
            count("row").alias("total_rows"),
            count_if(cell != "").alias("filled_cells"),
            count_if(full_match(number, INTEGER_PATTERN)).alias("integers"),
            count(number).alias("numbers"),
            F.max(length(substring_index(number, ".", 1))).alias("whole_digits"),
            F.max(length(split_part(number, lit("."), lit(2)))).alias("scale"),
        )
    )
    is_integer = expr("integers = total_rows")
    is_numeric = expr("numbers = filled_cells")
    integer_digits = coalesce("whole_digits", lit(1))
    scale = least(
        zeroifnull("scale"),
        greatest(MAX_DECIMAL_DIGITS - integer_digits, lit(RESERVED_SCALE)),
    )
    decimal_type = format_string(
        "decimal(%d,%d)", least(integer_digits + scale, lit(MAX_DECIMAL_DIGITS)), scale
    )
    spark_type = (
        when(is_integer, "bigint").when(is_numeric, decimal_type).otherwise("string")
    )
    return column_stats.select(
        "column_no",
        element_at(lit(df.columns), col("column_no")).alias("name"),
        first_matching_label(
            {"integer": is_integer, "numeric": is_numeric}, "text"
        ).alias("inferred_type"),
        spark_type.alias("spark_type"),
        (
            is_numeric & (integer_digits + zeroifnull("scale") > MAX_DECIMAL_DIGITS)
        ).alias("overflows"),
        "filled_cells",
        "total_rows",
    )


def cast_as_inferred(df: DataFrame, columns: Sequence[Row]) -> DataFrame:
    """Cast columns to the types in the collected output of `infer_types`. Text columns are unchanged.

    Values are never rounded. A value that doesn't fit its decimal type becomes null, and the original string is
    preserved in the column named by `overflow_column_name`.
    """
    casts = {}
    for column in (column for column in columns if column.inferred_type != "text"):
        raw = col(column.name)
        casts[column.name] = value = raw.try_cast(column.spark_type)
        if column.overflows:
            is_exact = _unsigned_decimal_text(value.cast("string")).eqNullSafe(
                _unsigned_decimal_text(raw)
            )
            casts |= {
                column.name: when(is_exact, value),
                overflow_column_name(column.name): when(~is_exact, raw),
            }
    return df.withColumns(casts)


def overflow_column_name(name: str) -> str:
    """Return the name of the extra column that stores values that overflow a column's type."""
    return f"{name}__overflow"


def _unsigned_decimal_text(number: Column) -> Column:
    return normalise_decimal(ltrim(number, lit("-")))
