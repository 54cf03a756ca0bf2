"""Schema alignment, validation and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from taxaloom.errors import MissingInput


def first_occurrence_indices(names: Sequence[str]) -> list[int]:
    """Return the index of each name's first occurrence. Names are case-insensitive, as in Spark."""
    lowercase_names = [name.lower() for name in names]
    return [
        i for i, name in enumerate(lowercase_names) if name not in lowercase_names[:i]
    ]


def rename_columns_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position, keeping only the first column for each duplicate name."""
    unique_indices = first_occurrence_indices(names)
    positional_df = df.toDF(*(f"_c{i}" for i in range(len(names))))
    return positional_df.select(*(f"_c{i}" for i in unique_indices)).toDF(
        *(names[i] for i in unique_indices)
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match `schema`, dropping extra columns and filling missing ones with null."""
    existing_cols = set(df.columns)
    cast_exprs = (
        f"cast({f'`{field.name}`' if field.name in existing_cols else 'null'} as {field.dataType.simpleString()})"
        for field in schema
    )
    return df.selectExpr(*cast_exprs).toDF(*schema.names)


def extra_columns(df: DataFrame, schema: StructType) -> list[str]:
    """Return the columns that `align_to_schema` would drop."""
    return [name for name in df.columns if name not in schema.names]


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_description: str
) -> None:
    """Raise `MissingInput` if any required column is missing."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise MissingInput(
            f"{table_description} has no column {', '.join(missing_cols)}"
        )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source_label(
    tables: Mapping[str, DataFrame], label_col: str
) -> DataFrame:
    """Union tables, prepending a `label_col` column with the name of each row's source table."""
    return union_tables(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
