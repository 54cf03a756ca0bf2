"""Generate standard SQL statements from DataFrames with numeric and string columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, replace
from pyspark.sql.types import NumericType, StructField


def build_create_table_sql(table_name: str, df: DataFrame, primary_key: str) -> str:
    """Build a CREATE TABLE statement from the DataFrame's schema, with the given primary key."""
    column_defs = ",\n".join(
        f'  "{field.name}" {_sql_type(field)}' for field in df.schema
    )
    return f'CREATE TABLE "{table_name}" (\n{column_defs},\n  PRIMARY KEY ("{primary_key}")\n);\n'


def build_insert_statements(table_name: str, df: DataFrame) -> DataFrame:
    """Build one INSERT statement per row, returned as a single string column."""
    values = concat_ws(", ", *map(_sql_literal, df.schema))
    columns = ", ".join(f'"{column}"' for column in df.columns)
    return df.select(
        concat(
            lit(f'INSERT INTO "{table_name}" ({columns}) VALUES ('), values, lit(");")
        )
    )


def _sql_type(field: StructField) -> str:
    return (
        field.dataType.simpleString().upper()
        if isinstance(field.dataType, NumericType)
        else "TEXT"
    )


def _sql_literal(field: StructField) -> Column:
    literal = col(field.name).cast("string")
    quote = lit("'")
    if not isinstance(field.dataType, NumericType):
        literal = concat(quote, replace(literal, quote, lit("''")), quote)
    return coalesce(literal, lit("NULL"))
