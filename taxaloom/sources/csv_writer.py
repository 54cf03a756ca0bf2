"""Writer for the library's CSV dialect."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    concat,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import BooleanType, NumericType, StructField

from taxaloom.sources.location import Location

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def write_csv(
    df: DataFrame,
    path: str,
    order: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    title: Callable[[str], str] = str,
) -> None:
    """Write UTF-8 CSV part files to a new directory, each with a header line.

    Strings are always quoted, with embedded quotes doubled. Numbers are unquoted, and null is an empty, unquoted field.
    Spark's CSV writer cannot quote by type, so lines are built with a SQL expression. Rows are sorted across part
    files by `order`, nulls last. `columns` selects the output columns, and `title` maps a column name to its header.
    """
    columns = columns or df.columns
    header_line = (
        ",".join('"' + title(name).replace('"', '""') + '"' for name in columns) + "\n"
    )
    schema = df.schema
    line = F.expr(
        f"concat_ws(',', {', '.join(_csv_field_sql(schema[name]) for name in columns)})"
    )
    if order:
        df = df.orderBy(*map(asc_nulls_last, order))
    is_first_in_partition = monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    lines_df = df.select(
        concat(when(is_first_in_partition, header_line).otherwise(""), line)
    )
    lines_df.write.option("maxRecordsPerFile", 0).text(path)

    output_dir = Location(df.sparkSession, path)
    if output_dir.size() == 0:
        (output_dir / "part-header.txt").write_text(header_line)


def _csv_field_sql(field: StructField) -> str:
    expr = f"cast(`{field.name.replace('`', '``')}` as string)"
    if not isinstance(field.dataType, (NumericType, BooleanType)):
        expr = f"""'"' || replace({expr}, '"', '""') || '"'"""
    return f"coalesce({expr}, '')"
