"""Readers for input files from curators and external providers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from taxaloom import schemas
from taxaloom.errors import MissingInput
from taxaloom.functions.headers import normalise_header, snake_header
from taxaloom.operators.ordering import number_rows
from taxaloom.operators.schema import align_to_schema, rename_columns_by_position
from taxaloom.sources.location import Location
from taxaloom.sources.scratch import materialise

# Maps alternative edit file headers to canonical column names.
EDIT_HEADER_ALIASES = {
    "order": "t_order",
    "bird_sub_group": "bird_group",
    "reference": "citation",
}

# Maps the atlas's Darwin Core headers, in snake_case, to canonical column names where they differ.
ATLAS_HEADER_ALIASES = {
    "event_date": "observed_at",
    "data_resource_name": "provider",
    "scientific_name": "species_name",
    "scientific_name_authorship": "authorship",
    "order": "taxonomic_order",
    "family": "taxonomic_family",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    separator: str = ",",
    header: bool = True,
) -> DataFrame:
    """Read delimited files with an explicit schema, failing on malformed lines or mismatched headers.

    An unquoted empty field is read as null and a quoted one as an empty string.
    """
    reader = _csv_reader(spark, path).options(
        sep=separator, header=header, mode="FAILFAST"
    )
    return reader.option("enforceSchema", not header).schema(schema).csv(path)


def read_csv_as_text(
    spark: SparkSession,
    path: str,
    position: str | None = None,
    *,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with a header, treating every column as a string.

    Columns with an empty header become `unnamed_<n>`. If headers are duplicated, the first column is kept.
    `position` names an extra column holding the spreadsheet row number, starting at 2.
    With `multi_line`, fields may contain line breaks, but each file is then parsed by a single task.
    """
    header_row = _csv_reader(spark, path).csv(path).first()
    if header_row is None:
        raise MissingInput(f"{path} has no header line")
    headers = [value or "" for value in header_row]
    names = [
        raw.lstrip("\N{BYTE ORDER MARK}").strip('"') or f"unnamed_{n}"
        for n, raw in enumerate(headers, start=1)
    ]
    # Spark can validate each file's header against the first file's only if the names are unique and need no cleanup.
    can_validate = names == headers and len({name.lower() for name in names}) == len(
        names
    )
    positional_names = [f"_c{i}" for i in range(len(names))]
    schema = StructType(
        [
            StructField(name, StringType())
            for name in (names if can_validate else positional_names)
        ]
    )
    reader = _csv_reader(spark, path).options(
        header=True, enforceSchema=not can_validate, multiLine=multi_line
    )
    raw_df = reader.schema(schema).csv(path)
    if position is None:
        return rename_columns_by_position(raw_df, names)
    numbered_df = _with_file_row_number(raw_df.toDF(*positional_names), position)
    return rename_columns_by_position(
        numbered_df.select(col(position) + 1, *positional_names), [position, *names]
    )


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read an edited spreadsheet from CSV as string columns, normalising headers and adding `sheet_row`."""
    sheet_df = read_csv_as_text(spark, path, position="sheet_row")
    return rename_columns_by_position(
        sheet_df, [normalise_header(header) for header in sheet_df.columns]
    )


def read_atlas_download(spark: SparkSession, path: str) -> DataFrame:
    """Read an atlas CSV download into the atlas records schema, appending any extra columns as strings.

    Large files are split across tasks unless a line contains unbalanced quotes.
    """
    _require_path(spark, path)
    unbalanced_quotes_df = spark.read.text(path).filter(
        regexp_count("value", lit('"')) % 2 == 1
    )
    atlas_df = read_csv_as_text(
        spark, path, multi_line=not unbalanced_quotes_df.isEmpty()
    )
    names = [
        ATLAS_HEADER_ALIASES.get(name, name)
        for name in map(snake_header, atlas_df.columns)
    ]
    atlas_df = rename_columns_by_position(atlas_df, names)
    extra_fields = [
        field
        for field in atlas_df.schema
        if field.name not in schemas.ATLAS_RECORDS.names
    ]
    return align_to_schema(
        atlas_df, StructType([*schemas.ATLAS_RECORDS, *extra_fields])
    )


def read_edit_batch(
    spark: SparkSession, path: str, edit_kind: str = "add"
) -> DataFrame:
    """Read one batch of edits from CSV, or from a `.json` path containing an object or an array of objects.

    Headers may have a `p_` prefix, and missing columns are filled with nulls. Rows are numbered in file
    order, and `edit_kind` is the default for rows without one. The batch id is a content hash, so a
    resubmitted file gets the same id and a corrected file gets a new one.
    """
    if str(path).lower().endswith(".json"):
        _require_path(spark, path)
        json_df = spark.read.options(
            multiLine=True, primitivesAsString=True, mode="FAILFAST"
        ).json(path)
        raw_df = _with_file_row_number(json_df, "_place")
    else:
        raw_df = read_csv_as_text(spark, path, position="_place").withColumn(
            "_place", col("_place") - 1
        )

    headers_by_column: dict[str, list[str]] = {}
    for header in raw_df.columns:
        column = normalise_header(header).removeprefix("p_")
        headers_by_column.setdefault(
            EDIT_HEADER_ALIASES.get(column, column), []
        ).append(f"`{header}`")
    # JSON objects in the same file may use different keys for the same column.
    edits_df = raw_df.select(
        *(
            coalesce(*headers).alias(column)
            for column, headers in headers_by_column.items()
        )
    )

    optional_fields = [
        StructField(column, StringType()) for column in schemas.OPTIONAL_EDIT_COLUMNS
    ]
    edits_df = edits_df.drop("request_id").withColumnRenamed("_place", "request_id")
    requests_df = align_to_schema(
        edits_df, StructType([*schemas.EDIT_REQUESTS, *optional_fields])
    )
    requests_df = materialise(requests_df.fillna({"edit_kind": edit_kind}))
    content_hash = requests_df.agg(bit_xor(xxhash64(to_json(struct("*"))))).first()[0]
    return requests_df.withColumn("batch_id", lit(content_hash).cast("bigint"))


def read_review_files(spark: SparkSession, path: str) -> DataFrame:
    """Read classification files, one `id;class;notes;count` line per row, as raw review lines.

    `reviewed_at` is the file's modification time, and later lines get higher ids.
    """
    _require_path(spark, path)
    lines_df = spark.read.schema("raw_line string").text(path)
    timestamped_df = lines_df.withColumn(
        "reviewed_at", col("_metadata.file_modification_time")
    )
    return align_to_schema(
        _with_file_row_number(timestamped_df, "review_id"), schemas.CLASS_REVIEWS
    )


def _require_path(spark: SparkSession, path: str) -> None:
    if not Location(spark, path).exists():
        raise MissingInput(f"no file or folder at {path}")


def _csv_reader(spark: SparkSession, path: str) -> DataFrameReader:
    _require_path(spark, path)
    # Spark reads a quoted empty field as null when nullValue is the empty string. With a sentinel
    # that never occurs in the data, only unquoted empty fields are null.
    return spark.read.options(multiLine=True, escape='"', nullValue=uuid.uuid4().hex)


def _with_file_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number to a freshly read DataFrame, ordered by file name and position in the file."""
    sort_keys = {
        "_file": input_file_name(),
        "_offset": input_file_block_start(),
        "_row": monotonically_increasing_id(),
    }
    return number_rows(
        materialise(df.withColumns(sort_keys)), list(sort_keys), output_col
    ).drop(*sort_keys)
