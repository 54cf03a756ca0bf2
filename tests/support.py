"""Helpers for building small test tables and reading results."""

from __future__ import annotations

import csv
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

TABLES = (
    "atlas_records",
    "checklist",
    "checklist_archive",
    "class_reviews",
    "covariates",
    "edit_feed",
    "edit_requests",
    "edited_sheet",
    "global_list",
    "lookup_codes",
    "portal_taxa",
    "range_map",
    "sensitive_details",
)

# Matches physical operators that scale poorly: all-pairs joins, row-at-a-time Python UDFs and single-partition windows.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Window .*\n.*Sort .*\n.*Exchange SinglePartition"


def get_sample_folder(scale_factor: str) -> str:
    """Return the folder of sample tables for a scale factor such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder of sample tables; tests take rows or schemas from them"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def get_table_schema(table: str) -> pa.Schema:
    """Return the Arrow schema of a sample table, without metadata."""
    return pq.read_schema(
        f"{get_sample_folder('sf0.001')}/{table}.parquet"
    ).remove_metadata()


def read_rows(folder: str, table: str) -> list[dict]:
    """Read all rows of a Parquet table as dictionaries."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def write_rows(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file using the table's schema. Columns missing from a row are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), get_table_schema(table)), path)


def write_source(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables to a source folder and return its path. `lookup_codes` defaults to the sample data."""
    tables.setdefault(
        "lookup_codes", read_rows(get_sample_folder("sf0.001"), "lookup_codes")
    )
    for table, rows in tables.items():
        write_rows(folder / f"{table}.parquet", table, rows)
    return str(folder)


def run_sql(folder: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB, with the folder's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection.sql(statement)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, rounding floats to nine decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_equals_sql(result_df: DataFrame, folder: str, statement: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the SQL result, ignoring row order."""
    expected = run_sql(folder, statement)
    assert result_df.columns == list(expected.columns)
    assert to_multiset(result_df) == to_multiset(expected.fetchall())


def read_export(folder: str | Path) -> list[dict[str, str]]:
    """Read all rows of an exported CSV folder, in part-file order."""
    rows = []
    for part_path in sorted(Path(folder).glob("part-*")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def get_sorted_taxon_ids(df: DataFrame) -> list[str]:
    """Return the DataFrame's taxon IDs in sorted order."""
    return sorted(row.taxon_id for row in df.select("taxon_id").collect())


def add(target_position: int, taxon_id: str | None = None, **cells: str | None) -> dict:
    """Build an edit request that adds an ultrataxon below the target sort position."""
    return {
        "edit_kind": "add",
        "taxon_sort_target": str(target_position),
        "is_ultrataxon": "1",
        "taxon_id": taxon_id,
        **cells,
    }


def delete(taxon_id: str | None) -> dict:
    """Build an edit request that deletes a taxon."""
    return {"edit_kind": "delete", "taxon_id": taxon_id}


def assign_request_ids(*batches: list[dict]) -> list[dict]:
    """Flatten batches of requests, assigning sequential batch and request IDs starting at 1."""
    requests = [
        {**request, "batch_id": n}
        for n, batch in enumerate(batches, start=1)
        for request in batch
    ]
    return [{**request, "request_id": n} for n, request in enumerate(requests, start=1)]
