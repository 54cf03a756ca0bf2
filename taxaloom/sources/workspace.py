"""Versioned table storage for job inputs and outputs.

A workspace overlays a writable *store* on a read-only *source* directory of `<table>.parquet`. A job writes
plain Parquet to new directories in the store, then adds a small commit file listing the directories
that make up each table. All of a job's tables are therefore updated atomically, readers always see a
consistent snapshot, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import copy
import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, struct
from pyspark.sql.types import StructType

from taxaloom.errors import MissingInput, WriteConflictError
from taxaloom.functions.columns import all_of
from taxaloom.sources.csv_writer import write_csv
from taxaloom.sources.location import Location
from taxaloom.sources.scratch import (
    MAX_BROADCAST_BYTES,
    materialise_for_join,
    materialise,
    new_scratch_path,
)

log = logging.getLogger(__name__)

MAX_PARALLEL_WRITES = 6


class Revision(NamedTuple):
    """Snapshots of a table before and after a commit. `old` is None if the commit created the table."""

    version: int
    old: DataFrame | None
    new: DataFrame


class Workspace:
    """A catalog of tables, read from the store's latest version with a fallback to the source.

    Without a store, output goes to a new directory under `spark.checkpoint.dir`, which makes any job a
    dry run. A store supports one writer at a time; on a write conflict, the job fails without committing.
    """

    def __init__(self, spark: SparkSession, source: str, store: str | None = None):
        self.spark = spark
        self.source = str(source)
        self.store = str(store or new_scratch_path(spark, "trial"))
        self._commit = _empty_commit()
        self._source_tables: dict[str, DataFrame] = {}
        if store:
            self.refresh()

    def refresh(self) -> None:
        """Load the store's latest commit, regardless of which job wrote it, and finalise any pending exports."""
        if latest_commit_file := Location(
            self.spark, f"{self.store}/commits"
        ).last_match("*.json"):
            self._commit = json.loads(latest_commit_file.read_text())
            _finalise_exports(self.spark, self._commit)

    @property
    def stored_tables(self) -> list[str]:
        """The names of the tables that jobs have written."""
        return sorted(self._commit["tables"])

    @property
    def exports(self) -> dict[str, str]:
        """The latest path of each export, keyed by file name."""
        return dict(self._commit["exports"])

    @property
    def reports(self) -> dict[str, object]:
        """The latest value of each metric that jobs have reported."""
        return dict(self._commit["reports"])

    def mark(self, name: str) -> object:
        """Return a previously committed progress marker, or None."""
        return self._commit["marks"].get(name)

    def source_path(self, name: str) -> Location:
        """Return the table's path in the source directory."""
        return Location(self.spark, f"{self.source}/{name}.parquet")

    def has(self, name: str) -> bool:
        """Return whether the table exists in the store or the source."""
        return name in self._commit["tables"] or self.source_path(name).exists()

    def table(self, name: str) -> DataFrame:
        """Return the table's current snapshot. Later commits don't affect the returned DataFrame."""
        if name in self._commit["tables"]:
            return _read_stored(self, self._commit["tables"][name])
        if name not in self._source_tables:
            path = self.source_path(name)
            if not path.exists():
                raise MissingInput(f"no table {name} in {self.source} or {self.store}")
            self._source_tables[name] = self.spark.read.parquet(str(path))
        return self._source_tables[name]

    def revisions(self, name: str, after: int = 0) -> Iterator[Revision]:
        """Yield a revision per commit that wrote the table, from version `after` (exclusive) to the current one."""
        for old, new in pairwise(
            map(self._as_of, range(after, self._commit["version"] + 1))
        ):
            if new._commit["tables"].get(name) not in (
                None,
                old._commit["tables"].get(name),
            ):
                yield Revision(
                    new._commit["version"],
                    old.table(name) if old.has(name) else None,
                    new.table(name),
                )

    def matching(self, name: str, keys: DataFrame) -> DataFrame:
        """Look up rows by the table's key. A small key set is broadcast to avoid shuffling the stored rows."""
        distinct_keys_df = materialise_for_join(keys.distinct())

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df.join(distinct_keys_df, keys.columns, "left_semi").select(
                *df.columns
            )

        entry = self._commit["tables"].get(name)
        return (
            _read_stored(self, entry, filter_by_keys)
            if entry
            else filter_by_keys(self.table(name))
        )

    def codes(self, lookup_name: str) -> DataFrame:
        """Return the named lookup table as (code_id, code, description)."""
        return (
            self.table("lookup_codes")
            .filter(col("lookup_name") == lookup_name)
            .drop("lookup_name")
        )

    def lookup(self, lookup_name: str) -> DataFrame:
        """Return a lookup table for joining, with a broadcast hint if it is read from a small source table."""
        from_source = "lookup_codes" not in self._commit["tables"]
        codes_df = self.codes(lookup_name)
        can_broadcast = (
            from_source
            and self.source_path("lookup_codes").size() <= MAX_BROADCAST_BYTES
        )
        return broadcast(codes_df) if can_broadcast else codes_df

    @contextmanager
    def change(self, out: str | None = None) -> Iterator[Change]:
        """Open a transaction whose writes are committed atomically if the block exits without an error.

        Exports are written to `out`, which must not exist, or by default to a new directory in the store.
        """
        if out and Location(self.spark, out).exists():
            raise WriteConflictError(f"{out} already exists")
        with ThreadPoolExecutor(MAX_PARALLEL_WRITES) as pool:
            change = Change(self, copy.deepcopy(self._commit), pool, out)
            yield change
            self._commit = change._publish()

    def _as_of(self, version: int) -> Workspace:
        snapshot = copy.copy(self)
        snapshot._commit = (
            json.loads(_commit_file(self, version).read_text())
            if version
            else _empty_commit()
        )
        return snapshot


class Change:
    """A transaction grouping the writes of one commit. Writes start immediately, as concurrent Spark jobs."""

    def __init__(
        self,
        workspace: Workspace,
        commit: dict,
        pool: ThreadPoolExecutor,
        out: str | None,
    ):
        self._workspace = workspace
        self._commit = {**commit, "version": commit["version"] + 1}
        self._pool = pool
        self._writes: dict[str, Future] = {}
        self._label = f"{self._commit['version']:08d}-{uuid.uuid4().hex[:12]}"
        self._out = (
            str(out).rstrip("/") if out else f"{workspace.store}/exports/{self._label}"
        )
        self._draft_out = f"{self._out}.{self._label}.partial" if out else self._out
        self._commit["export_move"] = [self._draft_out, self._out] if out else None
        self._schemas: dict[str, StructType] = {}

    def replace(self, name: str, df: DataFrame, aside: Sequence[str] = ()) -> None:
        """Replace the table with `df`. Columns in `aside` are excluded from the table but readable via `written`."""
        self._write_table(name, df, kept=[], keys=[], aside=aside)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to the table. If it exists only in the source, its existing rows are copied to the store."""
        if name not in self._commit["tables"] and self._workspace.has(name):
            df = self._workspace.table(name).unionByName(df)
        self._write_table(name, df, kept=self._folders(name), keys=[])

    def upsert(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df` into the table by `keys`. The input must have one row per key.

        Only the given rows are written, and the newest directory takes precedence on read. A directory is compacted
        once the newer ones together reach its size, so each row is rewritten only a logarithmic number of times.
        """
        workspace = self._workspace
        folders = self._folders(name)
        sizes = [
            Location(workspace.spark, f"{workspace.store}/{folder}").size()
            for folder in folders
        ]
        compaction_start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(folders),
        )
        if folders_to_compact := folders[compaction_start:]:
            recent_df = _read_stored(
                workspace,
                {**self._commit["tables"][name], "folders": folders_to_compact},
            )
            df = _merge_latest_by_key([recent_df, materialise(df)], keys)
        elif not folders and workspace.has(name):
            df = _merge_latest_by_key([workspace.table(name), materialise(df)], keys)
        self._write_table(name, df, folders[:compaction_start], list(keys))

    def promote(self, staging_table: str, name: str) -> None:
        """Rename `staging_table` to `name` without copying data, replacing any table with that name."""
        self._commit["tables"][name] = self._commit["tables"].pop(staging_table)

    def written(self, name: str) -> DataFrame:
        """Wait for this transaction's write to the table, then read those rows back for validation or reuse."""
        self._writes[f"table {name}"].result()
        reader = self._workspace.spark.read.schema(self._schemas[name])
        return reader.parquet(f"{self._workspace.store}/{self._folders(name)[-1]}")

    def export(
        self,
        name: str,
        df: DataFrame,
        order: Sequence[str] = (),
        columns: Sequence[str] | None = None,
        title: Callable[[str], str] = str,
    ) -> None:
        """Export `df` to the CSV directory `<name>.csv`. See `write_csv` for the options."""
        self._write_export(
            f"{name}.csv", lambda path: write_csv(df, path, order, columns, title)
        )

    def export_lines(self, folder_name: str, lines_df: DataFrame) -> None:
        """Export a single string column as a directory of text files."""
        self._write_export(folder_name, lines_df.write.text)

    def export_text(self, file_name: str, text: str) -> None:
        """Write a small text file to the export directory."""
        self._write_export(
            file_name,
            lambda path: Location(self._workspace.spark, path).write_text(text),
        )

    def report(self, **metrics: object) -> None:
        """Log metrics for this transaction and record them in the commit."""
        self._commit["reports"].update(metrics)
        for name, value in metrics.items():
            log.info("%s: %s", name, value)

    def set_mark(self, name: str, value: object = True) -> None:
        """Record a progress marker in the same commit as the data, so a restarted job can skip completed work."""
        self._commit["marks"][name] = value

    def _folders(self, name: str) -> list[str]:
        return self._commit["tables"].get(name, {}).get("folders", [])

    def _write_table(
        self,
        name: str,
        df: DataFrame,
        kept: list[str],
        keys: list[str],
        aside: Sequence[str] = (),
    ) -> None:
        folder, self._schemas[name] = f"tables/{name}/{self._label}", df.schema
        schema = StructType([field for field in df.schema if field.name not in aside])
        self._commit["tables"][name] = {
            "folders": [*kept, folder],
            "keys": keys,
            "schema": schema.json(),
        }
        self._start(
            f"table {name}", df.write.parquet, f"{self._workspace.store}/{folder}"
        )

    def _write_export(self, file_name: str, write_fn: Callable[[str], None]) -> None:
        self._commit["exports"][file_name] = f"{self._out}/{file_name}"
        self._start(f"export {file_name}", write_fn, f"{self._draft_out}/{file_name}")

    def _start(self, write_id: str, write_fn: Callable[[str], None], path: str) -> None:
        self._writes[write_id] = self._pool.submit(
            inheritable_thread_target(self._workspace.spark)(write_fn), path
        )

    def _publish(self) -> dict:
        for future in self._writes.values():
            future.result()
        spark = self._workspace.spark
        store = self._workspace.store
        version = self._commit["version"]
        _commit_file(self._workspace, version).write_text(
            json.dumps(self._commit, indent=1)
        )
        _finalise_exports(spark, self._commit)
        if any(write_id.startswith("export ") for write_id in self._writes):
            log.info("exported to %s", self._out)
        log.info(
            "committed version %d of %s: %s",
            version,
            store,
            ", ".join(self._writes) or "no new files",
        )
        return self._commit


def _empty_commit() -> dict:
    return {"version": 0, "tables": {}, "exports": {}, "reports": {}, "marks": {}}


def _commit_file(workspace: Workspace, version: int) -> Location:
    return Location(workspace.spark, f"{workspace.store}/commits/{version:08d}.json")


def _finalise_exports(spark: SparkSession, commit: dict) -> None:
    """Move staged exports to their final directory. This runs after the commit, so a restart can complete it."""
    if commit.get("export_move"):
        staging_dir, output_dir = (
            Location(spark, path) for path in commit["export_move"]
        )
        if staging_dir.exists() and output_dir.exists():
            log.warning(
                "%s has been taken meanwhile, so the exports stay in %s",
                output_dir,
                staging_dir,
            )
        elif staging_dir.exists():
            staging_dir.move_to(output_dir)


def _read_stored(
    workspace: Workspace,
    entry: dict,
    filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    reader = workspace.spark.read.schema(
        StructType.fromJson(json.loads(entry["schema"]))
    )
    paths = [f"{workspace.store}/{folder}" for folder in entry["folders"]]
    if entry["keys"]:
        return _merge_latest_by_key(
            [filter_fn(reader.parquet(path)) for path in paths], entry["keys"]
        )
    return filter_fn(reader.parquet(*paths))


def _merge_latest_by_key(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge DataFrames ordered oldest to newest, keeping the latest row for each key.

    Each is anti-joined against the keys of the newer, smaller ones, so a large DataFrame need not be shuffled.
    """
    *older_dfs, merged_df = dfs
    join_condition = all_of(col(key).eqNullSafe(col("_newer")[key]) for key in keys)
    for i, older_df in enumerate(older_dfs, start=1):
        newer_keys_df = reduce(
            DataFrame.union,
            (df.select(struct(*keys).alias("_newer")) for df in dfs[i:]),
        )
        merged_df = merged_df.unionByName(
            older_df.join(newer_keys_df, join_condition, "left_anti")
        )
    return merged_df
