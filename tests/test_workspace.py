"""Test that workspace commits are atomic and never overwrite existing data."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from taxaloom.errors import MissingInput, WriteConflictError
from taxaloom.sources import workspace as workspace_module
from taxaloom.sources.scratch import materialise, scratch_scope, get_shared_folder
from taxaloom.sources.workspace import Workspace
from tests.support import get_executed_plan, read_export


def test_committed_tables_override_source_tables(spark, sample, store):
    workspace = Workspace(spark, sample, store)
    original_df = workspace.table("checklist")
    with workspace.change() as txn:
        txn.replace("checklist", original_df.filter("taxon_id = 'u1'"))
        assert (
            Workspace(spark, sample, store).table("checklist").count()
            == original_df.count()
        )
    assert Workspace(spark, sample, store).table("checklist").count() == 1
    assert (
        Workspace(spark, sample).table("checklist").count() == original_df.count() > 1
    )


def test_failed_write_commits_nothing(spark, sample, store):
    with pytest.raises(PySparkException), Workspace(
        spark, sample, store
    ).change() as txn:
        txn.replace("good", spark.range(3))
        txn.replace("bad", spark.range(3).filter(assert_true(col("id") < 2).isNull()))
        txn.set_mark("done")
    workspace = Workspace(spark, sample, store)
    assert (workspace.stored_tables, workspace.mark("done")) == ([], None)


def test_stale_writer_raises_write_conflict(spark, sample, store):
    first_writer = Workspace(spark, sample, store)
    stale_writer = Workspace(spark, sample, store)
    with first_writer.change() as txn:
        txn.replace("numbers", spark.range(1))
    with pytest.raises(WriteConflictError), stale_writer.change() as txn:
        txn.replace("numbers", spark.range(2))
    assert Workspace(spark, sample, store).table("numbers").count() == 1


def test_appends_preserve_source_rows(spark, sample, store):
    workspace = Workspace(spark, sample, store)
    codes_df = workspace.table("lookup_codes")
    for _ in range(2):
        with workspace.change() as txn:
            txn.append("lookup_codes", codes_df)
    assert workspace.table("lookup_codes").count() == 3 * codes_df.count()


def test_upserts_keep_latest_row_per_key_across_compactions(spark, sample, store):
    workspace = Workspace(spark, sample, store)
    expected = {}
    for step in range(10):
        updates = {step: step, step // 2: -step, None: step}
        expected |= updates
        with workspace.change() as txn:
            txn.upsert(
                "latest",
                spark.createDataFrame(list(updates.items()), "key int, value int"),
                ["key"],
            )
        stored_rows = Workspace(spark, sample, store).table("latest").collect()
        assert (dict(stored_rows), len(stored_rows)) == (expected, len(expected))


def test_output_folder_is_published_atomically_and_never_overwritten(
    spark, sample, store, tmp_path
):
    workspace = Workspace(spark, sample, store)
    output_dir = tmp_path / "release"
    with pytest.raises(KeyboardInterrupt), workspace.change(str(output_dir)) as txn:
        txn.export("numbers", spark.range(1))
        raise KeyboardInterrupt
    assert not output_dir.exists()

    with workspace.change(str(output_dir)) as txn:
        txn.export("numbers", spark.range(2), ["id"])
    with pytest.raises(WriteConflictError), workspace.change(str(output_dir)) as txn:
        txn.export("numbers", spark.range(3))
    assert read_export(output_dir / "numbers.csv") == [{"id": "0"}, {"id": "1"}]


def test_missing_table_error_includes_table_name(spark, sample):
    with pytest.raises(MissingInput, match="no_such_table"):
        Workspace(spark, sample).table("no_such_table")


def test_lookups_are_broadcast_only_within_size_limit(
    spark, sample, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    codes_df = spark.range(9).select(col("id").cast("string").alias("code_id"))
    assert "Broadcast" in get_executed_plan(
        codes_df.join(Workspace(spark, sample).lookup("rli"), "code_id")
    )
    monkeypatch.setattr(workspace_module, "MAX_BROADCAST_BYTES", 10)
    assert "Broadcast" not in get_executed_plan(
        codes_df.join(Workspace(spark, sample).lookup("rli"), "code_id")
    )


def test_default_store_is_under_shared_folder(spark, sample):
    assert Path(Workspace(spark, sample).store).parent == Path(get_shared_folder(spark))


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialise(spark.range(3))
    with scratch_scope(spark):
        files = [
            Path(urlparse(uri).path) for uri in materialise(spark.range(3)).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert files and not any(file.exists() for file in files)
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingInput, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
