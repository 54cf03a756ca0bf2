"""Tests for the commit audit log: expected entries, resuming after interruption, and replay onto the source checklist."""

import pytest

from taxaloom.plans.editing import change_audit
from taxaloom.plans.editing.change_audit import list_change_audit
from taxaloom.plans.editing.deletions import delete_taxa
from taxaloom.plans.intake.sheet import archive_and_replace
from taxaloom.sources.workspace import Change, Workspace
from tests.support import to_multiset, get_sample_folder

SCHEMA = "taxon_id string, taxon_sort long, taxon_name string"


def write_checklist(workspace, rows, schema=SCHEMA):
    with workspace.change() as change:
        change.replace(
            "checklist", workspace.spark.createDataFrame(rows, schema).coalesce(1)
        )


def filled_cells(workspace):
    rows = workspace.table("checklist")
    rows = rows.select(*(rows[name].cast("string") for name in rows.columns)).collect()
    return {
        (row.taxon_id, name): value
        for row in rows
        for name, value in row.asDict().items()
        if value is not None
    }


def test_audits_each_change_type_once(spark, tmp_path, store):
    workspace = Workspace(spark, tmp_path, store)
    write_checklist(workspace, [("a", 1, "Emu"), ("b", 2, None), ("c", 3, "Tern")])
    initial_entries = to_multiset(list_change_audit(spark, tmp_path, store))
    assert initial_entries.total() == 8 and {
        (row[0], row[2], row[4]) for row in initial_entries
    } == {(1, "insert", None)}

    workspace.refresh()
    write_checklist(
        workspace, [("b", 1, None, None), ("c", 2, "", 1)], f"{SCHEMA}, is_core int"
    )
    with workspace.change() as change:
        change.upsert(
            "checklist",
            workspace.table("checklist").filter("taxon_id = 'b'").fillna("Kite"),
            ["taxon_id"],
        )
    new_entries = [
        (3, "a", "delete", "taxon_id", "a", None),
        (3, "a", "delete", "taxon_sort", "1", None),
        (3, "a", "delete", "taxon_name", "Emu", None),
        (3, "b", "move", "taxon_sort", "2", "1"),
        (3, "c", "update", "taxon_sort", "3", "2"),
        (3, "c", "update", "taxon_name", "Tern", ""),
        (3, "c", "update", "is_core", None, "1"),
        (4, "b", "update", "taxon_name", None, "Kite"),
    ]
    for _ in range(2):
        assert to_multiset(
            list_change_audit(spark, tmp_path, store)
        ) == initial_entries + to_multiset(new_entries)


def test_interrupted_audit_resumes_from_checkpoint(spark, tmp_path, store, monkeypatch):
    workspace = Workspace(spark, tmp_path, store)
    original_set_mark = Change.set_mark
    for taxon_id in "ab":
        write_checklist(workspace, [(taxon_id, None, None)])

    def fail_on_second_version(change, name, version):
        if version == 2:
            raise InterruptedError
        original_set_mark(change, name, version)

    monkeypatch.setattr(change_audit, "VERSIONS_PER_STEP", 1)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Change, "set_mark", fail_on_second_version)
        list_change_audit(spark, tmp_path, store)
    audit_df = list_change_audit(spark, tmp_path, store).select(
        "version", "taxon_id", "operation"
    )
    assert to_multiset(audit_df) == to_multiset(
        [(1, "a", "insert"), (2, "a", "delete"), (2, "b", "insert")]
    )


def test_replaying_job_audit_log_reproduces_live_checklist(spark, store):
    source = get_sample_folder("sf0.001")
    empty_audit_df = list_change_audit(spark, source, store)
    archive_and_replace(spark, source, store)
    delete_taxa(spark, source, store)
    audit_df = list_change_audit(spark, source, store)
    assert (empty_audit_df.count(), empty_audit_df.dtypes) == (0, audit_df.dtypes)

    cells = filled_cells(Workspace(spark, source))
    for row in audit_df.orderBy("version").collect():
        assert (
            cells.pop((row.taxon_id, row.column_name), None)
            == row.old_value
            != row.new_value
        )
        if row.new_value is not None:
            cells[row.taxon_id, row.column_name] = row.new_value
    assert cells == filled_cells(Workspace(spark, source, store))
