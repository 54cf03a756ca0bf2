"""End-to-end tests for the release cycle, including recovery from interruptions."""

import json

import pytest

from taxaloom.errors import IntegrityError
from taxaloom.plans.cycle import curation_cycle
from taxaloom.plans.releases.history import release_change_feed
from taxaloom.sources.location import Location
from taxaloom.sources.workspace import Workspace
from tests.support import (
    add,
    to_multiset,
    delete,
    get_sorted_taxon_ids,
    assign_request_ids,
    read_export,
    write_source,
)


def test_release_resumes_after_interruption_before_and_after_each_commit(
    spark, tmp_path, store, monkeypatch
):
    sheet_rows = [
        {"sheet_row": 2, "taxon_id": "a", "taxon_sort": "1", "taxon_name": "Red Wren"},
        {"sheet_row": 3, "taxon_id": "b", "taxon_sort": "2", "taxon_name": "Grey Owl"},
        {"sheet_row": 4, "taxon_id": "c", "taxon_sort": "3", "taxon_name": "Red Wren"},
        {"sheet_row": 5, "taxon_id": "d", "taxon_sort": "#REF!"},
    ]
    requests = assign_request_ids(
        [add(3, "new", taxon_name="Pied Rail")], [delete("b"), delete("old")]
    )
    source = write_source(
        tmp_path,
        checklist=[{"taxon_id": "old"}],
        edited_sheet=sheet_rows,
        edit_requests=requests,
    )
    output_dir = tmp_path / "release"

    injected_failures = set()
    original_write_text = Location.write_text

    def write_text_with_failures(location: Location, text: str) -> None:
        def fail_once(phase: str) -> None:
            if "/commits/" in str(location):
                commit = json.loads(text)
                if (
                    failure := (
                        phase,
                        *sorted(commit["tables"]),
                        *sorted(commit["marks"]),
                    )
                ) not in injected_failures:
                    injected_failures.add(failure)
                    raise InterruptedError

        fail_once("before")
        original_write_text(location, text)
        fail_once("after")

    monkeypatch.setattr(Location, "write_text", write_text_with_failures)
    for _ in range(12):
        with pytest.raises(InterruptedError):
            curation_cycle(spark, source, store, out=str(output_dir))
        assert not output_dir.exists()
    edited_df = Workspace(spark, source, store).table("checklist")

    first_run_df, rerun_df = (
        curation_cycle(spark, source, store, out=str(output_dir)) for _ in range(2)
    )
    workspace = Workspace(spark, source, store)
    assert workspace.table("checklist").inputFiles() == edited_df.inputFiles()
    assert get_sorted_taxon_ids(workspace.table("checklist_20260317")) == ["old"]
    published_rows = read_export(output_dir / "core_list.csv")
    assert [(row["taxonSort"], row["taxonId"]) for row in published_rows] == [
        ("1", "a"),
        ("2", "c"),
        ("3", "new"),
    ]
    assert to_multiset(first_run_df) == to_multiset(rerun_df)
    assert set(to_multiset(first_run_df)) >= {
        ("quarantine", "bad_number", 1),
        ("archive", "checklist_20260317", 1),
        ("edits", "add_applied", 1),
        ("edits", "delete_applied", 1),
        ("edits", "delete_refused", 1),
        ("flags", "ssp_required", 2),
        ("quality", "duplicate_name", 1),
        ("publish", "core_list", 3),
    }


def test_strict_mode_blocks_publishing_when_quality_checks_fail(spark, tmp_path, store):
    unnamed_rows = [{"sheet_row": n, "taxon_id": str(n)} for n in (2, 3)]
    source = write_source(
        tmp_path,
        checklist=[{"taxon_id": "old"}],
        edited_sheet=unnamed_rows,
        edit_requests=[],
    )
    with pytest.raises(IntegrityError, match="duplicate_name"):
        curation_cycle(spark, source, store, out=str(tmp_path / "release"), strict=True)
    assert not (tmp_path / "release").exists()


def test_change_feed_includes_consecutive_releases(spark, tmp_path, store):
    source = write_source(tmp_path, checklist=[{"taxon_id": "a"}], edit_requests=[])
    sheet_path = tmp_path / "sheet.csv"
    for date_suffix, ids in (("20260101", "a b"), ("20270101", "b c")):
        sheet_path.write_text("\n".join(["taxon_id", *ids.split()]))
        curation_cycle(
            spark, source, store, sheet_file=str(sheet_path), date_suffix=date_suffix
        )
    changes_df = release_change_feed(spark, source, store).select(
        "taxon_id", "operation"
    )
    assert to_multiset(changes_df) == to_multiset(
        [("b", "insert"), ("a", "delete"), ("c", "insert")]
    )
