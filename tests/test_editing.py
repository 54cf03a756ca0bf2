"""Tests for the output and idempotency of the editing jobs."""

import json
import random
from datetime import date

import pytest

from taxaloom.errors import IntegrityError, Refused
from taxaloom.operators import ordering, positions
from taxaloom.plans.editing.additions import add_taxa_commit, allocate_species_ids
from taxaloom.plans.editing.deletions import delete_taxa
from taxaloom.plans.editing.flags import derived_flags_refresh
from taxaloom.plans.editing.order import shift_sort_block, sort_resequence
from taxaloom.plans.editing.tidying import supplement_build, trim_list_text
from taxaloom.sources.workspace import Workspace
from tests.edit_models import commit_additions
from tests.measuring import measured
from tests.support import (
    add,
    to_multiset,
    delete,
    get_sorted_taxon_ids,
    assign_request_ids,
    read_export,
    read_rows,
    write_source,
)

CHECKLIST_ROWS = [
    {
        "taxon_id": "1",
        "taxon_sort": 1,
        "sp_id": 1,
        "taxon_level": "sp",
        "notes": "kept",
    },
    {
        "taxon_id": "u1a",
        "taxon_sort": 2,
        "sp_id": 1,
        "taxon_level": "ssp",
        "is_ultrataxon": 1,
    },
    {"taxon_id": "2", "taxon_sort": 3, "sp_id": 2, "taxon_level": "sp"},
    {"taxon_id": "loose"},
]


def get_checklist_order(workspace: Workspace) -> list[tuple]:
    positioned_df = workspace.table("checklist").dropna(subset="taxon_sort")
    return sorted(map(tuple, positioned_df.select("taxon_sort", "taxon_id").collect()))


def test_batches_apply_atomically_and_exactly_once(spark, tmp_path, store):
    requests = assign_request_ids(
        [
            add(3, "u2a", sp_id="2", taxon_level="ssp", rli_2020=" 4 "),
            add(4, population="Extinct"),
        ],
        [add(1, "fine"), add(99, "lost"), add(1, "unseen")],
        [add(1, "9", is_ultrataxon="0", sp_id="9")],
    )
    source = write_source(tmp_path, checklist=CHECKLIST_ROWS, edit_requests=requests)
    add_taxa_commit(spark, source, store)
    workspace = Workspace(spark, source, store)
    expected = list(enumerate(["1", "9", "u1a", "2", "u2a", "u5000000001"], start=1))
    assert get_checklist_order(workspace) == expected
    assert to_multiset(workspace.table("skipped_batches")) == to_multiset(
        [(2, 3, 2, 4, "unknown_target")]
    )
    assert to_multiset(workspace.table("allocated_ids")) == to_multiset(
        [(2, 1, 5_000_000_001, "u5000000001")]
    )
    assert workspace.reports["edit_outcomes"] == {
        "applied": 3,
        "in_refused_batch": 2,
        "unknown_target": 1,
    }

    rows_by_id = {row.taxon_id: row for row in workspace.table("checklist").collect()}
    assert (
        rows_by_id["1"].notes,
        rows_by_id["u2a"].rli_2020,
        rows_by_id["9"].is_ultrataxon,
    ) == ("kept", 4, None)
    assert {key for key, row in rows_by_id.items() if row.ssp_required} == {
        "9",
        "loose",
    }
    assert {key for key, row in rows_by_id.items() if not row.is_core} == {
        "u5000000001"
    }

    add_taxa_commit(spark, source, store)
    rerun_workspace = Workspace(spark, source, store)
    assert get_checklist_order(rerun_workspace) == expected
    assert all(
        to_multiset(rerun_workspace.table(name)) == to_multiset(workspace.table(name))
        for name in ("skipped_batches", "allocated_ids")
    )
    assert "request_id" not in rerun_workspace.table("checklist").columns


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_additions_match_sequential_reference_model(
    spark, request, written_plans_scale, tables
):
    source = request.getfixturevalue(tables)
    expected = commit_additions(
        read_rows(source, "checklist"), read_rows(source, "edit_requests")
    )
    assert to_multiset(add_taxa_commit(spark, source)) == to_multiset(expected)


def test_high_volume_edit_plans_match_default_plans(spark, sample, monkeypatch):
    expected = [
        to_multiset(job(spark, sample)) for job in (add_taxa_commit, delete_taxa)
    ]
    monkeypatch.setattr(ordering, "MAX_INLINED_MARKS", 5)
    monkeypatch.setattr(positions, "MIN_BLOCK", 100)
    assert [
        to_multiset(job(spark, sample)) for job in (add_taxa_commit, delete_taxa)
    ] == expected


@pytest.mark.parametrize(("seed", "interleaved"), [(1, False), (2, True)])
def test_skipping_batches_with_id_collisions_matches_reference_model(
    spark, tmp_path, seed, interleaved
):
    rng = random.Random(seed)
    checklist_rows = [
        {"taxon_id": f"u{5_000_000_000 + n}", "taxon_sort": 1} for n in (9, 30)
    ]
    explicit_id_payloads = [
        {"taxon_id": f"u{5_000_000_000 + n}", "sp_id": "7"}
        for n in rng.sample(range(1, 30), 4)
    ]
    payloads = [
        *explicit_id_payloads,
        *[{}] * 14,
        *({"taxon_id": f"own{n}"} for n in range(8)),
        {"sp_id": "5000000012"},
    ]
    rng.shuffle(payloads)
    batch_ids = (
        rng.randrange(n // 2, n // 2 + 3) if interleaved else n // 2
        for n in range(len(payloads))
    )
    requests = [
        {**add(1, **payloads[n]), "request_id": n, "batch_id": batch_id}
        for n, batch_id in enumerate(batch_ids)
    ]
    source = write_source(tmp_path, checklist=checklist_rows, edit_requests=requests)
    expected = commit_additions(
        read_rows(source, "checklist"), read_rows(source, "edit_requests")
    )
    assert to_multiset(add_taxa_commit(spark, source)) == to_multiset(expected)


def test_reports_id_collisions_and_status_overflow(spark, tmp_path, store):
    requests = assign_request_ids(
        [add(1, "big", sp_id="1", rli_2020="3000000000")], *[[add(1)]] * 200
    )
    source = write_source(
        tmp_path,
        checklist=[{"taxon_id": "u5000000001", "taxon_sort": 1}],
        edit_requests=requests,
    )
    with measured(spark, tmp_path) as metrics:
        assert get_sorted_taxon_ids(add_taxa_commit(spark, source, store)) == [
            "u5000000001"
        ]
    skipped_df = Workspace(spark, source, store).table("skipped_batches")
    assert dict(skipped_df.groupBy("reason").count().collect()) == {
        "too_large": 1,
        "id_clash": 200,
    }
    assert metrics.jobs < 150


def test_rejected_file_fails_job_and_is_revalidated_on_resubmission(
    spark, tmp_path, store
):
    source = write_source(
        tmp_path,
        checklist=CHECKLIST_ROWS,
        edit_requests=assign_request_ids([delete("u1a")]),
    )
    batch_path = tmp_path / "batch.json"
    batch_path.write_text(
        json.dumps({"taxon_sort_target": 1, "is_ultrataxon": 1, "taxon_id": "u1a"})
    )
    with pytest.raises(Refused, match="id_exists"):
        add_taxa_commit(spark, source, store, edits_file=str(batch_path))
    assert "u1a" not in get_sorted_taxon_ids(delete_taxa(spark, source, store))
    assert "u1a" in get_sorted_taxon_ids(
        add_taxa_commit(spark, source, store, edits_file=str(batch_path))
    )
    assert Workspace(spark, source, store).table("skipped_batches").count() == 1


def test_species_id_exhaustion_commits_nothing(spark, tmp_path, store):
    checklist_rows = [{"taxon_id": "last", "taxon_sort": 1, "sp_id": 7_999_999_998}]
    source = write_source(
        tmp_path,
        checklist=checklist_rows,
        edit_requests=assign_request_ids([add(1)], [add(1)]),
    )
    with pytest.raises(IntegrityError):
        add_taxa_commit(spark, source, store)
    assert Workspace(spark, source, store).stored_tables == []
    assert to_multiset(allocate_species_ids(spark, source)) == to_multiset(
        [(1, 7_999_999_999, "u7999999999", "allocated"), (2, None, None, "exhausted")]
    )


def test_batch_file_supports_dry_run_and_applies_once(spark, tmp_path, store):
    source = write_source(tmp_path, checklist=CHECKLIST_ROWS)
    batch_path = tmp_path / "batch.json"
    batch_path.write_text(
        json.dumps(
            {
                "taxon_sort_target": 2,
                "is_ultrataxon": 1,
                "order": "Aformes",
                "rli_1990": 3,
            }
        )
    )

    assert (
        add_taxa_commit(spark, source, store, edits_file=str(batch_path), dry_run=True)
        .first()
        .verdict
        == "ok"
    )
    assert Workspace(spark, source, store).stored_tables == ["add_batch_report"]

    for _ in range(2):
        add_taxa_commit(spark, source, store, edits_file=str(batch_path))
    added_df = (
        Workspace(spark, source, store).table("checklist").filter("t_order = 'Aformes'")
    )
    assert to_multiset(
        added_df.select("taxon_id", "taxon_sort", "rli_1990")
    ) == to_multiset([("u5000000001", 3, 3)])


def test_delete_reports_failures_and_closes_each_sort_gap_once(spark, tmp_path, store):
    requests = assign_request_ids(
        [delete(" u1a "), delete("u1a"), delete("loose"), delete("U1A"), delete(None)]
    )
    source = write_source(tmp_path, checklist=CHECKLIST_ROWS, edit_requests=requests)
    delete_taxa(spark, source, store)
    workspace = Workspace(spark, source, store)
    assert dict(
        workspace.table("failed_deletions").select("request_id", "verdict").collect()
    ) == {
        2: "already_deleted",
        3: "no_position",
        4: "unknown_id",
        5: "missing_id",
    }
    assert get_sorted_taxon_ids(
        workspace.table("checklist").filter("ssp_required = 1")
    ) == ["1", "2", "loose"]

    delete_taxa(spark, source, store)
    assert get_checklist_order(Workspace(spark, source, store)) == [(1, "1"), (2, "2")]
    assert Workspace(spark, source, store).table("failed_deletions").count() == 4


def test_flag_refresh_is_idempotent(spark, awkward, store):
    snapshots = []
    for _ in range(2):
        derived_flags_refresh(spark, awkward, store)
        snapshots.append(Workspace(spark, awkward, store).table("checklist"))
    assert to_multiset(snapshots[0]) == to_multiset(snapshots[1])
    assert to_multiset(snapshots[1].drop("is_core", "ssp_required")) == to_multiset(
        Workspace(spark, awkward).table("checklist")
    )


def test_resequencing_produces_contiguous_sort_order(spark, awkward, store):
    sort_resequence(spark, awkward, store)
    rerun_rows = sort_resequence(spark, awkward, store).collect()
    assert [row[1:] for row in sorted(rerun_rows, key=lambda row: row.new_sort)] == [
        (n, n, None) for n in range(1, len(rerun_rows) + 1)
    ]


def test_shift_sort_block_with_custom_parameters(spark, tmp_path):
    shifted_df = shift_sort_block(
        spark,
        write_source(tmp_path, checklist=CHECKLIST_ROWS),
        start=1,
        step=2,
        held_species=[2],
    )
    expected = [
        ("1", 1, 3, True),
        ("u1a", 2, 4, False),
        ("2", 3, 3, True),
        ("loose", None, None, False),
    ]
    assert to_multiset(shifted_df) == to_multiset(expected)


def test_trim_modifies_only_comparison_columns(spark, awkward, store):
    changed_df = (
        trim_list_text(spark, awkward, store).select("table_name", "row_key").distinct()
    )
    workspace = Workspace(spark, awkward, store)
    assert workspace.reports["padded_rows_before"] == dict(
        changed_df.groupBy("table_name").count().collect()
    )
    assert workspace.reports["padded_rows_after"] == {"checklist": 0, "global_list": 0}
    before_df, after_df = (
        ws.table("checklist") for ws in (Workspace(spark, awkward), workspace)
    )
    assert to_multiset(after_df.select("taxon_id", "notes")) == to_multiset(
        before_df.select("taxon_id", "notes")
    )
    assert trim_list_text(spark, awkward, store).isEmpty()


def test_splits_ids_between_checklist_and_supplement_idempotently(
    spark, tmp_path, store
):
    checklist_rows = [
        {"taxon_id": "stays", "taxon_scientific_name": ""},
        {"taxon_id": "hybrid"},
        {"taxon_id": "group"},
    ]
    id_year_pairs = [
        ("stays", 2020),
        ("hybrid", 2020),
        ("retired", 2020),
        ("retired", 2021),
        ("retired", 2022),
    ]
    archive_rows = [
        {"taxon_id": taxon_id, "archived_on": date(year, 1, 1)}
        for taxon_id, year in id_year_pairs
    ]
    source = write_source(
        tmp_path, checklist=checklist_rows, checklist_archive=archive_rows
    )
    for _ in range(2):
        supplement_build(spark, source, store)
        workspace = Workspace(spark, source, store)
        assert get_sorted_taxon_ids(workspace.table("checklist")) == ["stays"]
        assert get_sorted_taxon_ids(workspace.table("checklist_supplement")) == [
            "group",
            "hybrid",
            "retired",
        ]
        duplicates = read_export(workspace.exports["supplement_repeats.csv"])
        assert [(row["taxon_id"], row["candidates"]) for row in duplicates] == [
            ("retired", "3"),
            ("hybrid", "2"),
        ]
