"""Tests comparing interleaved adds and deletes with a sequential reference implementation."""

import os
import random

import pytest

from taxaloom.operators import sequencing
from taxaloom.plans.editing import mixed
from taxaloom.plans.editing.mixed import edit_audit_trail
from taxaloom.sources.workspace import Workspace
from taxaloom.streaming.curation import stream_edit_apply
from tests.edit_models import apply_mixed_edits
from tests.measuring import measured
from tests.support import (
    add,
    to_multiset,
    delete,
    assign_request_ids,
    read_rows,
    write_rows,
    write_source,
)


def build_dense_checklist(*ids: str) -> list[dict]:
    return [
        {"taxon_id": taxon_id, "taxon_sort": n}
        for n, taxon_id in enumerate(ids, start=1)
    ]


def collect_ordered_taxon_ids(df) -> list[str]:
    rows = df.orderBy("taxon_sort").collect()
    assert [row.taxon_sort for row in rows] == list(range(1, len(rows) + 1))
    return [row.taxon_id for row in rows]


def read_edit_verdicts(spark, source, store) -> list[str]:
    return [
        row.verdict
        for row in Workspace(spark, source, store)
        .table("edit_log")
        .orderBy("request_id")
        .collect()
    ]


def generate_random_case(seed: int) -> tuple[list[dict], list[dict]]:
    """Generate a checklist with gaps and duplicate positions, plus interdependent add and delete batches."""
    rng = random.Random(seed)
    id_pool = [f"t{n}" for n in range(60)] + [
        f"u{5_000_000_000 + n}" for n in range(1, 120, 6)
    ]

    def generate_taxon() -> dict:
        return {
            "sp_id": rng.choice([None, *range(1, 12)]),
            "taxon_level": rng.choice(["sp", "sp", "ssp"]),
        }

    def generate_request() -> dict:
        fields = {
            name: value and str(value) for name, value in generate_taxon().items()
        } | {"is_ultrataxon": rng.choice("011")}
        candidates = (
            add(rng.randrange(45), rng.choice(id_pool), **fields),
            add(rng.randrange(45)),
            delete(rng.choice(id_pool)),
        )
        return rng.choices(candidates, [4, 1, 4])[0]

    def build_bulk_adds(prefix: str) -> list[dict]:
        return [add(1 + n, f"{prefix}{n}") for n in range(70)]

    checklist = [
        {
            "taxon_id": f"t{n}",
            "taxon_sort": n + rng.choice([0, 0, 0, 3]),
            **generate_taxon(),
        }
        for n in range(2, 40)
    ]
    batches = [
        [generate_request() for _ in range(rng.choice([1, 1, 2, 3]))]
        for _ in range(200)
    ]
    batches[60:60] = [[*build_bulk_adds("lost"), add(9999)]]
    batches[150:150] = [[*build_bulk_adds("kept"), delete("kept3")]]
    return [
        *build_dense_checklist("top"),
        {"taxon_id": "t0"},
        *checklist,
    ], assign_request_ids(*batches)


def assert_matches_sequential_edits(
    workspace: Workspace, requests: list[dict], log_table: str
) -> list[tuple]:
    rows, applied_ids, audit = apply_mixed_edits(
        read_rows(workspace.source, "checklist"), requests
    )
    stored_df = workspace.table("checklist").select("taxon_id", "taxon_sort", "sp_id")
    assert to_multiset(stored_df) == to_multiset(
        (row["taxon_id"], row["taxon_sort"], row["sp_id"]) for row in rows
    )
    expected = (
        (request["request_id"], request["request_id"] in applied_ids)
        for request in requests
    )
    assert to_multiset(
        workspace.table(log_table).select("request_id", "applied")
    ) == to_multiset(expected)
    return audit


def test_batches_are_validated_against_previously_committed_edits(
    spark, tmp_path, store
):
    requests = assign_request_ids(
        [add(1, "b")],
        [delete("b")],
        [add(3, "b")],
        [add(2, "x")],
        [add(1, "y"), add(1, "x"), add(1, "z")],
        [add(1, "y")],
        [delete("x"), delete("x"), delete(None)],
        [delete("a"), add(4, "a")],
        [delete("a"), add(2, "a")],
        [{"edit_kind": "rename"}],
    )
    source = write_source(
        tmp_path, checklist=build_dense_checklist("a", "b", "c"), edit_requests=requests
    )
    assert collect_ordered_taxon_ids(stream_edit_apply(spark, source, store)) == [
        "y",
        "c",
        "a",
    ]
    assert read_edit_verdicts(spark, source, store) == [
        *(
            "id_exists",
            "ok",
            "unknown_target",
            "ok",
            "ok",
            "id_exists",
            "not_examined",
            "ok",
        ),
        *(
            "ok",
            "unknown_id",
            "missing_id",
            "ok",
            "unknown_target",
            "ok",
            "ok",
            "unknown_kind",
        ),
    ]


def test_delete_accepts_allocated_ids_and_rejects_null_positions(
    spark, tmp_path, store
):
    first_id = "u5000000001"
    requests = assign_request_ids(
        [add(1)],
        [add(1, first_id, sp_id="7")],
        [delete(first_id), delete("loose")],
        [add(1, "loose")],
        [add(1)],
    )
    source = write_source(
        tmp_path,
        checklist=[*build_dense_checklist("a"), {"taxon_id": "loose"}],
        edit_requests=requests,
    )
    result_df = stream_edit_apply(spark, source, store)
    assert sorted(row.taxon_id for row in result_df.collect()) == [
        "a",
        "loose",
        "u5000000002",
    ]
    assert read_edit_verdicts(spark, source, store) == [
        "ok",
        "id_exists",
        "ok",
        "no_position",
        "id_exists",
        "ok",
    ]


def test_checklist_log_and_audit_are_independent_of_micro_batch_boundaries(
    spark, tmp_path
):
    checklist, requests = generate_random_case(1)
    feed_rows = read_rows(
        write_source(tmp_path / "whole", edit_requests=requests), "edit_requests"
    )
    results = []
    for num_files in (1, 2, 7):
        source = write_source(tmp_path / f"source{num_files}", checklist=checklist)
        folder = tmp_path / f"source{num_files}" / "edit_requests.parquet"
        store = str(tmp_path / f"store{num_files}")
        for part in range(num_files):
            start, end = (
                len(feed_rows) * boundary // num_files for boundary in (part, part + 1)
            )
            write_rows(
                folder / f"{part}.parquet",
                "edit_requests",
                feed_rows[max(0, start - 5) : end] + feed_rows[:3],
            )
            os.utime(folder / f"{part}.parquet", (part + 1, part + 1))
            if (num_files, part) == (2, 0):
                stream_edit_apply(spark, source, store, more_to_come=True)
        stream_edit_apply(
            spark, source, store, files_per_batch=1 if num_files == 7 else None
        )
        workspace = Workspace(spark, source, store)
        assert_matches_sequential_edits(workspace, feed_rows, "edit_log")
        results.append(
            [
                to_multiset(workspace.table(name))
                for name in ("checklist", "edit_log", "edit_audit")
            ]
        )
    assert results[0] == results[1] == results[2]


def test_long_conflict_chain_has_bounded_job_count(spark, tmp_path, store):
    batches = [
        [add(1, f"c{n}", sp_id="1"), add(1, f"c{n + 1}", sp_id="1")] for n in range(200)
    ]
    source = write_source(
        tmp_path,
        checklist=build_dense_checklist("c0"),
        edit_requests=assign_request_ids(*batches),
    )
    with measured(spark, tmp_path) as metrics:
        stream_edit_apply(spark, source, store)
    assert_matches_sequential_edits(
        Workspace(spark, source, store), read_rows(source, "edit_requests"), "edit_log"
    )
    assert metrics.jobs < 100


@pytest.mark.parametrize(
    ("seed", "slice_size", "part_size"), [(2, 64, 1000), (3, 20, 1000), (4, 64, 170)]
)
def test_audit_matches_sequential_edits(
    spark, tmp_path, store, monkeypatch, seed, slice_size, part_size
):
    monkeypatch.setattr(sequencing, "MAX_SLICE", slice_size)
    monkeypatch.setattr(mixed, "REQUESTS_PER_PART", part_size)
    checklist, requests = generate_random_case(seed)
    source = write_source(tmp_path, checklist=checklist, edit_feed=requests)
    audit = to_multiset(edit_audit_trail(spark, source, store))
    workspace = Workspace(spark, source, store)
    assert audit == to_multiset(
        assert_matches_sequential_edits(
            workspace, read_rows(source, "edit_feed"), "edit_feed_log"
        )
    )
    assert {row[2] for row in audit} == {"insert", "delete", "update"}


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_audit_is_idempotent_on_full_tables(
    spark, request, tmp_path, store, written_plans_scale, tables
):
    fixture_source = request.getfixturevalue(tables)
    requests = read_rows(
        fixture_source, "edit_requests" if tables == "awkward" else "edit_feed"
    )
    source = write_source(
        tmp_path, checklist=read_rows(fixture_source, "checklist"), edit_feed=requests
    )
    first, second = (
        to_multiset(edit_audit_trail(spark, source, store)) for _ in range(2)
    )
    assert (
        first
        == second
        == to_multiset(
            assert_matches_sequential_edits(
                Workspace(spark, source, store), requests, "edit_feed_log"
            )
        )
    )


def test_stream_shuffle_volume_does_not_scale_with_slice_count(
    spark, tmp_path, monkeypatch
):
    checklist = [{"taxon_id": f"t{n}", "taxon_sort": 2 * n} for n in range(1, 51)]
    requests = assign_request_ids(*([add(n * 37 % 101)] for n in range(240)))
    source = write_source(tmp_path, checklist=checklist, edit_requests=requests)
    rows_shuffled = []
    results = []
    for slice_size in (240, 20):
        monkeypatch.setattr(sequencing, "MAX_SLICE", slice_size)
        (folder := tmp_path / str(slice_size)).mkdir()
        with measured(spark, folder) as metrics:
            results.append(to_multiset(stream_edit_apply(spark, source)))
        rows_shuffled.append(metrics.rows_shuffled)
    assert results[0] == results[1]
    assert rows_shuffled[1] < rows_shuffled[0] + 2 * len(requests)


def test_audit_uses_no_broadcasts(spark, tmp_path, store):
    checklist, requests = generate_random_case(5)
    source = write_source(tmp_path, checklist=checklist, edit_feed=requests)
    with measured(spark, tmp_path) as metrics:
        first, second = (
            to_multiset(edit_audit_trail(spark, source, store)) for _ in range(2)
        )
    workspace = Workspace(spark, source, store)
    assert (
        first
        == second
        == to_multiset(
            assert_matches_sequential_edits(
                workspace, read_rows(source, "edit_feed"), "edit_feed_log"
            )
        )
    )
    assert metrics.broadcasts == 0


def test_stream_does_not_reshuffle_or_rewrite_checklist_per_part(
    spark, tmp_path, monkeypatch
):
    checklist = build_dense_checklist(*(f"t{n}" for n in range(5000)))
    requests = assign_request_ids(
        *([add(n * 97 + 1) if n % 2 else delete(f"t{n * 89}")] for n in range(40))
    )
    source = write_source(tmp_path, checklist=checklist, edit_requests=requests)
    run_metrics = []
    results = []
    for part_size in (40, 10):
        monkeypatch.setattr(mixed, "REQUESTS_PER_PART", part_size)
        (folder := tmp_path / str(part_size)).mkdir()
        with measured(spark, folder) as metrics:
            results.append(to_multiset(stream_edit_apply(spark, source)))
        run_metrics.append(metrics)
    assert results[0] == results[1]
    assert run_metrics[1].rows_shuffled < run_metrics[0].rows_shuffled + len(checklist)
    assert run_metrics[1].rows_written < run_metrics[0].rows_written + len(checklist)


def test_edits_from_each_part_propagate_to_all_partitions(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(sequencing, "MAX_SLICE", 50)
    monkeypatch.setattr(sequencing, "POSITIONS_PER_TASK", 100)
    monkeypatch.setattr(mixed, "REQUESTS_PER_PART", 60)
    checklist, requests = generate_random_case(6)
    source = write_source(tmp_path, checklist=checklist, edit_feed=requests)
    audit = to_multiset(edit_audit_trail(spark, source, store))
    workspace = Workspace(spark, source, store)
    assert audit == to_multiset(
        assert_matches_sequential_edits(
            workspace, read_rows(source, "edit_feed"), "edit_feed_log"
        )
    )
