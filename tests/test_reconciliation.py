"""Tests for the reconciliation jobs: edge cases and persisted outputs."""

from datetime import date, datetime

import pytest

from taxaloom.errors import MissingInput
from taxaloom.plans.atlas.matching import atlas_name_match
from taxaloom.plans.classification.reviews import classification_merge
from taxaloom.plans.ranges.covariates import coastal_range_merge, covariates_wide_table
from taxaloom.plans.ranges.maps import range_inventory
from taxaloom.plans.reconciliation.assessments import source_integration
from taxaloom.plans.reconciliation.by_id import unmatched_taxon_ids
from taxaloom.plans.reconciliation.by_name import (
    global_status_match,
    non_breeding_flag,
    recognised_reference_lookup,
)
from taxaloom.plans.reconciliation.portal import portal_side_by_side
from taxaloom.plans.reconciliation.sensitivity import sensitivity_reconcile
from taxaloom.plans.releases.differences import (
    FLAGS,
    version_flags_live,
    version_flags_old,
)
from taxaloom.plans.releases.history import (
    release_change_feed,
    release_snapshot,
    taxon_history,
)
from taxaloom.plans.releases.identity import dependent_rekey_apply
from taxaloom.sources.workspace import Workspace
from taxaloom.streaming.curation import stream_classification_upsert
from tests.support import (
    to_multiset,
    get_sorted_taxon_ids,
    read_export,
    run_sql,
    write_source,
)

PAST_DATE = date(2020, 1, 1)


def test_atlas_match_pass_precedence(spark, tmp_path):
    def build_taxon(*values) -> dict:
        columns = (
            "taxon_id",
            "taxon_sort",
            "taxon_level",
            "sp_id",
            "taxon_name",
            "taxon_scientific_name",
        )
        return dict(zip(columns, values))

    checklist = [
        build_taxon("unplaced", None, "sp", 9, "Red Wren", "Aus alba"),
        build_taxon("1", 5, "sp", 1, "Red Wren", "Aus alba"),
        build_taxon("u1a", 6, "ssp", 1, None, "Aus alba minor"),
        build_taxon("group", 7, None, None, "Wrens", None),
    ]
    cases = {
        ("Red Wren", "Aus alba minor"): ("1", "taxon_name"),
        (None, "Aus (Xus)  alba minor"): ("u1a", "taxon_scientific_name"),
        ("red wren", "Aus alba major"): ("1", "taxon_scientific_name_partial"),
        ("Wrens", "Aus alba minor"): ("1", "taxon_scientific_name_partial"),
        ("Wrens", "Bus alba"): ("group", "taxon_name"),
        (None, None): (None, None),
    }
    records = [
        {"record_id": n, "vernacular_name": common, "species_name": scientific}
        for n, (common, scientific) in enumerate(cases)
    ]
    matches_df = atlas_name_match(
        spark, write_source(tmp_path, checklist=checklist, atlas_records=records)
    )
    assert [
        (row.taxon_id, row.matched_on)
        for row in matches_df.orderBy("record_id").collect()
    ] == list(cases.values())


WRITTEN_TABLES = {
    "atlas_matches": (atlas_name_match, "FROM atlas_records"),
    "global_list_recognised": (
        recognised_reference_lookup,
        "FROM global_list WHERE recognised IS DISTINCT FROM 'NR'",
    ),
    "portal_list": (
        portal_side_by_side,
        "SELECT portal_id, taxon_id FROM portal_taxa WHERE source_table <> 'Species'",
    ),
    "checklist_wide": (
        covariates_wide_table,
        "FROM checklist LEFT JOIN covariates ON taxon_id = taxon_id_cov",
    ),
    "unassigned_range_units": (
        range_inventory,
        "SELECT DISTINCT taxon_id_r FROM range_map WHERE taxon_id IS NULL",
    ),
    "covariates": (
        coastal_range_merge,
        "SELECT *, greatest(coastal_own, coastal_expert) AS coastal_range FROM covariates",
    ),
}


@pytest.mark.parametrize("table", WRITTEN_TABLES)
def test_rerun_overwrites_output_tables(spark, awkward, store, table):
    job, expected_sql = WRITTEN_TABLES[table]
    for _ in range(2):
        job(spark, awkward, store)
    expected = run_sql(awkward, expected_sql)
    assert to_multiset(
        Workspace(spark, awkward, store).table(table).select(*expected.columns)
    ) == to_multiset(expected.fetchall())


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (release_change_feed, "release_changes"),
        (taxon_history, "taxon_history"),
        (source_integration, "source_integration"),
        (version_flags_old, "oldest_release_flagged"),
    ],
)
def test_rerun_does_not_duplicate_rows(spark, awkward, store, job, table):
    first_df = job(spark, awkward, store)
    job(spark, awkward, store)
    assert to_multiset(
        Workspace(spark, awkward, store).table(table).select(*first_df.columns)
    ) == to_multiset(first_df)


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (non_breeding_flag, ["non_breeding"]),
        (version_flags_live, [*FLAGS, "sci_changed"]),
        (classification_merge, ["change_class", "change_class_notes", "diff_count"]),
        (coastal_range_merge, ["is_coastal"]),
    ],
)
def test_checklist_update_changes_only_target_columns(
    spark, awkward, store, job, columns
):
    result_df = job(spark, awkward, store)
    job(spark, awkward, store)
    before_df = Workspace(spark, awkward).table("checklist")
    after_df = Workspace(spark, awkward, store).table("checklist")
    assert to_multiset(after_df.select("taxon_id", *columns)) == to_multiset(
        result_df.select("taxon_id", *columns)
    )
    assert to_multiset(after_df.drop(*columns)) == to_multiset(before_df.drop(*columns))


def test_covariate_views_and_unlisted_expert_picks(spark, tmp_path, store):
    checklist = [
        {"taxon_id": "1", "taxon_level": "sp"},
        {"taxon_id": "u1a", "taxon_level": "ssp"},
        {"taxon_id": "2"},
    ]
    covariates = [
        {"taxon_id_cov": taxon_id, "coastal_expert": 1}
        for taxon_id in ("1", "u1a", "retired")
    ]
    source = write_source(tmp_path, checklist=checklist, covariates=covariates)
    covariates_wide_table(spark, source, store)
    assert sorted(
        row.taxon_id_cov for row in spark.table("covariates_all").collect()
    ) == ["1", "retired", "u1a"]
    assert get_sorted_taxon_ids(spark.table("covariates_species")) == ["1"]
    coastal_range_merge(spark, source, store)
    assert get_sorted_taxon_ids(
        Workspace(spark, source, store).table("unlisted_expert_picks")
    ) == ["retired"]


def test_old_version_flags_can_be_limited_to_linked_taxa(spark, tmp_path):
    name_by_id = {"rekeyed": "Aus alba", "dropped": "Bus rufa"}
    archived_rows = [
        {"taxon_id": key, "taxon_scientific_name": name, "archived_on": PAST_DATE}
        for key, name in name_by_id.items()
    ]
    live_rows = [{"taxon_id": "new", "taxon_scientific_name": "Aus alba"}]
    source = write_source(
        tmp_path, checklist=live_rows, checklist_archive=archived_rows
    )
    assert get_sorted_taxon_ids(
        version_flags_old(spark, source).filter("id_diff_sci = 1")
    ) == ["dropped", "rekeyed"]
    assert get_sorted_taxon_ids(
        version_flags_old(spark, source, linked_only=True).filter("id_diff_sci = 1")
    ) == ["rekeyed"]


def test_release_snapshot_is_idempotent(spark, awkward, store):
    first, second = (
        to_multiset(release_snapshot(spark, awkward, store, date_suffix="20300101"))
        for _ in range(2)
    )
    assert first == second
    assert (
        date(2030, 1, 1),
        Workspace(spark, awkward).table("checklist").count(),
    ) in first


def test_rekeying_preserves_unique_keys(spark, tmp_path, store):
    retired_taxa = {"old1": "Red Wren", "old2": "Grey Owl", "old3": "Grey Owl"}
    source = write_source(
        tmp_path,
        checklist=[
            {"taxon_id": "wren", "taxon_name": "Red Wren"},
            {"taxon_id": "owl", "taxon_name": "Grey Owl"},
        ],
        checklist_archive=[
            {"taxon_id": k, "taxon_name": v, "archived_on": PAST_DATE}
            for k, v in retired_taxa.items()
        ],
        range_map=[{"taxon_id": taxon_id} for taxon_id in retired_taxa],
        sensitive_details=[{"taxon_id": taxon_id} for taxon_id in retired_taxa],
        covariates=[{"taxon_id_cov": "old1"}, {"taxon_id_cov": "wren"}],
        portal_taxa=[],
    )
    dependent_rekey_apply(spark, source, store)
    workspace = Workspace(spark, source, store)
    assert get_sorted_taxon_ids(workspace.table("range_map")) == ["owl", "owl", "wren"]
    assert get_sorted_taxon_ids(workspace.table("sensitive_details")) == [
        "old2",
        "old3",
        "wren",
    ]
    assert to_multiset(workspace.table("covariates")) == to_multiset(
        Workspace(spark, source).table("covariates")
    )


# Synthetic test data with deliberately malformed lines.
REVIEW_LINES = [
    "u1;1a;first;1",
    'u1;2b;"says ""so""; twice";0',
    "u1;3a;too;many;1",
    'u2;"open;x;1',
    "u9;1a;0;0",
]


def test_review_files_are_merged_and_bad_lines_quarantined(spark, tmp_path, store):
    source = write_source(
        tmp_path,
        checklist=[{"taxon_id": "u1"}, {"taxon_id": "u2", "change_class": "5a"}],
    )
    (tmp_path / "reviews.txt").write_text("\n".join(REVIEW_LINES))
    result_df = classification_merge(
        spark, source, store, review_files=str(tmp_path / "reviews.txt")
    )
    assert to_multiset(result_df) == to_multiset(
        [("u1", "2b", 'says "so"; twice', None, 2), ("u2", None, None, None, None)]
    )
    workspace = Workspace(spark, source, store)
    quarantine_df = workspace.table("review_quarantine").select("review_id", "fault")
    assert dict(quarantine_df.collect()) == {
        3: "invalid_line",
        4: "invalid_line",
        5: "unknown_id",
    }
    assert workspace.reports == {
        "classified_lines": 3,
        "invalid_lines": 2,
        "lines_with_unknown_id": 1,
    }


def test_review_stream_deduplicates_quarantined_lines(spark, tmp_path, store):
    lines = [
        {"review_id": n, "reviewed_at": datetime(2024, 1, 1), "raw_line": x}
        for n, x in enumerate(REVIEW_LINES)
    ]
    source = write_source(
        tmp_path, checklist=[{"taxon_id": "u1"}], class_reviews=lines * 2
    )
    stream_classification_upsert(spark, source, store)
    quarantine_df = Workspace(spark, source, store).table("review_feed_quarantine")
    assert sorted(row.raw_line for row in quarantine_df.collect()) == REVIEW_LINES[2:]


def test_finds_unmatched_ids_between_csv_files(spark, tmp_path, store, caplog):
    (tmp_path / "theirs.csv").write_text(
        "Taxon ID,Range\nz9,east\n a1 ,west\nnan,north\nb2,first\nb2,second\n"
    )
    (tmp_path / "ours.csv").write_text(
        "taxon id,taxon_name\na1,Red Wren\nc3,Grey Owl\n"
    )
    files = {
        "global_file": str(tmp_path / "theirs.csv"),
        "checklist_file": str(tmp_path / "ours.csv"),
    }
    result_df = unmatched_taxon_ids(
        spark,
        str(tmp_path),
        store,
        id_column="Taxon ID",
        out=str(tmp_path / "out"),
        **files
    )
    assert get_sorted_taxon_ids(result_df) == ["b2", "c3", "z9"]
    global_only_rows = read_export(tmp_path / "out" / "global_only.csv")
    assert [(row["taxon_id"], row["range"]) for row in global_only_rows] == [
        ("b2", "first"),
        ("z9", "east"),
    ]
    overlap = Workspace(spark, str(tmp_path), store).reports["id_overlap"]
    assert overlap == {
        "global_ids": 3,
        "checklist_ids": 2,
        "in_both": 1,
        "global_only": 2,
        "checklist_only": 1,
    }
    assert "rows that differ" in caplog.text
    with pytest.raises(MissingInput, match="no column code"):
        unmatched_taxon_ids(spark, str(tmp_path), id_column="code", **files)


def test_status_comparison_is_exported_in_checklist_order(spark, awkward, tmp_path):
    comparison_df = global_status_match(spark, awkward, out=str(tmp_path / "out"))
    exported_ids = [
        row["taxon_id"]
        for row in read_export(tmp_path / "out" / "status_comparison.csv")
    ]
    sorted_rows = run_sql(
        awkward,
        "SELECT taxon_id FROM checklist ORDER BY taxon_sort NULLS LAST, taxon_id",
    ).fetchall()
    assert len(exported_ids) == comparison_df.count()
    assert list(dict.fromkeys(exported_ids)) == [
        taxon_id for (taxon_id,) in sorted_rows
    ]


def test_sensitivity_reconcile_splits_categories_and_writes_report(
    spark, tmp_path, store
):
    details = [
        {
            "taxon_id": "u1",
            "ds_category": "7b",
            "ds_rationale": "nests",
            "listed_in": ["east"],
        }
    ]
    portal_taxa = [{"portal_id": 1, "taxon_id": "u1", "breeding_sensitivity_id": 3}]
    source = write_source(tmp_path, sensitive_details=details, portal_taxa=portal_taxa)
    for _ in range(2):
        sensitivity_reconcile(spark, source, store)
    workspace = Workspace(spark, source, store)
    stored_row = workspace.table("sensitive_details").first()
    assert (
        stored_row.sensitivity_id,
        stored_row.breeding_sensitivity_id,
        stored_row.listed_in,
    ) == (None, 7, ["east"])
    (report_row,) = read_export(workspace.exports["sensitivity_report.csv"])
    assert report_row["breeding_verdict"] == "String mismatch: restricted vs 02"
    assert (
        report_row["details_breeding"],
        report_row["portal_breeding"],
        report_row["ds_rationale"],
    ) == ("restricted", "2", "nests")
