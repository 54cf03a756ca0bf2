"""Test each rule on small synthetic tables with hand-computed results: nulls, ties, whitespace and duplicates."""

from datetime import date, datetime

import pytest

from taxaloom.cli import discover_jobs
from tests.support import to_multiset, write_source

JOBS = discover_jobs()
FIRST, SECOND = date(2020, 6, 1), date(2022, 6, 1)
EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 2, 1)
NAME_COLUMNS = "taxon_id taxon_name taxon_scientific_name"


def table(columns: str, *rows: tuple, **constants: object) -> list[dict]:
    """Build row dicts from space-separated column names and tuples. Omitted values are written as null."""
    return [dict(zip(columns.split(), row)) | constants for row in rows]


LOOKUPS = table(
    "lookup_name code_id code description",
    ("rli", "0", "LC", "Safe"),
    ("rli", "2", "VU", "At risk"),
    ("change_class", "1a", None, "Split"),
    ("change_class", "2", None, "Lump"),
    ("change_class", "3", None, None),
    ("details_sensitivity", "1", "0.10"),
    ("details_sensitivity", "2", "02"),
    ("details_sensitivity", "3", "restricted"),
    ("portal_sensitivity", "1", "10"),
    ("portal_sensitivity", "2", "0.1"),
)


@pytest.fixture
def given(spark, tmp_path):
    """Provide a function that writes input tables and returns an assertion helper for job output."""

    def write_tables(**tables: list[dict]):
        source = write_source(tmp_path, lookup_codes=LOOKUPS, **tables)

        def expect(job_name: str, *expected_rows: tuple, where: str = "true") -> None:
            assert to_multiset(
                JOBS[job_name](spark, source).filter(where)
            ) == to_multiset(expected_rows)

        return expect

    return write_tables


def test_atlas_summaries(given):
    expect = given(
        checklist=table(
            f"{NAME_COLUMNS} taxon_level sp_id taxon_sort",
            ("a", "Wren", "Aus alba", "sp", 1, 2),
            ("a2", "Wren", "Aus alba minor", "ssp", 1, None),
            ("h", "Hybrid", None, "sp", None, 3),
        ),
        atlas_records=table(
            "record_id loaded_at vernacular_name species_name taxonomic_order provider observed_at",
            *[(1, EARLY, "Wren", "Zus zeta", "O", "p", EARLY)] * 2,
            (2, EARLY, None, " Aus (Bus)\talba  minor ", "O", None, LATE),
            (3, EARLY, "Hybrid", "Aus alba major", None, "p"),
            (4, EARLY, "Wren", None, None, "q"),
            (4, LATE, "wren", "aus alba", None, "q"),
        ),
    )
    expect(
        "match_rate_by_family", ("O", None, 2, 1, 0, 0, 3), (None, None, 1, 0, 1, 1, 3)
    )
    match_passes = (
        ("taxon_name", 3, 1),
        ("taxon_scientific_name", 1, 2),
        ("taxon_scientific_name_partial", 1, 3),
    )
    expect("match_pass_rollup", *match_passes, ("Unmatched", 1, 4), ("Total", 6, 5))
    expect("species_record_rollup", (1, 3, 1, 2, 1, EARLY, LATE))


def test_unmatched_name_worklist(given):
    rare_name_rows = [(n, f"Zus n{n:02}") for n in range(25)]
    edge_cases = (50, "Zus  n24"), (51, None), (52, "Zus", "O")
    records = table(
        "record_id species_name taxonomic_order",
        *rare_name_rows,
        *rare_name_rows,
        *edge_cases,
    )
    expect = given(
        checklist=table(NAME_COLUMNS, ("a", None, "Zus n00")), atlas_records=records
    )
    ties = ((None, f"Zus n{n:02}", 1, n + 1) for n in range(1, 20))
    expect(
        "unmatched_name_worklist", (None, "Zus n24", 2, 1), *ties, ("O", "Zus", 1, 1)
    )


def test_records_as_of_release(given):
    expect = given(
        checklist=table(NAME_COLUMNS, ("b", None, "Aus"), ("n", None, None)),
        checklist_archive=table(
            "archived_on taxon_id taxon_scientific_name",
            (FIRST, "b", "Aus"),
            (FIRST, "B", "Aus"),
            (SECOND, "c", "Cus"),
        ),
        atlas_records=table(
            "record_id loaded_at observed_at species_name",
            (1, EARLY, datetime(2020, 5, 31, 23, 59), " Aus "),
            (2, EARLY, datetime(2020, 6, 1), "Aus"),
            (3, EARLY, datetime(2019, 1, 1), "Cus"),
            *[(3, LATE, datetime(2022, 6, 1), "Aus")] * 2,
            (4, EARLY, None, "Aus\t"),
            (5, EARLY, None, None),
        ),
    )
    unresolved = ((record_id, None, None, None, False) for record_id in (4, 5))
    expect(
        "records_as_of_release",
        (1, FIRST, "B", "b", True),
        (2, SECOND, None, "b", True),
        (3, None, "b", "b", False),
        *unresolved,
    )


def test_class_summaries(given):
    expect = given(
        checklist=table(
            "taxon_id taxon_level change_class change_class_global diff_count",
            ("a", "sp", "1a", "1a", 0),
            ("b", None, "3", None, None),
            ("c", "sp", "1a ", None, None),
            ("d", "sp", None, None, None),
        ),
        portal_taxa=table(
            "taxon_id change_needed",
            ("a", "0"),
            ("a", "0"),
            ("b", "1"),
            ("d", "1"),
            ("d", " 1"),
        ),
    )
    expect(
        "class_share_summary",
        ("1a", "Split", 1, 33.33, 1, 100.0),
        ("2", "Lump", 0, 0.0, 0, 0.0),
        ("3", None, 1, 33.33, 0, 0.0),
    )
    expect("class_by_level", ("sp", "1a", "Split", 1, 1), (None, "3", None, 1, 0))
    ranks = ("sp", "Missing", 2, 1), ("sp", "Split", 1, 2), (None, "Missing", 1, 1)
    fields = "change_class", "change_class_global"
    expect(
        "class_frequency_by_level",
        *((field, *rank) for field in fields for rank in ranks),
    )
    expect(
        "review_audit_counts",
        ("classified", "1a", "Split", 1),
        *(
            (audit, name, None, 1)
            for audit in ("classified", "class_without_diff")
            for name in ("3", "1a ")
        ),
        ("missed_by_portal", "1a", "Split", 2),
        ("not_needed", None, None, 1),
        ("diff_without_class", None, None, 0),
    )


def test_edit_batch_read(given):
    requests = table(
        "request_id batch_id edit_kind taxon_sort_target is_ultrataxon sp_id rli_2020 taxon_id taxon_name",
        (9, 1, "add", "3.0", "1", "1" * 19, "+2"),
        (5, 1, " Add", " -07 ", " ", "9" * 18, None, " U1 ", "Red  Wren\t"),
        (7, 2, "delete"),
    )
    given(edit_requests=requests)(
        "edit_batch_read",
        (
            5,
            1,
            1,
            " Add",
            -7,
            None,
            10**18 - 1,
            None,
            "U1",
            "Red  Wren\t",
            None,
            None,
            False,
        ),
        (
            9,
            1,
            2,
            "add",
            None,
            1,
            *[None] * 5,
            "taxon_sort_target,sp_id,rli_2020",
            False,
        ),
        (7, 2, 1, "delete", *[None] * 8, True),
    )


def test_status_reports(given):
    expect = given(
        checklist=table(
            "taxon_id taxon_level population is_ultrataxon rli_1990 rli_2000 rli_2010 rli_2020 bird_group",
            ("a", "sp", "Endemic", 1, 0, 2, 2, 0),
            ("b", "sp", "Extinct, endemic", 1, 4, 4, 5, 5, "Rails"),
            ("c", "sp", "Endemic ", 1, None, 0, 0, 0),
            ("d", None, "Australian", 1, 0, 0, 0, 6),
            ("e", "sp", "Rare Vagrant"),
            ("f", "sp", "extinct"),
            ("g", "sp", None, None, 0, 0, 0, 0),
        )
    )
    expect(
        "extant_taxa_by_period",
        ("a", "sp", None, "Endemic", "Safe", "At risk", "At risk", "Safe"),
        ("c", "sp", None, "Endemic ", None, "Safe", "Safe", "Safe"),
        ("d", None, None, "Australian", "Safe", "Safe", "Safe", None),
        ("f", "sp", None, "extinct", *[None] * 4),
        ("g", "sp", None, None, *["Safe"] * 4),
    )
    expect(
        "status_crosstab", ("sp", "Safe", 1, 2), ("sp", None, 1, 2), (None, None, 1, 1)
    )
    expect(
        "red_list_index",
        (True, None, 1990, 2, 1, 0.6, None, None),
        (True, None, 2000, 2, 2, 0.4, 1, 0),
        (True, None, 2010, 2, 1, 0.3, 1, 0),
        (True, None, 2020, 2, 0, 0.5, 0, 1),
        (False, None, 2020, 1, 0, 1.0, 0, 1),
        (False, "Rails", 2020, 1, 0, 0.0, 0, 0),
        where="is_total OR assessment_year = 2020",
    )


def test_completeness_duplicates_and_orphans(given):
    filler_rows = [(f"t{n}", f"Name {n}") for n in range(13)]
    edge_cases = (
        ("a", None, None, 7, 9, "", "1a"),
        ("b", None, None, 7, 9),
        ("c", "Wren", " ", None, 0),
    )
    expect = given(
        checklist=table(
            f"{NAME_COLUMNS} taxon_sort rli_2020 change_class change_class_global",
            *edge_cases,
            *filler_rows,
        ),
        edited_sheet=table(
            f"{NAME_COLUMNS} taxon_sort",
            (None, "Wren", "", "7"),
            (None, "Wren ", "", "07"),
        ),
        range_map=table("taxon_id", ("a",), (None,), ("a ",), ("a ",)),
        covariates=table("taxon_id_cov", ("A",)),
        sensitive_details=table("taxon_id", ("b",)),
        portal_taxa=table("taxon_id", ("",)),
    )
    expect(
        "column_completeness",
        ("taxon_scientific_name", 16, 15, 6.3),
        ("rli_2020", 16, 13, 18.8),
        ("sp_id", 16, 16, 0.0),
        where="null_rows < 16 OR column_name = 'sp_id'",
    )
    expect(
        "duplicate_values",
        ("checklist", "taxon_name", None, 2),
        ("checklist", "taxon_sort", "7", 2),
        ("edited_sheet", "taxon_id", None, 2),
        ("edited_sheet", "taxon_scientific_name", "", 2),
    )
    expect(
        "orphan_references",
        ("checklist.rli_2020", "9", 2),
        ("checklist.change_class", "", 1),
        ("range_map.taxon_id", "a ", 2),
        ("covariates.taxon_id_cov", "A", 1),
        ("portal_taxa.taxon_id", "", 1),
    )


def test_taxon_id_parse(given):
    malformed = ["U1", "1 ", "1\n", "u", "1" * 19, "1a.b"]
    rows = (
        ("u012ab", 12, 1),
        ("12", None, 1),
        ("u5", 6, None),
        ("7", 7, 0),
        *zip(malformed),
    )
    given(checklist=table("taxon_id sp_id is_ultrataxon", *rows))(
        "taxon_id_parse",
        ("u012ab", True, True, 12, "ab", True, True),
        ("12", True, False, 12, None, False, False),
        ("u5", True, True, 5, None, False, False),
        ("7", True, False, 7, None, True, True),
        *((taxon_id, False, *[None] * 5) for taxon_id in malformed),
    )


def test_species_group_audit(given):
    checklist = table(
        "taxon_id sp_id taxon_level taxon_sort taxon_scientific_name",
        ("a", 1, "sp", 1, "Aus alba"),
        ("b", None, "sp", 2),
        ("c", 1, "ssp", 4, "Aus alba minor"),
        ("d", 2, "sp", 4, "Bus"),
        ("e", 2, "ssp ", 5, "Bus "),
        ("f", 3, "sp", None, "Cus cana"),
        ("g", 3, "ssp", None, " Cus cana"),
    )
    given(checklist=checklist)(
        "species_group_audit",
        (1, 2, 1, 1, 1, 1, 4, 1, False),
        (2, 2, 1, 0, 1, 4, 5, 0, True),
        (3, 2, 1, 1, 2, None, None, 0, False),
    )


def test_range_units(given):
    units = [
        ("u1a.b", "u1a"),
        ("u1a.b", "u1b"),
        (".u1b..u7.b", "u1b"),
        (".u1b..u7.b", "u9"),
        (None, "x"),
        (None, "y"),
    ]
    expect = given(
        checklist=table(NAME_COLUMNS, ("u1a", "One"), ("u5", "Five"), ("x",)),
        covariates=table(
            "taxon_id_cov change_required",
            ("u1a", "redraw"),
            ("u5", ""),
            ("x", "redraw"),
            ("y", None),
        ),
        range_map=table(
            "taxon_id_r taxon_id", *units, ("u5", "u5"), ("u5", "u5"), ("u5", None)
        ),
    )
    expect("range_changes_required", ("u5", "Five", ""))
    expect(
        "range_unit_expand",
        ("u1a.b", "u1a", 2, True, True),
        ("u1a.b", "u1b", 2, True, False),
        (".u1b..u7.b", "u1b", 2, True, False),
        (".u1b..u7.b", "u7", 2, False, False),
        ("u5", "u5", 1, True, True),
    )
    connected_rows = ((taxon_id, "u1a", 3, True) for taxon_id in ("u1a", "u1b", "u9"))
    expect(
        "hybrid_zone_groups",
        *connected_rows,
        ("u5", "u5", 1, True),
        ("x", "x", 1, True),
        ("y", "y", 1, False),
    )


def test_changed_taxa_review(given):
    checklist = (
        ("a", "sp", "", "1a"),
        ("b", "sp", "Endemic"),
        ("c", "ssp", "Vagrant "),
        ("d", "sp", None, "1a"),
    )
    global_rows = (
        (1, "b", None, ""),
        (2, "b", "1", "seen"),
        (3, "b"),
        (4, "c", None, "seen"),
        (5, "a ", "1"),
        (6, "e", "1"),
    )
    given(
        checklist=table(
            "taxon_id taxon_level population change_class",
            *checklist,
            ("e", "sp", "Vagrant"),
        ),
        global_list=table("line_no taxon_id differs reviewer_change", *global_rows),
    )(
        "changed_taxa_review",
        ("any_source", "a", None, None, "1a", None, None),
        ("any_source", "b", 1, None, None, None, ""),
        ("any_source", "b", 2, None, None, "1", "seen"),
        ("reviewer_only", "b", 1, None, None, None, ""),
        ("reviewer_only", "c", 4, None, None, None, "seen"),
    )


def test_global_list_comparisons(given):
    global_rows = (
        (2, "a", "Wren ", "Aus "),
        (1, "\xa0a\t", "Wren ", "Aus "),
        (3, "A"),
        (4, "A"),
        (5, "z"),
        (6, "z", ""),
    )
    expect = given(
        checklist=table(
            NAME_COLUMNS, ("a", None, " Aus"), ("b", " Wren", "aus"), ("c ", None, None)
        ),
        global_list=table(
            "line_no taxon_id english_name scientific_name",
            *global_rows,
            (7, "NaN"),
            (8, " "),
            (9,),
        ),
    )
    expect(
        "keyed_first_rows",
        ("a", 1, "Wren ", "Aus ", 2, True),
        ("A", 3, None, None, 2, False),
        ("z", 5, None, None, 2, True),
    )
    expect("unmatched_id_summary", (3, 3, 1, 2, 2, "A, z", "b, c"))
    expect(
        "unmatched_in_global_list",
        ("b", None, " Wren", "aus", False),
        ("c ", None, None, None, True),
    )


def test_portal_name_deltas(given):
    portal = (
        *[("species", 1, "wren", None)] * 2,
        ("subspecies", 1, "Other"),
        ("species", 2, "Owl", "Bus "),
    )
    checklist = (
        ("a", "Wren", "Aus", "sp", 1),
        ("b", None, "Bus", "sp", 2),
        ("c", "Rail", None, "ssp", 1),
    )
    given(
        checklist=table(
            f"{NAME_COLUMNS} taxon_level sp_id",
            *checklist,
            ("d", "Gull", None, "sp", None),
        ),
        portal_taxa=table(
            "source_table sp_id common_name scientific_name",
            *portal,
            ("species", 2, "Owl", "Bus"),
        ),
    )(
        "portal_name_deltas",
        (1, "Wren", "Aus", "wren", None, True, False),
        (2, None, "Bus", "Owl", "Bus ", False, True),
    )


def test_sensitivity_id_and_numeric_comparisons(given):
    details = ("a", "1"), ("b", "B0/2"), ("c", "03"), ("d", "2.5"), ("e", "1" * 10)
    portal = (1, "a", 1), (2, "a", 2), (3, "c", 9), (4, "d", None, 1), (5, "z", 2)
    expect = given(
        sensitive_details=table("taxon_id ds_category", *details),
        portal_taxa=table(
            "portal_id taxon_id sensitivity_id breeding_sensitivity_id", *portal
        ),
    )
    details_only = "Present in details only"
    portal_only = "Present in portal only"
    expect(
        "sensitivity_compare_ids",
        (
            "a",
            2,
            "Has differences",
            "Higher in portal",
            "Equal",
            "0.10 (1)",
            None,
            "0.1 (2)",
            None,
        ),
        ("b", None, "Not in portal", "Equal", details_only, None, "02 (2)", None, None),
        (
            "c",
            3,
            "Has differences",
            "Higher in portal",
            "Equal",
            "restricted (3)",
            None,
            " (9)",
            None,
        ),
        ("d", 4, "Not in details", "Equal", portal_only, None, None, None, "10 (1)"),
        ("z", 5, "Not in details", portal_only, "Equal", None, None, "0.1 (2)", None),
    )
    expect(
        "sensitivity_compare_numeric",
        ("a", 1, "Has differences", "Higher in portal", "Equal", 0.1, None, 10.0, None),
        ("b", None, "Not in portal", "Equal", details_only, None, 2.0, None, None),
        ("d", 4, "Not in details", "Equal", portal_only, None, None, None, 10.0),
        ("z", 5, "Not in details", portal_only, "Equal", None, None, 0.1, None),
    )


def test_diff_against_oldest_release(given):
    old_rows = ("a", "Wren", None, 1), ("b", "Owl", "Bus", 2), ("c", "Rail", "Cus")
    oldest_release = table(f"{NAME_COLUMNS} sp_id", *old_rows, archived_on=FIRST)
    expect = given(
        checklist_archive=oldest_release
        + table(NAME_COLUMNS, ("later", "Owl", "Bus"), archived_on=SECOND),
        checklist=table(
            f"{NAME_COLUMNS} sp_id",
            ("a", "Wren", None, 1),
            ("b2", "Owl", "Bus", 2),
            ("c", "Rail ", "Cus"),
        ),
    )
    expect("version_flag_totals", ("live", 1, 1, 1, 1, 1, 1), ("old", 1, 1, 1, 1, 1, 1))
    expect(
        "version_row_diff",
        ("old", "b", None, None, 2, "Owl", "Bus", False),
        ("live", "b2", None, None, 2, "Owl", "Bus", False),
        ("old", "c", None, None, None, "Rail", "Cus", True),
        ("live", "c", None, None, None, "Rail ", "Cus", True),
    )
    expect(
        "version_side_by_side",
        ("a", "kept", "Wren", "Wren", None, None),
        ("b", "dropped", "Owl", None, "Bus", None),
        ("b2", "added", None, "Owl", None, "Bus"),
        ("c", "renamed", "Rail", "Rail ", "Cus", "Cus"),
    )


def test_flag_totals_are_null_without_flagged_rows_and_old_rows_self_match(given):
    oldest_release = table(NAME_COLUMNS, ("a", "Wren"), archived_on=FIRST)
    expect = given(
        checklist_archive=oldest_release, checklist=table(NAME_COLUMNS, ("b", "Owl"))
    )
    expect(
        "version_flag_totals", ("live", *[None] * 6), ("old", None, 1, 1, None, 1, 1)
    )


def test_lineage_rekeying_and_synonym_clusters(given):
    first_release = table(
        NAME_COLUMNS,
        ("a", "Wren", "Aus"),
        ("g", "Gull", None),
        ("k", "Kite", "Aus"),
        archived_on=FIRST,
    )
    second_release = table(
        NAME_COLUMNS,
        ("b", "Owl", "Aus"),
        ("c", "Wren", "Cus"),
        ("k", "Aus", "Aus"),
        ("n",),
        archived_on=SECOND,
    )
    expect = given(
        checklist_archive=first_release + second_release,
        checklist=table(
            NAME_COLUMNS,
            ("x", "Owl", "Xus"),
            ("Y", "Owl", None),
            ("z", "Rail", "Cus"),
            ("g", " Gull", ""),
        ),
        covariates=table("taxon_id_cov", ("b",), ("x",)),
        range_map=table("taxon_id", ("c",), ("c",), (None,)),
        sensitive_details=table("taxon_id", ("n",)),
        portal_taxa=table(
            "taxon_id common_name scientific_name", ("p", "Gull ", ""), ("q", "Xus", "")
        ),
    )
    expect(
        "taxon_lineage",
        ("a", FIRST, "Y", 3, 2),
        ("g", FIRST, None, 1, 0),
        ("k", FIRST, None, 2, 0),
        ("b", SECOND, "Y", 3, 1),
        ("c", SECOND, "z", 3, 1),
        ("k", SECOND, None, 2, 0),
        ("n", SECOND, None, 2, 0),
    )
    expect(
        "dependent_rekey",
        ("covariates", "b", "Y", "common_name", 1),
        ("range_map", "c", "z", "scientific_name", 2),
        ("sensitive_details", "n", None, "unresolved", 1),
        *(("portal_taxa", taxon_id, None, "never_listed", 1) for taxon_id in "pq"),
    )
    clustered_rows = (
        *((taxon_id, "Y", 7, 3) for taxon_id in "abckxYz"),
        ("g", "g", 2, 1),
        ("p", "g", 2, 1),
    )
    expect("synonym_clusters", *clustered_rows, ("n", "n", 1, 0), ("q", "q", 1, 0))


def test_species_split_lump_map(given):
    old_rows = (
        *zip("abdefghi", [1, 1, 3, 3, 4, 5, 6, None]),
        ("c", 2, "Cus"),
        ("j", 8, "Jus", "Jay"),
    )
    live_rows = (
        *zip("abdefhi", [1, 1, 3, 4, 4, None, 7]),
        ("C", 20, "Cus"),
        ("c2", 21, "Cus"),
        ("k", 8, None, "Jay"),
    )
    columns = "taxon_id sp_id taxon_scientific_name taxon_name"
    given(
        checklist_archive=table(columns, *old_rows, archived_on=FIRST),
        checklist=table(columns, *live_rows),
    )(
        "species_split_lump_map",
        (1, 1, "same", 2),
        (8, 8, "same", 1),
        (2, 20, "renumbered", 1),
        (3, 3, "split", 1),
        (3, 4, "regrouped", 1),
        (4, 4, "lumped", 1),
        *((sp_id, None, "dropped", 0) for sp_id in (5, 6)),
        *((None, sp_id, "new", 0) for sp_id in (7, 21)),
    )
