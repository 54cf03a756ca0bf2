"""Tests for the staging, replacement, load and import jobs. All file contents are synthetic."""

from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from taxaloom import schemas
from taxaloom.errors import IntegrityError, Refused
from taxaloom.plans.editing.flags import derived_flags_refresh
from taxaloom.plans.intake.dump import list_csv_dump, list_csv_load
from taxaloom.plans.intake.global_import import global_list_import
from taxaloom.plans.intake.sheet import (
    archive_and_replace,
    replacement_validate,
    sheet_change_preview,
    sheet_ingest_staging,
)
from taxaloom.plans.publishing.exports import export_extended_list
from taxaloom.plans.reconciliation.by_name import non_breeding_flag
from taxaloom.sources.csv_writer import write_csv
from taxaloom.sources.workspace import Change, Workspace
from tests.support import to_multiset, get_sorted_taxon_ids, write_source

CHECKLIST_ROWS = [
    {"taxon_id": "u1", "taxon_sort": 1, "citation": "kept"},
    {"taxon_id": "u2", "taxon_sort": 2},
]
SHEET_ROWS = [
    {"sheet_row": 2, "taxon_id": "u1", "taxon_sort": "n/a", "editor_comment": "check"},
    {"sheet_row": 3, "taxon_id": " u1 ", "taxon_sort": " 1 ", "global_change": "0.50"},
    {"sheet_row": 4, "taxon_id": "u1"},
    {"sheet_row": 5, "taxon_id": "u3", "global_change": "0.54"},
    {"sheet_row": 6, "taxon_id": "u4"},
    {"sheet_row": 7},
]


@pytest.fixture
def source(tmp_path) -> str:
    return write_source(
        tmp_path / "source", checklist=CHECKLIST_ROWS, edited_sheet=SHEET_ROWS
    )


def test_staging_quarantines_invalid_rows_and_preserves_live_checklist(
    spark, source, store
):
    for _ in range(2):
        sheet_ingest_staging(spark, source, store)
    workspace = Workspace(spark, source, store)
    staged_df = workspace.table("checklist_staging")
    assert staged_df.dtypes == workspace.table("checklist").dtypes
    assert to_multiset(staged_df.select("taxon_id", "global_change")) == to_multiset(
        [("u1", Decimal("0.5")), ("u4", None)]
    )
    quarantine_df = workspace.table("sheet_quarantine").select(
        "sheet_row", "verdict", "taxon_sort", "editor_comment"
    )
    assert sorted(quarantine_df.collect()) == [
        (2, "bad_number", "n/a", "check"),
        (4, "duplicate_id", None, None),
        (5, "bad_code", None, None),
        (7, "bad_id", None, None),
    ]
    assert workspace.reports["sheet_columns_dropped"] == ["editor_comment", "checked"]
    assert "checklist" not in workspace.stored_tables
    assert (
        replacement_validate(spark, source, store, edited_table="checklist_staging")
        .first()
        .columns_ok
    )


def test_staging_from_csv_file(spark, source, store, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        "Taxon ID, Sp ID,Seen by.\n007, 12 ,me\n008,1.5,me\n"
    )
    result_df = sheet_ingest_staging(
        spark, source, store, sheet_file=str(tmp_path / "sheet.csv")
    )
    assert to_multiset(
        result_df.select("sheet_row", "verdict", "taxon_id", "sp_id")
    ) == to_multiset([(2, "staged", "007", 12), (3, "bad_number", "008", None)])
    assert Workspace(spark, source, store).reports["sheet_columns_dropped"] == [
        "seen_by."
    ]


def test_preview_reports_missing_column_as_change_to_null(spark, source, tmp_path):
    (tmp_path / "sheet.csv").write_text("taxon_id\nu1\nu3\n")
    assert sorted(
        sheet_change_preview(
            spark, source, sheet_file=str(tmp_path / "sheet.csv")
        ).collect()
    ) == [
        ("u1", "changed", "taxon_sort", "1", None),
        ("u2", "removed", None, None, None),
        ("u3", "added", None, None, None),
    ]


def test_replace_is_idempotent_for_same_date(spark, source, store):
    first_run, rerun = (
        to_multiset(archive_and_replace(spark, source, store, date_suffix="20270101"))
        for _ in range(2)
    )
    workspace = Workspace(spark, source, store)
    assert first_run == rerun
    assert get_sorted_taxon_ids(workspace.table("checklist")) == ["u1", "u4"]
    assert to_multiset(workspace.table("checklist_20270101")) == to_multiset(
        Workspace(spark, source).table("checklist")
    )
    assert not workspace.has("checklist_staging")


def test_interruption_before_promotion_preserves_checklist_and_archive(
    spark, source, store, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(Change, "promote", raise_interrupt)
        archive_and_replace(spark, source, store)
    interrupted = Workspace(spark, source, store)
    assert (
        get_sorted_taxon_ids(interrupted.table("checklist"))
        == get_sorted_taxon_ids(interrupted.table("checklist_20260317"))
        == ["u1", "u2"]
    )

    archive_and_replace(spark, source, store)
    resumed = Workspace(spark, source, store)
    assert get_sorted_taxon_ids(resumed.table("checklist")) == ["u1", "u4"]
    assert (
        resumed.table("checklist_20260317").inputFiles()
        == interrupted.table("checklist_20260317").inputFiles()
    )


def test_sheet_without_valid_rows_leaves_checklist_unchanged(spark, tmp_path, store):
    source = write_source(
        tmp_path,
        checklist=CHECKLIST_ROWS,
        edited_sheet=[{"sheet_row": 2, "taxon_id": " "}],
    )
    assert get_sorted_taxon_ids(
        archive_and_replace(spark, source, store).filter("store = 'checklist'")
    ) == ["u1", "u2"]


def test_writes_archive_to_backup_store(spark, source, store, tmp_path):
    backup = str(tmp_path / "backup")
    first_run, rerun = (
        to_multiset(archive_and_replace(spark, source, store, backup=backup))
        for _ in range(2)
    )
    assert first_run == rerun
    assert Workspace(spark, source, backup).stored_tables == ["checklist_20260317"]
    assert not Workspace(spark, source, store).has("checklist_20260317")


def test_archive_falls_back_to_main_store(spark, source, store, tmp_path):
    (tmp_path / "a_file").write_text("not a folder")
    archive_and_replace(
        spark, source, store, backup=str(tmp_path / "a_file" / "backup")
    )
    assert get_sorted_taxon_ids(
        Workspace(spark, source, store).table("checklist_20260317")
    ) == ["u1", "u2"]


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_dump_round_trip_preserves_schema_and_rows(
    spark, request, tables, source, store, tmp_path
):
    original_df = list_csv_dump(
        spark, request.getfixturevalue(tables), out=str(tmp_path / "dump")
    )
    loaded_df = list_csv_load(
        spark, source, store, dump=str(tmp_path / "dump" / "checklist.csv")
    )
    assert (loaded_df.dtypes, to_multiset(loaded_df)) == (
        original_df.dtypes,
        to_multiset(original_df),
    )
    workspace = Workspace(spark, source, store)
    _, archive_table = workspace.stored_tables
    assert get_sorted_taxon_ids(workspace.table(archive_table)) == ["u1", "u2"]
    assert workspace.reports["loaded_rows"] == original_df.count()


@pytest.mark.parametrize(
    ("lines", "error"),
    [
        (["u1,1", "u1,2"], IntegrityError),
        (["u1,1", ",2"], IntegrityError),
        (["u1,first"], Py4JJavaError),
    ],
)
def test_loading_invalid_dump_commits_nothing(
    spark, source, store, tmp_path, lines, error
):
    columns = schemas.CHECKLIST.names
    padded_lines = (line + "," * (len(columns) - 2) for line in lines)
    (tmp_path / "dump.csv").write_text("\n".join([",".join(columns), *padded_lines]))
    with pytest.raises(error):
        list_csv_load(spark, source, store, dump=str(tmp_path / "dump.csv"))
    assert Workspace(spark, source, store).stored_tables == []


def test_imports_global_list_from_file(spark, source, store, tmp_path):
    (tmp_path / "global.csv").write_text(
        "Sequence No,English Name,english-name,taxon_name,2020 No.,Wide,\n"
        f"1,Red Wren,b,c,-12.25,{'9' * 40},\n"
        "2,007,b,c,,1,\n"
    )
    column_mapping_df = global_list_import(
        spark, source, store, global_file=str(tmp_path / "global.csv")
    )
    assert [row[1:4] for row in sorted(column_mapping_df.collect())] == [
        ("Sequence No", "taxon_sort", "integer"),
        ("English Name", "taxon_name", "text"),
        ("english-name", "english_name", "text"),
        ("2020 No.", "col_2020_no_", "numeric"),
        ("Wide", "wide", "numeric"),
        ("unnamed_7", "extra_unnamed_7", "numeric"),
    ]
    assert sorted(
        map(tuple, Workspace(spark, source, store).table("global_list_typed").collect())
    ) == [
        (1, "Red Wren", "b", Decimal("-12.25"), None, None, "9" * 40),
        (2, "007", "b", None, Decimal(1), None, None),
    ]


def test_dump_round_trip_preserves_flag_columns(spark, awkward, tmp_path, store):
    derived_flags_refresh(spark, awkward, store)
    non_breeding_flag(spark, awkward, store)
    flagged_df = Workspace(spark, awkward, store).table("checklist")
    list_csv_dump(spark, awkward, store, out=str(tmp_path / "dump"))
    loaded_df = list_csv_load(
        spark, awkward, dump=str(tmp_path / "dump" / "checklist.csv")
    )
    assert {"is_core", "ssp_required", "non_breeding"} < set(loaded_df.columns)
    assert (loaded_df.dtypes, to_multiset(loaded_df)) == (
        flagged_df.dtypes,
        to_multiset(flagged_df),
    )


def test_decimal_overflow_is_kept_as_text_without_affecting_other_values(
    spark, tmp_path, store
):
    values = ["9007199254740993", "-0.50", "0", None, "1" * 39, "0." + "3" * 30]
    source = write_source(
        tmp_path,
        global_list=[
            {"line_no": n, "species_no": value} for n, value in enumerate(values)
        ],
    )
    global_list_import(spark, source, store)
    workspace = Workspace(spark, source, store)
    expected = [(value and Decimal(value), None) for value in values[:4]] + [
        (None, value) for value in values[4:]
    ]
    assert to_multiset(
        workspace.table("global_list_typed").select(
            "species_no", "species_no__overflow"
        )
    ) == to_multiset(expected)
    assert workspace.reports["cells_kept_as_text"] == {"species_no": 2}


def test_replacing_checklist_with_its_export_loses_no_taxa(
    spark, sample, tmp_path, store
):
    exported_df = export_extended_list(
        spark, sample, store, out=str(tmp_path / "export")
    )
    sheet_path = str(tmp_path / "export" / "extended_list.csv")
    with pytest.raises(Refused):
        archive_and_replace(spark, sample, store, sheet_file=sheet_path, strict=True)
    assert Workspace(spark, sample, store).stored_tables == []

    valid_df = exported_df.filter(
        "global_change IS NULL OR global_change IN (0, 0.5, 1)"
    )
    with pytest.raises(Refused, match="would lose"):
        archive_and_replace(spark, sample, store, sheet_file=sheet_path)
    write_csv(valid_df.drop("row_no"), str(tmp_path / "sound.csv"))
    archive_and_replace(spark, sample, store, sheet_file=str(tmp_path / "sound.csv"))
    replaced_df = Workspace(spark, sample, store).table("checklist")
    assert get_sorted_taxon_ids(replaced_df) == get_sorted_taxon_ids(valid_df)
    assert get_sorted_taxon_ids(
        replaced_df.filter("is_coastal = 1")
    ) == get_sorted_taxon_ids(valid_df.filter("is_coastal = 'Obligate'"))
