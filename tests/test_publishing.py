"""Tests for the output files of the publishing and reporting jobs."""

from pathlib import Path

import duckdb
import pytest

from taxaloom.errors import IntegrityError, MissingInput
from taxaloom.plans.classification.summaries import (
    change_class_report,
    change_totals,
    doubly_classified,
)
from taxaloom.plans.intake.restore import package_restore
from taxaloom.plans.publishing import sql
from taxaloom.plans.publishing.exports import export_change_table, export_extended_list
from taxaloom.plans.publishing.package import (
    publish_change_sidecar,
    publish_data_dictionary,
    publish_data_package,
    publish_sql_dump,
)
from taxaloom.plans.quality.coverage import quality_gap_lists
from taxaloom.plans.quality.integrity import rule_violations
from taxaloom.plans.quality.report import quality_report
from taxaloom.sources.workspace import Workspace
from tests.support import (
    to_multiset,
    get_sorted_taxon_ids,
    read_export,
    read_rows,
    run_sql,
    write_source,
)


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


def to_csv_rows(df) -> list[list[str]]:
    """Sort by row_no, drop it, and return each row's values as strings, with nulls as empty strings."""
    rows = df.orderBy("row_no").drop("row_no").collect()
    return [["" if value is None else str(value) for value in row] for row in rows]


def cells(folder: Path) -> list[list[str]]:
    return [list(row.values()) for row in read_export(folder)]


def test_data_package_writes_expected_files(spark, awkward, store, out):
    core_df = publish_data_package(spark, awkward, store, out=str(out))
    assert cells(out / "core_list.csv") == to_csv_rows(core_df)
    assert list(read_export(out / "core_list.csv")[0])[8:] == [
        *(
            "familyScientificName",
            "order",
            "registryId",
            "notes",
            "birdGroup",
            "population",
            "isCoastal",
        ),
        *("rli1990", "rli2000", "rli2010", "rli2020", "rliStatusDesc"),
    ]
    sidecar_rows = to_csv_rows(publish_change_sidecar(spark, awkward))
    assert cells(out / "change_sidecar.csv") == sidecar_rows
    assert read_export(out / "status_lookup.csv")[0] == {
        "id": "0",
        "code": "",
        "category": "Least Concern",
    }
    assert len(cells(out / "quality_summary.csv")) == 9
    assert Workspace(spark, awkward, store).reports["package_rows"] == {
        "core_list": core_df.count(),
        "status_lookup": 6,
        "change_sidecar": len(sidecar_rows),
    }


def test_sql_dump_loads_into_database(spark, awkward, out):
    publish_sql_dump(spark, awkward, out=str(out))
    conn = duckdb.connect()
    for script in (out / "schema.sql", *out.glob("*.sql/part-*")):
        conn.execute(script.read_bytes().decode())
    for table, statement in (
        ("core_list", sql.PUBLISH_DATA_PACKAGE),
        ("change_sidecar", sql.PUBLISH_CHANGE_SIDECAR),
    ):
        expected = run_sql(awkward, f"SELECT * EXCLUDE (row_no) FROM ({statement})")
        assert to_multiset(conn.sql(f"FROM {table}").fetchall()) == to_multiset(
            expected.fetchall()
        )


def test_extended_list_export_matches_result(spark, awkward, out):
    extended_df = export_extended_list(spark, awkward, out=str(out))
    assert cells(out / "extended_list.csv") == to_csv_rows(extended_df)


def test_change_table_exports_match_result(spark, awkward, out):
    changes_df = export_change_table(spark, awkward, out=str(out))
    assert cells(out / "change_table.csv") == to_csv_rows(changes_df.drop("assessed"))
    assert cells(out / "change_table_assessed.csv") == to_csv_rows(
        changes_df.filter("assessed").drop("assessed")
    )


def test_change_class_report_writes_expected_files(spark, sample, out):
    integrated_df = change_class_report(spark, sample, out=str(out))
    assert cells(out / "integrated_changes.csv") == to_csv_rows(integrated_df)
    assert cells(out / "change_totals.csv") == [
        list(map(str, change_totals(spark, sample).first()))
    ]
    assert len(cells(out / "class_frequencies.csv")) == 19
    exported_ids = sorted(
        row["taxon_id"] for row in read_export(out / "doubly_classified.csv")
    )
    assert exported_ids == get_sorted_taxon_ids(doubly_classified(spark, sample))


def test_quality_report_for_valid_checklist(spark, tmp_path, out):
    checklist = [
        {
            "taxon_id": f"u{n}",
            "taxon_sort": n,
            "taxon_name": f"Bird {n}",
            "registry_id": "x" if n > 31 else None,
            "rli_2020": 0 if n > 484 else None,
            "rli_required": 1 if n <= 41 else None,
        }
        for n in range(1, 1740)
    ]
    source = write_source(tmp_path, checklist=checklist)
    summary = quality_report(spark, source, out=str(out)).collect()
    assert {row.assessment: row.result for row in summary if row.status != "PASS"} == {
        "registry_coverage": 98.2,
        "status_coverage": 72.2,
    }
    report_text = (out / "quality_report.md").read_text()
    assert "1,739 taxa assessed. The status lookup has 6 entries." in report_text
    assert "| duplicate_sort | 0 | PASS |" in report_text
    assert "| no_assessment | 484 | 27.8 |" in report_text
    gaps_df = quality_gap_lists(spark, source)
    assert cells(out / "missing_registry_id.csv") == to_csv_rows(
        gaps_df.filter("gap = 'no_registry_id'").drop("gap")
    )
    assert len(cells(out / "missing_required_status.csv")) == 41


def test_rules_without_violations_are_reported_as_zero(spark, tmp_path, store):
    source = write_source(tmp_path, checklist=[{"taxon_id": "u1", "is_coastal": 5}])
    rule_violations(spark, source, store)
    assert Workspace(spark, source, store).reports["rule_violations"] == {
        "coastal_code": 1,
        "change_code": 0,
        "ssp_is_ultrataxon": 0,
        "id_prefix": 1,
        "name_words": 0,
    }


def test_data_dictionaries_match_exported_files(spark, tmp_path, out):
    checklist = [
        {
            "taxon_id": "a",
            "taxon_level": "ssp",
            "is_coastal": 2,
            "notes": "",
            "rli_2020": 9,
        },
        {"taxon_id": "b", "taxon_level": "Sp ", "is_coastal": 7, "rli_2020": 0},
        {"taxon_id": "c", "taxon_level": "ssp", "population": ""},
    ]
    source = write_source(tmp_path, checklist=checklist)
    entries = {
        (row.dataset, row.field): row
        for row in publish_data_dictionary(spark, source).collect()
    }
    assert len(entries) == 23 and all(row.description for row in entries.values())
    expected = {
        ("core", "taxonLevel"): (3, "text", 3, "Sp |ssp"),
        ("core", "order"): (10, "text", 0, None),
        ("core", "notes"): (12, "text", 1, None),
        ("core", "birdGroup"): (13, "text", 0, None),
        ("core", "population"): (14, "text", 1, ""),
        ("core", "isCoastal"): (15, "text", 1, "Facultative"),
        ("core", "rli2020"): (19, "integer", 2, None),
        ("core", "rliStatusDesc"): (20, "text", 1, None),
        ("status_lookup", "id"): (1, "integer", 6, None),
    }
    assert {key: entries[key][2:6] for key in expected} == expected

    publish_data_package(spark, source, out=str(out))
    for name in ("core_list", "status_lookup"):
        fields = [row["field"] for row in read_export(out / f"{name}_dictionary.csv")]
        assert fields == list(read_export(out / f"{name}.csv")[0])


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_package_publish_and_restore_round_trip(
    spark, request, tmp_path, store, out, tables
):
    source = request.getfixturevalue(tables)
    publish_data_package(spark, source, out=str(out))
    restored_df = package_restore(spark, str(tmp_path), store, package=str(out))

    expected_rows = read_rows(source, "checklist")
    sp_ids_with_subspecies = {
        row["sp_id"] for row in expected_rows if row["taxon_level"] == "ssp"
    } - {None}
    for row in expected_rows:
        population = row["population"] or ""
        row["is_core"] = (
            None
            if "Extinct" in population or population == "Failed introduction"
            else 1
        )
        row["ssp_required"] = (
            1
            if row["is_ultrataxon"] is None
            and row["sp_id"] not in sp_ids_with_subspecies
            else None
        )
        row["global_change_note"] = (
            None if row["global_change"] is None else row["global_change_note"]
        )
        row["global_change"] = (
            row["global_change"] if row["global_change"] in (0, 0.5, 1) else None
        )
        row["is_coastal"] = row["is_coastal"] if row["is_coastal"] in (1, 2) else None
        row.update(
            {
                name: None
                for name, value in row.items()
                if value == "" and name != "taxon_id"
            }
        )
    assert to_multiset(restored_df) == to_multiset(
        tuple(row[name] for name in restored_df.columns) for row in expected_rows
    )

    workspace = Workspace(spark, str(tmp_path), store)
    unknown_codes = {
        str(row["rli_2020"])
        for row in expected_rows
        if row["rli_2020"] not in (None, *range(6))
    }
    assert {
        row.orphan_value for row in workspace.table("unknown_status_codes").collect()
    } == unknown_codes
    published_codes_df = (
        Workspace(spark, source)
        .codes("rli")
        .selectExpr("string(int(code_id))", "code", "description")
    )
    assert to_multiset(workspace.codes("rli")) == to_multiset(published_codes_df)


def test_restore_writes_nothing_on_duplicate_id_or_missing_file(
    spark, tmp_path, store, out
):
    source = write_source(tmp_path, checklist=[{"taxon_id": "a"}] * 2)
    publish_data_package(spark, source, out=str(out))
    with pytest.raises(IntegrityError, match="repeated in 1"):
        package_restore(spark, source, store, package=str(out))
    publish_change_sidecar(spark, source, out=str(tmp_path / "partial"))
    with pytest.raises(MissingInput, match="core_list"):
        package_restore(spark, source, store, package=str(tmp_path / "partial"))
    assert Workspace(spark, source, store).stored_tables == []


def test_sql_dump_declares_key_constraints(spark, tmp_path, out):
    publish_sql_dump(
        spark, write_source(tmp_path, checklist=[{"taxon_id": "a"}]), out=str(out)
    )
    inserts = "".join(
        part.read_text() for part in (out / "core_list.sql").glob("part-*")
    )
    conn = duckdb.connect().execute((out / "schema.sql").read_text() + inserts)
    assert '"taxon_sort", "is_ultrataxon"' in inserts
    with pytest.raises(duckdb.ConstraintException):
        conn.execute(inserts)
