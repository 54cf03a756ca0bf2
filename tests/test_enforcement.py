"""Tests that checklist rule violations are reported and, when enforced, block the write. All rows are synthetic."""

import pytest

from taxaloom.cli import EXIT_OK, EXIT_REFUSED, main
from taxaloom.plans.editing.enforcement import write_rules_enforce
from taxaloom.plans.intake.dump import list_csv_dump
from taxaloom.sources.workspace import Workspace
from tests.support import (
    add,
    to_multiset,
    delete,
    get_sorted_taxon_ids,
    assign_request_ids,
    write_source,
)

CHECKLIST_ROWS = [
    {"taxon_id": "u1", "taxon_sort": 1, "is_ultrataxon": 1, "taxon_name": "Red Wren"}
]
HEADER = "taxon_sort_target,is_ultrataxon,taxon_id,taxon_name\n"


def test_reports_sheet_violations_for_every_rule(spark, tmp_path):
    cases = [
        (
            {"taxon_id": " 1 ", "taxon_sort": " 07 ", "global_change": "00.50"},
            ["unique taxon_id", "unique taxon_sort"],
        ),
        (
            {"taxon_id": "1", "taxon_sort": "7", "taxon_name": "Red Wren"},
            ["unique taxon_id", "unique taxon_sort"],
        ),
        (
            {"taxon_id": "u" * 21, "taxon_name": "Red Wren "},
            ["type taxon_id", "required taxon_id"],
        ),
        ({"taxon_id": " ", "is_ultrataxon": "1", "sp_id": ""}, ["required taxon_id"]),
        (
            {"taxon_id": "2", "rli_2020": "3000000000", "sp_id": "3.0"},
            ["type rli_2020", "type sp_id"],
        ),
        (
            {"taxon_id": "3", "global_change": "0.54", "is_coastal": "3"},
            ["code global_change", "code is_coastal"],
        ),
        (
            {"taxon_id": "4", "global_change": "-1", "rli_2020": "6"},
            ["type global_change", "code rli_2020"],
        ),
        (
            {
                "taxon_id": "5",
                "change_class": "",
                "change_class_global": "1a",
                "rli_2020": "05",
            },
            ["code change_class"],
        ),
        ({"taxon_id": "6", "is_ultrataxon": "0"}, ["prefix taxon_id"]),
        (
            {"taxon_id": "u7", "taxon_level": "ssp"},
            ["prefix taxon_id", "required is_ultrataxon"],
        ),
        (
            {"taxon_id": "8", "taxon_level": "sp", "taxon_scientific_name": "Aus"},
            ["words taxon_scientific_name"],
        ),
        (
            {
                "taxon_id": "9",
                "taxon_level": "sp",
                "taxon_scientific_name": " Aus\talba ",
            },
            [],
        ),
    ]
    sheet_rows = [{"sheet_row": n, **cells} for n, (cells, _) in enumerate(cases)]
    violations_df = write_rules_enforce(
        spark,
        write_source(
            tmp_path,
            checklist=CHECKLIST_ROWS,
            edited_sheet=sheet_rows,
            edit_requests=[],
        ),
    )
    assert (
        violations_df.schema.simpleString()
        == "struct<batch_id:bigint,row_id:bigint,rule_name:string,column_name:string>"
    )
    assert to_multiset(violations_df) == to_multiset(
        (None, n, *rule.split()) for n, (_, rules) in enumerate(cases) for rule in rules
    )


def test_validates_each_batch_independently_against_checklist(spark, tmp_path, store):
    requests = assign_request_ids(
        [add(1, "u2", taxon_name=" ")],
        [add(1, "u2"), add(1), delete("u1")],
        [add(1, "u3", taxon_name=" Red Wren "), add(1, "u3", taxon_name="Red Wren")],
    )
    source = write_source(
        tmp_path, checklist=CHECKLIST_ROWS, edited_sheet=[], edit_requests=requests
    )
    expected = [
        (3, row_id, "unique", column)
        for row_id in (5, 6)
        for column in ("taxon_id", "taxon_name")
    ]
    assert to_multiset(write_rules_enforce(spark, source, store)) == to_multiset(
        expected
    )
    assert to_multiset(
        Workspace(spark, source, store).table("write_verdicts")
    ) == to_multiset(
        [
            (None, 0, 0, "clean"),
            (1, 1, 0, "clean"),
            (2, 2, 0, "clean"),
            (3, 2, 4, "refused"),
        ]
    )


@pytest.mark.parametrize(
    ("command", "content", "ids_after"),
    [
        ("write-rules-enforce --edits-file", f"{HEADER}1,1,u2,Grey Owl", ["u1", "u2"]),
        ("write-rules-enforce --edits-file", f"{HEADER}1,1,u2,Red Wren", None),
        ("write-rules-enforce --sheet-file", "taxon_id,is_coastal\n7,Obligate", ["7"]),
        ("write-rules-enforce --sheet-file", "taxon_id\n7\n7", None),
        (
            "add-taxa-commit --strict --edits-file",
            f"{HEADER}1,0,2,Grey Owl",
            ["2", "u1"],
        ),
        (
            "add-taxa-commit --strict --edits-file",
            f"{HEADER}1,1,u2,Grey Owl\n1,,u3,Pied Rail",
            None,
        ),
        ("add-taxa-commit --strict --edits-file", f"{HEADER}1,0,u2,Grey Owl", None),
        (
            "add-taxa-commit --strict --edits-file",
            f"{HEADER}1,1,,Grey Owl\n1,1,u5000000001,Pied Rail",
            None,
        ),
        ("delete-taxa --strict --edits-file", "taxon_id\nu1\nu9", None),
        ("archive-and-replace --strict --sheet-file", "taxon_id,rli_2020\n7,9", None),
        ("curation-cycle --strict --sheet-file", "taxon_id,taxon_sort\n7,n/a", None),
    ],
)
def test_write_commits_only_if_validation_passes(
    spark, tmp_path, store, command, content, ids_after
):
    source = write_source(tmp_path, checklist=CHECKLIST_ROWS)
    (tmp_path / "write.csv").write_text(content)
    exit_code = main(
        [
            *command.split(),
            str(tmp_path / "write.csv"),
            "--source",
            source,
            "--store",
            store,
        ]
    )
    workspace = Workspace(spark, source, store)
    assert exit_code == (EXIT_OK if ids_after else EXIT_REFUSED)
    assert get_sorted_taxon_ids(workspace.table("checklist")) == (ids_after or ["u1"])
    assert ids_after or not any(
        name.startswith("checklist") for name in workspace.stored_tables
    )


def test_strict_stream_and_load_fail_on_rule_violation(spark, tmp_path, store):
    requests = assign_request_ids([add(1, "u2", taxon_name="Red Wren")])
    source = write_source(
        tmp_path,
        checklist=[*CHECKLIST_ROWS, {"taxon_id": "u5"}],
        edit_requests=requests,
    )
    list_csv_dump(spark, source, out=str(tmp_path / "dump"))
    common_args = ["--strict", "--source", source, "--store", store]
    assert main(["stream-edit-apply", *common_args]) != EXIT_OK
    assert (
        main(
            [
                "list-csv-load",
                "--dump",
                str(tmp_path / "dump" / "checklist.csv"),
                *common_args,
            ]
        )
        == EXIT_REFUSED
    )
    assert Workspace(spark, source, store).stored_tables == []
