"""Tests for the ML jobs: test-set accuracy, label leakage and reproducibility."""

from collections import Counter

import pytest

from taxaloom.plans.classification.prediction import change_class_predict
from taxaloom.plans.reconciliation.linking import learned_name_link
from taxaloom.sources.workspace import Workspace
from tests.measuring import measured
from tests.support import (
    assert_equals_sql,
    to_multiset,
    read_rows,
    get_sample_folder,
    write_source,
)

CLASS_SPLITS_SQL = """
SELECT taxon_id,
    CASE WHEN code_id IS NULL THEN 'unlabelled' WHEN taxon_sort % 5 = 0 THEN 'test' ELSE 'train' END AS split,
    left(code_id, 1) AS label
FROM checklist LEFT JOIN lookup_codes ON lookup_name = 'change_class' AND code_id = change_class
"""

LINK_SPLITS_SQL = """
SELECT line_no,
    CASE WHEN c.taxon_id IS NULL THEN 'unlabelled' WHEN line_no % 5 = 0 THEN 'test' ELSE 'train' END AS split,
    c.taxon_id AS label
FROM global_list g LEFT JOIN checklist c ON c.taxon_id = trim(g.taxon_id, ' ')
"""


def test_change_prediction_beats_majority_class_baseline(spark, store):
    source = get_sample_folder("sf0.1")
    rows = change_class_predict(spark, source, store).collect()
    [(majority_class, _)] = Counter(
        row.label for row in rows if row.split == "train"
    ).most_common(1)
    test_rows = [row for row in rows if row.split == "test"]
    accuracy = sum(row.predicted == row.label for row in test_rows) / len(test_rows)
    baseline = sum(majority_class == row.label for row in test_rows) / len(test_rows)
    assert accuracy >= baseline + 0.1
    report = Workspace(spark, source, store).reports["change_prediction"]
    assert report == pytest.approx(
        {
            "held_out": len(test_rows),
            "accuracy": accuracy,
            "baseline_accuracy": baseline,
        }
    )


def test_change_prediction_ignores_test_labels_notes_and_row_order(
    spark, sample, tmp_path
):
    def mask_leaky_columns(row: dict) -> dict:
        is_test_row = (
            row["change_class"]
            and row["taxon_sort"] is not None
            and row["taxon_sort"] % 5 == 0
        )
        overrides = {
            "change_class_global": "1a",
            "change_class_notes": "x",
            "diff_count": 3,
            "global_change": None,
        }
        return {
            **row,
            **overrides,
            "change_class": "4a" if is_test_row else row["change_class"],
        }

    checklist = [
        mask_leaky_columns(row) for row in reversed(read_rows(sample, "checklist"))
    ]
    altered = write_source(
        tmp_path,
        checklist=checklist,
        checklist_archive=read_rows(sample, "checklist_archive"),
    )
    first_df, second_df = (
        change_class_predict(spark, source).drop("split", "label")
        for source in (sample, altered)
    )
    assert sorted(first_df.collect()) == sorted(second_df.collect())


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_change_prediction_handles_edge_cases(spark, request, tables):
    source = request.getfixturevalue(tables)
    result_df = change_class_predict(spark, source)
    assert_equals_sql(
        result_df.select("taxon_id", "split", "label"), source, CLASS_SPLITS_SQL
    )
    rows = result_df.collect()
    assert {row.predicted for row in rows} <= {
        row.label for row in rows if row.split == "train"
    }
    assert all(0 <= row.confidence <= 1 for row in rows)


@pytest.mark.parametrize(("change_class", "predicted"), [(None, None), ("2a", "2")])
def test_change_prediction_handles_zero_or_one_training_class(
    spark, tmp_path, change_class, predicted
):
    checklist = [{"taxon_id": "a", "change_class": change_class}, {"taxon_id": "b"}]
    rows = change_class_predict(
        spark, write_source(tmp_path, checklist=checklist, checklist_archive=[])
    ).collect()
    assert [(row.predicted, 0 <= row.confidence <= 1) for row in rows] == [
        (predicted, True)
    ] * 2


def test_name_linking_beats_exact_match_baseline(spark, sample, store):
    id_by_name = {}
    for entry in sorted(
        read_rows(sample, "checklist"), key=lambda entry: entry["taxon_id"]
    ):
        id_by_name.setdefault(entry["taxon_scientific_name"], entry["taxon_id"])
    id_by_name.pop(None)
    name_by_line = {
        row["line_no"]: row["scientific_name"]
        for row in read_rows(sample, "global_list")
    }

    test_rows = (
        learned_name_link(spark, sample, store).filter("split = 'test'").collect()
    )
    errors = sum(row.predicted_id != row.label for row in test_rows)
    baseline = sum(
        id_by_name.get(name_by_line[row.line_no]) != row.label for row in test_rows
    )
    assert len(test_rows) >= 200
    assert errors <= 0.75 * baseline
    report = Workspace(spark, sample, store).reports["name_linking"]
    assert report == {
        "held_out": len(test_rows),
        "errors": errors,
        "baseline_errors": baseline,
    }


def test_name_linking_ignores_test_labels_and_row_order(spark, sample, tmp_path):
    lines = read_rows(sample, "global_list")
    masked_lines = [
        {**row, "taxon_id": None} if row["line_no"] % 5 == 0 else row
        for row in reversed(lines)
    ]
    altered = write_source(
        tmp_path,
        global_list=masked_lines,
        checklist=reversed(read_rows(sample, "checklist")),
    )
    first_df, second_df = (
        learned_name_link(spark, source).drop("split", "label")
        for source in (sample, altered)
    )
    assert to_multiset(first_df) == to_multiset(second_df)


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_name_linking_handles_edge_cases(spark, request, tables):
    source = request.getfixturevalue(tables)
    result_df = learned_name_link(spark, source)
    assert_equals_sql(
        result_df.select("line_no", "split", "label"), source, LINK_SPLITS_SQL
    )
    ids = {entry["taxon_id"] for entry in read_rows(source, "checklist")}
    for row in result_df.collect():
        assert (
            row.score is None
            if row.predicted_id is None
            else row.predicted_id in ids and 0 <= row.score <= 1
        )


@pytest.mark.parametrize("namesakes", [2, 60])
def test_name_linking_disambiguates_taxa_with_duplicate_names(
    spark, tmp_path, namesakes
):
    checklist_fields = {
        "taxon_scientific_name": "Aus alba",
        "taxon_name": "White Aus",
        "taxon_level": "sp",
    }
    checklist = [
        {"taxon_id": f"t{n:02}", "t_order": f"Order {n}", **checklist_fields}
        for n in range(namesakes)
    ]
    global_fields = {"english_name": "White Aus", "taxon_rank": "species"}
    lines = [
        {
            "line_no": n,
            "taxon_id": f"t{n % namesakes:02}",
            "taxonomic_order": f"Order {n % namesakes}",
            **global_fields,
        }
        | {"scientific_name": "Aus alba" if n % 3 else "Aus albq"}
        for n in range(120)
    ]
    links = learned_name_link(
        spark, write_source(tmp_path, checklist=checklist, global_list=lines)
    ).collect()
    assert all(row.predicted_id == row.label for row in links)


def test_name_linking_avoids_partition_skew(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    checklist = [{"taxon_id": f"t{n}", "taxon_name": f"Bird {n}"} for n in range(20)]
    lines = [
        {
            "line_no": n,
            "english_name": f"Bird {n}",
            "taxon_id": f"t{n}" if n < 20 else None,
        }
        for n in range(4000)
    ]
    source = write_source(tmp_path, checklist=checklist, global_list=lines)
    with measured(spark, tmp_path) as metrics:
        assert learned_name_link(spark, source).count() == len(lines)
    assert metrics.most_rows_fetched < len(lines) / 2
