"""Tests for physical plan properties that determine job performance on large tables."""

import re

import pytest

from taxaloom.plans.atlas.matching import match_pass_rollup
from taxaloom.plans.atlas.worklists import unmatched_name_worklist
from taxaloom.plans.editing.additions import add_taxa_commit, allocate_species_ids
from taxaloom.plans.editing.deletions import delete_taxa
from taxaloom.plans.intake.sheet import archive_and_replace
from taxaloom.plans.publishing.exports import export_extended_list
from taxaloom.plans.publishing.package import publish_data_package
from taxaloom.plans.publishing.status import extant_taxa_by_period
from taxaloom.plans.quality.coverage import column_completeness
from taxaloom.plans.reconciliation.assessments import source_integration
from taxaloom.plans.releases.differences import (
    version_flag_totals,
    version_flags_live,
    version_flags_old,
    version_row_diff,
)
from tests.measuring import measured
from tests.support import get_executed_plan


def get_final_plan(df) -> str:
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


def test_all_columns_are_profiled_in_one_scan(spark, sample):
    assert get_final_plan(column_completeness(spark, sample)).count("FileScan") == 1


def test_decoding_needs_no_shuffle(spark, sample):
    assert "Exchange hashpartitioning" not in get_final_plan(
        extant_taxa_by_period(spark, sample)
    )


def test_allocation_running_aggregates_share_one_shuffle(spark, sample):
    assert get_final_plan(allocate_species_ids(spark, sample)).count("Exchange ") == 1


def test_match_rollup_prunes_atlas_scan_to_name_columns(spark, sample, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    schemas = re.findall(
        r"atlas_records\.parquet.*ReadSchema: (\S+)",
        get_final_plan(match_pass_rollup(spark, sample)),
    )
    assert schemas == ["struct<species_name:string,vernacular_name:string>"]


def test_release_date_filter_is_pushed_down_to_archive_scan(spark, sample):
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(archived_on,",
        get_final_plan(version_row_diff(spark, sample)),
    )


def test_worklist_applies_window_group_limit_before_shuffle(spark, sample):
    assert re.search(
        "WindowGroupLimit .* 20, Partial",
        get_final_plan(unmatched_name_worklist(spark, sample)),
    )


@pytest.mark.parametrize(
    ("job", "most_scans", "most_shuffles"),
    [
        (publish_data_package, 3, 9),
        (export_extended_list, 2, 3),
        (delete_taxa, 3, 8),
        (add_taxa_commit, 6, 20),
    ],
)
def test_jobs_stay_within_scan_and_shuffle_limits(
    spark, sample, tmp_path, job, most_scans, most_shuffles
):
    with measured(spark, tmp_path) as metrics:
        job(spark, sample).collect()
    assert 0 < metrics.scans["checklist"] <= most_scans
    assert metrics.shuffles <= most_shuffles


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (source_integration, {"checklist": 1, "global_list": 2, "portal_taxa": 2}),
        (archive_and_replace, {"checklist": 1, "edited_sheet": 3}),
    ],
)
def test_multi_table_jobs_have_expected_scan_counts(
    spark, sample, tmp_path, job, scans
):
    with measured(spark, tmp_path) as metrics:
        job(spark, sample).collect()
    assert metrics.scans == scans


@pytest.mark.parametrize(
    "job", [version_flag_totals, version_flags_old, version_flags_live]
)
def test_version_flags_do_not_broadcast_releases(
    spark, sample, tmp_path, configure, job
):
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": -1})
    with measured(spark, tmp_path) as metrics:
        job(spark, sample).collect()
    assert metrics.broadcasts == 0
