"""Compare each job that can be expressed in SQL with its reference query."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from taxaloom.cli import discover_jobs
from taxaloom.plans.atlas import matching, worklists
from taxaloom.plans.atlas import sql as atlas_sql
from taxaloom.plans.classification import reviews, summaries
from taxaloom.plans.classification import sql as classification_sql
from taxaloom.plans.editing import additions, deletions, flags, order, requests, tidying
from taxaloom.plans.editing import sql as editing_sql
from taxaloom.plans.intake import dump, global_import, sheet
from taxaloom.plans.intake import sql as intake_sql
from taxaloom.plans.publishing import exports, package, status
from taxaloom.plans.publishing import sql as publishing_sql
from taxaloom.plans.quality import coverage, integrity, report
from taxaloom.plans.quality import sql as quality_sql
from taxaloom.plans.ranges import covariates, maps
from taxaloom.plans.ranges import sql as ranges_sql
from taxaloom.plans.reconciliation import (
    assessments,
    by_id,
    by_name,
    portal,
    sensitivity,
)
from taxaloom.plans.reconciliation import sql as reconciliation_sql
from taxaloom.plans.releases import differences, history, identity
from taxaloom.plans.releases import sql as releases_sql
from taxaloom.streaming import atlas, curation
from taxaloom.streaming import sql as streaming_sql
from tests.support import UNSCALABLE_PLAN_PATTERN, assert_equals_sql, get_executed_plan

SQL_BY_JOB = {
    matching.atlas_name_match: atlas_sql.ATLAS_NAME_MATCH,
    matching.match_rate_by_family: atlas_sql.MATCH_RATE_BY_FAMILY,
    matching.match_pass_rollup: atlas_sql.MATCH_PASS_ROLLUP,
    matching.species_record_rollup: atlas_sql.SPECIES_RECORD_ROLLUP,
    matching.records_as_of_release: atlas_sql.RECORDS_AS_OF_RELEASE,
    worklists.unmatched_name_worklist: atlas_sql.UNMATCHED_NAME_WORKLIST,
    reviews.classification_merge: classification_sql.CLASSIFICATION_MERGE,
    summaries.change_class_report: classification_sql.CHANGE_CLASS_REPORT,
    summaries.change_totals: classification_sql.CHANGE_TOTALS,
    summaries.class_share_summary: classification_sql.CLASS_SHARE_SUMMARY,
    summaries.class_by_level: classification_sql.CLASS_BY_LEVEL,
    summaries.class_frequency_by_level: classification_sql.CLASS_FREQUENCY_BY_LEVEL,
    summaries.doubly_classified: classification_sql.DOUBLY_CLASSIFIED,
    summaries.review_audit_counts: classification_sql.REVIEW_AUDIT_COUNTS,
    additions.add_taxa_dry_run: editing_sql.ADD_TAXA_DRY_RUN,
    additions.allocate_species_ids: editing_sql.ALLOCATE_SPECIES_IDS,
    deletions.delete_taxa: editing_sql.DELETE_TAXA,
    flags.derived_flags_refresh: editing_sql.DERIVED_FLAGS_REFRESH,
    order.shift_sort_block: editing_sql.SHIFT_SORT_BLOCK,
    order.sort_resequence: editing_sql.SORT_RESEQUENCE,
    requests.edit_batch_read: editing_sql.EDIT_BATCH_READ,
    tidying.trim_list_text: editing_sql.TRIM_LIST_TEXT,
    tidying.supplement_build: editing_sql.SUPPLEMENT_BUILD,
    dump.list_csv_dump: intake_sql.LIST_CSV_DUMP,
    global_import.global_list_import: intake_sql.GLOBAL_LIST_IMPORT,
    sheet.sheet_change_preview: intake_sql.SHEET_CHANGE_PREVIEW,
    sheet.sheet_ingest_staging: intake_sql.SHEET_INGEST_STAGING,
    sheet.replacement_validate: intake_sql.REPLACEMENT_VALIDATE,
    sheet.archive_and_replace: intake_sql.ARCHIVE_AND_REPLACE,
    exports.export_extended_list: publishing_sql.EXPORT_EXTENDED_LIST,
    exports.export_change_table: publishing_sql.EXPORT_CHANGE_TABLE,
    package.publish_data_package: publishing_sql.PUBLISH_DATA_PACKAGE,
    package.publish_change_sidecar: publishing_sql.PUBLISH_CHANGE_SIDECAR,
    package.publish_sql_dump: publishing_sql.PUBLISH_SQL_DUMP,
    status.extant_taxa_by_period: publishing_sql.EXTANT_TAXA_BY_PERIOD,
    status.status_crosstab: publishing_sql.STATUS_CROSSTAB,
    status.red_list_index: publishing_sql.RED_LIST_INDEX,
    coverage.column_completeness: quality_sql.COLUMN_COMPLETENESS,
    coverage.status_coverage: quality_sql.STATUS_COVERAGE,
    coverage.quality_gap_lists: quality_sql.QUALITY_GAP_LISTS,
    integrity.rule_violations: quality_sql.RULE_VIOLATIONS,
    integrity.duplicate_values: quality_sql.DUPLICATE_VALUES,
    integrity.orphan_references: quality_sql.ORPHAN_REFERENCES,
    integrity.taxon_id_parse: quality_sql.TAXON_ID_PARSE,
    integrity.species_group_audit: quality_sql.SPECIES_GROUP_AUDIT,
    report.quality_report: quality_sql.QUALITY_REPORT,
    covariates.covariates_wide_table: ranges_sql.COVARIATES_WIDE_TABLE,
    covariates.coastal_range_merge: ranges_sql.COASTAL_RANGE_MERGE,
    maps.range_inventory: ranges_sql.RANGE_INVENTORY,
    maps.range_changes_required: ranges_sql.RANGE_CHANGES_REQUIRED,
    maps.range_unit_expand: ranges_sql.RANGE_UNIT_EXPAND,
    maps.hybrid_zone_groups: ranges_sql.HYBRID_ZONE_GROUPS,
    assessments.source_integration: reconciliation_sql.SOURCE_INTEGRATION,
    assessments.changed_taxa_review: reconciliation_sql.CHANGED_TAXA_REVIEW,
    by_id.keyed_first_rows: reconciliation_sql.KEYED_FIRST_ROWS,
    by_id.unmatched_taxon_ids: reconciliation_sql.UNMATCHED_TAXON_IDS,
    by_id.unmatched_id_summary: reconciliation_sql.UNMATCHED_ID_SUMMARY,
    by_name.non_breeding_flag: reconciliation_sql.NON_BREEDING_FLAG,
    by_name.global_status_match: reconciliation_sql.GLOBAL_STATUS_MATCH,
    by_name.unmatched_in_global_list: reconciliation_sql.UNMATCHED_IN_GLOBAL_LIST,
    by_name.recognised_reference_lookup: reconciliation_sql.RECOGNISED_REFERENCE_LOOKUP,
    portal.portal_name_deltas: reconciliation_sql.PORTAL_NAME_DELTAS,
    portal.portal_side_by_side: reconciliation_sql.PORTAL_SIDE_BY_SIDE,
    sensitivity.sensitivity_compare_ids: reconciliation_sql.SENSITIVITY_COMPARE_IDS,
    sensitivity.sensitivity_compare_numeric: reconciliation_sql.SENSITIVITY_COMPARE_NUMERIC,
    sensitivity.sensitivity_reconcile: reconciliation_sql.SENSITIVITY_RECONCILE,
    differences.version_flags_live: releases_sql.VERSION_FLAGS_LIVE,
    differences.version_flags_old: releases_sql.VERSION_FLAGS_OLD,
    differences.version_flag_totals: releases_sql.VERSION_FLAG_TOTALS,
    differences.version_row_diff: releases_sql.VERSION_ROW_DIFF,
    differences.version_side_by_side: releases_sql.VERSION_SIDE_BY_SIDE,
    history.release_snapshot: releases_sql.RELEASE_SNAPSHOT,
    history.release_change_feed: releases_sql.RELEASE_CHANGE_FEED,
    history.taxon_history: releases_sql.TAXON_HISTORY,
    history.taxon_lineage: releases_sql.TAXON_LINEAGE,
    identity.dependent_rekey: releases_sql.DEPENDENT_REKEY,
    identity.dependent_rekey_apply: releases_sql.DEPENDENT_REKEY_APPLY,
    identity.synonym_clusters: releases_sql.SYNONYM_CLUSTERS,
    atlas.stream_atlas_match: streaming_sql.STREAM_ATLAS_MATCH,
    atlas.stream_record_upsert: streaming_sql.STREAM_RECORD_UPSERT,
    atlas.stream_new_unmatched_names: streaming_sql.STREAM_NEW_UNMATCHED_NAMES,
    atlas.stream_provider_quality: streaming_sql.STREAM_PROVIDER_QUALITY,
    curation.stream_classification_upsert: streaming_sql.STREAM_CLASSIFICATION_UPSERT,
}

# These jobs are tested separately against brute-force results, exact counts or held-out labels.
JOBS_WITHOUT_SQL = {
    "add_taxa_commit",
    "approx_list_overlap",
    "approx_name_counts",
    "change_class_predict",
    "curation_cycle",
    "edit_audit_trail",
    "fuzzy_name_candidates",
    "learned_name_link",
    "list_change_audit",
    "list_csv_load",
    "package_restore",
    "publish_data_dictionary",
    "species_split_lump_map",
    "stream_edit_apply",
    "write_rules_enforce",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def comparisons(spark, source, request, written_plans_scale):
    """Run the selected comparisons concurrently, since jobs this small leave most cores idle."""

    def check_job(job) -> None:
        result_df = job(spark, source)
        assert_equals_sql(result_df, source, SQL_BY_JOB[job])
        assert not re.findall(UNSCALABLE_PLAN_PATTERN, get_executed_plan(result_df))

    jobs = (
        item.callspec.params["job"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(check_job, job) for job in dict.fromkeys(jobs)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_result_equals_sql(comparisons, job):
    comparisons[job].result()


def test_every_job_has_reference_sql_or_is_exempt():
    assert {job.__name__ for job in SQL_BY_JOB} | JOBS_WITHOUT_SQL == set(
        discover_jobs()
    )
