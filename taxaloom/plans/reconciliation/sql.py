"""DuckDB SQL equivalents of the reconciliation jobs."""

from taxaloom.plans.sql import CHANGE_STATUS, STATUSES

_WHITESPACE_PATTERN = r"[\t-\r\x85\p{Z}]"


def _with_clean_id(table: str) -> str:
    return f"""(
        SELECT *, regexp_replace(taxon_id, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') AS id FROM {table}
        WHERE lower(id) NOT IN ('', 'nan', 'none', 'null'))"""


_DEDUPLICATED_SOURCES_CTE = f"""
outside AS (
    SELECT id, english_name, scientific_name FROM {_with_clean_id("global_list")}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
), own AS (
    SELECT id, taxon_name, taxon_scientific_name FROM {_with_clean_id("checklist")}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY taxon_sort NULLS LAST, taxon_id) = 1
)"""

KEYED_FIRST_ROWS = f"""
WITH keyed AS {_with_clean_id("global_list")},
variants AS (SELECT id, count(*) AS n FROM (SELECT DISTINCT * EXCLUDE (line_no) FROM keyed) GROUP BY id)
SELECT id AS taxon_id, line_no, english_name, scientific_name, count(*) OVER (PARTITION BY id) AS copies,
    n > 1 AS conflicting
FROM keyed JOIN variants USING (id) QUALIFY line_no = min(line_no) OVER (PARTITION BY id)
"""

UNMATCHED_TAXON_IDS = f"""
WITH {_DEDUPLICATED_SOURCES_CTE}
SELECT 'global_only' AS side, id AS taxon_id, english_name AS common_name, scientific_name
FROM outside ANTI JOIN own USING (id)
UNION ALL SELECT 'checklist_only', * FROM own ANTI JOIN outside USING (id)
"""

UNMATCHED_ID_SUMMARY = f"""
WITH {_DEDUPLICATED_SOURCES_CTE}
SELECT count(g.id) AS global_ids, count(c.id) AS checklist_ids, count(g.id || c.id) AS in_both,
    global_ids - in_both AS global_only, checklist_ids - in_both AS checklist_only,
    array_to_string((list(g.id ORDER BY g.id) FILTER (c.id IS NULL))[:20], ', ') AS global_sample,
    array_to_string((list(c.id ORDER BY c.id) FILTER (g.id IS NULL))[:20], ', ') AS checklist_sample
FROM outside g FULL JOIN own c ON g.id = c.id
"""

NON_BREEDING_FLAG = """
WITH entries AS (SELECT *, coalesce(non_breeding_only = '1', false) AS flagged FROM global_list)
SELECT taxon_id, nullif(coalesce(common, scientific), false) AS non_breeding,
    CASE WHEN common IS NOT NULL THEN 'taxon_name' WHEN scientific IS NOT NULL THEN 'taxon_scientific_name' END
        AS matched_on
FROM (
    SELECT taxon_id, (SELECT bool_or(flagged) FROM entries WHERE english_name = taxon_name) AS common,
        (SELECT bool_or(flagged) FROM entries WHERE scientific_name = taxon_scientific_name) AS scientific
    FROM checklist
)
"""

GLOBAL_STATUS_MATCH = f"""
SELECT c.taxon_id, line_no, {CHANGE_STATUS} AS change_status, description AS status_2020,
    national_status AS global_status, coalesce(description = national_status, true) AS status_match
FROM checklist c LEFT JOIN {STATUSES} ON code_id = rli_2020::VARCHAR
LEFT JOIN global_list ON trim(scientific_name, ' ') = trim(taxon_scientific_name, ' ')
"""

UNMATCHED_IN_GLOBAL_LIST = """
SELECT taxon_id, taxon_sort, taxon_name, taxon_scientific_name,
    NOT EXISTS (FROM global_list WHERE trim(english_name, ' ') = trim(taxon_name, ' ')) AS unmatched_on_both
FROM checklist ANTI JOIN global_list ON trim(scientific_name, ' ') = trim(taxon_scientific_name, ' ')
"""

RECOGNISED_REFERENCE_LOOKUP = """
SELECT c.taxon_id, taxon_sort, taxon_scientific_name, line_no, sequence_no, english_name, world_status
FROM checklist c
LEFT JOIN (FROM global_list WHERE recognised IS DISTINCT FROM 'NR') ON scientific_name = taxon_scientific_name
"""

PORTAL_NAME_DELTAS = """
SELECT DISTINCT sp_id, taxon_name, taxon_scientific_name, common_name, scientific_name,
    coalesce(taxon_name <> common_name, false) AS name_differs,
    coalesce(taxon_scientific_name <> scientific_name, false) AS scientific_differs
FROM checklist JOIN portal_taxa USING (sp_id)
WHERE taxon_level = 'sp' AND source_table = 'species' AND (name_differs OR scientific_differs)
"""

PORTAL_SIDE_BY_SIDE = """
SELECT taxon_id, c.sp_id, taxon_name, taxon_scientific_name, portal_id, p.sp_id AS portal_sp_id,
    common_name AS portal_common_name, scientific_name AS portal_scientific_name,
    if(source_table = 'species', p.is_ultrataxon, NULL) AS portal_is_ultrataxon
FROM checklist c LEFT JOIN (FROM portal_taxa WHERE source_table IN ('species', 'subspecies')) p USING (taxon_id)
"""

SOURCE_INTEGRATION = """
SELECT taxon_id, taxon_sort, taxon_level, taxon_name, population, change_class,
    line_no, g.scientific_name AS global_scientific_name, differs, reviewer_change,
    portal_id, change_needed, change_type, implemented
FROM checklist LEFT JOIN global_list g USING (taxon_id) LEFT JOIN portal_taxa USING (taxon_id)
"""

CHANGED_TAXA_REVIEW = """
WITH pairs AS (FROM checklist LEFT JOIN global_list USING (taxon_id) WHERE population <> 'Vagrant')
SELECT worklist, taxon_id, line_no, taxon_name, change_class, differs, reviewer_change
FROM (
    SELECT 'any_source' AS worklist, * FROM pairs
    WHERE taxon_level = 'sp' AND coalesce(change_class, reviewer_change, differs) IS NOT NULL
    UNION ALL SELECT 'reviewer_only', * FROM pairs WHERE reviewer_change IS NOT NULL AND differs IS NULL
)
"""

_RATINGS = ("details_general", "details_breeding", "portal_general", "portal_breeding")


def _code(rating: str) -> str:
    lookup_name = f"{rating.partition('_')[0]}_sensitivity"
    return f"(SELECT code FROM lookup_codes WHERE lookup_name = '{lookup_name}' AND code_id = {rating}_id::VARCHAR)"


def _value(rating: str) -> str:
    return rf"if(regexp_full_match({rating}_code, '[0-9]+(\.[0-9]+)?'), try_cast({rating}_code AS DOUBLE), NULL)"


_RATING_PAIRS_CTE = f"""
ids AS (
    SELECT taxon_id, portal_id, sensitivity_id AS portal_general_id, breeding_sensitivity_id AS portal_breeding_id,
        regexp_replace(ds_category, '[^0-9]', '', 'g') AS digits,
        if(length(digits) <= 9 AND digits = ds_category, try_cast(digits AS INT), NULL) AS details_general_id,
        if(length(digits) <= 9 AND regexp_matches(ds_category, '[bB]'), try_cast(digits AS INT), NULL)
            AS details_breeding_id
    FROM sensitive_details FULL JOIN portal_taxa USING (taxon_id)
), coded AS (SELECT *, {", ".join(f"{_code(rating)} AS {rating}_code" for rating in _RATINGS)} FROM ids),
pairs AS (SELECT *, {", ".join(f"{_value(rating)} AS {rating}_value" for rating in _RATINGS)} FROM coded)"""


def _overall_verdict_sql(suffix: str) -> str:
    return f"""CASE
        WHEN coalesce(portal_general_{suffix}, portal_breeding_{suffix}) IS NULL THEN 'Not in portal'
        WHEN coalesce(details_general_{suffix}, details_breeding_{suffix}) IS NULL THEN 'Not in details'
        ELSE 'Has differences' END"""


def _compare_by_value_sql(suffix: str) -> str:
    return f"""CASE
        WHEN details_{suffix} IS NOT DISTINCT FROM portal_{suffix} THEN 'Equal'
        WHEN details_{suffix} > portal_{suffix} THEN 'Higher in details'
        WHEN details_{suffix} < portal_{suffix} THEN 'Higher in portal'
        ELSE 'Present in ' || if(portal_{suffix} IS NULL, 'details', 'portal') || ' only' END"""


def _compare_by_code_sql(season: str) -> str:
    return f"""CASE
        WHEN details_{season}_value + portal_{season}_value IS NOT NULL THEN {_compare_by_value_sql(f"{season}_value")}
        WHEN details_{season}_code = portal_{season}_code THEN 'Equal (string match)'
        ELSE coalesce('String mismatch: ' || details_{season}_code || ' vs ' || portal_{season}_code,
            {_compare_by_value_sql(f"{season}_code")}) END"""


_MISMATCH_CONDITION = "NOT (starts_with(general_verdict, 'Equal') AND starts_with(breeding_verdict, 'Equal'))"

SENSITIVITY_COMPARE_IDS = f"""
WITH {_RATING_PAIRS_CTE}
SELECT taxon_id, portal_id, {_overall_verdict_sql("id")} AS overall,
    {_compare_by_value_sql("general_id")} AS general_verdict, {_compare_by_value_sql("breeding_id")} AS breeding_verdict,
    {", ".join(f"coalesce({rating}_code, '') || ' (' || {rating}_id || ')' AS {rating}" for rating in _RATINGS)}
FROM pairs WHERE {_MISMATCH_CONDITION}
"""

SENSITIVITY_COMPARE_NUMERIC = f"""
WITH {_RATING_PAIRS_CTE}
SELECT taxon_id, portal_id, {_overall_verdict_sql("value")} AS overall,
    {_compare_by_value_sql("general_value")} AS general_verdict, {_compare_by_value_sql("breeding_value")} AS breeding_verdict,
    {", ".join(f"{rating}_value AS {rating}" for rating in _RATINGS)}
FROM pairs WHERE {_MISMATCH_CONDITION}
"""

SENSITIVITY_RECONCILE = f"""
WITH {_RATING_PAIRS_CTE}
SELECT taxon_id, portal_id, {_overall_verdict_sql("id")} AS overall,
    {_compare_by_code_sql("general")} AS general_verdict, {_compare_by_code_sql("breeding")} AS breeding_verdict
FROM pairs WHERE {_MISMATCH_CONDITION}
"""
