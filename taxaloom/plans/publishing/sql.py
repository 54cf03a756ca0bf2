"""DuckDB SQL reference queries for the publishing jobs."""

from taxaloom.plans.sql import CHANGE_STATUS, IS_CORE, ROW_NO, SSP_REQUIRED, STATUSES

_CHECKLIST_WITH_STATUS = (
    f"checklist LEFT JOIN {STATUSES} ON code_id = rli_2020::VARCHAR"
)

_CORE_COLUMNS = f"""{ROW_NO} AS row_no, taxon_sort, is_ultrataxon, taxon_level, sp_id, taxon_id, taxon_name,
    taxon_scientific_name, family_name, family_scientific_name, t_order, registry_id, notes, bird_group, population,
    CASE is_coastal WHEN 1 THEN 'Obligate' WHEN 2 THEN 'Facultative' END AS is_coastal,
    rli_1990, rli_2000, rli_2010, rli_2020, description AS rli_status_desc"""

PUBLISH_DATA_PACKAGE = f"SELECT {_CORE_COLUMNS} FROM {_CHECKLIST_WITH_STATUS}"

PUBLISH_CHANGE_SIDECAR = f"""
SELECT {ROW_NO} AS row_no, taxon_id, {CHANGE_STATUS} AS change_status, global_change_note
FROM checklist WHERE global_change IS NOT NULL
"""

PUBLISH_SQL_DUMP = f"""
SELECT 'core_list' AS table_name, count(*) AS inserts FROM checklist
UNION ALL SELECT 'status_lookup', count(*) FROM {STATUSES}
UNION ALL SELECT 'change_sidecar', count(global_change) FROM checklist
"""

EXPORT_EXTENDED_LIST = f"""
SELECT {_CORE_COLUMNS}, global_change, global_change_note, {IS_CORE} AS is_core, {SSP_REQUIRED} AS ssp_required,
    rli_required, citation
FROM {_CHECKLIST_WITH_STATUS}
"""

EXPORT_CHANGE_TABLE = f"""
SELECT {ROW_NO} AS row_no, taxon_id, taxon_name, taxon_scientific_name,
    if(global_change = 1, '', {CHANGE_STATUS}) AS print_status,
    replace(coalesce(global_change_note, ''), chr(10), '<br>') AS display_note,
    description AS status_2020, code_id IS NOT NULL AS assessed
FROM {_CHECKLIST_WITH_STATUS} WHERE global_change IS NOT NULL
"""

EXTANT_TAXA_BY_PERIOD = f"""
SELECT taxon_id, taxon_level, taxon_name, population,
    (SELECT description FROM {STATUSES} WHERE code_id = rli_1990::VARCHAR) AS status_1990,
    (SELECT description FROM {STATUSES} WHERE code_id = rli_2000::VARCHAR) AS status_2000,
    (SELECT description FROM {STATUSES} WHERE code_id = rli_2010::VARCHAR) AS status_2010,
    (SELECT description FROM {STATUSES} WHERE code_id = rli_2020::VARCHAR) AS status_2020
FROM checklist WHERE NOT regexp_matches(coalesce(population, ''), 'Extinct|Failed introduction|Vagrant')
"""

STATUS_CROSSTAB = f"""
SELECT taxon_level, description AS status, count(*) AS taxa,
    (sum(count(*)) OVER (PARTITION BY taxon_level))::BIGINT AS level_taxa
FROM {_CHECKLIST_WITH_STATUS}
WHERE is_ultrataxon = 1 AND population IN ('Non-breeding', 'Extinct, endemic', 'Extinct, Endemic',
    'Extinct (Australia only)', 'Endemic (breeding only)', 'Endemic', 'Australian')
GROUP BY taxon_level, description
"""

RED_LIST_INDEX = """
WITH assessed AS (
    SELECT bird_group, unnest([1990, 2000, 2010, 2020]) AS assessment_year,
        unnest([rli_1990, rli_2000, rli_2010, rli_2020]) AS code,
        unnest([NULL, rli_1990, rli_2000, rli_2010]) AS previous
    FROM checklist
    WHERE is_ultrataxon = 1 AND rli_1990 BETWEEN 0 AND 5 AND rli_2000 BETWEEN 0 AND 5
        AND rli_2010 BETWEEN 0 AND 5 AND rli_2020 BETWEEN 0 AND 5
)
SELECT grouping(bird_group) = 1 AS is_total, bird_group, assessment_year, count(*) AS taxa,
    count(*) FILTER (code BETWEEN 2 AND 4) AS threatened, 1 - sum(code) / (5 * count(*)) AS rli,
    sum((code > previous)::INT)::BIGINT AS worsened, sum((code < previous)::INT)::BIGINT AS improved
FROM assessed GROUP BY assessment_year, ROLLUP (bird_group)
"""
