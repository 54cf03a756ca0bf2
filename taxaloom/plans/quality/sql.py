"""DuckDB reference queries for the data quality jobs."""

from taxaloom.plans.sql import ASCII_SPACE, CHANGE_CLASSES, STATUSES, percent

QUALITY_REPORT = f"""
WITH faults(assessment, n) AS (
    SELECT 'orphan_status', count(rli_2020) FROM checklist ANTI JOIN {STATUSES} ON code_id = rli_2020::VARCHAR
    UNION ALL SELECT 'invalid_coastal', count(*) FROM checklist WHERE is_coastal NOT IN (1, 2)
    UNION ALL SELECT 'invalid_change', count(*) FROM checklist WHERE global_change NOT IN (0, 0.5, 1)
    UNION ALL SELECT 'duplicate_name', count(*) FROM (SELECT 1 FROM checklist GROUP BY taxon_name HAVING count(*) > 1)
    UNION ALL SELECT 'duplicate_id', count(*) FROM (SELECT 1 FROM checklist GROUP BY taxon_id HAVING count(*) > 1)
    UNION ALL SELECT 'duplicate_scientific_name', count(*)
        FROM (SELECT 1 FROM checklist GROUP BY taxon_scientific_name HAVING count(taxon_scientific_name) > 1)
    UNION ALL SELECT 'duplicate_sort', count(*)
        FROM (SELECT 1 FROM checklist GROUP BY taxon_sort HAVING count(taxon_sort) > 1)
), coverage(assessment, pct) AS (
    SELECT 'registry_coverage', {percent("count(registry_id)", "count(*)")} FROM checklist
    UNION ALL SELECT 'status_coverage', {percent("count(rli_2020)", "count(*)")} FROM checklist
)
SELECT *, (SELECT count(*) FROM checklist) AS total_taxa
FROM (
    SELECT assessment, n::DOUBLE AS result, if(n = 0, 'PASS', 'FAIL') AS status FROM faults
    UNION ALL SELECT assessment, pct, if(pct = 100, 'PASS', 'PARTIAL') FROM coverage
)
"""

COLUMN_COMPLETENESS = f"""
SELECT column_name, total_rows, total_rows - filled AS null_rows, {percent("filled", "total_rows")} AS pct_complete
FROM (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM checklist)
UNPIVOT (filled FOR column_name IN (
    sp_id, taxon_level, taxon_scientific_name, family_name, family_scientific_name, t_order, registry_id, bird_group,
    population, is_coastal, rli_1990, rli_2000, rli_2010, rli_2020, global_change, global_change_note))
"""

STATUS_COVERAGE = f"""
SELECT metric, taxa, total_taxa, {percent("taxa", "total_taxa")} AS pct
FROM (
    SELECT count(*) AS total_taxa, count(COLUMNS(*)),
        count(*) - count(coalesce(rli_1990, rli_2000, rli_2010, rli_2020)) AS no_assessment
    FROM checklist
) UNPIVOT (taxa FOR metric IN (registry_id, rli_1990, rli_2000, rli_2010, rli_2020, no_assessment))
"""

QUALITY_GAP_LISTS = """
SELECT gap, taxon_id, row_number() OVER (PARTITION BY gap ORDER BY taxon_sort NULLS LAST, taxon_id) AS row_no,
    taxon_name, taxon_scientific_name, population
FROM (
    SELECT 'no_registry_id' AS gap, * FROM checklist WHERE registry_id IS NULL
    UNION ALL SELECT 'status_required', * FROM checklist WHERE rli_2020 IS NULL AND rli_required = 1
    UNION ALL SELECT 'status_core', * FROM checklist WHERE rli_2020 IS NULL AND is_ultrataxon = 1
        AND NOT contains(population, 'Extinct') AND population NOT IN ('Failed introduction', 'Introduced')
)
"""

DUPLICATE_VALUES = """
SELECT table_name, column_name, duplicate_value, count(*) AS occurrences
FROM (
    SELECT 'checklist' AS table_name, taxon_id, taxon_name, taxon_scientific_name, taxon_sort::VARCHAR AS taxon_sort
    FROM checklist
    UNION ALL SELECT 'edited_sheet', taxon_id, taxon_name, taxon_scientific_name, taxon_sort FROM edited_sheet
) UNPIVOT INCLUDE NULLS (duplicate_value FOR column_name IN (taxon_id, taxon_name, taxon_scientific_name, taxon_sort))
WHERE duplicate_value IS NOT NULL OR column_name IN ('taxon_id', 'taxon_name')
GROUP BY ALL HAVING count(*) > 1
"""

RULE_VIOLATIONS = f"""
SELECT taxon_id, 'coastal_code' AS rule_name FROM checklist WHERE is_coastal NOT IN (1, 2)
UNION ALL SELECT taxon_id, 'change_code' FROM checklist WHERE global_change NOT IN (0, 0.5, 1)
UNION ALL SELECT taxon_id, 'ssp_is_ultrataxon' FROM checklist
    WHERE taxon_level = 'ssp' AND is_ultrataxon IS DISTINCT FROM 1
UNION ALL SELECT taxon_id, 'id_prefix' FROM checklist
    WHERE if(starts_with(taxon_id, 'u'), is_ultrataxon IS DISTINCT FROM 1, is_ultrataxon IS NOT NULL)
UNION ALL SELECT taxon_id, 'name_words' FROM checklist
    WHERE len(regexp_extract_all(taxon_scientific_name, '[^{ASCII_SPACE}]+'))
        <> CASE taxon_level WHEN 'sp' THEN 2 WHEN 'ssp' THEN 3 END
"""

ORPHAN_REFERENCES = f"""
SELECT relation, orphan_value, count(*) AS orphan_rows
FROM (
    SELECT 'checklist.rli_2020' AS relation, rli_2020::VARCHAR AS orphan_value
        FROM checklist ANTI JOIN {STATUSES} ON code_id = rli_2020::VARCHAR
    UNION ALL SELECT 'checklist.change_class', change_class
        FROM checklist ANTI JOIN {CHANGE_CLASSES} ON code_id = change_class
    UNION ALL SELECT 'checklist.change_class_global', change_class_global
        FROM checklist ANTI JOIN {CHANGE_CLASSES} ON code_id = change_class_global
    UNION ALL SELECT 'range_map.taxon_id', taxon_id FROM range_map ANTI JOIN checklist USING (taxon_id)
    UNION ALL SELECT 'covariates.taxon_id_cov', taxon_id_cov
        FROM covariates ANTI JOIN checklist ON taxon_id = taxon_id_cov
    UNION ALL SELECT 'sensitive_details.taxon_id', taxon_id FROM sensitive_details ANTI JOIN checklist USING (taxon_id)
    UNION ALL SELECT 'portal_taxa.taxon_id', taxon_id FROM portal_taxa ANTI JOIN checklist USING (taxon_id)
)
WHERE orphan_value IS NOT NULL GROUP BY ALL
"""

TAXON_ID_PARSE = """
SELECT taxon_id, regexp_full_match(taxon_id, 'u?[0-9]{1,18}[a-z]*') AS well_formed,
    if(well_formed, starts_with(taxon_id, 'u'), NULL) AS has_prefix,
    if(well_formed, try_cast(regexp_extract(taxon_id, '[0-9]+') AS BIGINT), NULL) AS id_number,
    if(well_formed, nullif(regexp_extract(taxon_id, '[a-z]*$'), ''), NULL) AS suffix,
    if(well_formed, id_number IS NOT DISTINCT FROM sp_id, NULL) AS number_agrees,
    has_prefix = (is_ultrataxon IS NOT DISTINCT FROM 1) AS prefix_agrees
FROM checklist
"""

SPECIES_GROUP_AUDIT = """
WITH species AS (
    SELECT sp_id, count(*) AS taxa,
        count(*) FILTER (taxon_level = 'sp') AS species_rows, count(*) FILTER (taxon_level = 'ssp') AS subspecies_rows,
        count(DISTINCT split_part(taxon_scientific_name, ' ', 1) || ' ' || split_part(taxon_scientific_name, ' ', 2))
            FILTER (taxon_scientific_name IS NOT NULL) AS binomials,
        min(taxon_sort) AS first_sort, max(taxon_sort) AS last_sort
    FROM checklist WHERE sp_id IS NOT NULL GROUP BY sp_id
), audited AS (
    SELECT *, (
        SELECT count(*) FROM checklist o
        WHERE o.sp_id IS DISTINCT FROM s.sp_id AND o.taxon_sort > first_sort AND o.taxon_sort < last_sort
    ) AS intruders
    FROM species s
)
SELECT *, species_rows = 1 AND binomials <= 1 AND intruders = 0 AS consistent FROM audited
"""
