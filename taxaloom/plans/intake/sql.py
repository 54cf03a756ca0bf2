"""DuckDB SQL reference queries for the intake jobs."""

_INTEGER_COLUMNS = "is_ultrataxon, is_coastal, rli_1990, rli_2000, rli_2010, rli_2020, rli_required, supplementary"


def _parse_integer_sql(column: str, sql_type: str) -> str:
    return f"if(regexp_full_match(trim({column}, ' '), '-?[0-9]+'), try_cast(trim({column}, ' ') AS {sql_type}), NULL)"


def _any_invalid_integer_sql(columns: str, sql_type: str) -> str:
    return f"len([c FOR c IN [{columns}] IF trim(c, ' ') <> '' AND {_parse_integer_sql('c', sql_type)} IS NULL]) > 0"


_VALIDATED_SHEET_CTE = rf"""
checked AS (
    SELECT sheet_row, nullif(trim(s.taxon_id, ' '), '') AS id, taxon_name, taxon_scientific_name, population,
        {_parse_integer_sql("s.taxon_sort", "BIGINT")} AS taxon_sort,
        {_parse_integer_sql("s.sp_id", "BIGINT")} AS sp_id,
        {_parse_integer_sql("s.is_coastal", "INT")} AS coastal,
        {_parse_integer_sql("s.rli_2020", "INT")} AS status,
        CASE
            WHEN id IS NULL OR length(id) > 20 THEN 'bad_id'
            WHEN {_any_invalid_integer_sql("s.taxon_sort, s.sp_id", "BIGINT")} OR {_any_invalid_integer_sql(_INTEGER_COLUMNS, "INT")}
                OR NOT regexp_full_match(global_change, ' *([0-9]+(\.[0-9]+)?)? *') THEN 'bad_number'
            WHEN coastal NOT IN (1, 2)
                OR NOT regexp_full_match(global_change, ' *(0*[01](\.0+)?|0+\.50*)? *') THEN 'bad_code'
        END AS fault
    FROM edited_sheet s
), judged AS (
    SELECT *, coalesce(
        fault, if(sheet_row = min(sheet_row) OVER (PARTITION BY id, fault), 'staged', 'duplicate_id')) AS verdict
    FROM checked
)"""

SHEET_INGEST_STAGING = f"""
WITH {_VALIDATED_SHEET_CTE}
SELECT sheet_row, verdict, id AS taxon_id, taxon_sort, sp_id, taxon_name, coastal AS is_coastal, status AS rli_2020
FROM judged
"""

ARCHIVE_AND_REPLACE = f"""
WITH {_VALIDATED_SHEET_CTE},
former AS (
    SELECT taxon_id, taxon_sort, sp_id, taxon_name, taxon_scientific_name, population, rli_2020 FROM checklist
), winners AS (
    SELECT id, taxon_sort, sp_id, taxon_name, taxon_scientific_name, population, status
    FROM judged WHERE verdict = 'staged'
)
SELECT 'checklist_20260317' AS store, * FROM former
UNION ALL SELECT 'checklist', * FROM winners
UNION ALL SELECT 'checklist', * FROM former WHERE NOT EXISTS (FROM winners)
"""


def _column_profile_sql(table: str) -> str:
    return f"""(
        SELECT column_name, row_number() OVER ()::INT AS place, filled
        FROM (SELECT count(COLUMNS(*)) FROM {table}) UNPIVOT (filled FOR column_name IN (COLUMNS(*))))"""


REPLACEMENT_VALIDATE = f"""
SELECT column_name, l.place AS live_position, s.place AS sheet_position,
    l.filled AS live_filled, s.filled AS sheet_filled,
    (SELECT count(*) FROM checklist) AS live_rows, (SELECT count(*) FROM edited_sheet) AS sheet_rows,
    bool_and(l.place IS NOT DISTINCT FROM s.place) OVER () AS columns_ok
FROM {_column_profile_sql("checklist")} l
FULL JOIN {_column_profile_sql("(SELECT * EXCLUDE (sheet_row) FROM edited_sheet)")} s USING (column_name)
"""

_PREVIEWED_COLUMNS = "taxon_sort, taxon_level, sp_id, taxon_name, taxon_scientific_name, population, bird_group, rli_2020"

SHEET_CHANGE_PREVIEW = f"""
WITH sheet AS (
    SELECT trim(taxon_id, ' ') AS id, {_PREVIEWED_COLUMNS} FROM edited_sheet WHERE id <> ''
    QUALIFY sheet_row = min(sheet_row) OVER (PARTITION BY id)
), live AS (
    SELECT COLUMNS(*)::VARCHAR FROM (SELECT taxon_id AS id, {_PREVIEWED_COLUMNS} FROM checklist)
)
SELECT id AS taxon_id, 'changed' AS change_kind, column_name, old_value, new_value
FROM (FROM live UNPIVOT INCLUDE NULLS (old_value FOR column_name IN ({_PREVIEWED_COLUMNS})))
JOIN (FROM sheet UNPIVOT INCLUDE NULLS (new_value FOR column_name IN ({_PREVIEWED_COLUMNS}))) USING (id, column_name)
WHERE old_value IS DISTINCT FROM new_value
UNION ALL SELECT id, 'added', NULL, NULL, NULL FROM sheet ANTI JOIN live USING (id)
UNION ALL SELECT id, 'removed', NULL, NULL, NULL FROM live ANTI JOIN sheet USING (id)
"""

GLOBAL_LIST_IMPORT = rf"""
WITH imported AS (SELECT * EXCLUDE (line_no) FROM global_list)
SELECT place AS column_no, column_name AS source_name,
    CASE column_name
        WHEN 'sequence_no' THEN 'taxon_sort' WHEN 'taxon_rank' THEN 'taxon_level'
        WHEN 'english_name' THEN 'taxon_name' WHEN 'scientific_name' THEN 'taxon_scientific_name'
        WHEN 'taxonomic_order' THEN 't_order' WHEN 'taxonomic_family' THEN 'family_scientific_name'
        WHEN 'national_population' THEN 'population'
        ELSE regexp_replace(column_name, '^unnamed_', 'extra_unnamed_')
    END AS target_name,
    CASE
        WHEN count(*) FILTER (regexp_full_match(cell, '-?[0-9]{{1,18}}')) = (SELECT count(*) FROM imported)
            THEN 'integer'
        WHEN count(*) FILTER (NOT regexp_full_match(cell, '(-?[0-9]+(\.[0-9]+)?)?')) = 0 THEN 'numeric'
        ELSE 'text'
    END AS inferred_type,
    count(*) FILTER (cell <> '') AS filled_cells, (SELECT count(*) FROM imported) AS imported_rows
FROM {_column_profile_sql("imported")}
LEFT JOIN (FROM imported UNPIVOT (cell FOR column_name IN (COLUMNS(*)))) USING (column_name)
GROUP BY place, column_name
"""

LIST_CSV_DUMP = "SELECT * FROM checklist"
