"""DuckDB SQL queries that reproduce the results of the editing jobs."""

from taxaloom.plans.sql import IS_CORE, ROW_NO, SSP_REQUIRED


def _trim_to_null_sql(cell: str) -> str:
    return f"nullif(trim(r.{cell}, ' '), '')"


def _parse_integer_sql(cell: str) -> str:
    return f"if(regexp_full_match({_trim_to_null_sql(cell)}, '-?[0-9]{{1,18}}'), try_cast({_trim_to_null_sql(cell)} AS BIGINT), NULL)"


def _name_if_invalid_sql(cell: str) -> str:
    return f"if({_trim_to_null_sql(cell)} IS NOT NULL AND {_parse_integer_sql(cell)} IS NULL, '{cell}', NULL)"


_INTEGER_COLUMNS = ("taxon_sort_target", "is_ultrataxon", "sp_id", "rli_2020")
_TEXT_COLUMNS = ("taxon_id", "taxon_name", "taxon_scientific_name")

_TYPED_REQUESTS_CTE = f"""typed AS (
    SELECT request_id, batch_id, edit_kind,
        {", ".join(f"{_parse_integer_sql(cell)} AS {cell}" for cell in _INTEGER_COLUMNS)},
        {", ".join(f"{_trim_to_null_sql(cell)} AS {cell}" for cell in _TEXT_COLUMNS)},
        nullif(concat_ws(',', {", ".join(map(_name_if_invalid_sql, _INTEGER_COLUMNS))}), '') AS bad_fields
    FROM edit_requests r
)"""

_TARGET_EXISTS = """(
    EXISTS (FROM checklist c WHERE c.taxon_sort = a.taxon_sort_target)
    OR EXISTS (FROM adds e WHERE e.batch_id = a.batch_id AND e.request_id < a.request_id
               AND e.taxon_sort_target + 1 = a.taxon_sort_target))"""

_MAX_SPECIES_NUMBER = """(
    SELECT coalesce(max(sp_id), 5000000000) FROM checklist WHERE sp_id BETWEEN 5000000001 AND 7999999999)"""

EDIT_BATCH_READ = f"""
WITH {_TYPED_REQUESTS_CTE}
SELECT request_id, batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY request_id) AS batch_row,
    * EXCLUDE (request_id, batch_id), count(bad_fields) OVER (PARTITION BY batch_id) = 0 AS batch_readable
FROM typed
"""

ADD_TAXA_DRY_RUN = f"""
WITH {_TYPED_REQUESTS_CTE},
adds AS (FROM typed WHERE edit_kind = 'add'),
checked AS (
    SELECT request_id, batch_id, CASE
        WHEN bad_fields IS NOT NULL THEN 'bad_integer'
        WHEN taxon_sort_target IS NULL OR is_ultrataxon IS NULL THEN 'missing_required'
        WHEN is_ultrataxon NOT IN (0, 1) THEN 'bad_flag'
        WHEN is_ultrataxon = 0 AND taxon_id IS NULL THEN 'id_required'
        WHEN NOT {_TARGET_EXISTS} THEN 'unknown_target'
        WHEN taxon_id IN (SELECT taxon_id FROM checklist) OR EXISTS (
            FROM adds e WHERE e.batch_id = a.batch_id AND e.request_id < a.request_id AND e.taxon_id = a.taxon_id
        ) THEN 'id_exists'
        WHEN sp_id NOT BETWEEN 1 AND 9999999999 THEN 'bad_sp_id'
    END AS fault
    FROM adds a
)
SELECT request_id, batch_id,
    if(count(fault) OVER earlier > 0, 'not_examined', coalesce(fault, 'ok')) AS verdict,
    count(fault) OVER (PARTITION BY batch_id) = 0 AS batch_ok
FROM checked
WINDOW earlier AS (PARTITION BY batch_id ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

ALLOCATE_SPECIES_IDS = f"""
WITH asks AS (
    SELECT request_id, {_trim_to_null_sql("taxon_id")} AS given_id, {_trim_to_null_sql("is_ultrataxon")} = '1' AS ultrataxon,
        CASE WHEN regexp_full_match({_trim_to_null_sql("sp_id")}, '[0-9]{{1,18}}') THEN {_parse_integer_sql("sp_id")}
            WHEN {_trim_to_null_sql("sp_id")} IS NOT NULL THEN -1 END AS given
    FROM edit_requests r WHERE edit_kind = 'add'
), counted AS (
    SELECT *, list_reduce(
        list_prepend({_MAX_SPECIES_NUMBER}, list(given) OVER (ORDER BY request_id)),
        lambda top, n: CASE WHEN n IS NULL THEN top + 1 WHEN n < 8000000000 THEN greatest(top, n) ELSE top END
    ) AS counter
    FROM asks
)
SELECT request_id, nullif(coalesce(given, if(counter < 8000000000, counter, NULL)), -1) AS sp_id,
    coalesce(given_id, if(ultrataxon, 'u' || sp_id, NULL)) AS taxon_id,
    CASE WHEN given = -1 THEN 'invalid' WHEN given IS NOT NULL THEN 'given'
        WHEN sp_id IS NULL THEN 'exhausted' ELSE 'allocated' END AS outcome
FROM counted
"""

DELETE_TAXA = f"""
WITH removed AS (
    FROM checklist WHERE taxon_sort IS NOT NULL
    AND taxon_id IN (SELECT trim(taxon_id, ' ') FROM edit_requests WHERE edit_kind = 'delete')
)
SELECT taxon_id, c.taxon_sort AS old_sort,
    c.taxon_sort - (SELECT count(DISTINCT r.taxon_sort) FROM removed r WHERE r.taxon_sort < c.taxon_sort)
        AS taxon_sort,
    {SSP_REQUIRED} AS ssp_required
FROM checklist c ANTI JOIN removed USING (taxon_id)
"""

DERIVED_FLAGS_REFRESH = f"SELECT taxon_id, sp_id, {IS_CORE} AS is_core, {SSP_REQUIRED} AS ssp_required FROM checklist"

SHIFT_SORT_BLOCK = """
SELECT *, new_sort IS NOT NULL AND count(*) OVER (PARTITION BY new_sort) > 1 AS collides
FROM (
    SELECT taxon_id, taxon_sort AS old_sort,
        taxon_sort + if(taxon_sort >= 100 AND sp_id <> 513 AND sp_id <= 5000000000, 1, 0) AS new_sort
    FROM checklist
)
"""

SORT_RESEQUENCE = f"""
SELECT taxon_id, taxon_sort AS old_sort, {ROW_NO} AS new_sort, CASE
    WHEN taxon_sort IS NULL THEN 'missing'
    WHEN count(*) OVER (PARTITION BY taxon_sort) > 1 THEN 'repeated'
    WHEN taxon_sort > 1 AND NOT EXISTS (FROM checklist o WHERE o.taxon_sort = c.taxon_sort - 1) THEN 'after_gap'
END AS fault
FROM checklist c
"""

TRIM_LIST_TEXT = """
WITH cells AS (
    SELECT 'checklist' AS table_name, taxon_id AS row_key, column_name, old_value
    FROM checklist UNPIVOT (old_value FOR column_name IN (
        taxon_name, taxon_scientific_name, family_name, family_scientific_name, t_order, taxon_level, population,
        global_change_note))
    UNION ALL
    SELECT 'global_list', line_no::VARCHAR, column_name, old_value
    FROM global_list UNPIVOT (old_value FOR column_name IN (
        english_name, scientific_name, taxonomic_family, taxonomic_order, taxon_rank, national_population))
)
SELECT *, trim(old_value, ' ') AS new_value FROM cells WHERE new_value <> old_value
"""

SUPPLEMENT_BUILD = """
WITH candidates AS (
    FROM checklist WHERE taxon_scientific_name IS NULL
    UNION ALL BY NAME
    FROM checklist_archive ANTI JOIN (FROM checklist WHERE taxon_scientific_name IS NOT NULL) USING (taxon_id)
)
SELECT taxon_id, archived_on, taxon_level, sp_id, taxon_name, taxon_scientific_name, population,
    count(*) OVER (PARTITION BY taxon_id) AS candidates
FROM candidates
QUALIFY row_number() OVER (PARTITION BY taxon_id ORDER BY archived_on DESC NULLS FIRST) = 1
"""
