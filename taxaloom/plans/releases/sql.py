"""DuckDB SQL reference queries for the release jobs."""

_IDENTIFIERS = {"id": "taxon_id", "name": "taxon_name", "sci": "taxon_scientific_name"}
_FLAG_NAMES = (
    "id_diff_sci",
    "id_diff_name",
    "name_diff_id",
    "name_diff_sci",
    "sci_diff_id",
    "sci_diff_name",
)


def _diff_flag_sql(name: str) -> str:
    join_key, match_col = (_IDENTIFIERS[alias] for alias in name.split("_diff_"))
    return f"if({match_col} IN (SELECT {match_col} FROM oldest ANTI JOIN checklist USING ({join_key})), 1, NULL) AS {name}"


_FLAGS = ", ".join(map(_diff_flag_sql, _FLAG_NAMES))

_OLDEST_SNAPSHOT_CTE = "oldest AS (FROM checklist_archive WHERE archived_on = (SELECT min(archived_on) FROM checklist_archive))"

_LIVE_VERSION = "(SELECT count(DISTINCT archived_on) + 1 FROM checklist_archive)::INT"
_TRACKED_COLUMNS = (
    "sp_id, taxon_level, taxon_name, taxon_scientific_name, population, rli_2020"
)

_VERSIONS_CTE = f"""versions AS (
    SELECT dense_rank() OVER (ORDER BY archived_on)::INT AS v, archived_on, taxon_id, {_TRACKED_COLUMNS} FROM checklist_archive
    UNION ALL SELECT {_LIVE_VERSION}, NULL, taxon_id, {_TRACKED_COLUMNS} FROM checklist
)"""

VERSION_FLAGS_LIVE = f"""
WITH {_OLDEST_SNAPSHOT_CTE}
SELECT taxon_id, {_FLAGS}, (
    SELECT 1 FROM oldest o
    WHERE o.taxon_id = c.taxon_id AND o.taxon_scientific_name IS DISTINCT FROM c.taxon_scientific_name
) AS sci_changed
FROM checklist c
"""

VERSION_FLAGS_OLD = f"WITH {_OLDEST_SNAPSHOT_CTE} SELECT taxon_id, {_FLAGS} FROM oldest"

VERSION_FLAG_TOTALS = f"""
WITH {_OLDEST_SNAPSHOT_CTE}
SELECT 'live' AS side, sum(COLUMNS(*))::BIGINT FROM (SELECT {_FLAGS} FROM checklist)
UNION ALL SELECT 'old', sum(COLUMNS(*))::BIGINT FROM (SELECT {_FLAGS} FROM oldest)
"""

VERSION_ROW_DIFF = f"""
WITH {_OLDEST_SNAPSHOT_CTE}
SELECT side, taxon_id, taxon_sort, taxon_level, sp_id, taxon_name, taxon_scientific_name,
    count(*) OVER (PARTITION BY taxon_id) = 2 AS id_on_other_side
FROM (SELECT 'live' AS side, * FROM checklist UNION ALL BY NAME SELECT 'old' AS side, * FROM oldest)
QUALIFY count(*) OVER (PARTITION BY sp_id, taxon_id, taxon_name, taxon_scientific_name) = 1
"""

VERSION_SIDE_BY_SIDE = f"""
WITH {_OLDEST_SNAPSHOT_CTE}
SELECT taxon_id, CASE
        WHEN o.taxon_id IS NULL THEN 'added' WHEN c.taxon_id IS NULL THEN 'dropped'
        WHEN o.taxon_name IS DISTINCT FROM c.taxon_name
            OR o.taxon_scientific_name IS DISTINCT FROM c.taxon_scientific_name THEN 'renamed'
        ELSE 'kept' END AS outcome,
    o.taxon_name AS old_name, c.taxon_name AS live_name,
    o.taxon_scientific_name AS old_scientific_name, c.taxon_scientific_name AS live_scientific_name
FROM oldest o FULL JOIN checklist c USING (taxon_id)
"""

RELEASE_SNAPSHOT = """
SELECT archived_on, count(*) AS taxa
FROM (
    SELECT archived_on FROM checklist_archive
    UNION ALL SELECT DATE '2026-03-17' AS day FROM checklist
    WHERE day NOT IN (SELECT archived_on FROM checklist_archive)
)
GROUP BY archived_on
"""

_CHANGED_COLUMNS = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in sorted(_TRACKED_COLUMNS.split(", "))
)

RELEASE_CHANGE_FEED = f"""
WITH {_VERSIONS_CTE}
SELECT coalesce(b.v, a.v + 1) AS version_no, coalesce(a.taxon_id, b.taxon_id) AS taxon_id,
    CASE WHEN a.v IS NULL THEN 'insert' WHEN b.v IS NULL THEN 'delete' ELSE 'update' END AS operation,
    if(operation = 'update', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns,
    a.taxon_name AS old_name, b.taxon_name AS new_name
FROM (FROM versions WHERE archived_on IS NOT NULL) a
FULL JOIN (FROM versions WHERE v > 1) b ON a.taxon_id = b.taxon_id AND a.v + 1 = b.v
WHERE changed_columns IS DISTINCT FROM ''
"""

TAXON_HISTORY = f"""
WITH {_VERSIONS_CTE}
SELECT taxon_id, min(v) AS first_version, max(v) AS last_version, bool_or(archived_on IS NULL) AS is_current, {_TRACKED_COLUMNS}
FROM (SELECT *, v - row_number() OVER (PARTITION BY taxon_id, {_TRACKED_COLUMNS} ORDER BY v) AS run FROM versions)
GROUP BY taxon_id, run, {_TRACKED_COLUMNS}
"""

_SUCCESSOR_SUBQUERIES = ", ".join(
    f"(SELECT min(b.taxon_id) FROM versions b WHERE b.v = a.v + 1 AND b.{join_key} = a.{join_key})"
    for join_key in ("taxon_id", "taxon_scientific_name", "taxon_name")
)

TAXON_LINEAGE = f"""
WITH RECURSIVE {_VERSIONS_CTE},
steps AS (SELECT v, taxon_id AS id, coalesce({_SUCCESSOR_SUBQUERIES}) AS successor FROM versions a),
walk AS (
    SELECT taxon_id, archived_on, taxon_id AS id, v, 0 AS changes FROM versions WHERE archived_on IS NOT NULL
    UNION ALL
    SELECT taxon_id, archived_on, successor, v + 1, changes + (successor <> id)::INT
    FROM walk JOIN steps USING (v, id) WHERE successor IS NOT NULL
)
SELECT taxon_id, archived_on, max(id) FILTER (v = {_LIVE_VERSION}) AS live_taxon_id,
    max(v) AS last_version, max(changes) AS id_changes
FROM walk GROUP BY taxon_id, archived_on
"""

DEPENDENT_REKEY = """
WITH used AS (
    SELECT 'covariates' AS table_name, taxon_id_cov AS taxon_id FROM covariates
    UNION ALL SELECT 'range_map', taxon_id FROM range_map WHERE taxon_id IS NOT NULL
    UNION ALL SELECT 'sensitive_details', taxon_id FROM sensitive_details
    UNION ALL SELECT 'portal_taxa', taxon_id FROM portal_taxa
), last_seen AS (
    SELECT taxon_id, archived_on,
        (SELECT min(taxon_id) FROM checklist c WHERE c.taxon_scientific_name = a.taxon_scientific_name) AS scientific,
        (SELECT min(taxon_id) FROM checklist c WHERE c.taxon_name = a.taxon_name) AS common
    FROM checklist_archive a QUALIFY archived_on = max(archived_on) OVER (PARTITION BY taxon_id)
)
SELECT table_name, taxon_id AS old_id, coalesce(scientific, common) AS new_id,
    CASE WHEN archived_on IS NULL THEN 'never_listed' WHEN scientific IS NOT NULL THEN 'scientific_name'
        WHEN common IS NOT NULL THEN 'common_name' ELSE 'unresolved' END AS via,
    count(*) AS affected_rows
FROM used ANTI JOIN checklist USING (taxon_id) LEFT JOIN last_seen USING (taxon_id)
GROUP BY ALL
"""

DEPENDENT_REKEY_APPLY = f"""
SELECT *, CASE table_name
    WHEN 'covariates' THEN count(*) OVER rivals = 1 AND new_id NOT IN (SELECT taxon_id_cov FROM covariates)
    WHEN 'sensitive_details' THEN count(*) OVER rivals = 1 AND new_id NOT IN (SELECT taxon_id FROM sensitive_details)
    ELSE true END AS applied
FROM ({DEPENDENT_REKEY}) WHERE new_id IS NOT NULL
WINDOW rivals AS (PARTITION BY table_name, new_id)
"""

SYNONYM_CLUSTERS = """
WITH RECURSIVE named(id, common, scientific) AS (
    SELECT taxon_id, taxon_name, taxon_scientific_name FROM checklist
    UNION ALL SELECT taxon_id, taxon_name, taxon_scientific_name FROM checklist_archive
    UNION ALL SELECT taxon_id, common_name, scientific_name FROM portal_taxa
), links AS (
    SELECT DISTINCT id, kind, nullif(trim(name, ' '), '') AS link
    FROM named UNPIVOT (name FOR kind IN (common, scientific))
), reach(id, other) AS (
    SELECT id, id FROM named
    UNION SELECT reach.id, b.id FROM reach JOIN links a ON a.id = other JOIN links b USING (kind, link)
)
SELECT id AS taxon_id, min(other) AS cluster_id, count(*) AS cluster_size, count(checklist.taxon_id) AS live_ids
FROM reach LEFT JOIN checklist ON checklist.taxon_id = other GROUP BY id
"""
