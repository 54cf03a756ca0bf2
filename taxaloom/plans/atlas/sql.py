"""DuckDB reference queries for the atlas jobs."""

from taxaloom.plans.sql import ASCII_SPACE

_CLEAN_NAME = rf"""regexp_replace(
    trim(regexp_replace(species_name, '[{ASCII_SPACE}]*\([^)]*\)[{ASCII_SPACE}]*', ' ', 'g'), ' '),
    '[{ASCII_SPACE}]+', ' ', 'g')"""

CURRENT_RECORDS = "(FROM atlas_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY loaded_at DESC) = 1)"


def _binomial(name: str) -> str:
    return f"if({name} IS NULL, NULL, split_part({name}, ' ', 1) || ' ' || split_part({name}, ' ', 2))"


def _first_taxon_by_key(key: str, matched_on: str, predicate: str = "true") -> str:
    return f"""(
        SELECT {key} AS entry_key, first(
            struct_pack(taxon_id, sp_id, taxon_level, matched_on := '{matched_on}')
            ORDER BY taxon_sort NULLS LAST, taxon_id) AS hit
        FROM checklist WHERE {predicate} GROUP BY entry_key)"""


def matched_records_sql(records: str) -> str:
    """Build a subquery that adds `clean_name` and the match columns to `records`."""
    full_match = "coalesce(a.hit, b.hit)"
    binomial = _binomial("taxon_scientific_name")
    return f"""(
        SELECT r.*, unnest(if({full_match}.sp_id IS NULL, coalesce(c.hit, {full_match}), {full_match}))
        FROM (SELECT *, {_CLEAN_NAME} AS clean_name FROM {records}) r
        LEFT JOIN {_first_taxon_by_key("taxon_name", "taxon_name")} a ON a.entry_key = vernacular_name
        LEFT JOIN {_first_taxon_by_key("taxon_scientific_name", "taxon_scientific_name")} b ON b.entry_key = clean_name
        LEFT JOIN {_first_taxon_by_key(binomial, "taxon_scientific_name_partial", "taxon_level = 'sp'")} c
            ON c.entry_key = {_binomial("clean_name")})"""


ATLAS_NAME_MATCH = f"""
SELECT record_id, loaded_at, clean_name, taxon_id, sp_id, taxon_level, matched_on FROM {matched_records_sql("atlas_records")}
"""

MATCH_RATE_BY_FAMILY = f"""
SELECT taxonomic_order, taxonomic_family, count(*) FILTER (matched_on = 'taxon_name') AS by_name,
    count(*) FILTER (matched_on = 'taxon_scientific_name') AS by_scientific_name,
    count(*) FILTER (matched_on = 'taxon_scientific_name_partial') AS by_partial,
    count(*) - count(matched_on) AS unmatched, count(*) AS total
FROM {matched_records_sql("atlas_records")} GROUP BY ALL
"""

MATCH_PASS_ROLLUP = f"""
SELECT *, row_number() OVER (ORDER BY matched_on = 'Total', matched_on = 'Unmatched', matched_on) AS row_no
FROM (
    SELECT coalesce(matched_on, 'Unmatched') AS matched_on, count(*) AS records
    FROM {matched_records_sql("atlas_records")} GROUP BY ALL
    UNION ALL SELECT 'Total', count(*) FROM atlas_records
)
"""

SPECIES_RECORD_ROLLUP = f"""
SELECT sp_id, count(*) AS records, count(*) FILTER (taxon_level = 'ssp') AS subspecies_records,
    count(DISTINCT taxon_id) AS taxa, count(DISTINCT provider) AS providers,
    min(observed_at) AS first_seen, max(observed_at) AS last_seen
FROM {matched_records_sql(CURRENT_RECORDS)} WHERE sp_id IS NOT NULL GROUP BY sp_id
"""

RECORDS_AS_OF_RELEASE = f"""
WITH dated AS (
    SELECT record_id, trim(species_name, ' ') AS name,
        (SELECT min(day) FROM (SELECT DISTINCT archived_on AS day FROM checklist_archive)
         WHERE day > observed_at::DATE) AS archived_on
    FROM {CURRENT_RECORDS}
), resolved AS (
    SELECT *, (SELECT min(taxon_id) FROM checklist WHERE taxon_scientific_name = name) AS live_id,
        (SELECT min(taxon_id) FROM checklist_archive a
         WHERE a.archived_on = d.archived_on AND taxon_scientific_name = name) AS archived_id
    FROM dated d
)
SELECT record_id, archived_on, if(archived_on IS NULL, live_id, archived_id) AS taxon_id_then,
    live_id AS taxon_id_now, taxon_id_then IS DISTINCT FROM live_id AS shifted
FROM resolved
"""

UNMATCHED_NAME_WORKLIST = f"""
SELECT taxonomic_order, clean_name, count(DISTINCT record_id) AS records,
    row_number() OVER (PARTITION BY taxonomic_order ORDER BY records DESC, clean_name) AS name_rank
FROM {matched_records_sql("atlas_records")} WHERE matched_on IS NULL AND clean_name IS NOT NULL
GROUP BY taxonomic_order, clean_name QUALIFY name_rank <= 20
"""
