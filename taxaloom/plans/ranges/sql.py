"""DuckDB reference queries for the covariate and range jobs."""

COVARIATES_WIDE_TABLE = """
SELECT coalesce(c.taxon_id, taxon_id_cov) AS taxon_id, c.taxon_id IS NOT NULL AS in_list,
    taxon_id_cov IS NOT NULL AS in_covariates, taxon_sort, taxon_level, taxon_name, taxonomic_notes, habitat_group,
    national_priority, change_required, range_confidence, migrant
FROM checklist c FULL JOIN covariates ON c.taxon_id = taxon_id_cov
"""

COASTAL_RANGE_MERGE = """
SELECT taxon_id, c.is_coastal AS old_is_coastal, coastal_own AS is_coastal,
    greatest(coastal_own, coastal_expert) AS coastal_range,
    coalesce(coastal_expert = 1 AND c.is_coastal IS NULL, false) AS expert_only
FROM checklist c LEFT JOIN covariates ON taxon_id = taxon_id_cov
"""

RANGE_INVENTORY = """
SELECT taxon_id, m.taxon_id IS NOT NULL AS taxon_mapped, coalesce(units, 0) AS range_units,
    if(taxon_level = 'sp', EXISTS (FROM range_map r WHERE r.sp_id = c.sp_id), NULL) AS species_mapped,
    coalesce(is_ultrataxon = 1 AND NOT taxon_mapped, false) AS unmapped_ultrataxon
FROM checklist c
LEFT JOIN (SELECT taxon_id, count(DISTINCT taxon_id_r) AS units FROM range_map GROUP BY taxon_id) m USING (taxon_id)
"""

RANGE_CHANGES_REQUIRED = """
SELECT taxon_id, taxon_name, change_required
FROM checklist JOIN covariates ON taxon_id = taxon_id_cov
WHERE change_required IS NOT NULL AND taxon_id IN (SELECT taxon_id FROM range_map WHERE NOT contains(taxon_id_r, '.'))
"""

RANGE_UNIT_EXPAND = """
WITH units AS (
    SELECT DISTINCT taxon_id_r, [piece FOR piece IN string_split(taxon_id_r, '.') IF piece <> ''] AS pieces
    FROM range_map
), named AS (
    SELECT taxon_id_r, pieces[1] AS member_id FROM units WHERE len(pieces) > 0
    UNION
    SELECT taxon_id_r, if(regexp_full_match(piece, '[a-z]+'), regexp_replace(head, '[a-z]+$', '') || piece, piece)
    FROM (SELECT taxon_id_r, pieces[1] AS head, unnest(pieces[2:]) AS piece FROM units)
)
SELECT *, count(*) OVER (PARTITION BY taxon_id_r) AS members,
    EXISTS (FROM range_map m WHERE m.taxon_id_r = n.taxon_id_r AND m.taxon_id = member_id) AS in_map,
    EXISTS (FROM checklist WHERE taxon_id = member_id) AS in_list
FROM named n
"""

HYBRID_ZONE_GROUPS = """
WITH RECURSIVE mapped AS (SELECT DISTINCT taxon_id, taxon_id_r FROM range_map WHERE taxon_id IS NOT NULL),
reach(id, other) AS (
    SELECT taxon_id, taxon_id FROM mapped
    UNION SELECT id, b.taxon_id FROM reach JOIN mapped a ON a.taxon_id = other JOIN mapped b USING (taxon_id_r)
)
SELECT id AS taxon_id, min(other) AS group_id, count(*) AS group_size, count(change_required) > 0 AS revision_due
FROM reach LEFT JOIN covariates ON taxon_id_cov = other GROUP BY id
"""
