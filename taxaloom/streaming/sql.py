"""DuckDB reference queries for the output of each streaming job once all rows have arrived."""

from taxaloom.plans.atlas.sql import CURRENT_RECORDS, matched_records_sql
from taxaloom.plans.classification.sql import LATEST_REVIEWS_CTE
from taxaloom.plans.sql import percent

STREAM_ATLAS_MATCH = f"""
SELECT loaded_at::DATE AS load_date, coalesce(matched_on, 'Unmatched') AS matched_on, count(*) AS records
FROM {matched_records_sql("(SELECT DISTINCT * FROM atlas_records)")} GROUP BY ALL
"""

STREAM_RECORD_UPSERT = f"""
SELECT record_id, loaded_at, first_loaded_at, versions, observed_at, provider, species_name, vernacular_name
FROM {CURRENT_RECORDS}
JOIN (
    SELECT record_id, min(loaded_at) AS first_loaded_at, count(DISTINCT loaded_at) AS versions
    FROM atlas_records GROUP BY record_id
) USING (record_id)
"""

STREAM_NEW_UNMATCHED_NAMES = f"""
SELECT clean_name, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    first(record_id ORDER BY loaded_at, record_id) AS first_record_id
FROM {matched_records_sql("atlas_records")} WHERE matched_on IS NULL AND clean_name IS NOT NULL GROUP BY clean_name
"""

STREAM_PROVIDER_QUALITY = f"""
SELECT provider, date_trunc('month', observed_at)::DATE AS observed_month, count(*) AS delivered,
    count(*) - count(species_name) AS no_species_name, count(*) - count(vernacular_name) AS no_vernacular_name,
    count(*) FILTER (loaded_at > observed_at + INTERVAL 720 HOUR) AS late,
    count(*) FILTER (observed_at > loaded_at) AS future_dated,
    {percent("count(coalesce(species_name, vernacular_name))", "count(*)")} AS pct_named
FROM atlas_records GROUP BY provider, observed_month
"""

STREAM_CLASSIFICATION_UPSERT = f"""
WITH {LATEST_REVIEWS_CTE}
FROM winners SEMI JOIN checklist USING (taxon_id)
UNION ALL
SELECT taxon_id, change_class, change_class_notes, diff_count, NULL FROM checklist ANTI JOIN winners USING (taxon_id)
"""
