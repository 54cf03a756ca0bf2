"""DuckDB SQL equivalents of the classification jobs."""

from taxaloom.plans.sql import CHANGE_CLASSES, ROW_NO, percent

_FIELD_PATTERN = '([^";]*|"(?:[^"]|"")*")'

LATEST_REVIEWS_CTE = f"""
split AS (
    SELECT review_id, reviewed_at, [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN [regexp_extract(raw_line, '^{_FIELD_PATTERN};{_FIELD_PATTERN};{_FIELD_PATTERN};{_FIELD_PATTERN}$', 1),
                      regexp_extract(raw_line, '^{_FIELD_PATTERN};{_FIELD_PATTERN};{_FIELD_PATTERN};{_FIELD_PATTERN}$', 2),
                      regexp_extract(raw_line, '^{_FIELD_PATTERN};{_FIELD_PATTERN};{_FIELD_PATTERN};{_FIELD_PATTERN}$', 3),
                      regexp_extract(raw_line, '^{_FIELD_PATTERN};{_FIELD_PATTERN};{_FIELD_PATTERN};{_FIELD_PATTERN}$', 4)]
    ] AS fields
    FROM class_reviews
), winners AS (
    SELECT fields[1] AS taxon_id, nullif(nullif(fields[2], ''), '0') AS change_class,
        nullif(nullif(fields[3], ''), '0') AS change_class_notes,
        try_cast(nullif(fields[4], '0') AS INT) AS diff_count, review_id
    FROM split WHERE fields[1] <> '' AND regexp_full_match(fields[4], '[0-9]{{0,9}}')
    QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY reviewed_at DESC, review_id DESC) = 1
)"""

CLASSIFICATION_MERGE = f"""
WITH {LATEST_REVIEWS_CTE}
FROM (SELECT taxon_id FROM checklist) LEFT JOIN winners USING (taxon_id)
"""

_DECODED_CHECKLIST = f"""checklist
    LEFT JOIN {CHANGE_CLASSES} own ON own.code_id = change_class
    LEFT JOIN {CHANGE_CLASSES} outside ON outside.code_id = change_class_global"""

CHANGE_CLASS_REPORT = f"""
SELECT {ROW_NO} AS row_no, taxon_level, taxon_id, taxon_name, change_class, change_class_global,
    own.code_id AS change_class_id, own.description AS change_class_desc,
    outside.code_id AS change_class_global_id, outside.description AS change_class_global_desc
FROM {_DECODED_CHECKLIST}
"""

CHANGE_TOTALS = """
SELECT count(*) AS total_rows, count(change_class) AS class_rows, count(change_class_global) AS global_class_rows,
    count(coalesce(change_class, change_class_global)) AS either_rows,
    count(change_class || change_class_global) AS both_rows
FROM checklist
"""

CLASS_SHARE_SUMMARY = f"""
SELECT code_id AS class_id, description, class_taxa, {percent("class_taxa", "class_total", 2)} AS class_pct,
    global_taxa, {percent("global_taxa", "global_total", 2)} AS global_pct
FROM (
    SELECT *, (SELECT count(*) FROM checklist WHERE change_class = code_id) AS class_taxa,
        (SELECT count(*) FROM checklist WHERE change_class_global = code_id) AS global_taxa,
        (SELECT count(change_class) FROM checklist) AS class_total,
        (SELECT count(change_class_global) FROM checklist) AS global_total
    FROM {CHANGE_CLASSES}
)
"""

CLASS_BY_LEVEL = f"""
SELECT taxon_level, code_id AS class_id, description, count(*) FILTER (change_class = code_id) AS class_taxa,
    count(*) FILTER (change_class_global = code_id) AS global_taxa
FROM checklist JOIN {CHANGE_CLASSES} ON code_id IN (change_class, change_class_global)
GROUP BY ALL
"""

CLASS_FREQUENCY_BY_LEVEL = f"""
SELECT class_field, taxon_level, label, count(*) AS taxa,
    row_number() OVER (PARTITION BY class_field, taxon_level ORDER BY count(*) DESC, label) AS label_rank
FROM (
    SELECT unnest(['change_class', 'change_class_global']) AS class_field, taxon_level,
        unnest([coalesce(own.description, 'Missing'), coalesce(outside.description, 'Missing')]) AS label
    FROM {_DECODED_CHECKLIST}
)
GROUP BY class_field, taxon_level, label
"""

DOUBLY_CLASSIFIED = f"""
SELECT taxon_id, taxon_level, taxon_name, own.description AS change_class_desc,
    outside.description AS change_class_global_desc, count(*) OVER (PARTITION BY taxon_level) AS level_taxa
FROM {_DECODED_CHECKLIST}
WHERE own.description IS NOT NULL AND outside.description IS NOT NULL
"""

REVIEW_AUDIT_COUNTS = f"""
WITH classified AS (FROM checklist WHERE change_class IS NOT NULL),
unclassified AS (FROM checklist WHERE change_class IS NULL),
audits(audit, change_class, entries) AS (
    SELECT 'classified', change_class, count(*) FROM classified GROUP BY change_class
    UNION ALL SELECT 'missed_by_portal', change_class, count(*)
        FROM classified JOIN portal_taxa USING (taxon_id) WHERE change_needed = '0' GROUP BY change_class
    UNION ALL SELECT 'class_without_diff', change_class, count(*)
        FROM classified WHERE diff_count IS NULL GROUP BY change_class
    UNION ALL SELECT 'not_needed', NULL, count(*)
        FROM unclassified JOIN portal_taxa USING (taxon_id) WHERE change_needed = '1'
    UNION ALL SELECT 'diff_without_class', NULL, count(diff_count) FROM unclassified
)
SELECT audit, change_class, description, entries FROM audits LEFT JOIN {CHANGE_CLASSES} ON code_id = change_class
"""
