"""SQL fragments shared by the jobs' DuckDB reference queries."""

ROW_NO = "row_number() OVER (ORDER BY taxon_sort NULLS LAST, taxon_id)"

STATUSES = "(SELECT code_id, description FROM lookup_codes WHERE lookup_name = 'rli')"
CHANGE_CLASSES = (
    "(SELECT code_id, description FROM lookup_codes WHERE lookup_name = 'change_class')"
)

CHANGE_STATUS = """CASE global_change
    WHEN 1 THEN 'Implementable' WHEN 0.5 THEN 'Partially implementable' WHEN 0 THEN 'Not implementable' END"""

IS_CORE = "if(coalesce(contains(population, 'Extinct') OR population = 'Failed introduction', false), NULL, 1)"

SSP_REQUIRED = """if(
    is_ultrataxon IS NULL
    AND (sp_id IS NULL OR count(*) FILTER (taxon_level = 'ssp') OVER (PARTITION BY sp_id) = 0), 1, NULL)"""

ASCII_SPACE = r" \t\n\v\f\r"


def percent(part: str, total: str, decimals: int = 1) -> str:
    """Build SQL for a percentage rounded half up using integer arithmetic. Evaluates to 0 if `total` is 0."""
    scale = 10**decimals
    return f"coalesce(((200 * {scale} * ({part}) + {total}) // nullif(2 * {total}, 0)) / {scale}, 0)::DOUBLE"
