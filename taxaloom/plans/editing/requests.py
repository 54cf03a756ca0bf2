"""Read edit requests and track which have been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, trim, when

from taxaloom.functions.numbers import parse_integer
from taxaloom.functions.text import trim_to_null
from taxaloom.operators.joins import anti_join, flag_present
from taxaloom.operators.ordering import number_rows_by_group
from taxaloom.sources.readers import read_edit_batch
from taxaloom.sources.workspace import Change, Workspace

EDIT_LOG = "edit_log"

INTEGER_COLUMNS = (
    "taxon_sort_target",
    "is_ultrataxon",
    "sp_id",
    "rli_1990",
    "rli_2000",
    "rli_2010",
    "rli_2020",
    "supplementary",
)


def edit_batch_read(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    edits_file: str | None = None,
) -> DataFrame:
    """Parse edit batches into typed requests, and list the fields that fail integer parsing.

    `batch_row` is the request's row number within its batch. `batch_readable` is true if no request in the
    batch has a parse error.
    """
    requests = parse_requests(
        load_requests(Workspace(spark, source, store), edits_file)
    )
    numbered = number_rows_by_group(requests, ["batch_id"], ["request_id"], "batch_row")
    flagged = flag_present(
        numbered, requests.dropna(subset="bad_fields"), "batch_id", "unreadable"
    )
    return flagged.select(
        "request_id",
        "batch_id",
        "batch_row",
        "edit_kind",
        "taxon_sort_target",
        "is_ultrataxon",
        "sp_id",
        "rli_2020",
        "taxon_id",
        "taxon_name",
        "taxon_scientific_name",
        "bad_fields",
        (~col("unreadable")).alias("batch_readable"),
    )


def load_requests(
    workspace: Workspace, edits_file: str | None, edit_kind: str | None = None
) -> DataFrame:
    """Load requests from a CSV or JSON file, defaulting to the `edit_requests` table. Filter by `edit_kind` if set."""
    if edits_file:
        requests = read_edit_batch(workspace.spark, edits_file, edit_kind or "add")
    else:
        requests = workspace.table("edit_requests")
    return requests.filter(col("edit_kind") == edit_kind) if edit_kind else requests


def parse_requests(requests: DataFrame) -> DataFrame:
    """Trim strings, convert blanks to null and parse integers. `bad_fields` lists the columns that fail to parse."""
    trimmed = {
        name: trim_to_null(name)
        for name, dtype in requests.drop("edit_kind").dtypes
        if dtype == "string"
    }
    integers = {
        name: parse_integer(trim(name)) for name in INTEGER_COLUMNS if name in trimmed
    }
    bad_fields = (
        when(trimmed[name].isNotNull() & value.isNull(), name)
        for name, value in integers.items()
    )
    return requests.withColumns(
        {**trimmed, **integers, "bad_fields": trim_to_null(concat_ws(",", *bad_fields))}
    )


def get_pending_requests(
    workspace: Workspace,
    requests: DataFrame,
    log_table: str = EDIT_LOG,
    retry: bool = False,
) -> DataFrame:
    """Return the requests that no earlier run has processed. With `retry`, also include rejected requests."""
    if not workspace.has(log_table):
        return requests
    processed = workspace.table(log_table).filter(col("applied") | lit(not retry))
    # Force a sort-merge join: the log grows without bound, but its compressed ids look small enough to broadcast.
    return anti_join(
        requests, processed.hint("merge"), ["batch_id", "request_id"], unique=True
    )


def load_requests_to_validate(
    workspace: Workspace, edits_file: str | None, edit_kind: str
) -> DataFrame:
    """Load the pending requests of one kind. Resubmitting a rejected file is treated as a retry."""
    return get_pending_requests(
        workspace,
        load_requests(workspace, edits_file, edit_kind),
        retry=bool(edits_file),
    )


def log_requests(
    change: Change, outcomes: DataFrame, log_table: str = EDIT_LOG
) -> None:
    """Append requests to the edit log in the same commit that applies them, so that none is applied twice.

    Also reports the number of applied requests and the number rejected for each reason.
    """
    change.append(
        log_table,
        outcomes.select(
            "batch_id", "request_id", "edit_kind", "taxon_id", "verdict", "applied"
        ),
    )
    rejection_reason = when(
        col("verdict").isin("ok", "not_examined"), "in_refused_batch"
    ).otherwise(col("verdict"))
    counts = outcomes.groupBy(
        when(col("applied"), "applied").otherwise(rejection_reason)
    ).count()
    change.report(edit_outcomes=dict(sorted(counts.collect())))
