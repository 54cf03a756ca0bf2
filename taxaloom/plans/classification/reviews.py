"""Parse and merge review lines, each of which assigns a change class to one taxon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
)

from taxaloom.functions.columns import first_matching_label
from taxaloom.functions.text import null_if_in
from taxaloom.operators.grouping import latest_per_key
from taxaloom.operators.joins import flag_present
from taxaloom.sources.readers import read_review_files
from taxaloom.sources.scratch import materialise
from taxaloom.sources.workspace import Workspace

CLASSIFICATION_COLUMNS = ("change_class", "change_class_notes", "diff_count")

# Field values treated as null.
NULL_VALUES = ("", "0")

# Line format: id;class;notes;count. Each field is either unquoted or fully quoted with inner quotes doubled.
_FIELD_PATTERN = '[^";]*+|"[^"]*+(?:""[^"]*+)*+"'
_LINE_PATTERN = rf'\A({_FIELD_PATTERN});({_FIELD_PATTERN});({_FIELD_PATTERN});([0-9]{{0,9}}|"[0-9]{{0,9}}")\z'


def classification_merge(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    *,
    review_files: str | None = None,
) -> DataFrame:
    """Rebuild the checklist's change classification from the latest valid review line for each taxon.

    Taxa without a valid line have their classification cleared. Malformed lines and lines with unknown ids
    are written to `review_quarantine`. Returns each taxon's classification and its source `review_id`.
    """
    workspace = Workspace(spark, source, store)
    checklist = workspace.table("checklist")
    lines = (
        read_review_files(spark, review_files)
        if review_files
        else workspace.table("class_reviews")
    )
    reviews = materialise(validate_reviews(lines, checklist))
    classified = checklist.drop(*CLASSIFICATION_COLUMNS).join(
        get_latest_reviews(reviews), "taxon_id", "left"
    )
    with workspace.change() as change:
        change.replace("checklist", classified.select(*checklist.columns))
        change.replace("review_quarantine", get_quarantined_reviews(reviews))
        change.report(**_count_review_lines(reviews))
    return classified.select("taxon_id", *CLASSIFICATION_COLUMNS, "review_id")


def validate_reviews(lines: DataFrame, checklist: DataFrame) -> DataFrame:
    """Parse each distinct line into its four fields and set `fault` to 'invalid_line', 'unknown_id' or null."""
    parsed = lines.distinct().withColumns(
        {
            "taxon_id": extract_reviewed_id(),
            "change_class": null_if_in(_extract_field(2), *NULL_VALUES),
            "change_class_notes": null_if_in(_extract_field(3), *NULL_VALUES),
            "diff_count": null_if_in(_extract_field(4), *NULL_VALUES).cast("int"),
        }
    )
    error_conditions = {
        "invalid_line": isnull("taxon_id"),
        "unknown_id": ~col("listed"),
    }
    flagged = flag_present(
        parsed, checklist, "taxon_id", "listed", unique=True, spread_by="review_id"
    )
    return flagged.withColumn("fault", first_matching_label(error_conditions)).drop(
        "listed"
    )


def extract_reviewed_id() -> Column:
    """Extract the taxon id from a review line, or null if the line is malformed."""
    return null_if_in(_extract_field(1), "")


def get_quarantined_reviews(reviews: DataFrame) -> DataFrame:
    """Return the review lines that failed validation."""
    return reviews.dropna(subset="fault").select(
        "review_id", "reviewed_at", "raw_line", "taxon_id", "fault"
    )


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest valid review for each taxon, breaking ties by highest `review_id`."""
    valid_reviews = reviews.filter(isnull("fault")).select(
        "taxon_id", "reviewed_at", "review_id", *CLASSIFICATION_COLUMNS
    )
    return latest_per_key(valid_reviews, ["taxon_id"], ["reviewed_at", "review_id"])


def _extract_field(group_index: int) -> Column:
    """Extract and unquote a field, returning an empty string if the line is malformed."""
    text = regexp_extract("raw_line", _LINE_PATTERN, group_index)
    return replace(regexp_replace(text, r'\A"|"\z', ""), lit('""'), lit('"'))


def _count_review_lines(reviews: DataFrame) -> dict[str, int]:
    counts = reviews.agg(
        count_if(isnotnull("taxon_id") & isnotnull("change_class")).alias(
            "classified_lines"
        ),
        count_if(col("fault") == "invalid_line").alias("invalid_lines"),
        count_if(col("fault") == "unknown_id").alias("lines_with_unknown_id"),
    )
    return counts.first().asDict()
