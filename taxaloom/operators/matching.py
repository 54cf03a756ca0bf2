"""Multi-pass matching of rows to reference entries using progressively looser join keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, min_by, struct, when

from taxaloom.functions.columns import ColumnOrName, as_column, nulls_last_key
from taxaloom.operators.joins import anti_join, lookup


@dataclass(frozen=True)
class MatchPass:
    """A matching rule that joins rows to `eligible` reference entries on `row_key` = `entry_key`.

    By default, the pass applies to rows that are still unmatched. If `while_missing` names a `carry` column,
    it applies to rows whose current match is null in that column, and a new match replaces the current one.
    """

    name: str
    row_key: ColumnOrName
    entry_key: ColumnOrName
    eligible: Column | None = None
    while_missing: str = "matched_on"

    def keyed(self, reference_df: DataFrame) -> DataFrame:
        """Return the eligible entries that have a non-null join key, added as `_key`."""
        eligible_df = (
            reference_df
            if self.eligible is None
            else reference_df.filter(self.eligible)
        )
        return eligible_df.withColumn("_key", as_column(self.entry_key)).filter(
            isnotnull("_key")
        )


def cascade_match(
    df: DataFrame,
    reference_df: DataFrame,
    passes: Sequence[MatchPass],
    carry: Sequence[str],
    prefer: Sequence[ColumnOrName],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a `match` struct with the matched entry's `carry` columns and the pass name as `matched_on`.

    The struct is null for unmatched rows. Entries are deduplicated by key, keeping the first in `prefer`
    order, so the join never fans out. Null keys never match. The `within` columns are additional join keys.
    """
    match = None
    candidate_cols = [f"_hit_{i}" for i in range(len(passes))]
    for candidate_col, match_pass in zip(candidate_cols, passes):
        best_entry = min_by(
            struct(*carry, lit(match_pass.name).alias("matched_on")),
            nulls_last_key(*prefer),
        )
        lookup_df = (
            match_pass.keyed(reference_df)
            .groupBy("_key", *within)
            .agg(best_entry.alias(candidate_col))
        )
        df = lookup(
            df,
            lookup_df,
            {"_key": match_pass.row_key, **{name: name for name in within}},
        )
        if match is None:
            match = col(candidate_col)
        else:
            match = coalesce(
                when(match[match_pass.while_missing].isNull(), col(candidate_col)),
                match,
            )
    return df.withColumn("match", match).drop(*candidate_cols)


def find_unmatched_rows(
    df: DataFrame, reference_df: DataFrame, passes: Sequence[MatchPass]
) -> DataFrame:
    """Return the rows that no pass matches. Each pass processes only the rows that are still unmatched."""
    for match_pass in passes:
        df = anti_join(df, match_pass.keyed(reference_df), {"_key": match_pass.row_key})
    return df
