"""Maintain a position column across inserts and deletes.

Inserting after position t increments every position greater than t and places the new row at t + 1. Each
insert's target refers to the list after all earlier inserts, but the work can still be parallelised. A run
of inserts is fully described by two numbers per new row: its *anchor*, the pre-run position that it ends
up after, and its post-run *position*. The two differ by the row's rank within the run.

Two consecutive runs are merged by sorting: the earlier run's positions and the later run's anchors refer
to the same list state, so their merged order gives each row's rank in the combined run. Tasks merge
blocks of requests in memory, and Spark merges the blocks pairwise in a logarithmic number of rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright, when

from taxaloom.operators.ordering import (
    MAX_SLICES,
    count_marks_below,
    number_rows_by_group,
    range_slice_id,
)
from taxaloom.sources.scratch import materialise

# Bounds on the default block size, which targets one block per core.
MIN_BLOCK, MAX_BLOCK = 10_000, 250_000


def resolve_insert_positions(
    requests_df: DataFrame,
    turn: str,
    target_col: str,
    block_size: int | None = None,
) -> DataFrame:
    """Compute the final positions of new rows, as if each were inserted sequentially after its `target_col`.

    `turn` names a unique bigint sequence column. Returns a materialised (`turn`, anchor, position) DataFrame.
    """
    request_count = requests_df.count()
    rows_per_core = (
        request_count // requests_df.sparkSession.sparkContext.defaultParallelism + 1
    )
    block_size = block_size or min(max(rows_per_core, MIN_BLOCK), MAX_BLOCK)
    num_blocks = min(max(1, -(-request_count // block_size)), MAX_SLICES)
    run_id = range_slice_id(requests_df, [turn], num_blocks, request_count)
    runs_df = _merge_within_blocks(
        requests_df.select(run_id.alias("run"), turn, col(target_col).alias("anchor")),
        turn,
    )
    for _ in range((num_blocks - 1).bit_length()):
        runs_df = _merge_adjacent_runs(materialise(runs_df), turn)
    return materialise(runs_df.drop("run"))


def shift_for_inserts(
    df: DataFrame, order: Sequence[str], inserts_df: DataFrame
) -> DataFrame:
    """Increase existing positions to make room for resolved inserts. `order[0]` is the position column."""
    return _shift_positions(df, order, inserts_df.select("anchor"), +1)


def shift_for_deletes(
    df: DataFrame, order: Sequence[str], removed: DataFrame
) -> DataFrame:
    """Decrease each row's position by the number of distinct positions deleted before it."""
    return _shift_positions(df, order, removed.select(order[0]).distinct(), -1)


def _shift_positions(
    df: DataFrame, order: Sequence[str], marks: DataFrame, step: int
) -> DataFrame:
    counted_df = count_marks_below(df, order, marks, "_passed")
    return counted_df.withColumn(order[0], col(order[0]) + step * col("_passed")).drop(
        "_passed"
    )


def _merge_within_blocks(requests_df: DataFrame, turn: str) -> DataFrame:
    def merge_block(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(turn)
        anchor = pdf["anchor"].to_numpy(dtype=np.int64)
        position = anchor + 1
        row_index = np.arange(len(pdf))
        rank = np.empty_like(row_index)
        for level in range((len(pdf) - 1).bit_length()):
            pair_id, is_later_run = np.divmod(row_index >> level, 2)
            merged_order = np.lexsort(
                (
                    position,
                    is_later_run,
                    np.where(is_later_run, anchor, position),
                    pair_id,
                )
            )
            rank[merged_order] = row_index % (2 << level) + 1
            anchor = np.where(is_later_run, position - rank, anchor)
            position = anchor + rank
        return pdf.assign(anchor=anchor, position=position)

    return requests_df.groupBy("run").applyInPandas(
        merge_block, f"run int, {turn} long, anchor long, position long"
    )


def _merge_adjacent_runs(runs_df: DataFrame, turn: str) -> DataFrame:
    is_later_run = col("run") % 2 == 1
    merge_key = when(is_later_run, col("anchor")).otherwise(col("position"))
    paired_df = runs_df.withColumns(
        {"run": shiftright("run", 1), "later": is_later_run, "meets": merge_key}
    )
    ranked_df = number_rows_by_group(
        paired_df, ["run"], ["meets", "later", "position"], "rank"
    )
    anchor = when(col("later"), col("position") - col("rank")).otherwise(col("anchor"))
    return ranked_df.select(
        "run", turn, anchor.alias("anchor"), (anchor + col("rank")).alias("position")
    )
