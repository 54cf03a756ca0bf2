"""Pack documents into training sequences using best-fit decreasing bin packing with conflict constraints.

Only documents longer than a sequence are split into multiple chunks. Chunks are hash-partitioned into shards of a
few thousand, which spreads out any large source or cluster, and each shard is packed independently, longest chunk
first. Open bins are sorted by remaining capacity, each with one bitmask for its sources and one for its duplicate
clusters. For each chunk, the search starts at the fullest bin that fits it and continues until a bin's bitmasks
satisfy the constraints.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from taxaloom.llm.texts import text_words
from taxaloom.sources.scratch import materialise, ship_library

PIECES_PER_SHARD = 4096


@dataclass(frozen=True)
class BinConstraints:
    """Per-bin limits: at most `capacity` tokens, `max_sources` sources and one chunk from each cluster.

    Sources paired in `rivals` never share a bin. A source paired with itself is limited to one chunk per bin.
    """

    capacity: int = 2048
    max_sources: int = 4
    rivals: Collection[tuple[str, str]] = ()


def pack_documents(
    docs: DataFrame,
    constraints: BinConstraints = BinConstraints(),
    length: Column | None = None,
    cluster: Column | None = None,
) -> DataFrame:
    """Assign every token of every row to a bin.

    `length` is a row's token count, by default its words plus an end marker. `cluster` identifies its duplicate
    cluster, by default a hash of its words. Returns one row per chunk: `bin_id`, `bin_offset`, `doc_id`, `copy`,
    `source`, `cluster`, `token_start` in the document, and `n_tokens`.

    Duplicate rows are all packed and numbered from 0 in `copy`. Null text is a single end marker, and rows without a
    positive length are dropped. A null source or cluster never conflicts, and null ids are preserved. Chunks of equal
    length are packed in id order, and ties between bins go to the oldest. Other columns are ignored, and empty input
    returns no rows.
    """
    if constraints.capacity < 1 or constraints.max_sources < 1:
        raise ValueError("capacity and max_sources must be positive")
    ship_library(docs.sparkSession)
    length = length_in_words() if length is None else length
    cluster = xxhash64(text_words()) if cluster is None else cluster
    items = docs.select(
        "doc_id",
        "source",
        cluster.alias("cluster"),
        length.cast("long").alias("length"),
    )
    items = materialise(items.groupBy(*items.columns).count()).filter("length > 0")
    n_chunks = ceil(col("length") / constraints.capacity)
    n_shards = math.ceil(
        (items.agg(F.sum(n_chunks * col("count"))).first()[0] or 1) / PIECES_PER_SHARD
    )

    chunks = _replicate_rows(
        _replicate_rows(items, "copy", col("count")), "piece", n_chunks
    )
    start = col("piece") * constraints.capacity
    n_tokens = least(col("length") - start, lit(constraints.capacity))
    span_columns = start.alias("token_start"), n_tokens.alias("n_tokens")
    chunks = chunks.select("doc_id", "copy", "source", "cluster", *span_columns)
    output_template = chunks.select(
        *(lit(None).cast("long").alias(name) for name in ("bin_id", "bin_offset")), "*"
    )
    sharded = chunks.withColumn("shard", pmod(xxhash64(*chunks.columns), lit(n_shards)))
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, constraints), output_template.schema
    )


def length_in_words() -> Column:
    """Return the text's word count plus one for the end marker."""
    return F.size(text_words()) + 1


def best_fit(
    chunks: Iterable[tuple[int, object, object]], constraints: BinConstraints
) -> Iterator[tuple[int, int]]:
    """Yield a (bin, offset) assignment for each (size, source, cluster), packing in input order."""
    source_bits = _BitmaskEncoder()
    cluster_bits = _BitmaskEncoder()
    conflict_masks: dict[object, int] = {}
    for pair in constraints.rivals:
        for source, other_source in (pair, pair[::-1]):
            conflict_masks[source] = (
                conflict_masks.get(source, 0) | source_bits[other_source]
            )

    open_bins: list[tuple[int, int, int, int]] = []
    n_bins = 0
    for size, source, cluster in chunks:
        source_bit = source_bits[source]
        cluster_bit = cluster_bits[cluster]
        conflict_mask = conflict_masks.get(source, 0)
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_id, source_mask, cluster_mask = open_bins[i]
            conflict = cluster_mask & cluster_bit or source_mask & conflict_mask
            if (
                not conflict
                and (source_mask | source_bit).bit_count() <= constraints.max_sources
            ):
                del open_bins[i]
                break
        else:
            remaining = constraints.capacity
            bin_id = n_bins
            source_mask = 0
            cluster_mask = 0
            n_bins += 1
        if remaining > size:
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_id,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )
        yield bin_id, constraints.capacity - remaining


class _BitmaskEncoder(dict):
    """Assigns each value a unique bit on first access. None maps to 0."""

    def __missing__(self, value: object) -> int:
        return 0 if value is None else self.setdefault(value, 1 << len(self))


def _replicate_rows(df: DataFrame, name: str, count: Column) -> DataFrame:
    """Replicate each row `count` times, numbered from 0. Exploding in two steps keeps arrays short for large counts."""
    strides = df.withColumn(
        "stride", explode(sequence(lit(0), count - 1, lit(PIECES_PER_SHARD)))
    )
    indices = sequence("stride", least(col("stride") + PIECES_PER_SHARD, count) - 1)
    return strides.withColumn(name, explode(indices)).drop("stride")


def _pack_shard(shard: pa.Table, constraints: BinConstraints) -> pa.Table:
    tie_breakers = [
        (name, "ascending")
        for name in ("doc_id", "cluster", "source", "copy", "token_start")
    ]
    chunks = shard.drop_columns("shard").sort_by(
        [("n_tokens", "descending"), *tie_breakers]
    )
    assignments = best_fit(
        zip(*(chunks[name].to_pylist() for name in ("n_tokens", "source", "cluster"))),
        constraints,
    )
    local_bin_ids, offsets = np.array(list(assignments), dtype=np.int64).T
    bin_ids = shard["shard"][0].as_py() << 24 | local_bin_ids
    return chunks.add_column(0, "bin_offset", [offsets]).add_column(
        0, "bin_id", [bin_ids]
    )
