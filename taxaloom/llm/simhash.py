"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints within a small Hamming distance are even closer in at least one segment. Each distinct fingerprint is
therefore indexed by segment, probes a small Hamming ball around each segment, and verifies candidates on all bits.

Near-duplicates of one text can overflow a bucket, which would require an all-pairs comparison. Fingerprints that hit
such a bucket use an exact fallback with a fixed cost each: two match iff their balls of half the distance intersect.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    bit_count,
    col,
    collect_list,
    explode,
    inline,
    isnull,
    lower,
    lpad,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from taxaloom.functions.columns import bigint_array
from taxaloom.llm.texts import map_texts, text_or_empty
from taxaloom.operators.components import aggregate_by_component
from taxaloom.operators.grouping import top_n_per_group
from taxaloom.operators.joins import lookup, skew_inner_join, semi_join
from taxaloom.sources.scratch import materialise

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
SHINGLES_PER_BATCH = 1 << 15

# A bucket with more distinct fingerprints than this is oversized and triggers the fallback.
MAX_BUCKET = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of the shingle hashes. A text below the shingle size is one shingle; no words give 0."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), ">u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, dtype=np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int = 2,
) -> DataFrame:
    """Cluster rows into connected components, linking fingerprints within a Hamming distance of `max_distance`.

    Returns, for each row, `doc_id`, `fingerprint` (16 hex digits), `component_id` (the cluster's minimum `doc_id`),
    `text_hash`, and `first`: whether the row is the cluster's representative or an exact duplicate of it.

    Null and empty texts have fingerprint 0. A null `doc_id` sorts last, so a cluster's id is null only if all its ids
    are. Ties on id are broken by the smallest text hash. Empty input returns no rows, and other columns are ignored.
    `segments` only affects performance: each segment should be about log2(number of documents) bits wide.
    """
    if shingle_words < 1 or max_distance < 0 or not 1 <= segments <= FINGERPRINT_BITS:
        raise ValueError("shingle_words, max_distance or segments is out of range")
    simhash = map_texts(docs, partial(_compute_fingerprints, shingle_words), "long")
    fingerprints_df = materialise(
        docs.select(
            "doc_id",
            xxhash64(text_or_empty()).alias("text_hash"),
            simhash.alias("bits"),
        )
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    distinct_df = materialise(
        fingerprints_df.groupBy("bits").agg(F.min(sort_key).alias("least"))
    )
    links_df = _link_fingerprints(distinct_df.select("bits"), max_distance, segments)
    return lookup(
        fingerprints_df,
        aggregate_by_component(distinct_df, links_df, "bits", leader=F.min("least")),
        "bits",
    ).select(
        "doc_id",
        lower(lpad(F.hex("bits"), FINGERPRINT_BITS // 4, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
        "text_hash",
        (sort_key == col("leader")).alias("first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int = 2,
) -> DataFrame:
    """Keep only the first row of each `cluster_near_duplicates` cluster, with all its columns regardless of name."""
    clusters_df = cluster_near_duplicates(docs, shingle_words, max_distance, segments)
    join_key = struct("doc_id", "text_hash").alias("identity")
    representatives_df = materialise(
        clusters_df.filter("first").groupBy(join_key).count()
    )
    keyed_df = docs.select(
        "doc_id", xxhash64(text_or_empty()).alias("text_hash"), struct("*").alias("row")
    )
    matched_df = semi_join(
        keyed_df.select(join_key, "row"), representatives_df, "identity", unique=True
    )
    has_duplicates = not representatives_df.filter("count > 1").isEmpty()
    return (
        matched_df.dropDuplicates(["identity"]) if has_duplicates else matched_df
    ).select("row.*")


def _compute_fingerprints(shingle_words: int, texts: list[bytes]) -> pa.Array:
    return pa.array([fingerprint(text, shingle_words) for text in texts], pa.int64())


def _link_fingerprints(
    fingerprints_df: DataFrame, max_distance: int, segments: int
) -> DataFrame:
    """Return (bits, link) rows such that fingerprints are in the same cluster iff shared links connect them."""
    bits, members = col("bits"), col("members")
    index_df = fingerprints_df.select("bits", _generate_probes([0] * segments))
    buckets_df = top_n_per_group(
        index_df, ["segment", "value"], [bits], MAX_BUCKET + 1, "place"
    )
    buckets_df = buckets_df.groupBy("segment", "value").agg(
        collect_list("bits").alias("members")
    )

    # By the pigeonhole principle, the sum of (radius + 1) over all segments only needs to exceed the distance. Each pair
    # is found by the fingerprint with the larger segment value.
    radii = [(max_distance - segment) // segments for segment in range(segments)]
    probes_df = fingerprints_df.select("bits", _generate_probes(radii)).filter(
        col("value") <= bits.bitwiseAND(col("segment"))
    )
    is_oversized = size(members) > MAX_BUCKET
    neighbours = F.filter(
        members,
        lambda candidate: bit_count(candidate.bitwiseXOR(bits)).between(
            1, max_distance
        ),
    )
    matches_df = skew_inner_join(probes_df, buckets_df, ["segment", "value"])
    matches_df = matches_df.select(
        "bits",
        is_oversized.alias("crowded"),
        when(~is_oversized, neighbours).alias("close"),
    )
    matches_df = materialise(matches_df.filter(col("crowded") | (size("close") > 0)))

    verified_df = matches_df.filter(~col("crowded")).select(
        explode(array_append("close", bits)), bits
    )
    return _link_by_midpoints(
        matches_df.filter("crowded").select("bits").distinct(), max_distance
    ).union(verified_df)


def _generate_probes(radii: list[int]) -> Column:
    """Generate a (segment, value) row for each value within a segment's radius. Segments are identified by bit mask."""
    segment_masks, flip_masks = [], []
    for segment, radius in enumerate(radii):
        positions = range(
            FINGERPRINT_BITS * segment // len(radii),
            FINGERPRINT_BITS * (segment + 1) // len(radii),
        )
        flip_masks += (ball := _hamming_ball_masks(positions, radius))
        segment_masks += [_bitmask(positions)] * len(ball)
    pairs = arrays_zip(
        bigint_array(segment_masks).alias("mask"),
        bigint_array(flip_masks).alias("flip"),
    )

    def build_probe(pair: Column) -> Column:
        value = col("bits").bitwiseAND(pair.mask).bitwiseXOR(pair.flip)
        return struct(pair.mask.alias("segment"), value.alias("value"))

    return inline(transform(pairs, build_probe))


def _link_by_midpoints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints through their midpoints in Hamming space."""

    def expand_hamming_ball(radius: int) -> DataFrame:
        exploded_df = fingerprints_df.select(
            "bits",
            explode(
                bigint_array(_hamming_ball_masks(range(FINGERPRINT_BITS), radius))
            ).alias("flip"),
        )
        return exploded_df.select(
            "bits", col("bits").bitwiseXOR(col("flip")).alias("link")
        )

    inner_ball_df = expand_hamming_ball(max_distance // 2)
    return (
        semi_join(expand_hamming_ball(max_distance // 2 + 1), inner_ball_df, "link")
        if max_distance % 2
        else inner_ball_df
    )


def _hamming_ball_masks(positions: range, radius: int) -> list[int]:
    return [
        _bitmask(flipped)
        for count in range(radius + 1)
        for flipped in combinations(positions, count)
    ]


def _bitmask(positions: range | tuple[int, ...]) -> int:
    return sum(
        -(1 << position) if position == FINGERPRINT_BITS - 1 else 1 << position
        for position in positions
    )
