"""Exact similarity join for strings within an edit distance of two, using blocking to avoid a cross join.

Each known string is split into four segments. Two edits affect at most two of them, so any match contains the
other two unchanged, shifted by at most two characters. Strings are therefore blocked on every combination of two
fixed segments, and only strings that share a blocking key are compared.

A block can still be oversized, for example when many names share a genus and species. Its strings are identical
outside the two free segments, so the remainders of a matching pair must also be within two edits. The same
blocking is applied recursively to the remainders until the block is small enough. No matches are lost.
"""

from __future__ import annotations

import json
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    inline,
    levenshtein,
    lit,
    when,
    xxhash64,
)

from taxaloom.operators.joins import anti_join, semi_join
from taxaloom.operators.schema import union_tables
from taxaloom.session import shuffle_partitions
from taxaloom.sources.scratch import materialise

MAX_EDIT_DISTANCE = 2
SEGMENTS = 4

# Blocks with more known strings than this are split further before comparison.
BLOCK_SPLIT_THRESHOLD = 64


def edit_distance_join(
    probes: DataFrame, known: DataFrame, split_threshold: int = BLOCK_SPLIT_THRESHOLD
) -> DataFrame:
    """Return (probe, known, distance) for all pairs with a Levenshtein distance of at most 2, in code points.

    Each input must have a single string column. Nulls are dropped and both inputs are deduplicated.
    """
    probes = _assign_initial_block(probes, "probe")
    known = _assign_initial_block(known, "known")
    candidates = []
    while True:
        probes = _split_blocks(probes, _probe_layouts())
        known = _split_blocks(known, _known_layouts())
        # Remainders of up to two characters are all within the maximum distance of each other and cannot be split.
        block_sizes = (
            known.filter(F.length("rest") > MAX_EDIT_DISTANCE).groupBy("block").count()
        )
        oversized_blocks = materialise(
            block_sizes.filter(col("count") > split_threshold)
        )
        if oversized_blocks.isEmpty():
            candidates.append(_join_on_block(probes, known))
            break
        candidates.append(
            _join_on_block(
                probes, anti_join(known, oversized_blocks, "block", unique=True)
            )
        )
        probes = materialise(
            semi_join(probes, oversized_blocks, "block", unique=True).distinct()
        )
        known = materialise(semi_join(known, probes, "block"))

    scored = union_tables(candidates).withColumn(
        "distance", levenshtein("probe", "known", MAX_EDIT_DISTANCE)
    )
    return scored.filter(col("distance") >= 0).distinct()


def _known_layouts() -> list[tuple[int, int, int, int]]:
    """Return layouts as (first free segment, second free segment, first length change, second length change)."""
    return [(first, second, 0, 0) for first, second in combinations(range(SEGMENTS), 2)]


def _probe_layouts() -> list[tuple[int, int, int, int]]:
    """Return a layout for every allowed length change of each pair of free segments.

    Non-adjacent segments allow one edit each. Adjacent segments form one substring that may contain both edits.
    """
    adjacent_deltas = [
        (delta, 0) for delta in range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
    ]
    non_adjacent_deltas = list(product((-1, 0, 1), repeat=2))
    return [
        (first, second, *length_deltas)
        for first, second in combinations(range(SEGMENTS), 2)
        for length_deltas in (
            adjacent_deltas if second == first + 1 else non_adjacent_deltas
        )
    ]


def _assign_initial_block(df: DataFrame, name: str) -> DataFrame:
    # Rows are about to be exploded, so use a fixed partition count instead of one based on the input size.
    repartitioned = (
        df.toDF(name).dropna().repartition(shuffle_partitions(df.sparkSession), name)
    )
    return repartitioned.distinct().select(
        name, lit(0).cast("bigint").alias("block"), col(name).alias("rest")
    )


def _split_blocks(df: DataFrame, layouts: list[tuple[int, int, int, int]]) -> DataFrame:
    """For each layout, hash the fixed segments into a sub-block key and keep the free segments as the remainder."""
    fields = ("first", "second", "first_growth", "second_growth")
    layout_array = from_json(
        lit(json.dumps([dict(zip(fields, layout)) for layout in layouts])),
        f"array<struct<{', '.join(f'{field}: int' for field in fields)}>>",
    )
    first, second, first_growth, second_growth = map(col, fields)
    exploded = df.withColumn("size", F.length("rest")).select("*", inline(layout_array))
    length = col("size")
    known_length = length - first_growth - second_growth

    def segment_start(segment: Column) -> Column:
        return (segment * known_length / SEGMENTS).cast("int")

    def substring(start: Column, end: Column) -> Column:
        return F.substring("rest", start + 1, end - start)

    # If the free segments are adjacent, the middle is empty and is positioned at the start of the suffix.
    prefix_end = segment_start(first)
    suffix_start = segment_start(second + 1) + first_growth + second_growth
    has_middle = second > first + 1
    middle_start = when(has_middle, segment_start(first + 1) + first_growth).otherwise(
        suffix_start
    )
    middle_end = when(has_middle, segment_start(second) + first_growth).otherwise(
        suffix_start
    )

    fixed_parts = (
        substring(lit(0), prefix_end),
        substring(middle_start, middle_end),
        substring(suffix_start, length),
    )
    is_valid_layout = (
        (known_length >= 0)
        & (prefix_end <= middle_start)
        & (middle_end <= suffix_start)
    )
    return exploded.filter(is_valid_layout).select(
        df.columns[0],
        xxhash64("block", known_length, first, second, *fixed_parts).alias("block"),
        concat(
            substring(prefix_end, middle_start), substring(middle_end, suffix_start)
        ).alias("rest"),
    )


def _join_on_block(probes: DataFrame, known: DataFrame) -> DataFrame:
    # Force a sort-merge join: size estimates ignore the row explosion, so a broadcast would be unsafe.
    return (
        probes.drop("rest")
        .join(known.drop("rest").hint("merge"), "block")
        .drop("block")
    )
