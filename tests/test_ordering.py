"""Tests comparing distributed prefix scans, insertions and allocations with sequential reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, isnull, when

from taxaloom.operators import ordering
from taxaloom.operators.allocation import NumberRange, allocate_numbers
from taxaloom.operators.ordering import (
    count_marks_below,
    number_rows,
    number_rows_by_group,
    range_slice_id,
)
from taxaloom.operators.positions import (
    shift_for_deletes,
    shift_for_inserts,
    resolve_insert_positions,
)


def nulls_last(value):
    return (value is None, value or 0)


def test_rows_are_numbered_by_code_point_with_nulls_last(spark):
    rng = random.Random(1)
    chars = 'aZé\N{FULLWIDTH DIGIT ONE}\N{BIRD}"\\\n'
    rows = [
        (rng.choice([None, -1, 7, n]), f"{rng.choice(chars)}{n}") for n in range(3000)
    ]
    numbered_df = number_rows(
        spark.createDataFrame(rows, "sort long, id string"), ["sort", "id"]
    )
    sorted_rows = sorted(rows, key=lambda row: (nulls_last(row[0]), row[1]))
    assert sorted(map(tuple, numbered_df.collect())) == [
        (n, *row) for n, row in enumerate(sorted_rows, start=1)
    ]


def test_skewed_key_is_spread_across_slices(spark):
    df = spark.range(90_000).withColumn("sort", when(col("id") % 3 > 0, col("id") % 3))
    slice_sizes = (
        df.groupBy(range_slice_id(df, ["sort", "id"], slices=30, row_count=90_000))
        .count()
        .collect()
    )
    assert max(row["count"] for row in slice_sizes) < 3 * 90_000 / 30


def test_numbering_restarts_with_each_group(spark):
    rng = random.Random(2)
    rows = [(rng.choice([None, 0, 0, rng.randrange(300)]), n) for n in range(3000)]
    numbered_df = number_rows_by_group(
        spark.createDataFrame(rows, "batch long, id long"), ["batch"], ["id"], "place"
    )
    batch_counts, expected = Counter(), {}
    for batch, n in rows:
        batch_counts[batch] += 1
        expected[n] = batch_counts[batch]
    assert {row.id: row.place for row in numbered_df.collect()} == expected


@pytest.mark.parametrize("inlined", [5, 4], ids=["searched", "merged"])
def test_count_marks_below_excludes_equal_values(spark, monkeypatch, inlined):
    monkeypatch.setattr(ordering, "MAX_INLINED_MARKS", inlined)
    marks = [3, 3, 10, -5, 10**15]
    df = spark.range(600).withColumn("sort", col("id") % 12)
    counts_df = count_marks_below(
        df,
        ["sort", "id"],
        spark.createDataFrame([*zip(marks), (None,)], "m long"),
        "below",
    )
    assert {row.id: row.below for row in counts_df.collect()} == {
        n: sum(m < n % 12 for m in marks) for n in range(600)
    }


TARGET_GENERATORS = {
    "scattered": lambda rng, seq: rng.randrange(-5, 120),
    "one_place": lambda rng, seq: 20,
    "running_on": lambda rng, seq: 20 + seq,
    "running_back": lambda rng, seq: 300 - seq,
}


@pytest.mark.parametrize("block_size", [1000, 45], ids=["one_block", "seven_blocks"])
@pytest.mark.parametrize("pattern", TARGET_GENERATORS)
def test_bulk_insert_matches_sequential_inserts(spark, pattern, block_size):
    rng = random.Random(3)
    requests = [(10 * seq, TARGET_GENERATORS[pattern](rng, seq)) for seq in range(300)]
    existing = {-n: rng.choice([None, *range(100)]) for n in range(1, 150)}
    positions = dict(existing)
    for seq, target in requests:
        positions = {
            key: sort if sort is None or sort <= target else sort + 1
            for key, sort in positions.items()
        }
        positions[seq] = target + 1

    inserts_df = resolve_insert_positions(
        spark.createDataFrame(requests, "turn long, target long"),
        "turn",
        "target",
        block_size,
    )
    shifted_df = shift_for_inserts(
        spark.createDataFrame(list(existing.items()), "id long, sort long"),
        ["sort", "id"],
        inserts_df,
    )
    assert (
        dict(shifted_df.collect())
        | dict(inserts_df.select("turn", "position").collect())
        == positions
    )


@pytest.mark.parametrize("size", [1000, 100_000])
def test_shift_for_deletes_keeps_positions_contiguous(spark, size):
    df = spark.range(1, size + 1).withColumn("sort", col("id"))
    is_deleted = col("id") % 7 < 3
    shifted_df = shift_for_deletes(
        df.filter(~is_deleted), ["sort", "id"], df.filter(is_deleted)
    )
    positions = [row.sort for row in shifted_df.orderBy("id").collect()]
    assert positions == list(range(1, len(positions) + 1))


def test_allocation_matches_sequential_counter_and_stops_at_upper_bound(spark):
    rng = random.Random(4)
    number_range = NumberRange(100, 700)
    requests = [
        (seq, rng.choice([None, None, 5, 700, 100 + seq + rng.randrange(-40, 40)]))
        for seq in range(700)
    ]
    counter, expected = 120, {}
    for seq, number in requests:
        if number is None and counter + 1 < 700:
            counter = number = counter + 1
        elif number is not None and number < 700:
            counter = max(counter, number)
        expected[seq] = number

    requests_df = spark.createDataFrame(requests, "turn long, number long")
    assert (
        dict(
            allocate_numbers(
                requests_df, "turn", "number", isnull("number"), number_range, 120
            ).collect()
        )
        == expected
    )
    assert None in expected.values()
