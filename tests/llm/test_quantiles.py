"""Test approximate quantiles against exact values, and merged sketches against a sketch of the full dataset."""

import math
import random

import pytest
from pyspark.sql.functions import col, lit

from taxaloom.llm.quantiles import (
    RELATIVE_ERROR,
    merge,
    quantiles,
    build_quantile_sketch,
)
from tests.llm.support import create_partitioned_df
from tests.support import to_multiset

SCHEMA = "name string, x double"
PROBABILITIES = (0.0, 0.25, 0.5, 0.75, 1.0)


def test_quantiles_are_within_relative_error(spark):
    rng = random.Random(0)
    groups = {
        "wide": [rng.lognormvariate(0, 5) for _ in range(3000)],
        "mostly zero": [0.0] * 70 + [rng.random() for _ in range(30)],
        "tied": [1.0] * 40,
        None: [7.5],
    }
    rows = [(name, x) for name, values in groups.items() for x in [*values, None]] + [
        ("only null", None)
    ]
    actual = quantiles(
        build_quantile_sketch(
            create_partitioned_df(spark, rows, SCHEMA), ["name"], "x"
        ),
        ["name"],
        PROBABILITIES,
    ).collect()
    assert {row.name: row.n for row in actual} == {
        name: len(values) for name, values in groups.items()
    }
    for row in actual:
        exact = [
            sorted(groups[row.name])[max(math.ceil(probability * row.n), 1) - 1]
            for probability in PROBABILITIES
        ]
        assert row.quantiles == pytest.approx(
            exact, rel=RELATIVE_ERROR * (1 + 1e-9), abs=0
        )


def test_merged_partial_sketches_match_full_sketch(spark):
    df = spark.range(200_000).select(
        "id", lit("hot").alias("name"), (col("id") / 7).alias("x")
    )
    first_sketch_df, second_sketch_df = (
        build_quantile_sketch(df.filter(predicate).repartition(3), ["name"], "x")
        for predicate in ("id % 5 = 0", "id % 5 > 0")
    )
    full_sketch = to_multiset(build_quantile_sketch(df, ["name"], "x"))
    assert (
        to_multiset(merge(first_sketch_df.union(second_sketch_df), ["name"]))
        == full_sketch
    )
    assert full_sketch.total() < 1000


def test_empty_input_returns_no_quantiles(spark):
    assert (
        quantiles(
            build_quantile_sketch(
                create_partitioned_df(spark, [], SCHEMA), ["name"], "x"
            ),
            ["name"],
            PROBABILITIES,
        ).count()
        == 0
    )
