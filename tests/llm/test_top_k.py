"""Test ball-tree top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from taxaloom.llm import ball_tree, top_k
from taxaloom.llm.ball_tree import NO_RESULT, BallTree
from taxaloom.llm.queries import nearest_embeddings
from taxaloom.llm.sql import NEAREST_EMBEDDINGS
from taxaloom.llm.top_k import quantise, top_inner_products
from tests.llm.support import create_partitioned_df, add_conflicting_columns
from tests.support import assert_equals_sql, to_multiset

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, vectors, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n)
            for n, vector in vectors
            if n != query_id
        )
        yield from (
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(scored[:k], start=1)
        )


def test_bounds_and_score_threshold_prune_most_inner_products(monkeypatch):
    monkeypatch.setattr(ball_tree, "LEAF_POINTS", 16)
    rng = np.random.default_rng(0)
    points = rng.integers(-500, 500, (30, 6))[
        rng.integers(30, size=4000)
    ] + rng.integers(-5, 5, (4000, 6))
    tree = BallTree.build(np.arange(4000), points)
    query_ids = np.arange(40)
    results, product_count = tree.search(
        query_ids,
        points[query_ids],
        5,
        np.repeat(np.array(NO_RESULT)[:, None], 40, axis=1),
    )
    rows = list(enumerate(points.tolist()))
    assert results.T.tolist() == [
        [query_id, n, score]
        for query_id, _, n, score in brute_force_top_k(rows[:40], rows, 5)
    ]
    assert product_count < 0.15 * 40 * 4000

    thresholded_results, thresholded_product_count = tree.search(
        query_ids, points[query_ids], 5, results[[2, 1], 1::5]
    )
    assert (
        np.array_equal(thresholded_results, results[:, ::5])
        and thresholded_product_count < product_count
    )


@pytest.mark.parametrize("span", [2, 50, 2**28])
def test_results_match_brute_force_across_many_shards(spark, monkeypatch, span):
    monkeypatch.setattr(top_k, "COMPONENTS_PER_SHARD", 1500)
    monkeypatch.setattr(top_k, "QUERIES_PER_BLOCK", 30)
    monkeypatch.setattr(top_k, "WAVE_GROWTH", 4)
    points = np.random.default_rng(span).integers(-span, span, (3000, 5))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist(), start=-1000))
    result_df = top_inner_products(
        create_partitioned_df(spark, rows[::40], SCHEMA),
        create_partitioned_df(spark, rows, SCHEMA),
        k=7,
    )
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(rows[::40], rows, 7))


def test_handles_edge_case_rows_and_empty_input(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [0, 0, 0]), (5, [-1, -1, 9])]
    ignored_rows = [
        (1, [1, 2]),
        (2, [4]),
        (None, [5, 5]),
        (6, None),
        (7, [1, None]),
        (8, [2**40]),
    ]
    vectors_df = add_conflicting_columns(
        create_partitioned_df(spark, valid_rows + ignored_rows, SCHEMA),
        "score",
        "query_id",
    )
    empty_df = create_partitioned_df(spark, [], SCHEMA)
    assert to_multiset(top_inner_products(vectors_df, vectors_df)) == to_multiset(
        brute_force_top_k(valid_rows, valid_rows, 20)
    )
    assert (
        top_inner_products(vectors_df, empty_df).count()
        == top_inner_products(empty_df, vectors_df).count()
        == 0
    )


def test_quantise_rounds_down_and_returns_null_for_invalid_values(spark):
    vectors_df = create_partitioned_df(
        spark,
        [([0.5, -0.001, None, math.nan, math.inf, -math.inf, 1e30],)],
        "x array<float>",
    )
    assert vectors_df.select(quantise(col("x"), 64)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
        None,
        None,
    ]


def test_nearest_embeddings_match_sql_on_sample_data(spark, sample):
    assert_equals_sql(nearest_embeddings(spark, sample), sample, NEAREST_EMBEDDINGS)
