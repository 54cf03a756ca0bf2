"""Exact top-k search by inner product over sharded ball trees.

Vectors are hash-partitioned into shards of bounded size, and each shard's tree is built once and stored. Queries
search a growing number of shards in each round. Results are merged after every round, and each query's current k-th
score becomes its threshold for the next one, used to prune the trees from the root and to return only better points.
"""

from __future__ import annotations

import math
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from taxaloom.llm.ball_tree import NO_RESULT, BallTree
from taxaloom.llm.parcels import store
from taxaloom.operators.grouping import top_n_per_group
from taxaloom.sources.scratch import materialise, ship_library

# A task holds one tree of about this many vector components, and one block of queries.
COMPONENTS_PER_SHARD = 1 << 21
QUERIES_PER_BLOCK = 2048

# Each round multiplies the total number of shards searched per query by this factor.
WAVE_GROWTH = 16

_TREE_SCHEMA = (
    "shard long, ids array<long>, points array<long>, starts array<long>, ends array<long>, "
    "centres array<double>, radii array<double>"
)


def quantise(vector: Column, scale: float) -> Column:
    """Quantise each component x to floor(scale * x), or null if that is null, non-finite or overflows a long."""

    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < float(1 << 63), floor(scaled))

    return transform(vector, quantise_component)


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 20
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's k highest-scoring vectors, excluding its own id.

    Both inputs need the columns `vec_id` and `vector` (an integer array); other columns are ignored. Ranks start at
    1, and ties go to the smaller `vec_id`. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. A row is dropped if its id, vector or any component is null, or if its L2 norm
    is at least 2^31, since a score could then overflow a long. Returns no rows if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = vectors.sparkSession
    ship_library(spark)
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries).toDF("query_id", "vector")
    queries = materialise(
        queries.groupBy("query_id").agg(F.min("vector").alias("vector"))
    )
    n_vectors, dimensions = vectors.agg(
        count("*"), greatest(F.max(size("vector")), lit(1))
    ).first()
    n_shards = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_vectors * dimensions / COMPONENTS_PER_SHARD),
    )
    by_shard = vectors.withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(n_shards))
    ).groupBy("shard")
    trees = store(
        by_shard.applyInArrow(
            lambda shard: _build_shard_tree(shard, dimensions), _TREE_SCHEMA
        )
    )

    n_queries = queries.count()
    n_searched = 0
    top_k = None
    query_state = queries.withColumns(
        {"kth_score": lit(NO_RESULT[0]), "kth_id": lit(NO_RESULT[1])}
    )
    while True:
        shard_offsets = range(
            n_searched, min(n_shards, max(1, n_searched * WAVE_GROWTH))
        )
        matches = _run_search_round(
            trees, query_state, shard_offsets, n_shards, n_queries, dimensions, k
        )
        candidates = (
            matches if top_k is None else matches.unionByName(top_k.drop("rank"))
        )
        top_k = top_n_per_group(
            candidates, ["query_id"], [desc("score"), asc("vec_id")], k, "rank"
        )
        if (n_searched := shard_offsets.stop) == n_shards:
            return top_k.select("query_id", col("rank").cast("int"), "vec_id", "score")
        top_k = materialise(top_k)
        thresholds = top_k.filter(col("rank") == k).select(
            "query_id", "score", "vec_id"
        )
        query_state = queries.join(
            thresholds.toDF("query_id", "kth_score", "kth_id"), "query_id", "left"
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.filter(isnotnull("vec_id") & (squared_norm < float(1 << 62)))


def _run_search_round(
    trees: DataFrame,
    query_state: DataFrame,
    offsets: range,
    n_shards: int,
    n_queries: int,
    dimensions: int,
    k: int,
) -> DataFrame:
    """Search the shards at `offsets` from each query's starting shard, one query block and one tree at a time."""
    n_blocks = max(
        1, math.ceil(n_queries * len(offsets) / n_shards / QUERIES_PER_BLOCK)
    )
    probes = query_state.withColumn(
        "step", explode(sequence(lit(offsets.start), lit(offsets.stop - 1)))
    )
    shard = (pmod(xxhash64("query_id"), lit(n_shards)) + col("step")) % n_shards
    probes = probes.withColumns(
        {"shard": shard, "block": pmod(F.hash("query_id"), lit(n_blocks))}
    )
    replicated_trees = trees.withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )

    def search_block(tree_table: pa.Table, block: pa.Table) -> pa.Table:
        matches = np.empty((3, 0), dtype=np.int64)
        if tree_table.num_rows and block.num_rows:
            arrays = {
                field.name: tree_table[field.name][0].values.to_numpy()
                for field in fields(BallTree)
            }
            tree = BallTree(
                **arrays
                | {
                    name: arrays[name].reshape(-1, dimensions)
                    for name in ("points", "centres")
                }
            )
            cutoffs = [
                block[name].fill_null(fill).to_numpy()
                for name, fill in zip(("kth_score", "kth_id"), NO_RESULT)
            ]
            queries = _to_matrix(block["vector"], dimensions)
            matches, _ = tree.search(
                block["query_id"].to_numpy(), queries, k, np.stack(cutoffs)
            )
        return pa.table(list(matches), ["query_id", "vec_id", "score"])

    cogrouped = replicated_trees.groupBy("shard", "block").cogroup(
        probes.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        search_block, "query_id long, vec_id long, score long"
    )


def _build_shard_tree(shard: pa.Table, dimensions: int) -> pa.Table:
    rows = np.unique(
        np.column_stack(
            [shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], dimensions)]
        ),
        axis=0,
    )
    ids, first_indices = np.unique(rows[:, 0], return_index=True)
    tree = BallTree.build(ids, rows[first_indices, 1:])
    return pa.table(
        {
            "shard": shard["shard"][:1],
            **{name: [array.ravel()] for name, array in vars(tree).items()},
        }
    )


def _to_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to `dimensions`. Extra components would be multiplied by zero."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max())), dtype=np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]
