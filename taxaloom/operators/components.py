"""Connected components of ids that share links.

Ids that share a link are connected to the link's minimum id, forming a star rather than a clique. The graph
is then contracted iteratively. Nodes are ranked by a hash that is reseeded in each iteration. Every task
emits the lowest-ranked node of each local component as a candidate label for that component's nodes, and each
node takes its lowest-ranked candidate. That rank is no higher than any neighbour's, so each iteration removes
a constant fraction of the nodes in expectation, regardless of topology. Even long chains take a logarithmic
number of iterations on shrinking tables (Boegeholz, Brand and Todor, "In-database connected component
analysis", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from taxaloom.operators.joins import lookup, skew_inner_join
from taxaloom.sources.scratch import materialise

# Number of Arrow batches of edges a task holds in memory at a time. A batch has 10,000 rows by default.
BATCHES_IN_MEMORY = 50


def aggregate_by_component(
    nodes: DataFrame, links: DataFrame, key: str, **aggs: Column
) -> DataFrame:
    """Return each node's key with `aggs` computed over its connected component.

    `nodes` has one row per `key`. `links` has the columns (`key`, link); null links are ignored.
    """
    labels = _label_components(
        _build_star_edges(links.toDF("node", "link").dropna().distinct())
    )
    labelled = materialise(
        lookup(nodes, labels, {"node": key}).withColumn("label", coalesce("label", key))
    )
    component_aggs = labelled.groupBy("label").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    return lookup(labelled.select(key, "label"), component_aggs, "label").drop("label")


def _build_star_edges(links: DataFrame) -> DataFrame:
    hubs = (
        links.groupBy("link")
        .agg(F.min("node").alias("hub"), count("*").alias("nodes"))
        .where("nodes > 1")
    )
    return _normalise_edges(skew_inner_join(links, hubs, "link"), "node", "hub")


def _normalise_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = least(src_col, dst_col).alias("low"), greatest(src_col, dst_col).alias(
        "high"
    )
    return materialise(
        edges.where(col(src_col) != col(dst_col)).select(*endpoints).distinct()
    )


def _label_components(edges: DataFrame) -> DataFrame:
    """Return (node, label) for every node with an edge. The label is an arbitrary representative of its component."""
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        candidates = _candidate_labels(edges, seed=len(mappings))
        mapping = materialise(
            candidates.groupBy("node").agg(
                F.min(struct("rank", "label"))["label"].alias("label")
            )
        )
        for end in ("low", "high"):
            edges = lookup(edges, mapping.toDF("node", f"{end}_label"), {"node": end})
        edges = _normalise_edges(edges, "low_label", "high_label")
        mappings.append(mapping)

    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup(mapping, labels.toDF("label", "final"), "label")
        labels = materialise(
            resolved.select("node", coalesce("final", "label").alias("label"))
        )
    return labels


def _candidate_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Return (node, label, rank), where the label is the lowest-ranked node reachable within each chunk of edges."""

    def label_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        while buffered := list(islice(batches, BATCHES_IN_MEMORY)):
            chunk = pd.concat(buffered)
            endpoint_ranks = pd.concat(
                [chunk.set_index(end)[f"{end}_rank"] for end in ("low", "high")]
            )
            ranks = endpoint_ranks[~endpoint_ranks.index.duplicated()].sort_values()
            low = ranks.index.get_indexer(chunk["low"])
            high = ranks.index.get_indexer(chunk["high"])
            parent = np.arange(len(ranks))
            while (parent[low] != parent[high]).any():
                np.minimum.at(
                    parent,
                    np.maximum(parent[low], parent[high]),
                    np.minimum(parent[low], parent[high]),
                )
                while (parent[parent] != parent).any():
                    parent = parent[parent]
            yield pd.DataFrame(
                {
                    "node": ranks.index,
                    "label": ranks.index[parent],
                    "rank": ranks.to_numpy()[parent],
                }
            )

    ranked = edges.withColumns(
        {f"{end}_rank": xxhash64(lit(seed), end) for end in ("low", "high")}
    )
    node_type = edges.schema["low"].dataType.simpleString()
    return ranked.mapInPandas(
        label_local_components, f"node {node_type}, label {node_type}, rank long"
    )
