"""Tests for connected components against a reference implementation that merges Python sets."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from taxaloom.operators.components import aggregate_by_component

NUM_NODES = 3000


def long_chain(draw):
    return [(n, str(link)) for n in range(NUM_NODES - 10) for link in (n, n + 1)]


def hot_link(draw):
    return [
        (n, "hot" if n % 3 == 0 else str(draw.randrange(NUM_NODES)))
        for n in range(NUM_NODES)
    ]


def tangle(draw):
    return [
        (
            draw.randrange(NUM_NODES),
            draw.choice([None, *[str(draw.randrange(NUM_NODES))] * 9]),
        )
        for _ in range(3500)
    ] * 2


@pytest.mark.parametrize("shape", [long_chain, hot_link, tangle])
@pytest.mark.parametrize("batch_rows", [10_000, 4], ids=["one_chunk", "many_chunks"])
def test_components_match_reference_implementation(spark, configure, shape, batch_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    links = shape(random.Random(6))
    component_by_node = {n: {n} for n in range(NUM_NODES)}
    first_node_by_link = {}
    for node, link in links:
        if link is not None:
            merged = (
                component_by_node[node]
                | component_by_node[first_node_by_link.setdefault(link, node)]
            )
            component_by_node.update(dict.fromkeys(merged, merged))

    links_df = spark.createDataFrame(links, "id long, link string")
    result_df = aggregate_by_component(
        spark.range(NUM_NODES), links_df, "id", least=F.min("id"), size=count("*")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (n, min(nodes), len(nodes)) for n, nodes in component_by_node.items()
    ]
