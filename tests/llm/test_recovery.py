"""Results stay the same when all that executors hold is lost: their shuffle files and their cached blocks."""

import pytest
from pyspark.sql import DataFrameWriter

from taxaloom.llm import queries
from tests.support import to_multiset, get_sample_folder

QUERIES = (
    queries.repeated_passages,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.url_verdicts,
    queries.mixing_rates,
    queries.packed_sequences,
    queries.nearest_embeddings,
    queries.quality_verdicts,
    queries.near_duplicates,
)


def simulate_executor_loss(spark):
    """Have Spark forget what the only executor of a local session holds."""
    context = spark.sparkContext._jsc
    environment = context.sc().env()
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
    for cached in context.getPersistentRDDs().values():
        cached.unpersist(True)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_a_loss_after_every_step_changes_nothing(spark, monkeypatch, query):
    write = DataFrameWriter.parquet

    def write_then_lose(writer: DataFrameWriter, path: str) -> None:
        write(writer, path)
        simulate_executor_loss(spark)

    expected = to_multiset(query(spark, get_sample_folder("sf0.001")))
    monkeypatch.setattr(DataFrameWriter, "parquet", write_then_lose)
    result = query(spark, get_sample_folder("sf0.001"))
    assert expected and to_multiset(result) == expected
    simulate_executor_loss(spark)
    assert to_multiset(result) == expected
