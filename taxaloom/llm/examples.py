"""Sampling of labelled texts for classifier training, with size limits independent of the corpus size."""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
)

from taxaloom.functions.columns import any_of
from taxaloom.llm.texts import text_bytes
from taxaloom.sources.scratch import materialise


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of documents and bytes of text to sample per label."""

    documents: int = 4000
    text_bytes: int = 16 << 20


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    classes: Sequence[Hashable],
    limits: SampleLimits,
) -> DataFrame:
    """Draw a reproducible random sample of distinct, untruncated texts, stratified by `labels` (doc_id, label).

    Returns `label` (the zero-based class index), `place` (a pseudorandom sort key) and the UTF-8 `text`.
    Excludes rows with a null id or a label outside `classes`, and texts that individually exceed the byte limit.
    """
    labels = labels.select("doc_id", "label").dropna().distinct()
    class_dfs = (
        labels.filter(col("label") == name).orderBy(xxhash64("doc_id"))
        for name in classes
    )
    sampled_labels = reduce(
        DataFrame.union, (df.limit(limits.documents) for df in class_dfs)
    )
    sampled_docs = docs.select("doc_id", text_bytes().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    sized_docs = sampled_docs.select(
        "label",
        "text",
        xxhash64("text").alias("place"),
        octet_length("text").alias("size"),
    )
    sample = materialise(sized_docs.filter(col("size") <= limits.text_bytes).distinct())

    bytes_by_label, cutoffs = Counter(), {}
    for label, sort_key, size in (
        sample.drop("text")
        .orderBy("place")
        .limit(limits.documents * len(classes))
        .collect()
    ):
        bytes_by_label[label] += size
        if bytes_by_label[label] <= limits.text_bytes:
            cutoffs[label] = sort_key
    within_limit = any_of(
        (col("label") == label) & (col("place") <= cutoff)
        for label, cutoff in cutoffs.items()
    )
    class_index = array_position(lit(list(classes)), col("label")) - 1
    return sample.filter(within_limit).select(
        class_index.alias("label"), "place", "text"
    )
