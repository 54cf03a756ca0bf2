"""Test best-fit bin packing against a brute-force reference and check end-to-end packing invariants."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from taxaloom.llm import packing
from taxaloom.llm.packing import BinConstraints, best_fit, pack_documents
from taxaloom.llm.queries import packed_sequences
from tests.llm.support import (
    create_partitioned_df,
    generate_text,
    vocabulary,
    add_conflicting_columns,
    tokenize,
)
from tests.support import to_multiset, read_rows

SCHEMA = "doc_id long, text string, source string"
RULES = BinConstraints(capacity=100, max_sources=3, rivals=[("a", "b"), ("c", "c")])


def satisfies_bin_rules(chunks, constraints):
    """Return whether the (size, source, cluster) chunks can share a bin."""
    sources, clusters = (
        Counter(chunk[field] for chunk in chunks if chunk[field] is not None)
        for field in (1, 2)
    )
    return (
        sum(chunk[0] for chunk in chunks) <= constraints.capacity
        and len(sources) <= constraints.max_sources
        and len(clusters) == clusters.total()
        and not any(Counter(pair) <= sources for pair in constraints.rivals)
    )


def assert_valid_packing(rows, lengths, constraints):
    """Assert that bins meet the constraints, have no gaps and cover each (doc_id, copy) once. Return the fill ratio."""
    bins = defaultdict(list)
    documents = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.bin_offset):
        assert row.bin_offset == sum(chunk[0] for chunk in bins[row.bin_id])
        bins[row.bin_id].append((row.n_tokens, row.source, row.cluster))
        documents[row.doc_id, row.copy].append((row.token_start, row.n_tokens))
    assert all(satisfies_bin_rules(chunks, constraints) for chunks in bins.values())
    capacity = constraints.capacity
    expected_chunks = {
        key: [(start, min(capacity, n - start)) for start in range(0, n, capacity)]
        for key, n in lengths.items()
    }
    assert {key: sorted(chunks) for key, chunks in documents.items()} == expected_chunks
    return sum(lengths.values()) / constraints.capacity / len(bins)


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_selects_fullest_compatible_bin(seed):
    rng = random.Random(seed)
    chunks = [
        (
            rng.randint(1, 60),
            rng.choice([*"abcdef", None]),
            rng.choice([*range(12), None]),
        )
        for _ in range(300)
    ]
    bins, expected = [], []
    for chunk in chunks:
        candidates = [
            (-sum(size for size, _, _ in bin_chunks), n)
            for n, bin_chunks in enumerate(bins)
            if satisfies_bin_rules([*bin_chunks, chunk], RULES)
        ]
        negated_offset, bin_id = min(candidates, default=(0, len(bins)))
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append(chunk)
        expected.append((bin_id, -negated_offset))
    assert list(best_fit(chunks, RULES)) == expected


def test_skewed_cluster_is_spread_across_shards_deterministically(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_SHARD", 200)
    rng = random.Random(0)
    rows = [
        (n, rng.choice("aaabcdef"), rng.randint(1, 250), rng.randrange(500))
        for n in range(1, 1000)
    ]
    skewed_rows = [(0, "a", 30, 0)] * 500
    empty_rows = [(-1, "a", 0, 1), (-2, "a", None, 1)]
    docs = create_partitioned_df(
        spark,
        rows + skewed_rows + empty_rows,
        "doc_id long, source string, n int, c int",
    )
    packed = pack_documents(docs, RULES, col("n"), col("c")).collect()
    assert_valid_packing(
        packed,
        {(n, 0): size for n, _, size, _ in rows}
        | {(0, copy): 30 for copy in range(500)},
        RULES,
    )
    assert max(Counter(row.bin_id >> 24 for row in packed).values()) < 300
    assert to_multiset(
        pack_documents(docs.repartition(5), RULES, col("n"), col("c"))
    ) == to_multiset(packed)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "", "a"),
        (None, "x y", "a"),
        (None, "x y", "a"),
        (3, "long " * 10_000, None),
    ]
    packed = pack_documents(
        add_conflicting_columns(
            create_partitioned_df(spark, rows, SCHEMA), "cluster", "length", "bin_id"
        ),
        RULES,
    ).collect()
    assert_valid_packing(
        packed,
        {(1, 0): 1, (2, 0): 1, (None, 0): 3, (None, 1): 3, (3, 0): 10_001},
        RULES,
    )
    assert pack_documents(create_partitioned_df(spark, [], SCHEMA)).count() == 0


def test_near_duplicates_use_separate_bins_despite_spare_capacity(spark, tmp_path):
    rng = random.Random(1)
    text, other_text = (
        generate_text(rng, vocabulary(rng, 500), length) for length in (1001, 40)
    )
    rows = [
        (1, text, "a"),
        (2, text.upper(), "a"),
        (3, f"{text} more", "a"),
        (4, other_text, "a"),
        (None, None, None),
    ]
    create_partitioned_df(spark, rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed = packed_sequences(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.cluster for row in packed} == {
        1: 1,
        2: 1,
        3: 1,
        4: 4,
        None: None,
    }
    assert (
        len({row.bin_id for row in packed if row.cluster == 1})
        == len({row.bin_id for row in packed})
        == 3
    )


def test_sample_documents_pack_with_high_fill_ratio(spark, sample):
    lengths = {
        (row["doc_id"], 0): len(tokenize(row["text"])) + 1
        for row in read_rows(sample, "documents")
    }
    assert (
        assert_valid_packing(
            packed_sequences(spark, sample).collect(), lengths, BinConstraints()
        )
        > 0.95
    )
