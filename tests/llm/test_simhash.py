"""Test SimHash fingerprints against a bitwise reference, and clusters against an all-pairs comparison."""

import random

import pytest
import xxhash
from pyspark.sql.functions import col

from taxaloom.llm import simhash
from taxaloom.llm.queries import near_duplicates
from taxaloom.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    cluster_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_partitioned_df,
    generate_text,
    vocabulary,
    add_conflicting_columns,
    tokenize,
)
from tests.support import to_multiset, read_rows, get_sample_folder


def plain_fingerprint(text):
    words = tokenize(text)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints, max_distance):
    """Return (doc_id, hex fingerprint, connected component) rows for a mapping from doc_id to fingerprint."""
    components = {}
    for root in sorted(fingerprints):
        queue = [] if root in components else [root]
        components.setdefault(root, root)
        for node in queue:
            neighbours = [
                n
                for n in fingerprints
                if n not in components
                and (fingerprints[n] ^ fingerprints[node]).bit_count() <= max_distance
            ]
            components.update(dict.fromkeys(neighbours, root))
            queue += neighbours
    return [(n, f"{bits:016x}", components[n]) for n, bits in fingerprints.items()]


def test_fingerprints_match_reference_implementation():
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(rng, vocabulary(rng, 9), length)
            for length in (3, 4, 5, 6, 70_000)
        ),
    ]
    assert [fingerprint((text or "").encode(), 3) % 2**64 for text in texts] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(
    ("distance", "segments", "max_bucket"),
    [(0, 2, 64), (2, 2, 5000), (2, 2, 3), (3, 2, 40), (4, 3, 5000), (1, 4, 2)],
)
def test_clusters_match_brute_force_with_and_without_oversized_buckets(
    spark, monkeypatch, distance, segments, max_bucket
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(20)] + [0, 2**64 - 1]
    while len(fingerprints) < 600:
        base_fingerprint = (
            fingerprints[0] if rng.random() < 0.3 else rng.choice(fingerprints)
        )
        fingerprints.append(
            base_fingerprint
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, distance + 2))
            )
        )
    monkeypatch.setattr(simhash, "MAX_BUCKET", max_bucket)
    monkeypatch.setattr(simhash, "map_texts", lambda *_: col("text").cast("long"))
    docs_df = create_partitioned_df(
        spark,
        ((n, str(bits - (bits >> 63 << 64))) for n, bits in enumerate(fingerprints)),
    )
    clusters_df = cluster_near_duplicates(
        docs_df, max_distance=distance, segments=segments
    )
    assert to_multiset(clusters_df.drop("text_hash", "first")) == to_multiset(
        brute_force_components(dict(enumerate(fingerprints)), distance)
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    rng = random.Random(1)
    first, second, third = (
        generate_text(rng, vocabulary(rng, 900), 3000) for _ in range(3)
    )
    unique_rows = [(1, first), (3, second), (None, third), (7, None)]
    duplicate_rows = [
        (2, first.upper() + " more"),
        (None, first),
        (3, second),
        (None, third),
        (8, ""),
        (9, " "),
    ]
    docs_df, expected_df = (
        add_conflicting_columns(create_partitioned_df(spark, rows), "first")
        for rows in (duplicate_rows + unique_rows, unique_rows)
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert (deduped_df.columns, to_multiset(deduped_df)) == (
        expected_df.columns,
        to_multiset(expected_df),
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_partitioned_df(spark, [])).count() == 0


def test_near_duplicates_on_sample_documents(spark):
    folder = get_sample_folder("sf0.001")
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_rows(folder, "documents")
    }
    assert to_multiset(near_duplicates(spark, folder)) == to_multiset(
        brute_force_components(fingerprints, 2)
    )
