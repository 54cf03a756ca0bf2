"""Test suffix arrays against a naive sort, and substring deduplication against a brute-force reference."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from taxaloom.llm import parcels
from taxaloom.llm.arrays import lengths_to_offsets
from taxaloom.llm.prefix_free import PrefixFreeParse, argsort_suffixes
from taxaloom.llm.queries import repeated_passages
from taxaloom.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_partitioned_df,
    generate_text,
    vocabulary,
    add_conflicting_columns,
)
from tests.support import to_multiset, read_rows, get_sample_folder


def brute_force_dedup(rows, min_length):
    """Yield (doc_id, removed spans, kept bytes) for each (doc_id, text) row."""
    texts = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_substring = {}
    for rank, text in sorted(texts, reverse=True):
        min_rank_by_substring.update(
            (text[start : start + min_length], rank)
            for start in range(len(text) - min_length + 1)
        )
    for (doc_id, _), (rank, text) in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if min_rank_by_substring[text[start : start + min_length]] < rank:
                removal_mask[start : start + min_length] = b"x" * min_length
        kept_bytes = bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )
        yield doc_id, tuple(
            match.span() for match in re.finditer(b"x+", removal_mask)
        ), kept_bytes


def assert_matches_brute_force(spark, rows, min_length):
    deduped_rows = remove_duplicate_substrings(
        create_partitioned_df(spark, rows), min_length
    ).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in deduped_rows
    )
    assert actual == Counter(brute_force_dedup(rows, min_length))


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.binary(min_size=1, max_size=40), min_size=1, max_size=4),
    st.randoms(use_true_random=False),
)
def test_suffix_order_matches_naive_sort(fragments, rng):
    texts = [
        b"".join(rng.choice(fragments) for _ in range(rng.randint(1, 12)))
        for _ in range(5)
    ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    assert [
        suffixes[index]
        for index in argsort_suffixes(data, offsets, np.arange(len(data)))
    ] == sorted(suffixes)


def test_repetitive_text_has_a_small_dictionary():
    text = random.Random(0).randbytes(2000) * 50
    parse = PrefixFreeParse.of(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    dictionary = {
        text[start : start + length]
        for start, length in zip(parse.starts, parse.lengths)
    }
    assert len(parse.starts) > 40 * len(dictionary)


@pytest.mark.parametrize("length", [1, 7, 50])
def test_dedup_matches_brute_force(spark, length):
    rng = random.Random(length)
    words = vocabulary(rng, 30, "abcé")
    passages = [generate_text(rng, words, rng.randint(1, 40)) for _ in range(12)] + [
        "a" * 300,
        "ab" * 200,
        "abcdefg" * 60,
    ]
    texts = [
        "".join(
            rng.choice(passages)[rng.randrange(9) :] for _ in range(rng.randint(1, 5))
        )
        for _ in range(150)
    ]
    rows = list(zip(rng.sample(range(-100, 400), 157), texts + EDGE_CASE_TEXTS))
    duplicate_id_rows = [*rows[:5], (rows[6][0], texts[7])]
    assert_matches_brute_force(
        spark,
        [
            *rows,
            *duplicate_id_rows,
            (None, texts[0]),
            (None, "z" * 80),
            (None, "z" * 90),
        ],
        length,
    )


def test_length_threshold_is_exact_and_matches_respect_document_boundaries(spark):
    text = generate_text(random.Random(1), vocabulary(random.Random(1), 500), 60)
    rows = [
        (1, text[:100]),
        (2, text[100:200]),
        (3, text[70:130]),
        (4, f"[{text[:49]}]"),
        (5, f"<{text[:50]}>"),
    ]
    deduped_df = remove_duplicate_substrings(
        create_partitioned_df(spark, [*rows, (6, text[200:] * 2)])
    )
    assert {
        row.doc_id: row.removed_spans
        for row in deduped_df.collect()
        if row.removed_spans
    } == {5: [(1, 51)]}


def test_handles_skewed_duplicates_with_limited_fan_out(spark, monkeypatch):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 3)
    rng = random.Random(2)
    words = vocabulary(rng, 2000)
    duplicate_text = generate_text(rng, words, 30)
    long_text = generate_text(rng, words, 40_000)
    rows = [
        (n, duplicate_text if n % 3 == 0 else generate_text(rng, words, 20))
        for n in range(3000)
    ]
    assert_matches_brute_force(
        spark,
        [*rows, (5000, long_text), (5001, long_text[::2] + long_text[1000:-1000])],
        50,
    )


def test_handles_very_long_periodic_texts(spark):
    rows = [
        (1, "a" * 4_000_000),
        (2, "ab" * 30),
        (3, "a" * 3_000_000 + "x" + "ba" * 1_000_000 + "y"),
    ]
    removed_spans = (
        remove_duplicate_substrings(create_partitioned_df(spark, rows))
        .select("doc_id", "removed_spans")
        .collect()
    )
    assert dict(removed_spans) == {
        1: [],
        2: [],
        3: [(0, 3_000_000), (3_000_001, 5_000_001)],
    }


def test_kept_text_is_valid_utf8_and_other_columns_are_preserved(spark):
    shared_prefix = "".join(map(str, range(40)))
    deduped_df = remove_duplicate_substrings(
        add_conflicting_columns(
            create_partitioned_df(
                spark, [(1, f"{shared_prefix}é"), (2, f"{shared_prefix}è tail")]
            ),
            "kept_text",
        )
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "removed_spans",
        "kept_bytes",
        "kept_text",
    ]
    row = deduped_df.filter("doc_id = 2").first()
    assert (bytes(row.kept_bytes), row.kept_text, row.owner) == (
        b"\xa8 tail",
        " tail",
        "extra",
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_missing_text(spark, rows):
    assert_matches_brute_force(spark, rows, 50)


def test_repeated_passages_on_sample_documents(spark):
    folder = get_sample_folder("sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in read_rows(folder, "documents")]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            rows, brute_force_dedup(rows, 50)
        )
    ]
    assert to_multiset(repeated_passages(spark, folder)) == to_multiset(expected)
