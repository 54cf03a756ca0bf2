"""Test token counts against the `tokenizers` library."""

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from taxaloom.llm.queries import TOKENIZER_FILE, token_counts
from taxaloom.llm.token_counts import TokenCounter, count_tokens, count_bpe_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_partitioned_df,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan, read_rows

SPECIAL_TOKENS = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
EDGE_CASE_FRAGMENTS = [
    *SPECIAL_TOKENS,
    "'s",
    "'LL",
    " ",
    "\n",
    "\x1c",
    "\x85",
    "e\u0301",
    "ΟΣ",
    "İ",
    "42",
]


def read_tokenizer_definition(filename):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


def count_reference_tokens(tokenizer, texts):
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def both(request):
    return TokenCounter(read_tokenizer_definition(request.param)), Tokenizer.from_str(
        read_tokenizer_definition(request.param)
    )


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_bpe_tokens(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2})
        == 2
    )
    assert count_bpe_tokens(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 1
    assert count_bpe_tokens(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 2
    assert count_bpe_tokens([], {}) == 0


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=8)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_counts_match_reference_tokenizer_on_arbitrary_text(both, texts):
    counter, tokenizer = both
    assert counter.count(
        [text.encode() for text in texts]
    ).tolist() == count_reference_tokens(tokenizer, texts)


def test_handles_edge_case_rows_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, "ab" * 100_000, "many words " * 50_000, "twice", "twice"]
    result_df = count_tokens(
        add_conflicting_columns(
            create_partitioned_df(spark, ((None, text) for text in texts)), "n_tokens"
        ),
        TOKENIZER_FILE,
    )
    expected_counts = count_reference_tokens(
        Tokenizer.from_str(read_tokenizer_definition(TOKENIZER_FILE)), texts
    )
    assert to_multiset(result_df) == to_multiset(
        (None, len((text or "").encode()), count)
        for text, count in zip(texts, expected_counts)
    )
    assert count_tokens(create_partitioned_df(spark, []), TOKENIZER_FILE).count() == 0


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(TOKENIZER_FILE))
    tokenizer.model.byte_fallback = True
    tokenizer.save(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="byte_fallback"):
        count_tokens(create_partitioned_df(spark, []), str(tmp_path / "other.json"))


def test_token_counts_on_sample_documents(spark, sample):
    docs = read_rows(sample, "documents")
    expected_counts = count_reference_tokens(
        Tokenizer.from_str(read_tokenizer_definition(TOKENIZER_FILE)),
        [row["text"] for row in docs],
    )
    result_df = token_counts(spark, sample)
    assert to_multiset(result_df) == to_multiset(
        (row["doc_id"], len(row["text"].encode()), n, n > 2048)
        for row, n in zip(docs, expected_counts)
    )
    assert "Exchange" not in get_executed_plan(result_df)
