"""Count byte-pair encoding (BPE) tokens without building the token sequence.

Each word is represented as a linked list of symbols, with a min-heap of the adjacent pairs that have a merge rank.
The lowest-ranked pair is merged until the heap is empty, which is O(n log n) even for very long words. The token count
is the number of symbols minus the number of merges. This module implements only the merges. Normalisation and
pre-tokenization are delegated to `tokenizers`, so that they follow its Unicode tables.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Mapping, Sequence
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from taxaloom.llm.texts import TokenizedBlock, map_texts, text_or_empty

# Limits for each Python worker's token count cache: the number of words and the length of a cached word.
WORD_CACHE_SIZE = 1 << 19
MAX_CACHED_WORD_LENGTH = 64

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` (see `token_count`) for each row.

    Null and duplicate ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    n_bytes = octet_length(text_or_empty()).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        token_count(docs, tokenizer_file).alias("n_tokens"),
    )


def token_count(docs: DataFrame, tokenizer_file: str) -> Column:
    """Return a column with the token count of each full text, or 0 for null text. Requires no shuffle.

    `tokenizer_file` is a BPE tokenizer in the `tokenizers` JSON format, on the machine that submits the job. Relative
    paths resolve against `TOKENIZER_DIR`. No special tokens are added; those already in a text count as one each.
    """
    definition = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file).read_text(
        encoding="utf-8"
    )
    _validate_tokenizer(json.loads(definition))
    return map_texts(docs, partial(_count_block_tokens, definition), "long")


def count_bpe_tokens(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the symbols left after all BPE merges, applied lowest rank first with ties broken left to right."""
    heap = [
        (rank, left)
        for left, rank in enumerate(map(ranks.get, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    n_symbols, n_merges = len(symbols), 0
    # The empty string is a sentinel for both ends of the list and for positions removed by a merge.
    symbols, next_idx, prev_idx = (
        [*symbols, ""],
        list(range(1, n_symbols + 1)),
        list(range(-1, n_symbols)),
    )
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        before, after = prev_idx[left], next_idx[right]
        next_idx[left], prev_idx[after] = after, left
        n_merges += 1
        if (rank := ranks.get((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := ranks.get((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return n_symbols - n_merges


class TokenCounter:
    """Counts tokens using a single tokenizer definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        added_tokens = [token["content"] for token in config["added_tokens"]]
        pairs = (
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        )
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        self._alphabet = {
            symbol
            for symbol in model["vocab"]
            if len(symbol.removesuffix(self._word_end)) == 1
        }
        self._added = re.compile(
            "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or "(?!)"
        )

        preprocessor_config = {
            **config,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        preprocessor = Tokenizer.from_str(json.dumps(preprocessor_config))
        self._normalise = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._drops_white_space = not self._split(self._normalise(" \t\n\x0b\x0c\r"))
        self._remembered_words = lru_cache(WORD_CACHE_SIZE)(self._count_text)
        self._remembered_pieces = lru_cache(WORD_CACHE_SIZE)(self._count_piece)

    def count(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the number of tokens in each UTF-8 text."""
        if not self._drops_white_space:
            return np.array([self._count_text(text) for text in texts], dtype=np.int64)
        words = TokenizedBlock.of(texts, lower=False)
        cached = self._remembered_words
        uncached = self._count_text
        counts = [
            (cached if len(word) <= MAX_CACHED_WORD_LENGTH else uncached)(word)
            for word in words.vocabulary
        ]
        return np.bincount(
            words.text_of_word, np.array(counts)[words.codes], len(texts)
        ).astype(np.int64)

    def _count_text(self, text: bytes) -> int:
        parts = self._added.split(text.decode(errors="replace"))
        count = len(parts) - 1
        for part in parts:
            for piece, _ in self._split(self._normalise(part)):
                count += (
                    self._remembered_pieces
                    if len(piece) <= MAX_CACHED_WORD_LENGTH
                    else self._count_piece
                )(piece)
        return count

    def _count_piece(self, piece: str) -> int:
        symbols = [*piece[:-1], piece[-1:] + self._word_end]
        return count_bpe_tokens(
            list(filter(self._alphabet.__contains__, symbols)), self._ranks
        )


def _validate_tokenizer(config: dict) -> None:
    model = config["model"]
    options = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    options += [
        name
        for token in config["added_tokens"]
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if token.get(name)
    ]
    if model.get("type") != "BPE" or not config.get("pre_tokenizer") or options:
        raise ValueError(
            f"only plain BPE tokenizers with a pre-tokenizer can be counted; unsupported: {options}"
        )


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def _count_block_tokens(definition: str, texts: list[bytes]) -> pa.Array:
    return pa.array(_get_token_counter(definition).count(texts))
