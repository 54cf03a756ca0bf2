"""Text and word tokenization helpers, as Spark column expressions and as array operations within tasks.

A null text is treated as empty. A word is a maximal run of characters other than ASCII whitespace.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_extract_all,
    translate,
)

from taxaloom.llm.arrays import lengths_to_offsets, changes
from taxaloom.sources.scratch import ship_library

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text a task processes at a time. Texts are never split, so a block can exceed this by at most one text.
BLOCK_BYTES = 8 << 20

_WHITE_SPACE = string.whitespace.encode()
_IS_WORD_BYTE = bytes(byte not in _WHITE_SPACE for byte in range(256))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def text_words() -> Column:
    """Split the `text` column into an array of words."""
    return regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def total_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes."""
    return docs.agg(F.sum(octet_length(text_or_empty()))).first()[0] or 0


def map_texts(
    docs: DataFrame, map_fn: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Return a column that applies `map_fn` to the UTF-8 texts of `docs`, one block at a time."""

    def map_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [map_fn(as_list(texts[block])) for block in _block_slices(texts)]
        )

    ship_library(docs.sparkSession)
    return arrow_udf(map_blocks, return_type)(text_bytes())


def split_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks based on the size of their binary `text` column."""
    for batch in batches:
        if batch.num_rows:
            yield from (batch[block] for block in _block_slices(batch["text"]))


def as_list(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow binary array to a list of bytes."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    ).view(np.int64)


@dataclass(frozen=True)
class TokenizedBlock:
    """The dictionary-encoded words of a block of texts, in order. String operations run once per vocabulary entry."""

    vocabulary: list[bytes]
    codes: np.ndarray
    per_text: np.ndarray
    joined: bytes
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], *, lower: bool = True) -> TokenizedBlock:
        """Tokenize the texts, lowercasing A-Z by default.

        `codes` holds each word's index in `vocabulary`, and `per_text` the word count of each text. `starts` and
        `ends` are offsets into `joined`, the texts concatenated with newline separators.
        """
        joined = b"\n".join(texts).lower() if lower else b"\n".join(texts)
        in_word = np.pad(np.frombuffer(joined.translate(_IS_WORD_BYTE), dtype=bool), 1)
        starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(ends - starts)),
            pa.py_buffer(joined.translate(None, _WHITE_SPACE)),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        word_counts = np.diff(
            np.searchsorted(
                starts, lengths_to_offsets([len(text) + 1 for text in texts])
            )
        )
        return cls(
            as_list(encoded.dictionary),
            encoded.indices.to_numpy(),
            word_counts,
            joined,
            starts,
            ends,
        )

    @property
    def text_of_word(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)


def _block_slices(texts: pa.Array) -> list[slice]:
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    target_size = offsets[-1] // (offsets[-1] // BLOCK_BYTES + 1) + 1
    split_points = np.flatnonzero(changes(offsets[:-1] // target_size))[1:].tolist()
    return [
        slice(start, end) for start, end in pairwise([0, *split_points, len(texts)])
    ]
