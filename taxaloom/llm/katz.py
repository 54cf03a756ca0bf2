"""An n-gram language model with Good-Turing discounting and Katz backoff (Katz, 1987).

    P(w | h) = c*(h w) / total(h)            if h w was seen
             = weight(h) * P(w | h')         otherwise, where h' is h without its first word
    weight(h) = (1 - seen_mass(h) / total(h)) / (1 - lower_mass(h) / total(h'))

Over the words w seen after h, `total` sums the counts c(h w), `seen_mass` the discounted counts c*(h w), and
`lower_mass` the lower-order discounted counts c*(h' w). Backoff weights are stored as these three sums. They use
fixed-point integers, so every context's probabilities sum to exactly one regardless of task order. If discounting frees
no mass in a context, its total is incremented by one. The mass freed from unigrams is spread uniformly over enough
unseen words that none is more probable than a word seen once.

The count and context tables are both partitioned by n-gram and are not pruned. During scoring, each block of texts
looks up each distinct n-gram only once, so frequent n-grams do not cause skew.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from taxaloom.llm.arrays import (
    lengths_to_offsets,
    expand_segments,
    grouping_order,
    look_up_rows,
    splitmix64,
    sum_rows_by_key,
)
from taxaloom.llm.parcels import (
    PACKET_SCHEMA,
    Chunks,
    ShuffleRoute,
    compress,
    decompress,
    pack,
    receive,
    records,
    store,
    unpack,
)
from taxaloom.llm.texts import (
    TokenizedBlock,
    as_list,
    split_into_blocks,
    text_bytes,
    total_bytes,
    word_hashes,
)
from taxaloom.sources.location import Location
from taxaloom.sources.scratch import ship_library

# Fixed-point representation of a count of one.
FIXED_POINT_SCALE = 1 << 16

TEXT_BYTES_PER_PARTITION = 8 << 20
TOKENS_PER_BATCH = 1 << 16

# The most frequent words in a sample get short codes, and their n-grams are spread over all partitions. These limits
# bound the broadcast size and determine the table layout. They do not affect counts or scores.
MAX_COMMON_WORDS = 1 << 19
COMMON_WORD_SAMPLE_BYTES = 64 << 20

_END, _START, _FIRST_WORD = range(3)

# Record types. A packet's kind is 3 * n-gram length + record type.
_COUNTS, _CONTEXTS, _REQUESTS = range(3)

_BLOCK_SCHEMA = "address long, doc_ids array<long>, n_words array<long>, n_codes long, codes binary, tokens binary"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class NgramLayout:
    """The word encoding and n-gram partitioning scheme."""

    order: int
    partitions: ShuffleRoute
    common_words: np.ndarray

    def codes(self, vocabulary: list[bytes]) -> np.ndarray:
        """Encode the end and start markers, then each word: a small integer if common, else a negative 63-bit hash."""
        hashes = word_hashes(vocabulary)
        rank = self._ranks.get_indexer(hashes)
        return np.append(
            [_END, _START],
            np.where(rank >= 0, rank + _FIRST_WORD, hashes | np.iinfo(np.int64).min),
        )

    def send(
        self, ngrams: np.ndarray, values: list[np.ndarray], record_type: int
    ) -> pa.RecordBatch:
        """Pack rows into packets addressed to each n-gram's partition."""
        partition = _assign_partitions(ngrams, self.partitions.addresses)
        return self.partitions.pack(
            np.vstack([ngrams, *values]), partition, 3 * len(ngrams) + record_type
        )

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.common_words)


@dataclass(frozen=True)
class ModelStatistics:
    """Corpus-level model statistics. `discounted[n - 1][c]` is c* for the n-grams with a small count c."""

    tokens: int
    distinct_tokens: int
    freed_unigram_mass: int
    discounted: list[list[int]]

    def discount(self, length: int, counts: np.ndarray) -> np.ndarray:
        """Return the fixed-point discounted counts for n-grams of the given length."""
        lookup = self.discounted[length - 1]
        return np.where(
            counts < len(lookup),
            np.take(lookup, counts, mode="clip"),
            counts * FIXED_POINT_SCALE,
        )

    @property
    def unseen_words(self) -> int:
        """The number of unseen words that share the mass freed by unigram discounting."""
        return max(1, -(-self.freed_unigram_mass // self.discounted[0][1]))


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz backoff model. Tokens are a text's words, with A-Z lowercased, followed by an end marker."""

    layout: NgramLayout
    statistics: ModelStatistics
    counts: DataFrame
    contexts: DataFrame

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 2, max_discounted: int = 5) -> KatzModel:
        """Train on all n-grams of up to `order` tokens in `text`. Counts above `max_discounted` are not discounted.

        Null or empty text is a single end marker, and rows are not deduplicated. Other columns are ignored. A model
        trained on empty input has an empty vocabulary and scores every text as 0.
        """
        if order < 1 or max_discounted < 1:
            raise ValueError("order and max_discounted must be positive")
        ship_library(docs.sparkSession)
        texts = docs.select(text_bytes().alias("text"))
        size_bytes = total_bytes(docs)
        partitions = ShuffleRoute.sized(
            docs.sparkSession, size_bytes * max(1, order - 1), TEXT_BYTES_PER_PARTITION
        )
        layout = NgramLayout(order, partitions, _find_common_words(texts, size_bytes))

        partial_counts = texts.mapInArrow(
            partial(_count_block_ngrams, layout), PACKET_SCHEMA
        )
        counts = store(
            receive(
                partitions.deliver(partial_counts), _merge_ngram_counts, PACKET_SCHEMA
            )
        )
        statistics = _compute_statistics(counts, order, max_discounted)
        context_sums = receive(
            counts,
            partial(
                _aggregate_contexts,
                layout,
                statistics,
                _collect_common_word_counts(counts, layout),
            ),
            PACKET_SCHEMA,
        )
        return cls(
            layout,
            statistics,
            counts,
            store(
                receive(
                    partitions.deliver(context_sums), _merge_ngram_counts, PACKET_SCHEMA
                )
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the full text of each row.

        Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `unigram_score` (a baseline unigram log10
        probability with add-0.5 smoothing), `score` (the model's log10 probability) and `perplexity`.
        Null or empty text is a single end marker. Null and duplicate ids are preserved, and other columns are ignored.
        """
        spark = docs.sparkSession
        ship_library(spark)
        texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
        # Materialise the blocks: lookup responses reference them, and a rerun task may split its input differently.
        blocks = store(
            texts.mapInArrow(partial(_encode_blocks, self.layout), _BLOCK_SCHEMA)
        )
        requests = self.layout.partitions.deliver(
            blocks.mapInArrow(
                partial(_build_lookup_requests, self.layout), PACKET_SCHEMA
            )
        )
        response_route = ShuffleRoute.sized(spark, blocks.count(), 1)
        lookup_input = self.counts.unionByName(self.contexts).unionByName(requests)
        responses = store(
            response_route.deliver(
                receive(
                    lookup_input,
                    partial(_serve_lookup_requests, self.layout.order, response_route),
                    PACKET_SCHEMA,
                )
            )
        )
        score_block = partial(
            _score_block,
            self.layout.order,
            self.layout.partitions.addresses,
            self.statistics,
        )
        cogrouped = blocks.groupBy("address").cogroup(responses.groupBy("address"))
        scores = cogrouped.applyInArrow(
            lambda block, block_responses: score_block(block, block_responses),
            _SCORE_SCHEMA,
        )
        return scores.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.counts.write.parquet(f"{path}/counts")
        self.contexts.write.parquet(f"{path}/contexts")
        layout = [
            self.layout.order,
            vars(self.layout.partitions),
            self.layout.common_words.tolist(),
        ]
        metadata = json.dumps({"layout": layout, "statistics": vars(self.statistics)})
        Location(self.counts.sparkSession, f"{path}/model.json").write_text(metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        """Load a saved model."""
        metadata = json.loads(Location(spark, f"{path}/model.json").read_text())
        order, partitions, common_words = metadata["layout"]
        layout = NgramLayout(
            order, ShuffleRoute(**partitions), np.array(common_words, dtype=np.int64)
        )
        tables = (
            spark.read.schema(PACKET_SCHEMA).parquet(f"{path}/{name}")
            for name in ("counts", "contexts")
        )
        return cls(layout, ModelStatistics(**metadata["statistics"]), *tables)


def good_turing_discounted_counts(
    counts_of_counts: dict[int, int], max_discounted: int
) -> list[float]:
    """Return the discounted counts c*, indexed by c from 0, given the number of n-grams seen c times.

    In a small or heavily duplicated corpus, Katz's formula can give a c* outside (0, c). The cutoff is then lowered
    until all values are in range. If no cutoff works, counts up to `max_discounted` get an absolute discount of 0.5.
    """
    for cutoff in range(max_discounted, 1, -1):
        frequencies = [counts_of_counts.get(count, 0) for count in range(cutoff + 2)]
        if (
            all(frequencies[1:])
            and (correction := (cutoff + 1) * frequencies[cutoff + 1] / frequencies[1])
            < 1
        ):
            estimates = {
                c: (c + 1) * frequencies[c + 1] / frequencies[c]
                for c in range(1, cutoff + 1)
            }
            discounted = [
                (estimate - c * correction) / (1 - correction)
                for c, estimate in estimates.items()
            ]
            if all(
                1 / FIXED_POINT_SCALE < c_star < count
                for count, c_star in enumerate(discounted, start=1)
            ):
                return [0, *discounted]
    return [0, *(count - 0.5 for count in range(1, max_discounted + 1))]


def _assign_partitions(ngrams: np.ndarray, partitions: int) -> np.ndarray:
    """Hash-partition n-grams so that each is co-located with its suffixes, except for common-word unigrams."""
    key = (
        ngrams[-1]
        if len(ngrams) == 1
        else ngrams[-1] + splitmix64(ngrams[-2] + 1) * (ngrams[-1] >= 0)
    )
    return splitmix64(key) % partitions


def _find_common_words(texts: DataFrame, size_bytes: int) -> np.ndarray:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            words = TokenizedBlock.of(as_list(block["text"]))
            yield pa.record_batch(
                {"word": word_hashes(words.vocabulary), "n": np.bincount(words.codes)}
            )

    sample = texts.sample(
        COMMON_WORD_SAMPLE_BYTES / max(size_bytes, COMMON_WORD_SAMPLE_BYTES), seed=0
    )
    word_counts = (
        sample.mapInArrow(count_words, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    return (
        word_counts.where("n > 1")
        .orderBy(desc("n"), "word")
        .limit(MAX_COMMON_WORDS)
        .toArrow()["word"]
        .to_numpy()
    )


def _build_token_stream(
    word_indices: np.ndarray, n_words: np.ndarray, order: int
) -> np.ndarray:
    """Concatenate texts as indices into the block's codes, each with `order - 1` start markers and an end marker."""
    stream = np.full(n_words.sum() + order * len(n_words), _START)
    text_indices = np.repeat(np.arange(len(n_words)), n_words)
    stream[np.arange(len(text_indices)) + order * text_indices + order - 1] = (
        word_indices + _FIRST_WORD
    )
    stream[lengths_to_offsets(n_words + order)[1:] - 1] = _END
    return stream


def _distinct_ngrams(
    codes: np.ndarray, stream: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1, yield the distinct n-grams, sorted by last word, and the index of the one ending at each token."""
    codes, inverse = np.unique(codes, return_inverse=True)
    ngrams, words = codes[None, :], inverse[stream]
    ngram_indices = words
    yield ngrams, ngram_indices
    for lag in range(1, order):
        keys, ngram_indices = np.unique(
            ngram_indices * len(codes) + np.roll(words, lag), return_inverse=True
        )
        suffix, first_word = np.divmod(keys, len(codes))
        ngrams = np.vstack([codes[first_word], ngrams[:, suffix]])
        yield ngrams, ngram_indices


def _count_block_ngrams(
    layout: NgramLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in split_into_blocks(batches):
        words = TokenizedBlock.of(as_list(block["text"]))
        codes = layout.codes(words.vocabulary)
        stream = _build_token_stream(words.codes, words.per_text, layout.order)
        del words
        for ngrams, ngram_indices in _distinct_ngrams(codes, stream, layout.order):
            counts = np.bincount(
                ngram_indices[stream != _START], minlength=ngrams.shape[1]
            )
            yield layout.send(ngrams[:, counts > 0], [counts[counts > 0]], _COUNTS)


def _merge_ngram_counts(partition: int, chunks: Chunks) -> Iterator[pa.RecordBatch]:
    tables: dict[int, np.ndarray] = {}
    for kind, rows in chunks:
        tables[kind] = sum_rows_by_key(
            np.hstack([tables[kind], rows]) if kind in tables else rows, kind // 3
        )
    for kind, rows in tables.items():
        yield pack(
            rows[:, np.argsort(rows[kind // 3 - 1])],
            np.full(rows.shape[1], partition),
            kind,
        )


def _compute_statistics(
    counts: DataFrame, order: int, max_discounted: int
) -> ModelStatistics:
    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kind, (*_, count) in unpack(batches):
            histogram = sum_rows_by_key(
                np.stack(
                    [np.minimum(count, max_discounted + 2), np.ones_like(count), count]
                ),
                1,
            )
            yield pa.record_batch(
                [np.full(histogram.shape[1], kind // 3), *histogram],
                ["length", "c", "grams", "tokens"],
            )

    histograms = counts.mapInArrow(
        build_histograms, "length long, c long, grams long, tokens long"
    )
    counts_of_counts = [{} for _ in range(order)]
    n_tokens = 0
    for length, count, n_ngrams, occurrences in (
        histograms.groupBy("length", "c").sum("grams", "tokens").collect()
    ):
        counts_of_counts[length - 1][count] = n_ngrams
        n_tokens += occurrences * (length == 1)
    discounted = [
        [
            round(FIXED_POINT_SCALE * c_star)
            for c_star in good_turing_discounted_counts(frequencies, max_discounted)
        ]
        for frequencies in counts_of_counts
    ]
    freed_mass = sum(
        counts_of_counts[0].get(count, 0) * (FIXED_POINT_SCALE * count - c_star)
        for count, c_star in enumerate(discounted[0])
    )
    return ModelStatistics(
        n_tokens, sum(counts_of_counts[0].values()), freed_mass, discounted
    )


def _collect_common_word_counts(counts: DataFrame, layout: NgramLayout) -> np.ndarray:
    """Collect unigram counts into an array indexed by short code."""

    def filter_common_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, rows in unpack(batches):
            yield pa.record_batch(list(rows[:, rows[0] >= 0]), ["code", "n"])

    common_counts = (
        counts.where(col("kind") == 3 + _COUNTS)
        .mapInArrow(filter_common_words, "code long, n long")
        .toArrow()
    )
    counts_by_code = np.zeros(_FIRST_WORD + len(layout.common_words), dtype=np.int64)
    counts_by_code[common_counts["code"].to_numpy()] = common_counts["n"].to_numpy()
    return counts_by_code


def _aggregate_contexts(
    layout: NgramLayout,
    statistics: ModelStatistics,
    common_counts: np.ndarray,
    _: int,
    chunks: Chunks,
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's partial sums of each context's total, seen mass and lower-order mass."""
    lower_order_rows = np.empty((2, 0), dtype=np.int64)
    for kind, rows in chunks:
        if (length := kind // 3) > 1:
            suffixes, counts = rows[1:-1], rows[-1]
            suffix_counts = look_up_rows(lower_order_rows, suffixes)[0]
            if length == 2:
                suffix_counts = np.where(
                    suffixes[0] >= 0,
                    common_counts.take(suffixes[0], mode="clip"),
                    suffix_counts,
                )
            masses = (
                counts,
                statistics.discount(length, counts),
                statistics.discount(length - 1, suffix_counts),
            )
            sums = sum_rows_by_key(np.vstack([rows[: length - 1], *masses]), length - 1)
            sums = sums[:, np.argsort(sums[length - 2])]
            yield layout.send(sums[:-3], list(sums[-3:]), _CONTEXTS)
        lower_order_rows = rows


def _encode_blocks(
    layout: NgramLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_index, block in enumerate(split_into_blocks(batches)):
        words = TokenizedBlock.of(as_list(block["text"]))
        codes = layout.codes(words.vocabulary)
        yield pa.record_batch(
            {
                "address": splitmix64(
                    np.array([TaskContext.get().partitionId() << 32 | block_index])
                ),
                "doc_ids": pa.array(
                    [block["doc_id"].to_pylist()], pa.list_(pa.int64())
                ),
                "n_words": [words.per_text],
                "n_codes": [len(codes)],
                "codes": [compress(codes[None, :])],
                "tokens": [compress(words.codes[None, :])],
            }
        )


def _decode_block(block: dict, order: int) -> tuple[np.ndarray, np.ndarray]:
    n_words = np.array(block["n_words"])
    stream = _build_token_stream(
        decompress(block["tokens"], 1, n_words.sum())[0], n_words, order
    )
    return decompress(block["codes"], 1, block["n_codes"])[0], stream


def _build_lookup_requests(
    layout: NgramLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build lookup requests for each block's n-grams. Request ids are consecutive per partition to compress well."""
    for block in records(batches):
        for ngrams, _ in _distinct_ngrams(
            *_decode_block(block, layout.order), layout.order
        ):
            ngrams = ngrams.take(
                grouping_order(_assign_partitions(ngrams, layout.partitions.addresses)),
                axis=1,
            )
            yield layout.send(
                ngrams,
                [
                    np.full(ngrams.shape[1], block["address"]),
                    np.arange(ngrams.shape[1]),
                ],
                _REQUESTS,
            )


def _serve_lookup_requests(
    order: int, way_back: ShuffleRoute, _: int, chunks: Chunks
) -> Iterator[pa.RecordBatch]:
    """Respond to each request with its id, the n-gram's count and, if shorter than `order`, its context sums."""
    tables: dict[int, np.ndarray] = {}
    for kind, rows in chunks:
        length, record_type = divmod(kind, 3)
        if record_type != _REQUESTS:
            tables[kind] = rows
            continue
        ngrams, block_addresses, request_ids = rows[:length], rows[-2], rows[-1]
        value_widths = {_COUNTS: 1, _CONTEXTS: 3} if length < order else {_COUNTS: 1}
        lookup_tables = (
            tables.get(3 * length + record_type, np.empty((length + n, 0), np.int64))
            for record_type, n in value_widths.items()
        )
        yield way_back.pack(
            np.vstack(
                [request_ids, *(look_up_rows(table, ngrams) for table in lookup_tables)]
            ),
            block_addresses,
            length,
        )


def _score_block(
    order: int,
    partitions: int,
    statistics: ModelStatistics,
    stored: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    (block,) = stored.to_pylist()
    codes, stream = _decode_block(block, order)
    ngram_indices = {}
    request_order = {}
    ngram_stats = {}
    for length, (ngrams, ngram_indices[length]) in enumerate(
        _distinct_ngrams(codes, stream, order), start=1
    ):
        request_order[length] = grouping_order(_assign_partitions(ngrams, partitions))
        ngram_stats[length] = np.zeros(
            (1 if length == order else 4, ngrams.shape[1]), dtype=np.int64
        )
    for length, rows in unpack(answers.to_batches()):
        ngram_stats[length][:, request_order[length][rows[0]]] = rows[1:]

    def compute_probability(
        positions: np.ndarray, length: int
    ) -> tuple[np.ndarray | float, np.ndarray | int]:
        """Return each token's probability given the preceding `length - 1` tokens, and that context's total."""
        if length == 0:
            return 1 / statistics.unseen_words, 1
        lower_prob, lower_total = compute_probability(positions, length - 1)
        if length == 1:
            total = statistics.tokens
            seen_mass = (
                FIXED_POINT_SCALE * statistics.tokens - statistics.freed_unigram_mass
            )
            lower_mass = 0
        else:
            total, seen_mass, lower_mass = ngram_stats[length - 1][1:].take(
                ngram_indices[length - 1][positions - 1], axis=1
            )
        total = FIXED_POINT_SCALE * (total + (seen_mass == FIXED_POINT_SCALE * total))
        weight = (
            (total - seen_mass) / total * (lower_total / (lower_total - lower_mass))
        )
        discounted = statistics.discount(
            length, ngram_stats[length][0, ngram_indices[length][positions]]
        )
        return np.where(discounted > 0, discounted / total, weight * lower_prob), total

    positions = np.flatnonzero(stream != _START)
    n_tokens = np.array(block["n_words"]) + 1
    batches = np.array_split(positions, len(positions) // TOKENS_PER_BATCH + 1)
    sum_per_text = partial(np.bincount, expand_segments(n_tokens)[0])
    word_counts = ngram_stats[1][0, ngram_indices[1][positions]]
    smoothed_total = statistics.tokens + 0.5 * (statistics.distinct_tokens + 1)
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "n_tokens": n_tokens,
            "n_known": sum_per_text(word_counts > 0).astype(np.int64),
            "unigram_score": sum_per_text(
                np.log10((word_counts + 0.5) / smoothed_total)
            ),
            "score": sum_per_text(
                np.concatenate(
                    [
                        np.log10(compute_probability(batch, order)[0])
                        for batch in batches
                    ]
                )
            ),
        }
    )
