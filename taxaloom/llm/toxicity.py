"""Toxicity classification by multiple-instance learning: a document is toxic if any of its sentences is.

A sentence is toxic with probability sigmoid(bias + the sum of its feature weights). The document score is the noisy-OR
of its sentences: one minus the probability that none is toxic. Training uses only document labels. A negative label
applies to every sentence, while a positive label needs just one toxic sentence, so the model learns to identify the
offending sentences.

Features are words and their character n-grams, which generalise to other suffixes and to spellings such as `1d10t`.
Weights are non-negative, so padding an insult with harmless text cannot hide it.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, zeroifnull

from taxaloom.llm.arrays import (
    lengths_to_offsets,
    changes,
    rolling_hashes,
    sum_rows_by_key,
)
from taxaloom.llm.examples import SampleLimits, sample_labelled_examples
from taxaloom.llm.texts import (
    TokenizedBlock,
    as_list,
    split_into_blocks,
    map_texts,
    word_hashes,
)
from taxaloom.sources.scratch import materialise, scratch_scope, ship_library

# Byte lengths of the n-grams extracted anywhere in a word, and of those extracted only as prefixes (stems).
NGRAM_BYTES = (5,)
STEM_BYTES = (6, 7, 8, 9)

# Feature selection: the minimum log-likelihood ratio for over-representation in toxic texts, and the feature limit.
MIN_EVIDENCE = 5.0
MAX_SELECTED_FEATURES = 20_000

TRAINING_STEPS = 200
LEARNING_RATE = 0.3
SPARSITY = 0.2

# Each step of the first training phase drops this fraction of the sentences with features, so that a feature is learnt
# even if it never occurs alone. A second phase, without dropout, then calibrates the scores.
DROPOUT = 0.5

# Noisy-OR leak: the hazard of a toxic label that no sentence explains. Stops such labels raising all sentence scores.
LEAK = 0.02

# Map leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")
_PUNCTUATION = string.punctuation.encode().translate(None, b"@$")
_SPACE, _LINE_FEED = b" \n"

_PREDICTION_SCHEMA = "struct<score: double, offending: array<struct<start: long, end: long, score: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Up to `MAX_SELECTED_FEATURES` feature hashes, their weights, and the log odds of a sentence with no features."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
    ) -> ToxicityModel:
        """Train on a bounded sample of the documents labelled 0 or 1 in `labels` (doc_id, toxic).

        Other labels and null ids are ignored. Without toxic examples, the model scores every text close to 0.
        """
        labels = labels.select("doc_id", col("toxic").cast("int").alias("label"))
        ship_library(docs.sparkSession)
        with scratch_scope(docs.sparkSession):
            examples = sample_labelled_examples(docs, labels, (0, 1), limits)
            features = _select_features(examples)
            weights, bias = _maximise_likelihood(
                _build_feature_bags(examples, features), features
            )
        return cls(features[weights > 0], weights[weights > 0], bias)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return `doc_id`, `score`, `predicted` (1 if score >= `threshold`) and the `offending` sentences per row.

        `offending` lists the sentences that reach the threshold individually or, if only the document does, the
        highest-scoring ones, as (start, end, score) with zero-based UTF-8 byte offsets. Null or empty text has no
        sentences and scores 0. Null and duplicate ids are preserved, other columns are ignored, and empty input
        returns no rows.
        """
        prediction = map_texts(
            docs, lambda texts: self._judge(texts, threshold), _PREDICTION_SCHEMA
        )
        scored = docs.select("doc_id", prediction.alias("verdict")).select(
            "doc_id", "verdict.*"
        )
        predicted = (col("score") >= threshold).cast("int")
        return scored.select(
            "doc_id", "score", predicted.alias("predicted"), "offending"
        )

    def _judge(self, texts: Sequence[bytes], threshold: float) -> pa.Array:
        words = TokenizedBlock.of(texts)
        vocab_idx, feature_idx = _match_features(words.vocabulary, self.cues)
        word_weights = np.bincount(
            vocab_idx, self.weights[feature_idx], len(words.vocabulary)
        )
        first_words = _find_sentence_starts(words)
        doc_idx = words.text_of_word[first_words]
        hazards = np.logaddexp(
            0, self.bias + np.add.reduceat(word_weights[words.codes], first_words)
        )
        sentence_scores = -np.expm1(-hazards)
        doc_scores = 0 - np.expm1(-np.bincount(doc_idx, hazards, len(texts)))

        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, doc_idx, sentence_scores)
        flagged = (doc_scores[doc_idx] >= threshold) & (
            sentence_scores >= np.minimum(max_scores, threshold)[doc_idx]
        )
        doc_starts = lengths_to_offsets([len(text) + 1 for text in texts])[doc_idx]
        last_words = (
            np.append(first_words[1:], len(words.codes))[: len(first_words)] - 1
        )
        fields = (
            words.starts[first_words] - doc_starts,
            words.ends[last_words] - doc_starts,
            sentence_scores,
        )
        spans = pa.StructArray.from_arrays(
            [field[flagged] for field in fields], ["start", "end", "score"]
        )
        offsets = lengths_to_offsets(
            np.bincount(doc_idx[flagged], minlength=len(texts))
        ).astype(np.int32)
        return pa.StructArray.from_arrays(
            [doc_scores, pa.ListArray.from_arrays(offsets, spans)],
            ["score", "offending"],
        )


def _find_sentence_starts(words: TokenizedBlock) -> np.ndarray:
    """Return the indices of the words that begin a line or follow a word ending in `.`, `!` or `?`."""
    data = np.frombuffer(words.joined, np.uint8)
    is_start = np.ones(len(words.codes) + 1, dtype=bool)
    is_start[1:] = np.isin(data[words.ends - 1], list(b".!?"))
    is_start[np.searchsorted(words.starts, np.flatnonzero(data == _LINE_FEED))] = True
    return np.flatnonzero(is_start[:-1])


def _extract_features(
    vocabulary: list[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (vocabulary indices, hashes) for whole words, then for each n-gram size, including word boundaries."""
    normalised = b" ".join([b"", *vocabulary, b""]).translate(
        _LEETSPEAK_TABLE, _PUNCTUATION
    )
    yield np.arange(len(vocabulary)), word_hashes(normalised.split(b" ")[1:-1])
    data = np.frombuffer(normalised, np.uint8)
    space_counts = np.cumsum(data == _SPACE, dtype=np.int32)
    for size in (size for size in (*NGRAM_BYTES, *STEM_BYTES) if size <= len(data)):
        hashes = np.concatenate([hashes for _, hashes in rolling_hashes(data, size)])
        within_word = space_counts[: len(hashes)] == space_counts[size - 2 : -1]
        starts = np.flatnonzero(
            within_word
            if size in NGRAM_BYTES
            else within_word & (data[: len(hashes)] == _SPACE)
        )
        yield space_counts[starts] - 1, hashes[starts].view(np.int64)


def _match_features(vocabulary: list[bytes], features: np.ndarray) -> np.ndarray:
    """Return a 2 x n array with the vocabulary index and feature index of every feature occurrence."""
    matches = (
        (word, pd.Index(features).get_indexer(hashes))
        for word, hashes in _extract_features(vocabulary)
    )
    return np.hstack(
        [
            np.stack([word[feature >= 0], feature[feature >= 0]])
            for word, feature in matches
        ]
    )


def _select_features(examples: DataFrame) -> np.ndarray:
    """Select the features that are at least twice as frequent in toxic texts and pass a likelihood-ratio test."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            words = TokenizedBlock.of(as_list(block["text"]))
            size = len(words.vocabulary)
            doc, word = np.divmod(
                pd.unique(words.text_of_word * size + words.codes), size
            )
            doc_freqs = np.bincount(
                block["label"].to_numpy()[doc] * size + word, minlength=2 * size
            ).reshape(2, size)
            for word, hashes in _extract_features(words.vocabulary):
                feature_counts = sum_rows_by_key(
                    np.vstack([hashes, doc_freqs[:, word]]), 1
                )
                yield pa.record_batch(list(feature_counts), ["cue", "good", "bad"])

    clean, toxic = col("good"), col("bad")
    sums = F.sum(clean).alias("good"), F.sum(toxic).alias("bad")
    counts = materialise(
        examples.mapInArrow(count_features, "cue long, good long, bad long")
        .groupBy("cue")
        .agg(*sums)
    )
    total_clean, total_toxic = ((total or 0) + 1 for total in counts.agg(*sums).first())
    base_rate = total_toxic / (total_clean + total_toxic)

    def llr_term(count: Column, expected_rate: float) -> Column:
        return zeroifnull(count * log(count / (clean + toxic) / expected_rate))

    llr = llr_term(toxic, base_rate) + llr_term(clean, 1 - base_rate)
    candidates = counts.where(
        (llr >= MIN_EVIDENCE) & (toxic * (1 - base_rate) >= 2 * clean * base_rate)
    )
    return (
        candidates.orderBy(llr.desc(), "cue")
        .limit(MAX_SELECTED_FEATURES)
        .toArrow()["cue"]
        .to_numpy()
    )


def _build_feature_bags(examples: DataFrame, features: np.ndarray) -> pa.Table:
    """Collect each example's `label`, `n_sentences`, and the `sentence` and feature (`cue`) index of every match."""

    def build_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            words = TokenizedBlock.of(as_list(block["text"]))
            word_features = pd.DataFrame(
                _match_features(words.vocabulary, features).T, columns=["entry", "cue"]
            )
            starts = _find_sentence_starts(words)
            hit_idx = np.flatnonzero(np.isin(words.codes, word_features["entry"]))
            sentence_idx = np.searchsorted(starts, hit_idx, side="right") - 1
            hits = pd.DataFrame(
                {"entry": words.codes[hit_idx], "sentence": sentence_idx}
            )
            hits = hits.merge(word_features).sort_values(["sentence", "cue"])
            sentence_bounds = np.searchsorted(
                starts, lengths_to_offsets(words.per_text)
            )
            offsets = np.searchsorted(hits["sentence"], sentence_bounds).astype(
                np.int32
            )
            lists = {
                name: pa.ListArray.from_arrays(offsets, hits[name].to_numpy())
                for name in ("sentence", "cue")
            }
            metadata = {
                "label": block["label"],
                "place": block["place"],
                "n_sentences": np.diff(sentence_bounds),
            }
            yield pa.record_batch(metadata | lists)

    schema = "label long, place long, n_sentences long, sentence array<long>, cue array<long>"
    return (
        examples.mapInArrow(build_bags, schema)
        .toArrow()
        .sort_by([("label", "ascending"), ("place", "ascending")])
    )


def _maximise_likelihood(
    bags: pa.Table, features: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias to the document labels."""
    toxic = bags["label"].to_numpy() == 1
    n_sentences = bags["n_sentences"].to_numpy()
    sentence_idx, feature_idx = (
        pc.list_flatten(bags[name]).to_numpy() for name in ("sentence", "cue")
    )
    feature_doc = pc.list_parent_indices(bags["cue"]).to_numpy()
    is_new_sentence = changes(feature_doc) | changes(sentence_idx)

    # An instance is either a sentence with features or all of a document's featureless sentences, which share a score.
    instance, doc = np.cumsum(is_new_sentence) - 1, feature_doc[is_new_sentence]
    n_featureless = n_sentences - np.bincount(doc, minlength=len(toxic))
    doc = np.append(doc, np.arange(len(toxic)))
    rng = np.random.default_rng(0)

    def gradient(parameters: np.ndarray, dropout: float) -> np.ndarray:
        counts = np.append(
            rng.random(len(doc) - len(n_featureless)) >= dropout, n_featureless
        )
        logits = parameters[-1] + np.bincount(
            instance, parameters[feature_idx], len(doc)
        )
        hazards = np.logaddexp(0, logits)
        # With H the sum of a document's hazards, its loss is H if it is clean and -log(1 - exp(-H)) if it is toxic.
        doc_grad = np.where(
            toxic,
            -1
            / np.expm1(
                LEAK + np.bincount(doc, counts * hazards, len(toxic)).clip(0, 50)
            ),
            1,
        )
        logit_grad = doc_grad[doc] * counts * np.exp(logits - hazards)
        return np.append(
            np.bincount(feature_idx, logit_grad[instance], len(features)) + SPARSITY,
            logit_grad.sum(),
        )

    initial_params = np.append(
        np.zeros(len(features)), np.log((toxic.sum() + 1e-9) / (n_sentences.sum() + 1))
    )
    pretrained_params = _minimise_with_adam(
        partial(gradient, dropout=DROPOUT), initial_params
    )
    *weights, bias = _minimise_with_adam(
        partial(gradient, dropout=0), pretrained_params
    )
    return np.array(weights), float(bias)


def _minimise_with_adam(
    gradient: Callable[[np.ndarray], np.ndarray], initial_params: np.ndarray
) -> np.ndarray:
    """Minimise with Adam, using the initial weights as lower bounds. The bias (last parameter) is unconstrained."""
    parameters = initial_params
    lower_bounds = np.append(initial_params[:-1], -np.inf)
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, TRAINING_STEPS + 1):
        grad = gradient(parameters)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-3)
        )
        parameters = np.maximum(parameters - LEARNING_RATE * direction, lower_bounds)
    return parameters
