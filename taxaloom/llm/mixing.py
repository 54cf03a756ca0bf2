"""Resample a corpus to target domain weights using soft domain assignments.

A classifier gives document i, of n(i) tokens, a posterior p(i, d) for each domain d. Sampling it at the rate r(i)
yields r(i) n(i) p(i, d) expected tokens of d. The rates minimise the squared error of the domains' expected totals,
subject to 0 <= r <= max_rate, using projected gradient descent from a uniform rate.

Each step updates every rate by the dot product of its posterior and a shared vector of scaled residuals, then clips it.
These vectors are the only optimiser state: each step is one distributed sum over a narrow table, and per-document rates
are never stored.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_repeat,
    col,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from taxaloom.llm.arrays import expand_segments
from taxaloom.llm.examples import SampleLimits, sample_labelled_examples
from taxaloom.llm.texts import (
    TokenizedBlock,
    as_list,
    split_into_blocks,
    map_texts,
    text_or_empty,
    word_hashes,
)
from taxaloom.sources.scratch import materialise, scratch_scope, ship_library

log = logging.getLogger(__name__)

WORD_BUCKETS = 1 << 18
SMOOTHING = 0.1
PASSAGE_WORDS = 32

MAX_STEPS = 100

# Gradient descent stops when a step changes no domain's total by more than this fraction of the token budget.
TOLERANCE = 1e-4


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes over hashed words. Posteriors are averaged over passages, so mixed texts get soft assignments."""

    domains: Sequence[str]
    log_likelihoods: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        domains: Sequence[str],
        limits: SampleLimits = SampleLimits(),
    ) -> DomainClassifier:
        """Train on a bounded sample of the documents that `labels` (doc_id, domain) assigns to one of `domains`.

        A domain without examples is never predicted. If no domain has examples, all are equally likely.
        """
        ship_library(docs.sparkSession)
        with scratch_scope(docs.sparkSession):
            examples = sample_labelled_examples(
                docs,
                labels.select("doc_id", col("domain").alias("label")),
                domains,
                limits,
            )
            flat_indices, totals = (
                examples.mapInArrow(_count_words, "cell int, n long")
                .groupBy("cell")
                .sum("n")
                .toArrow()
            )
        counts = np.zeros((len(domains), WORD_BUCKETS), dtype=np.float32)
        counts.flat[flat_indices.to_numpy()] = totals.to_numpy()
        domain_totals = counts.sum(axis=1, keepdims=True)
        smoothed = (1 - SMOOTHING) * counts / domain_totals.clip(
            1
        ) + SMOOTHING / WORD_BUCKETS
        return cls(tuple(domains), np.where(domain_totals > 0, np.log(smoothed), -1000))

    def membership(self, docs: DataFrame) -> Column:
        """Return a struct column of `n_tokens` (the word count) and `posterior` (all zeros for text without words)."""
        return map_texts(
            docs, self._classify, "struct<n_tokens: long, posterior: array<double>>"
        )

    def _classify(self, texts: list[bytes]) -> pa.Array:
        words = TokenizedBlock.of(texts)
        (text_indices, positions), buckets = expand_segments(
            words.per_text
        ), _hash_to_buckets(words)
        passage_starts = np.flatnonzero(positions % PASSAGE_WORDS == 0)
        log_scores = np.stack(
            [
                np.add.reduceat(row[buckets], passage_starts, dtype=float)
                for row in self.log_likelihoods
            ]
        )
        likelihoods = np.exp(log_scores - log_scores.max(axis=0))
        soft_counts = (
            likelihoods
            / likelihoods.sum(axis=0)
            * np.diff(passage_starts, append=len(positions))
        )
        proportions = np.stack(
            [
                np.bincount(text_indices[passage_starts], row, len(texts))
                for row in soft_counts
            ]
        ) / words.per_text.clip(1)
        posteriors = pa.array(list(proportions.T), pa.list_(pa.float64()))
        return pa.StructArray.from_arrays(
            [words.per_text, posteriors], ["n_tokens", "posterior"]
        )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the expected and target token counts for each domain."""

    classifier: DomainClassifier
    even_rate: float
    max_rate: float
    steps: list[list[float]]
    expected_tokens: dict[str, float]
    target_tokens: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classifier: DomainClassifier,
        weights: Mapping[str, float],
        size: float = 1.0,
        max_rate: float = 4.0,
    ) -> Mixture:
        """Fit rates on all of `docs` for a mixture of `size` times its token count, split across domains by `weights`.

        Missing weights default to zero. If the targets are infeasible, the closest mixture is returned and a warning
        is logged. Rows are not deduplicated, and texts without words do not contribute.
        """
        domain_weights = np.array(
            [weights.get(domain, 0) for domain in classifier.domains], dtype=float
        )
        if (
            set(weights) - set(classifier.domains)
            or domain_weights.min() < 0
            or not domain_weights.any()
        ):
            raise ValueError(
                "weights must be non-negative shares of the classifier's domains"
            )
        if size <= 0 or max_rate <= 0:
            raise ValueError("size and max_rate must be positive")
        initial_rate = float(min(size, max_rate))
        steps = []
        with scratch_scope(docs.sparkSession):
            memberships = materialise(
                docs.select(classifier.membership(docs).alias("member")).select(
                    "member.*"
                )
            )

            def compute_expected_tokens() -> np.ndarray:
                sampled_tokens = _sampling_rate(initial_rate, max_rate, steps) * col(
                    "n_tokens"
                )
                totals = (
                    zeroifnull(F.sum(sampled_tokens * col("posterior")[i]))
                    for i in range(len(domain_weights))
                )
                return np.array(memberships.agg(*totals).first(), dtype=float)

            expected = compute_expected_tokens()
            available = expected / initial_rate
            targets = size * available.sum() * domain_weights / domain_weights.sum()
            # Weight residuals by at most 1 / available so that a full step never overshoots.
            scale = np.maximum(available, targets / max_rate).clip(1)
            max_change = np.inf
            while (
                len(steps) < MAX_STEPS
                and min(max_change, np.abs(expected - targets).max())
                > TOLERANCE * targets.sum()
            ):
                steps.append(np.round((expected - targets) / scale, 9).tolist())
                previous, expected = expected, compute_expected_tokens()
                max_change = np.abs(expected - previous).max()

        expected_tokens, target_tokens = (
            dict(zip(classifier.domains, tokens.tolist()))
            for tokens in (expected, targets)
        )
        if np.abs(expected - targets).max() > 100 * TOLERANCE * targets.sum():
            log.warning(
                "the mix reaches %s tokens instead of %s",
                expected_tokens,
                target_tokens,
            )
        return cls(
            classifier, initial_rate, max_rate, steps, expected_tokens, target_tokens
        )

    def rates(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return each row's `doc_id`, `n_tokens`, `posterior`, most likely `domain`, `rate` and sampled `copies`.

        `copies` is the rate, stochastically rounded using a hash of seed, id and text, so duplicate rows and reruns
        get the same result. Ties go to the earlier domain. Text that is null or has no words gets a null domain and
        rate 0. Null ids are preserved, other columns are ignored, and empty input returns no rows.
        """
        return self._drawn(docs, seed).drop("row")

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Replicate each row by its `copies` from `rates`, preserving all input columns regardless of their names."""
        with_copies = self._drawn(docs, seed)
        return with_copies.select(
            "row", explode(array_repeat(lit(0), col("copies").cast("int")))
        ).select("row.*")

    def _drawn(self, docs: DataFrame, seed: int) -> DataFrame:
        uniform_draw = shiftrightunsigned(
            xxhash64(lit(seed), "doc_id", text_or_empty()), 11
        ) / float(1 << 53)
        membership = self.classifier.membership(docs)
        posterior = col("posterior")
        memberships = docs.select(
            "doc_id",
            membership.alias("member"),
            uniform_draw.alias("chance"),
            struct("*").alias("row"),
        )
        max_position = array_position(posterior, array_max(posterior)).cast("int")
        predicted_domain = element_at(lit(list(self.classifier.domains)), max_position)
        has_words = col("n_tokens") > 0
        rate = when(
            has_words, _sampling_rate(self.even_rate, self.max_rate, self.steps)
        ).otherwise(0.0)
        return memberships.select("*", "member.*").select(
            "doc_id",
            "n_tokens",
            "posterior",
            when(has_words, predicted_domain).alias("domain"),
            rate.alias("rate"),
            floor(rate + col("chance")).alias("copies"),
            "row",
        )


def _sampling_rate(
    initial_rate: float, max_rate: float, steps: list[list[float]]
) -> Column:
    """Compute the sampling rate by replaying the gradient steps on the `posterior` column."""

    def apply_step(rate: Column, residuals: Column) -> Column:
        gradient = sum(col("posterior")[i] * residuals[i] for i in range(len(steps[0])))
        return least(greatest(rate - gradient, lit(0.0)), lit(float(max_rate)))

    return (
        aggregate(lit(steps), lit(initial_rate), apply_step)
        if steps
        else lit(initial_rate)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts keyed by flat index into the (domain, word bucket) matrix."""
    for block in split_into_blocks(batches):
        words = TokenizedBlock.of(as_list(block["text"]))
        flat_indices = block["label"].to_numpy()[
            words.text_of_word
        ] * WORD_BUCKETS + _hash_to_buckets(words)
        yield pa.record_batch(
            list(np.unique(flat_indices.astype(np.int32), return_counts=True)),
            ["cell", "n"],
        )


def _hash_to_buckets(words: TokenizedBlock) -> np.ndarray:
    return (word_hashes(words.vocabulary) % WORD_BUCKETS)[words.codes]
