"""Test that fitted sampling rates meet their targets or give the closest feasible mixture."""

import random

import numpy as np
import pytest

from taxaloom.llm.mixing import DomainClassifier, Mixture
from taxaloom.llm.queries import LANGUAGE_WEIGHTS, mixing_rates
from tests.llm.support import (
    create_partitioned_df,
    generate_text,
    vocabulary,
    add_conflicting_columns,
)
from tests.support import to_multiset, read_rows

LABEL_SCHEMA = "doc_id long, domain string"
DOMAIN_WORDS = {
    name: vocabulary(random.Random(0), 80, letters)
    for name, letters in zip("abc", ["abcd", "efgh", "ijkl"])
}


def generate_mixed_text(rng, **lengths):
    return " ".join(
        generate_text(rng, DOMAIN_WORDS[name], length)
        for name, length in lengths.items()
    )


@pytest.fixture(scope="module")
def classifier(spark):
    docs = create_partitioned_df(
        spark,
        (
            (n, generate_mixed_text(random.Random(n), **{name: 500}))
            for n, name in enumerate("abcabc")
        ),
    )
    return DomainClassifier.fit(
        docs,
        create_partitioned_df(
            spark, [*enumerate("abcabc"), (None, "a"), (0, None)], LABEL_SCHEMA
        ),
        list(DOMAIN_WORDS),
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    domain_mixes = [dict(a=96)] * 6 + [
        dict(a=64, b=32),
        dict(b=64),
        dict(b=32, c=96),
        dict(c=32),
    ]
    return create_partitioned_df(
        spark,
        (
            (n, generate_mixed_text(rng, **rng.choice(domain_mixes)))
            for n in range(3000)
        ),
    )


def collect_rate_arrays(rates):
    rows = rates.collect()
    return (
        np.array([row[name] for row in rows])
        for name in ("n_tokens", "posterior", "rate", "copies")
    )


def test_posterior_matches_domain_proportions(spark, classifier):
    docs = create_partitioned_df(
        spark, [(1, generate_mixed_text(random.Random(2), a=96, c=32))]
    )
    n_tokens, posterior = docs.select(classifier.membership(docs)).first()[0]
    assert (n_tokens, posterior) == (128, pytest.approx([0.75, 0, 0.25]))


def test_expected_and_sampled_token_counts_match_targets(docs, classifier):
    mixture = Mixture.fit(docs, classifier, {"a": 2, "b": 1, "c": 1}, size=0.5)
    n_tokens, posterior, rate, copies = collect_rate_arrays(mixture.rates(docs))
    targets = n_tokens.sum() * 0.5 * np.array([0.5, 0.25, 0.25])
    assert rate * n_tokens @ posterior == pytest.approx(targets, rel=2e-3)
    assert copies * n_tokens @ posterior == pytest.approx(targets, rel=0.1)
    assert rate.min() >= 0 and (abs(copies - rate) < 1).all()
    expected_copies = {
        (row.doc_id,): row.copies for row in mixture.rates(docs).collect() if row.copies
    }
    assert to_multiset(mixture.sample(docs).select("doc_id")) == expected_copies


def test_infeasible_targets_yield_closest_mixture(docs, classifier, caplog):
    mixture = Mixture.fit(docs, classifier, {"b": 1, "c": 9}, max_rate=2)
    n_tokens, posterior, rate, _ = collect_rate_arrays(mixture.rates(docs))
    targets = n_tokens.sum() * np.array([0, 0.1, 0.9])
    gradient = posterior @ (
        (rate * n_tokens @ posterior - targets)
        / np.maximum(n_tokens @ posterior, targets / 2)
    )
    assert np.clip(rate - gradient, 0, 2) == pytest.approx(rate, abs=0.01)
    assert (rate.min(), rate.max()) == (0, 2) and "instead of" in caplog.text


def test_handles_edge_case_rows_and_empty_tables(spark, classifier):
    text = generate_mixed_text(random.Random(3), a=32, b=32, c=32)
    nonempty_rows = [(1, text), (1, text), (None, text), (2, " ".join([text] * 2000))]
    empty_rows = [(3, None), (4, " ")]
    docs, expected = (
        add_conflicting_columns(create_partitioned_df(spark, rows), "rate", "copies")
        for rows in (nonempty_rows + empty_rows, nonempty_rows)
    )
    weights = dict.fromkeys(DOMAIN_WORDS, 1)
    sampled = Mixture.fit(docs, classifier, weights).sample(docs)
    assert (sampled.columns, to_multiset(sampled)) == (
        expected.columns,
        to_multiset(expected),
    )

    untrained = DomainClassifier.fit(
        create_partitioned_df(spark, []),
        create_partitioned_df(spark, [], LABEL_SCHEMA),
        list(DOMAIN_WORDS),
    )
    assert (
        Mixture.fit(create_partitioned_df(spark, []), untrained, weights)
        .sample(create_partitioned_df(spark, []))
        .count()
        == 0
    )
    assert expected.select(untrained.membership(expected)).first()[
        0
    ].posterior == pytest.approx([1 / 3] * 3)
    with pytest.raises(ValueError):
        Mixture.fit(docs, classifier, {"unknown": 1})


def test_sample_documents_match_language_labels_and_weights(spark, sample):
    rows = mixing_rates(spark, sample).collect()
    languages = {row["doc_id"]: row["lang"] for row in read_rows(sample, "documents")}
    assert sum(row.domain == languages[row.doc_id] for row in rows) >= 0.95 * len(
        languages
    )
    for language, weight in LANGUAGE_WEIGHTS.items():
        expected_tokens = sum(
            row.rate * row.n_tokens * row[f"p_{language}"] for row in rows
        )
        assert expected_tokens == pytest.approx(
            weight * sum(row.n_tokens for row in rows), rel=2e-3
        )
