"""Test text statistics against a Python reference, and quality thresholds per language and source."""

import random
import re
from collections import Counter

from taxaloom.llm.quality import (
    filter_quality,
    evaluate_quality,
    build_signal_sketches,
    compute_text_statistics,
)
from taxaloom.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_partitioned_df,
    generate_text,
    vocabulary,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan, read_rows

SCHEMA = "doc_id long, text string, lang string, source string"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORDS = vocabulary(random.Random(0), 500)


def brute_force_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def generate_text_with_symbols(rng, symbol_rate):
    return " ".join(
        word + "#" * (rng.random() < symbol_rate) for word in rng.choices(WORDS, k=200)
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "a",
        "b",
        "A",
        "é#",
        "<|>",
        "\U0001f426",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_text(rng, WORDS[:40], 100_000),
        "same line\n" * 30_000,
    ]
    stats_df = compute_text_statistics(
        create_partitioned_df(
            spark, ((n, text, "en", "web") for n, text in enumerate(texts)), SCHEMA
        )
    )
    assert to_multiset(stats_df.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        (n, *brute_force_counts(text)) for n, text in enumerate(texts)
    )


def test_thresholds_fall_back_from_source_to_language_to_corpus(spark):
    rng = random.Random(2)
    baseline = (
        [(0.0, "en", "web")] * 500
        + [(0.6, "en", "code")] * 60
        + [(0.6, "xx", None)] * 60
    )
    cases = [
        (0.6, "en", "web"),
        (0.6, "en", "code"),
        (0.6, "en", "rare"),
        (0.6, "xx", "rare"),
        (0.6, None, "rare"),
    ]
    rows = [
        (n, generate_text_with_symbols(rng, symbol_rate), *group_key)
        for n, (symbol_rate, *group_key) in enumerate(cases + baseline)
    ]
    rejected_df = evaluate_quality(create_partitioned_df(spark, rows, SCHEMA)).filter(
        "NOT kept"
    )
    assert to_multiset(
        rejected_df.select("doc_id", "base_failed", "reasons")
    ) == to_multiset((n, False, "symbols") for n in (0, 2, 4))


def test_incremental_batch_uses_stored_sketches_from_previous_batches(spark, tmp_path):
    rng = random.Random(5)
    previous_df = create_partitioned_df(
        spark,
        ((n, generate_text_with_symbols(rng, 0.0), "en", "web") for n in range(100)),
        SCHEMA,
    )
    batch_df = create_partitioned_df(
        spark,
        (
            (n, generate_text_with_symbols(rng, 0.6), "en", "web")
            for n in range(100, 105)
        ),
        SCHEMA,
    )
    build_signal_sketches(compute_text_statistics(previous_df)).write.parquet(
        str(tmp_path / "sketches")
    )
    verdicts_df = evaluate_quality(
        batch_df, earlier=spark.read.parquet(str(tmp_path / "sketches"))
    )
    assert to_multiset(verdicts_df) == to_multiset(
        evaluate_quality(previous_df.union(batch_df).repartition(7)).filter(
            "doc_id >= 100"
        )
    )
    assert (verdicts_df.filter("kept").count(), filter_quality(batch_df).count()) == (
        0,
        5,
    )


def test_base_rules_at_boundary_values(spark):
    unique_words = [f"w{n:03}" for n in range(100)]
    texts = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:25] + unique_words[:75],
        unique_words[:26] + unique_words[:74],
    ]
    verdicts_df = evaluate_quality(
        create_partitioned_df(
            spark,
            ((n, " ".join(text), "en", "web") for n, text in enumerate(texts)),
            SCHEMA,
        )
    )
    assert [
        (row.base_failed, row.kept) for row in verdicts_df.orderBy("doc_id").collect()
    ] == [
        (True, False),
        (False, True),
        (False, True),
        (True, False),
    ]


def test_same_repetition_ratio_passes_short_text_but_rejects_long_text(spark):
    rng = random.Random(4)
    texts = [
        "{0}\n{1}\n{0}".format(
            generate_text(rng, WORDS, 13 * scale), generate_text(rng, WORDS, 30 * scale)
        )
        for scale in (1, 20)
    ]
    texts += [generate_text(rng, WORDS, 100) for _ in range(60)]
    verdicts_df = evaluate_quality(
        create_partitioned_df(
            spark, ((n, text, "en", "web") for n, text in enumerate(texts)), SCHEMA
        )
    )
    assert to_multiset(
        verdicts_df.filter("NOT kept").select("doc_id", "reasons")
    ) == to_multiset([(1, "repeated_words")])


def test_filter_handles_edge_case_rows_and_preserves_columns(spark):
    valid_text = generate_text(random.Random(3), WORDS, 80)
    valid_rows = [
        (1, valid_text, "en", "web"),
        (1, valid_text, "en", "web"),
        (None, valid_text, None, None),
    ]
    rejected_rows = [
        (1, "short", "en", "web"),
        (None, None, None, None),
        (2, "", "en", None),
    ]
    docs_df, expected_df = (
        add_conflicting_columns(
            create_partitioned_df(spark, rows, SCHEMA), "kept", "n_words"
        )
        for rows in (valid_rows + rejected_rows, valid_rows)
    )
    filtered_df = filter_quality(docs_df)
    assert (filtered_df.columns, to_multiset(filtered_df)) == (
        expected_df.columns,
        to_multiset(expected_df),
    )
    assert filter_quality(create_partitioned_df(spark, [], SCHEMA)).count() == 0


def test_quality_verdicts_on_sample_documents(spark, sample):
    verdicts_df = quality_verdicts(spark, sample)
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample, "documents")}
    assert to_multiset(verdicts_df.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        (n, *brute_force_counts(text)) for n, text in texts.items()
    )

    labels = {
        row["doc_id"]: bool(row["quality"]) for row in read_rows(sample, "labels")
    }
    matches = [
        row.kept == labels[row.doc_id]
        for row in verdicts_df.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(matches) >= 0.98 * len(matches)
    plan = get_executed_plan(
        compute_text_statistics(spark.read.parquet(f"{sample}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
