"""Test the toxicity model's held-out accuracy and sentence-level attribution."""

import random
import zlib

import pytest
from pyspark.sql.functions import col, when

from taxaloom.llm.examples import SampleLimits, sample_labelled_examples
from taxaloom.llm.queries import in_fold, toxicity_scores
from taxaloom.llm.toxicity import ToxicityModel
from tests.llm.support import (
    create_partitioned_df,
    generate_text,
    vocabulary,
    add_conflicting_columns,
)
from tests.support import to_multiset, read_rows, get_sample_folder

LABEL_SCHEMA = "doc_id long, toxic int"
WORDS = vocabulary(random.Random(0), 300)

# Made-up insults.
TOXIC_WORDS = ["zurzwax", "qwyrtz", "vuxxsy"]


def generate_sentences(rng, count):
    return [generate_text(rng, WORDS, rng.randint(3, 12)) + "." for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = [generate_sentences(rng, rng.randint(2, 20)) for _ in range(600)]
    for sentences in docs[::4]:
        sentences.insert(
            rng.randrange(len(sentences)),
            f"{rng.choice(WORDS)} {rng.choice(TOXIC_WORDS)} {rng.choice(WORDS)}.",
        )
    labels_df = create_partitioned_df(
        spark, ((n, int(n % 4 == 0)) for n in range(600)), LABEL_SCHEMA
    )
    return ToxicityModel.fit(
        add_conflicting_columns(
            create_partitioned_df(spark, enumerate(map(" ".join, docs))), "label"
        ),
        labels_df,
    )


def test_locates_toxic_sentences_using_only_document_labels(spark, model):
    rng = random.Random(2)
    prefix = " ".join(generate_sentences(rng, 3000))
    suffix = " ".join(generate_sentences(rng, 5))
    texts = [f"é {prefix} You ZURZW4X! {suffix}\nqwyrtzes again", f"{prefix} {suffix}"]
    toxic, clean = (
        model.score(create_partitioned_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [texts[0].encode()[start:end] for start, end, _ in toxic.offending] == [
        b"You ZURZW4X!",
        b"qwyrtzes again",
    ]
    assert (toxic.predicted, clean.predicted, clean.offending) == (1, 0, [])


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    low_weight_model = ToxicityModel(model.cues, model.weights * 0 + 0.2, bias=-3.0)
    texts = ["a zurzwax.", "vuxxsy too?", "calm", "a zurzwax. vuxxsy too? calm"]
    first_score, second_score, third_score, doc_score = (
        row.score
        for row in sorted(
            low_weight_model.score(
                create_partitioned_df(spark, enumerate(texts))
            ).collect()
        )
    )
    assert first_score > third_score and doc_score == pytest.approx(
        1 - (1 - first_score) * (1 - second_score) * (1 - third_score)
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    docs_df = add_conflicting_columns(
        create_partitioned_df(spark, [(1, None), (1, None), (None, ""), (2, " \n")]),
        "score",
        "verdict",
    )
    assert to_multiset(model.score(docs_df).drop("offending")) == to_multiset(
        (n, 0.0, 0) for n in (1, 1, None, 2)
    )
    assert model.score(create_partitioned_df(spark, [])).count() == 0


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, None), (None, 1), (3, 0)]])
def test_scores_are_near_zero_without_toxic_training_examples(spark, labels):
    docs_df = create_partitioned_df(
        spark, [(1, "some text."), (2, "more text"), (3, None)]
    )
    assert all(
        row.score < 0.01
        for row in ToxicityModel.fit(
            docs_df, create_partitioned_df(spark, labels, LABEL_SCHEMA)
        )
        .score(docs_df)
        .collect()
    )


def test_training_sample_respects_size_limits(spark):
    docs_df = create_partitioned_df(
        spark, ((n, f"{n:010}" * (1 + 9 * (n % 2))) for n in range(400))
    )
    labels_df = docs_df.select("doc_id", (col("doc_id") % 2).alias("label"))
    examples_df = sample_labelled_examples(
        docs_df, labels_df, (0, 1), SampleLimits(documents=30, text_bytes=1050)
    )
    assert dict(examples_df.groupBy("label").count().collect()) == {0: 30, 1: 10}


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    flipped_df = labels_df.withColumn(
        "toxic", when(in_fold(0), 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    spark.read.parquet(f"{sample}/documents.parquet").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert to_multiset(toxicity_scores(spark, str(tmp_path))) == to_multiset(
        toxicity_scores(spark, sample)
    )


def test_held_out_accuracy_on_sample_documents(spark):
    folder = get_sample_folder("sf0.1")
    predictions = {row.doc_id: row for row in toxicity_scores(spark, folder).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(n).encode()) % 5 == 0)
        for n, row in predictions.items()
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())
    held_out = [
        row
        for row in read_rows(folder, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        matches = [
            predictions[row["doc_id"]].predicted == label
            for row in held_out
            if row["toxic"] == label
        ]
        assert sum(matches) >= min_recall * len(matches)
