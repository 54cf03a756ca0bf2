"""Queries that run each operator, with its production parameters, on a folder of `<table>.parquet` files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
    when,
)

from taxaloom.llm.katz import KatzModel
from taxaloom.llm.mixing import DomainClassifier, Mixture
from taxaloom.llm.packing import BinConstraints, length_in_words, pack_documents
from taxaloom.llm.quality import evaluate_quality
from taxaloom.llm.simhash import cluster_near_duplicates
from taxaloom.llm.substring_dedup import remove_duplicate_substrings
from taxaloom.llm.token_counts import count_tokens
from taxaloom.llm.top_k import quantise, top_inner_products
from taxaloom.llm.toxicity import ToxicityModel
from taxaloom.llm.url_rules import (
    FALLBACK_RULES,
    Rule,
    apply_url_rules,
    create_rule_table,
)
from taxaloom.operators.joins import lookup

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"

# Target fraction of tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}

SITE_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def in_fold(fold: int) -> Column:
    """Return whether `doc_id` hashes to the given fold, out of five. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing the 50-byte substrings that occur in an earlier document."""
    deduped_df = remove_duplicate_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text"), min_bytes=50
    )
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return deduped_df.select(
        "doc_id",
        (octet_length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and locate its most toxic sentence. Fold 0 labels are held out from training."""
    docs = read_table(spark, folder, "documents")
    model = ToxicityModel.fit(
        docs, read_table(spark, folder, "labels").filter(~in_fold(0))
    )
    most_toxic = array_max(
        transform(
            "offending",
            lambda sentence: struct(sentence.score, sentence.alias("sentence")),
        )
    )
    return model.score(docs).select(
        "doc_id",
        in_fold(0).alias("held_out"),
        "score",
        "predicted",
        size("offending").alias("n_offending"),
        most_toxic.sentence.start.alias("worst_start"),
        most_toxic.sentence.end.alias("worst_end"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a bigram model trained with fold 1 held out."""
    docs = read_table(spark, folder, "documents")
    model = KatzModel.fit(docs.filter(~in_fold(1)), order=2)
    return model.score(docs).select(
        "doc_id",
        in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.statistics.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each page against the site rules, or against the fallback rules if no site rule matches."""
    evaluated_df = apply_url_rules(
        read_table(spark, folder, "pages"),
        create_rule_table(spark, [*SITE_RULES, *FALLBACK_RULES]),
    )
    is_site_rule = col("priority") >= 0
    rule = when(is_site_rule, col("rule"))
    fallback_rule = when(~is_site_rule, col("rule"))
    return evaluated_df.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        "verdict",
        fallback_rule.alias("fallback_rule"),
    )


def fit_language_mixture(spark: SparkSession, folder: str, docs: DataFrame) -> Mixture:
    """Fit sampling rates that rebalance `docs` to `LANGUAGE_WEIGHTS`, training the classifier on high-quality documents."""
    corpus_df = read_table(spark, folder, "documents")
    high_quality_df = (
        read_table(spark, folder, "labels").filter(col("quality") == 1).select("doc_id")
    )
    labels_df = corpus_df.select("doc_id", col("lang").alias("domain")).join(
        high_quality_df, "doc_id", "left_semi"
    )
    return Mixture.fit(
        docs,
        DomainClassifier.fit(corpus_df, labels_df, list(LANGUAGE_WEIGHTS)),
        LANGUAGE_WEIGHTS,
    )


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's language probabilities, sampling rate and number of sampled copies."""
    docs = read_table(spark, folder, "documents")
    posteriors = (
        col("posterior")[i].alias(f"p_{language}")
        for i, language in enumerate(LANGUAGE_WEIGHTS)
    )
    rates_df = fit_language_mixture(spark, folder, docs).rates(docs)
    return rates_df.select(
        "doc_id", "n_tokens", "domain", *posteriors, "rate", "copies"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in each document and flag documents that exceed the sequence length."""
    counts_df = count_tokens(read_table(spark, folder, "documents"), TOKENIZER_FILE)
    return counts_df.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents, or their chunks, into training sequences, keeping near-duplicates in separate sequences.

    A cluster's id is its minimum `doc_id`. Rows that share an id count as duplicates, and a null id has no cluster.
    """
    docs = read_table(spark, folder, "documents")
    clusters_df = (
        near_duplicates(spark, folder)
        .groupBy("doc_id")
        .agg(F.min("component_id").alias("cluster"))
    )
    items_df = lookup(
        docs.select("doc_id", "source", length_in_words().alias("length")),
        clusters_df,
        "doc_id",
    )
    return pack_documents(
        items_df,
        BinConstraints(capacity=SEQUENCE_TOKENS),
        col("length"),
        col("cluster"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding, quantised to steps of 1/64."""
    vectors_df = read_table(spark, folder, "embeddings").select(
        "vec_id", quantise(col("embedding"), 64).alias("vector")
    )
    return top_inner_products(
        vectors_df.filter(col("vec_id") % 20 == 0), vectors_df, k=20
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and its language and source thresholds."""
    stat_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated_df = evaluate_quality(read_table(spark, folder, "documents"))
    return evaluated_df.select("doc_id", *stat_cols, "base_failed", "kept", "reasons")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and its component's minimum `doc_id`, linking within Hamming distance 2."""
    clusters_df = cluster_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=2
    )
    return clusters_df.select("doc_id", "fingerprint", "component_id")
