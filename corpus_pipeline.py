"""Transform raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUT

Each stage consumes the full output of the previous one. Stage outputs are materialised to shared storage, so losing
an executor only recomputes part of one stage. Every stage handles nulls in any column, duplicate rows and empty input
as documented by its operator, and all but the last pass extra columns through.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, length, size, struct, when

from taxaloom.llm.packing import BinConstraints, pack_documents
from taxaloom.llm.quality import filter_quality
from taxaloom.llm.queries import SEQUENCE_TOKENS, fit_language_mixture, read_table
from taxaloom.llm.simhash import drop_near_duplicates
from taxaloom.llm.substring_dedup import remove_duplicate_substrings
from taxaloom.session import build_session
from taxaloom.sources.scratch import materialise, scratch_scope


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all those with null or empty text."""
    return filter_quality(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of near duplicates. Null and empty texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that also occur in an earlier document, and recompute `n_chars`.

    Documents whose text is removed entirely are dropped. Documents with no removed spans keep their text unchanged,
    even if it is null or empty.
    """
    deduped = remove_duplicate_substrings(
        docs.select(
            "doc_id", "text", struct("*").alias("row"), isnull("text").alias("missing")
        )
    )
    text = when(~col("missing"), col("kept_text"))
    remaining = deduped.filter((size("removed_spans") == 0) | (col("kept_text") != ""))
    updated_columns = {"text": text, "n_chars": length(text).cast("long")}
    return remaining.select(
        *(
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each language has its target token share. Texts without words are dropped."""
    return fit_language_mixture(spark, sf_dir, docs).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences. Upsampled copies of a document never share a sequence."""
    return pack_documents(docs, BinConstraints(capacity=SEQUENCE_TOKENS))


STAGES = [
    ("quality_rules", keep_quality),
    ("simhash_near_dedup", keep_one_near_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mixing", mix_languages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in the `sf_dir` directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line, saving each stage's output. Sequences reference the mixing output."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="folder that takes one new table for each stage")
    args, spark = parser.parse_args(), build_session()
    docs = read_table(spark, args.tables, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, args.tables).write.parquet(f"{args.out}/{name}.parquet")
        docs = read_table(spark, args.out, name)


if __name__ == "__main__":
    main()
