"""Test that each pipeline stage handles its injected test documents and leaves the others unchanged."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from taxaloom.sources.scratch import materialise
from tests.llm.support import create_partitioned_df, add_conflicting_columns, tokenize
from tests.support import to_multiset, read_rows, get_sample_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_handles_injected_documents(spark, tmp_path):
    folder = get_sample_folder("sf0.001")
    rng = random.Random(0)
    docs = read_rows(folder, "documents")
    english_text = " ".join(row["text"] for row in docs if row["lang"] == "en")
    words = [word for word in english_text.split() if word.isalpha() and word.islower()]
    clean_text, other_text = (" ".join(rng.choices(words, k=3000)) for _ in range(2))
    injected = {
        1000: clean_text,
        1001: "spam " * 200,
        1002: clean_text.replace(" ", "  ", 5),
        1003: f"{other_text}|{clean_text[:900]}",
    }
    rows = [tuple(row.values()) for row in docs] + [
        (n, text, "en", "src0", len(text)) for n, text in injected.items()
    ]
    create_partitioned_df(spark, rows, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    stage_dfs = [spark.read.parquet(str(tmp_path / "documents.parquet"))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialise(stage(spark, stage_dfs[-1], str(tmp_path))))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, filtered, near_deduped, substring_deduped, mixed, packed = (
        df.collect() for df in stage_dfs
    )

    assert {row.doc_id for row in filtered} & injected.keys() == {1000, 1002, 1003}
    assert {row.doc_id for row in near_deduped} & injected.keys() == {1000, 1003}
    assert {
        row.doc_id: row.text for row in substring_deduped if row.doc_id in injected
    } == {1000: clean_text, 1003: f"{other_text}|"}
    assert all(row.n_chars == len(row.text) for row in substring_deduped)
    assert set(mixed) < set(substring_deduped) and len(set(mixed)) < len(mixed)
    unpacked_tokens = Counter()
    for row in mixed:
        unpacked_tokens[row.doc_id] += len(tokenize(row.text)) + 1
    for row in packed:
        unpacked_tokens[row.doc_id] -= row.n_tokens
    assert not any(unpacked_tokens.values())
    assert len({(row.bin_id, row.doc_id) for row in packed}) == len(packed)
    assert to_multiset(corpus_pipeline.run(spark, str(tmp_path))) == to_multiset(packed)


@pytest.mark.parametrize(
    ("name", "remaining"),
    [
        ("quality_rules", [1, 1, None]),
        ("simhash_near_dedup", [1, 2]),
        ("suffix_array_dedup", [1, 1, 2, 3]),
        ("mixing", None),
        ("best_fit_packing", [1, 1, None, 2, 3]),
    ],
)
def test_stages_handle_edge_case_rows_and_empty_input(spark, name, remaining):
    stage = dict(corpus_pipeline.STAGES)[name]
    folder = get_sample_folder("sf0.001")
    text = " ".join(f"word{n}" for n in range(90))
    rows = [(1, text, "en", "a", 1)] * 2 + [
        (None, text, None, None, None),
        (2, None, "en", "a", 0),
        (3, "", "", "", 0),
    ]
    docs_df = add_conflicting_columns(
        create_partitioned_df(spark, rows, SCHEMA), "kept_text", "missing"
    )
    result_df = stage(spark, docs_df, folder)
    id_counts = Counter(row.doc_id for row in result_df.collect())
    assert (
        id_counts.keys() <= {1, None}
        if remaining is None
        else id_counts == Counter(remaining)
    )
    assert name == "best_fit_packing" or result_df.columns == docs_df.columns
    assert stage(spark, create_partitioned_df(spark, [], SCHEMA), folder).count() == 0
