"""Record linkage between the global list and the checklist, tolerating spelling variants and genus changes.

Candidate pairs are generated from several blocking keys and from scientific names within an edit distance of two.
A model trained on manually curated ids then scores each candidate pair on how well its names match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    equal_null,
    inline,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    posexplode,
    regexp_replace,
    rtrim,
    struct,
    substring_index,
    trim,
    when,
    xxhash64,
)

from taxaloom.functions.columns import holdout_split, code_to_label
from taxaloom.functions.text import normalise_name, trim_to_null
from taxaloom.operators.grouping import first_per_key
from taxaloom.operators.joins import anti_join, lookup, skew_inner_join, semi_join
from taxaloom.operators.learning import predict_class_probabilities
from taxaloom.operators.schema import union_tables
from taxaloom.operators.similarity import MAX_EDIT_DISTANCE, edit_distance_join
from taxaloom.sources.scratch import materialise_for_join, materialise
from taxaloom.sources.workspace import Workspace

# The model's input fields and their source columns in each table.
INPUT_PARTS = ("scientific", "common", "level", "family", "order")
GLOBAL_COLUMNS = (
    "scientific_name",
    "english_name",
    "taxon_rank",
    "taxonomic_family",
    "taxonomic_order",
)
CHECKLIST_COLUMNS = (
    "taxon_scientific_name",
    "taxon_name",
    "taxon_level",
    "family_scientific_name",
    "t_order",
)

# Maps global list ranks to checklist levels.
LEVELS = {"species": "sp", "subspecies": "ssp"}

# Trailing letters stripped when stemming a Latin epithet, whose ending varies with gender and case.
SUFFIX_LETTERS = "aeimsu"

# A checklist entry is a candidate for a row if they match on any of these combinations of name parts.
BLOCKING_KEYS = (
    ("scientific", "common"),
    ("scientific",),
    ("common",),
    ("family", "epithets"),
    ("genus", "stem", "level"),
    ("family", "stem", "level"),
    ("formal", "level"),
)

# Larger blocks are split recursively on each remaining part, to avoid pairing a row with the whole block. Any entry
# that shares a key with the row is still either a candidate or represented by one that matches on all the same parts.
MAX_BLOCK_SIZE = 16

# Name parts compared to build the model's equality features.
COMPARED_PARTS = (
    "scientific",
    "common",
    "formal",
    "genus",
    "epithets",
    "stem",
    "level",
    "family",
    "order",
)

# A row is left unlinked if its best candidate is more likely wrong than right.
MIN_SCORE = 0.5


def learned_name_link(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Link each global list row to its most likely checklist entry, using only names, ranks and families.

    Labelled rows on every fifth line form a holdout set, whose error count is reported alongside a baseline
    of exact matching on scientific name. Returns each row's link, if any, with its score.
    """
    workspace = Workspace(spark, source, store)
    checklist = workspace.table("checklist")
    # The sort-merge join also repartitions rows evenly before their keys are exploded, even with few input files.
    labels = checklist.select("taxon_id", col("taxon_id").alias("label")).hint("merge")
    labelled = lookup(
        workspace.table("global_list"),
        labels,
        {"taxon_id": trim("taxon_id")},
        spread_by="line_no",
    )
    split = holdout_split("label", "line_no").alias("split")
    global_names = labelled.select(
        "line_no",
        split,
        "label",
        "scientific_name",
        *_normalise_name_columns(GLOBAL_COLUMNS),
    )
    global_df = materialise(
        _with_name_parts(
            global_names.withColumn("level", code_to_label("level", LEVELS)), "theirs"
        )
    )
    checklist_names = _with_name_parts(
        checklist.select("taxon_id", *_normalise_name_columns(CHECKLIST_COLUMNS)),
        "ours",
    )
    # Deduplicate entries with identical name parts: they would score the same, and ties go to the lowest id.
    entries = materialise(
        checklist_names.groupBy("ours").agg(F.min("taxon_id").alias("taxon_id"))
    )

    scored = _score_candidates(_generate_candidate_pairs(global_df, entries))
    best_matches = first_per_key(
        scored.filter(col("score") >= MIN_SCORE),
        ["line_no"],
        [-col("score"), "predicted_id"],
    )
    links = materialise(global_df.drop("theirs").join(best_matches, "line_no", "left"))
    with workspace.change() as change:
        change.report(name_linking=_count_holdout_errors(links, checklist))
    return links.drop("scientific_name")


def _normalise_name_columns(columns: Sequence[str]) -> list[Column]:
    return [
        normalise_name(column).alias(part) for part, column in zip(INPUT_PARTS, columns)
    ]


def _with_name_parts(df: DataFrame, struct_column: str) -> DataFrame:
    """Pack the input parts and the parsed components of the scientific name into `struct_column`."""
    epithets = trim_to_null(regexp_replace("scientific", r"\A[^ ]*", ""))
    # Keep only the words required for the level, dropping trailing qualifiers such as "ssp" or "sp. nov.".
    species, subspecies = (
        substring_index("scientific", " ", word_count) for word_count in (2, 3)
    )
    parts = struct(
        *INPUT_PARTS,
        when(col("level") == "sp", species).otherwise(subspecies).alias("formal"),
        substring_index("scientific", " ", 1).alias("genus"),
        epithets.alias("epithets"),
        rtrim(substring_index(epithets, " ", -1), lit(SUFFIX_LETTERS)).alias("stem"),
    )
    return df.withColumn(struct_column, parts).drop(*INPUT_PARTS)


def _explode_blocking_keys(
    df: DataFrame,
    struct_column: str,
    id_column: str,
    keys: Sequence[tuple[str, ...]] = BLOCKING_KEYS,
) -> DataFrame:
    """Return one row per hashed blocking key with no null parts. `to_split_by` holds the remaining parts' hashes."""
    key_structs = []
    for key in keys:
        parts = [f"{struct_column}.{part}" for part in key]
        remaining_hashes = (
            xxhash64(lit(part), f"{struct_column}.{part}")
            for part in COMPARED_PARTS
            if part not in key
        )
        fields = xxhash64(lit(" ".join(key)), *parts).alias("key"), array(
            *remaining_hashes
        ).alias("to_split_by")
        key_structs.append(when(isnotnull(concat(*parts)), struct(*fields)))
    return df.select(id_column, inline(array_compact(array(*key_structs))))


def _generate_candidate_pairs(global_df: DataFrame, entries: DataFrame) -> DataFrame:
    """Pair each global list row with its candidate entries. `sole` flags the only entry in a top-level block."""
    checklist_names = entries.select("ours.scientific")
    global_names = global_df.select("line_no", "theirs").filter(
        isnotnull("theirs.scientific")
    )
    unmatched = materialise(
        anti_join(global_names, checklist_names, {"scientific": "theirs.scientific"})
    )
    fuzzy_matches = skew_inner_join(
        unmatched,
        edit_distance_join(unmatched.select("theirs.scientific"), checklist_names),
        {"probe": "theirs.scientific"},
    )
    corrected = fuzzy_matches.withColumn(
        "theirs", col("theirs").withField("scientific", col("known"))
    )
    global_keys = _explode_blocking_keys(global_df, "theirs", "line_no").union(
        _explode_blocking_keys(corrected, "theirs", "line_no", [("scientific",)])
    )
    entry_keys = _explode_blocking_keys(entries, "ours", "taxon_id")
    pair_dfs = []
    while True:
        global_keys = materialise(global_keys)
        entry_keys = materialise(entry_keys)
        blocks = entry_keys.groupBy("key").agg(
            count("*").alias("holders"), F.min("taxon_id").alias("least")
        )
        multi_entry_blocks = materialise(blocks.filter(col("holders") > 1))
        is_oversized = col("holders") > MAX_BLOCK_SIZE
        keys_with_sizes = lookup(
            entry_keys.drop("to_split_by"), multi_entry_blocks, "key"
        )
        is_singleton = isnull("holders")
        candidates = keys_with_sizes.filter(
            is_singleton | ~is_oversized | (col("taxon_id") == col("least"))
        )
        candidates = materialise(
            candidates.select(
                "key", "taxon_id", (is_singleton & lit(not pair_dfs)).alias("sole")
            )
        )
        pair_dfs.append(
            skew_inner_join(global_keys.select("line_no", "key"), candidates, "key")
        )
        # Materialise the few oversized blocks' keys separately so the semi joins avoid shuffling all the other rows.
        if (
            oversized_keys := materialise_for_join(
                multi_entry_blocks.filter(is_oversized).select("key")
            )
        ).isEmpty():
            break
        global_keys = _split(
            semi_join(global_keys, oversized_keys, "key", unique=True), "line_no"
        )
        entry_keys = _split(
            semi_join(entry_keys, oversized_keys, "key", unique=True), "taxon_id"
        )

    pairs = (
        union_tables(pair_dfs)
        .groupBy("line_no", "taxon_id")
        .agg(bool_or("sole").alias("sole"))
    )
    return lookup(pairs.join(global_df, "line_no"), entries, "taxon_id")


def _split(keys_df: DataFrame, id_column: str) -> DataFrame:
    """Split each block on each remaining part. Parts are added in a fixed order to avoid duplicate combinations."""
    remaining_parts = F.slice("to_split_by", col("place") + 2, len(COMPARED_PARTS))
    return keys_df.select("*", posexplode("to_split_by").alias("place", "part")).select(
        id_column,
        xxhash64("key", "part").alias("key"),
        remaining_parts.alias("to_split_by"),
    )


def _score_candidates(candidates: DataFrame) -> DataFrame:
    features = {
        f"same_{part}": col(f"ours.{part}") == col(f"theirs.{part}")
        for part in COMPARED_PARTS
    }
    features["near"] = (
        levenshtein("ours.scientific", "theirs.scientific", MAX_EDIT_DISTANCE) >= 0
    )
    features["no_other_common"] = coalesce(features["same_common"], lit(True))
    features["sole"] = col("sole")
    pairs = materialise(
        candidates.withColumns(features).select(
            "line_no", "taxon_id", "split", "label", *features
        )
    )

    is_match = (col("taxon_id") == col("label")).cast("bigint")
    train_df = pairs.filter(col("split") == "train").withColumn("is_right", is_match)
    # Add an all-true positive example and an all-false negative example so the model can be fitted on any input.
    priors = pairs.sparkSession.range(2, numPartitions=1).toDF("is_right")
    priors = priors.withColumns(dict.fromkeys(features, col("is_right") == 1))
    scored = predict_class_probabilities(
        pairs, union_tables([train_df, priors]), list(features), "is_right"
    )
    return scored.select(
        "line_no",
        col("taxon_id").alias("predicted_id"),
        col("probabilities")[1].alias("score"),
    )


def _count_holdout_errors(links: DataFrame, checklist: DataFrame) -> dict[str, int]:
    baseline = checklist.groupBy("taxon_scientific_name").agg(
        F.min("taxon_id").alias("exact_id")
    )
    holdout_df = links.filter(col("split") == "test")
    holdout_df = lookup(
        holdout_df,
        baseline,
        {"taxon_scientific_name": "scientific_name"},
        spread_by="line_no",
    )
    metrics = holdout_df.agg(
        count("*").alias("held_out"),
        count_if(~equal_null("predicted_id", "label")).alias("errors"),
        count_if(~equal_null("exact_id", "label")).alias("baseline_errors"),
    )
    return metrics.first().asDict()
