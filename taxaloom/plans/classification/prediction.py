"""Predict a taxon's change type from its differences between releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    desc,
    element_at,
    isnull,
    lit,
    struct,
    substring,
    when,
)

from taxaloom.functions.columns import holdout_split
from taxaloom.functions.taxa import is_species, is_subspecies
from taxaloom.operators.joins import decode, lookup
from taxaloom.operators.learning import predict_class_probabilities
from taxaloom.operators.matching import MatchPass, cascade_match
from taxaloom.operators.schema import union_with_source_label
from taxaloom.plans.releases.history import SUCCESSOR_JOIN_KEYS
from taxaloom.plans.releases.versions import Releases
from taxaloom.sources.scratch import materialise
from taxaloom.sources.workspace import Workspace

# The only taxon columns used to derive model features.
IDENTITY_COLUMNS = (
    "taxon_id",
    "sp_id",
    "taxon_level",
    "taxon_name",
    "taxon_scientific_name",
)


def change_class_predict(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Train on curators' labels to predict each taxon's change type (the first character of its class).

    Labelled taxa at every fifth checklist position form the holdout set. Holdout accuracy is reported
    alongside a majority-class baseline. Returns the prediction and its confidence for every taxon.
    """
    workspace = Workspace(spark, source, store)
    releases = Releases.of(workspace)
    decoded = decode(
        releases.live,
        workspace.lookup("change_class"),
        "change_class",
        code_id="known_class",
    )
    label = substring("known_class", 1, 1)
    taxa = decoded.select(
        *IDENTITY_COLUMNS,
        holdout_split(label, "taxon_sort").alias("split"),
        label.alias("label"),
    )
    dataset = materialise(_with_features(taxa, releases))

    training = dataset.filter(col("split") == "train")
    # Safe to collect: the lookup table bounds the number of distinct labels.
    labels = [
        row.label
        for row in training.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .collect()
    ]
    if labels:
        examples = training.withColumn(
            "kind", array_position(lit(labels), col("label")) - 1
        )
        feature_columns = dataset.drop("taxon_id", "split", "label").columns
        scored = predict_class_probabilities(dataset, examples, feature_columns, "kind")
        confidence = array_max("probabilities")
        predicted = element_at(
            lit(labels), array_position("probabilities", confidence).cast("int")
        )
    else:
        scored = dataset
        confidence = lit(0.0)
        predicted = lit(None).cast("string")
    predictions = scored.select(
        "taxon_id",
        "split",
        "label",
        predicted.alias("predicted"),
        confidence.alias("confidence"),
    )
    with workspace.change() as change:
        change.report(
            change_prediction=_evaluate_holdout_accuracy(
                predictions, commonest=next(iter(labels), None)
            )
        )
    return predictions


def _with_features(taxa: DataFrame, releases: Releases) -> DataFrame:
    """Match each taxon to the newest snapshot, then to the oldest, and derive features by comparing the two rows."""
    newest_passes = [
        MatchPass(column, column, column) for column in SUCCESSOR_JOIN_KEYS
    ]
    matched = cascade_match(
        taxa, releases.newest, newest_passes, IDENTITY_COLUMNS, prefer=["taxon_id"]
    )
    newest_row = when(isnull("match"), struct(*IDENTITY_COLUMNS)).otherwise(
        col("match").dropFields("matched_on")
    )
    matched = matched.select("taxon_id", "split", "label", newest_row.alias("late"))
    oldest_passes = [
        MatchPass(column, f"late.{column}", column) for column in SUCCESSOR_JOIN_KEYS
    ]
    matched = cascade_match(
        matched, releases.oldest, oldest_passes, IDENTITY_COLUMNS, prefer=["taxon_id"]
    )
    matched = lookup(
        matched, _compare_species_snapshots(releases), {"sp_id": "late.sp_id"}
    )

    is_new = isnull("match")
    level = col("late.taxon_level")
    change_flags = {
        f"{column}_changed": col(f"late.{column}") != col(f"match.{column}")
        for column in SUCCESSOR_JOIN_KEYS
    }
    features = {
        "is_subspecies": level == "ssp",
        "new_species": is_new & (level == "sp"),
        "new_subspecies": is_new & (level == "ssp"),
        "raised": (level == "sp") & (col("match.taxon_level") == "ssp"),
        "lowered": (level == "ssp") & (col("match.taxon_level") == "sp"),
        "unchanged": col("late") == col("match").dropFields("matched_on"),
        **change_flags,
        "species_was_listed": col("species_then") > 0,
        "gained_subspecies": col("subspecies_later") > col("subspecies_then"),
        "lost_subspecies": col("subspecies_later") < col("subspecies_then"),
    }
    return matched.select(
        "taxon_id",
        "split",
        "label",
        *(value.alias(name) for name, value in features.items()),
    )


def _compare_species_snapshots(releases: Releases) -> DataFrame:
    is_oldest = col("snapshot") == "oldest"
    return (
        union_with_source_label(
            {"oldest": releases.oldest, "newest": releases.newest}, "snapshot"
        )
        .groupBy("sp_id")
        .agg(
            count_if(is_oldest & is_species()).alias("species_then"),
            count_if(is_oldest & is_subspecies()).alias("subspecies_then"),
            count_if(~is_oldest & is_subspecies()).alias("subspecies_later"),
        )
    )


def _evaluate_holdout_accuracy(
    predictions: DataFrame, commonest: str | None
) -> dict[str, float]:
    label = col("label")
    metrics = predictions.filter(col("split") == "test").agg(
        count("*").alias("held_out"),
        avg((label == col("predicted")).cast("int")).alias("accuracy"),
        avg((label == lit(commonest)).cast("int")).alias("baseline_accuracy"),
    )
    return metrics.first().asDict()
