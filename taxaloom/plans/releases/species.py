"""Track species splits, lumps and renumberings since the oldest release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit

from taxaloom.functions.columns import first_matching_label
from taxaloom.operators.joins import anti_join, flag_present
from taxaloom.operators.matching import MatchPass, cascade_match
from taxaloom.operators.schema import union_tables
from taxaloom.plans.releases.history import SUCCESSOR_JOIN_KEYS
from taxaloom.plans.releases.versions import Releases
from taxaloom.sources.scratch import materialise
from taxaloom.sources.workspace import Workspace


def species_split_lump_map(
    spark: SparkSession, source: str, store: str | None = None
) -> DataFrame:
    """Map the oldest release's species ids to live ones, so that data keyed by species can be migrated.

    Old taxa are matched to live taxa by id, then scientific name, then common name. `taxa` counts the matches per
    species pair. The `relation` is 'split' (one-to-many), 'lumped' (many-to-one), 'regrouped' (many-to-many),
    or 'same' or 'renumbered' (one-to-one). Unmatched species are 'dropped' or 'new'.
    """
    releases = Releases.of(Workspace(spark, source, store))
    old = releases.oldest.dropna(subset="sp_id").withColumnRenamed("sp_id", "old_sp_id")
    live = releases.live.dropna(subset="sp_id").withColumnRenamed("sp_id", "live_sp_id")
    passes = [MatchPass(column, column, column) for column in SUCCESSOR_JOIN_KEYS]
    matches = cascade_match(
        old, live, passes, carry=["live_sp_id"], prefer=["taxon_id"]
    ).filter(isnotnull("match"))
    pairs = materialise(
        matches.groupBy("old_sp_id", "match.live_sp_id").agg(count("*").alias("taxa"))
    )

    flagged_pairs = pairs
    for id_column, flag_column in (("old_sp_id", "split"), ("live_sp_id", "lumped")):
        flagged_pairs = flag_present(
            flagged_pairs,
            pairs.groupBy(id_column).count().filter("count > 1"),
            id_column,
            flag_column,
            unique=True,
        )
    is_split = col("split")
    is_lumped = col("lumped")
    is_same_id = col("old_sp_id") == col("live_sp_id")
    relations = {
        "regrouped": is_split & is_lumped,
        "split": is_split,
        "lumped": is_lumped,
        "same": is_same_id,
    }
    relation = first_matching_label(relations, otherwise="renumbered")
    unmatched_dfs = (
        anti_join(df.select(id_column).distinct(), pairs, id_column).withColumns(
            {"relation": lit(label), "taxa": lit(0)}
        )
        for df, id_column, label in (
            (old, "old_sp_id", "dropped"),
            (live, "live_sp_id", "new"),
        )
    )
    return union_tables(
        [
            flagged_pairs.select(
                "old_sp_id", "live_sp_id", relation.alias("relation"), "taxa"
            ),
            *unmatched_dfs,
        ]
    )
