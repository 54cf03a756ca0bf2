"""Skew-resistant joins for data in which one key, or null, accounts for a large share of the rows.

Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly from a
shuffle, and for outer and anti joins only on the preserved side. These joins meet both conditions: the
right side is first deduplicated to one row per key, and a hash of the key is added to the join condition
so that the deduplication's partitioning is never reused. None of them forces a broadcast.

`on` is a column name, a list of names that both sides share, or a mapping from each right-side key column
to the left-side column or expression that it must equal. Right-side key columns are dropped from the
result. Null keys never match unless `null_safe` is set. `spread_by` names a high-cardinality column used
to distribute null-key rows across all partitions instead of sending them to one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    lit,
    nvl2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from taxaloom.functions.columns import ColumnOrName, all_of, as_column, is_true
from taxaloom.session import shuffle_partitions

JoinKeys = str | Sequence[str] | Mapping[str, ColumnOrName]

# A key is hot if it is among the most frequent in a sample and its count is high enough to rule out noise.
HOT_KEY_SAMPLE_FRACTION = 0.001
HOT_KEY_MIN_SAMPLE_COUNT = 50
MAX_HOT_KEYS = 1000


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    *,
    null_safe: bool = False,
    spread_by: ColumnOrName | None = None,
) -> DataFrame:
    """Left join `df` to `lookup_df`, which must have at most one row per key."""
    return _join(df, lookup_df, on, "left", null_safe, spread_by)


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    spread_by: Sequence[str],
    *,
    census: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Run a `lookup` that salts hot keys before the shuffle. Intended for the largest tables.

    Rows with a hot key are distributed across all partitions by the hash of `spread_by`, and only the
    hot-key rows of `lookup_df` are replicated. Hot keys are detected by sampling `census`, which defaults to
    `df` and can be any cheaper table with the same key distribution. Sampling affects only performance.
    """
    join_keys = _normalise_join_keys(on)
    hot_hashes = _sample_hot_key_hashes(
        df if census is None else census, list(join_keys.values())
    )
    if not hot_hashes:
        return lookup(df, lookup_df, join_keys, null_safe=null_safe)
    num_salts = shuffle_partitions(df.sparkSession)
    salt = when(
        xxhash64(*join_keys.values()).isin(hot_hashes),
        pmod(F.hash(*spread_by), num_salts),
    ).otherwise(0)
    max_salt = when(xxhash64(*join_keys).isin(hot_hashes), num_salts - 1).otherwise(0)
    replicated_df = lookup_df.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return lookup(df, replicated_df, {**join_keys, "_salt": salt}, null_safe=null_safe)


def flag_present(
    left_df: DataFrame,
    right_df: DataFrame,
    on: JoinKeys,
    flag_col: str,
    *,
    unique: bool = False,
    spread_by: ColumnOrName | None = None,
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's key exists in `right_df`.

    Set `unique` to skip deduplication when the keys of `right_df` are already unique.
    """
    flags_df = _distinct_keys(right_df, on, unique).withColumn(flag_col, lit(True))
    return lookup(left_df, flags_df, on, spread_by=spread_by).withColumn(
        flag_col, is_true(flag_col)
    )


def semi_join(
    left_df: DataFrame, right_df: DataFrame, on: JoinKeys, *, unique: bool = False
) -> DataFrame:
    """Return the rows whose key exists in `right_df`."""
    return _join(left_df, _distinct_keys(right_df, on, unique), on, "left_semi")


def anti_join(
    left_df: DataFrame, right_df: DataFrame, on: JoinKeys, *, unique: bool = False
) -> DataFrame:
    """Return the rows whose key is null or missing from `right_df`."""
    return _join(left_df, _distinct_keys(right_df, on, unique), on, "left_anti")


def skew_inner_join(left_df: DataFrame, right_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Inner join two DataFrames, tolerating key skew on either side."""
    return _join(left_df, right_df, on, "inner")


def skew_left_join(left_df: DataFrame, right_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Left join two DataFrames, tolerating any number of right-side matches per key.

    AQE can split right-side skew in an inner join but not in a left join, so this uses an inner join in
    which each unmatched row joins to one of a few null placeholder rows. `left_df` is read only once, so
    these joins can be chained.
    """
    keys = _normalise_join_keys(on)
    num_placeholders = shuffle_partitions(left_df.sparkSession)
    has_match = col("_paired")
    non_null_df = right_df.dropna(subset=list(keys)).withColumn("_blank", lit(-1))
    padded_df = non_null_df.unionByName(
        left_df.sparkSession.range(0, num_placeholders, 1, 1).toDF("_blank"),
        allowMissingColumns=True,
    )
    padded_keys = {name: when(has_match, as_column(key)) for name, key in keys.items()}
    padded_keys["_blank"] = when(has_match, -1).otherwise(
        pmod(xxhash64(*keys.values()), num_placeholders)
    )
    flagged_df = flag_present(left_df, right_df, keys, "_paired")
    return _join(flagged_df, padded_df, padded_keys, "inner", null_safe=True).drop(
        "_paired"
    )


def full_outer_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Full outer join `df`, which may have duplicate keys, with `lookup_df`, which has one row per key."""
    return lookup(df, lookup_df, key).unionByName(
        anti_join(lookup_df, df, key), allowMissingColumns=True
    )


def update_from(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Overwrite or add columns from `updates_df`, joining on a key that is unique on both sides.

    Nulls in an update also overwrite, and rows without an update keep their values. Computing updates on
    a narrow projection and applying them here shuffles a wide table only once.
    """
    update_cols = updates_df.drop(key).columns
    target_cols = target_df.columns
    joined_df = target_df.join(
        updates_df.select(key, struct(*update_cols).alias("_update")), key, "left"
    )
    update_exprs = {
        name: (
            nvl2("_update", f"_update.{name}", name)
            if name in target_cols
            else col(f"_update.{name}")
        )
        for name in update_cols
    }
    return joined_df.withColumns(update_exprs).select(
        *dict.fromkeys([*target_cols, *update_cols])
    )


def decode(
    df: DataFrame, codes_df: DataFrame, code_col: str, **field_aliases: str
) -> DataFrame:
    """Look up `code_col` in a code list by `code_id`. `description="status"` adds that field as `status`.

    Rows with null or unknown codes are kept, with nulls in the added columns.
    """
    aliased_cols = (col(field).alias(alias) for field, alias in field_aliases.items())
    lookup_df = codes_df.select(col("code_id").alias("_code"), *aliased_cols)
    return lookup(df, lookup_df, {"_code": col(code_col).cast("string")})


def _normalise_join_keys(on: JoinKeys) -> dict[str, ColumnOrName]:
    if isinstance(on, Mapping):
        return dict(on)
    return {name: name for name in ([on] if isinstance(on, str) else on)}


def _distinct_keys(df: DataFrame, on: JoinKeys, unique: bool) -> DataFrame:
    keys_df = df.select(*_normalise_join_keys(on))
    return keys_df if unique else keys_df.distinct()


def _join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: JoinKeys,
    how: str,
    null_safe: bool = False,
    spread_by: ColumnOrName | None = None,
) -> DataFrame:
    join_keys = _normalise_join_keys(on)
    aliases = {name: f"_other_{name}" for name in join_keys}
    left_keys = [as_column(key) for key in join_keys.values()]
    right_keys = [col(name) for name in aliases.values()]
    conditions = [
        a.eqNullSafe(b) if null_safe else a == b for a, b in zip(left_keys, right_keys)
    ]
    # Cast keys to strings before hashing so that equal int and bigint values still match.
    left_hash, right_hash = (
        xxhash64(*(key.cast("string") for key in side))
        for side in (left_keys, right_keys)
    )
    if spread_by is not None and not null_safe:
        left_hash = when(all_of(map(isnotnull, left_keys)), left_hash).otherwise(
            xxhash64(spread_by)
        )
    joined_df = left_df.join(
        right_df.withColumnsRenamed(aliases),
        all_of([left_hash == right_hash, *conditions]),
        how,
    )
    return joined_df.drop(*aliases.values())


def _sample_hot_key_hashes(df: DataFrame, keys: Sequence[ColumnOrName]) -> list[int]:
    counts_df = (
        df.sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy(xxhash64(*keys).alias("key"))
        .count()
    )
    hot_df = (
        counts_df.filter(col("count") >= HOT_KEY_MIN_SAMPLE_COUNT)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return [row.key for row in hot_df.collect()]
