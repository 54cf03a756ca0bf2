"""Quality filtering with adaptive thresholds per language and source, using only built-in Spark functions.

Quantile sketches of a few ratios are built per language and source, then merged to the language and corpus levels.
A ratio is an outlier if it lies far beyond the quartiles of its document's peer group (Tukey's fences). Unlike a
percentile cutoff, this rejects nothing from a source that is entirely clean.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline,
    length,
    lit,
    map_from_entries,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from taxaloom.functions.columns import all_matching_labels, any_of
from taxaloom.llm.quantiles import quantiles, build_quantile_sketch
from taxaloom.llm.texts import WORD_PATTERN, text_words, text_or_empty
from taxaloom.operators.joins import anti_join, lookup
from taxaloom.sources.scratch import materialise_for_join, materialise

PEER_GROUP_COLUMNS = ["lang", "source"]

# Aggregation levels, numbered by how many of the peer group columns they group by.
_CORPUS, _LANGUAGE, _SOURCE = range(3)


@dataclass(frozen=True)
class Signal:
    """A quality signal, defined as the ratio of two text statistics.

    `margin` is the minimum distance between a fence and its quartile, for low-variance peer groups. `damping` is added
    to the denominator so that a short text isn't rejected for, say, a header that is repeated as its footer.
    """

    name: str
    numerator: str
    denominator: str
    margin: float
    damping: int = 0
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """The ratio, or null if the damped denominator is zero."""
        return try_divide(self.numerator, col(self.denominator) + self.damping)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", margin=2.0, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", margin=0.15),
    Signal("capitals", "n_capitals", "word_chars", margin=0.25),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", margin=0.35, damping=2),
    Signal("repeated_words", "n_repeat_words", "n_words", margin=0.3, damping=50),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the two global base rules and the adaptive thresholds.

    Fences lie `reach` interquartile ranges beyond the quartiles of the peers that pass the base rules. A group with
    fewer than `min_peers` such documents falls back to language-level thresholds, and then to corpus-level ones.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    signals: Sequence[Signal] = SIGNALS
    reach: float = 3.0
    min_peers: int = 50

    @property
    def base_failures(self) -> dict[str, Column]:
        """The failure condition of each base rule, keyed by rule name."""
        return {
            "too_short": col("n_words") < self.min_words,
            "too_repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * col("n_words"),
        }

    @property
    def base_failed(self) -> Column:
        """Whether a text fails any base rule."""
        return any_of(self.base_failures.values())


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return `compute_text_statistics` for each row, plus `base_failed`, `kept` and the failed rules as `reasons`.

    Pass the `build_signal_sketches` output of previous batches as `earlier` to evaluate `docs` as if processed with them.
    A null text has no words and fails. A null language or source forms its own group. Duplicate rows are each counted
    and get the same result. Thresholds are inclusive, empty input returns no rows, and other columns are ignored.
    """
    stats_df = materialise(compute_text_statistics(docs)).withColumn(
        "base_failed", rules.base_failed
    )
    sketches_df = build_signal_sketches(stats_df, rules)
    sketches_df = sketches_df if earlier is None else sketches_df.unionByName(earlier)
    joined_df = lookup(
        stats_df,
        materialise_for_join(compute_adaptive_thresholds(stats_df, sketches_df, rules)),
        PEER_GROUP_COLUMNS,
        null_safe=True,
    )
    outlier_flags = {
        s.name: (s.value < col(s.name).low) | (s.value > col(s.name).high)
        for s in rules.signals
    }
    reasons = array_join(all_matching_labels(rules.base_failures | outlier_flags), ",")
    return joined_df.select(
        *stats_df.columns, (reasons == "").alias("kept"), reasons.alias("reasons")
    )


def filter_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all input columns regardless of their names."""
    rejected_df = evaluate_quality(docs, rules, earlier).filter(~col("kept"))
    keyed_df = docs.select(
        "doc_id",
        *PEER_GROUP_COLUMNS,
        xxhash64(text_or_empty()).alias("text_hash"),
        struct("*").alias("row"),
    )
    join_key = struct("doc_id", *PEER_GROUP_COLUMNS, "text_hash")
    return anti_join(
        keyed_df, rejected_df.select(join_key.alias("identity")), {"identity": join_key}
    ).select("row.*")


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `lang`, `source`, `text_hash` and the following counts for each row, without a shuffle.

    - `n_words` and `word_chars`: words, and the code points in them;
    - `n_symbols` and `n_capitals`: characters among `#*$%&|<>`, and upper-case letters;
    - `n_lines` and `n_dup_lines`: lines containing a word, and those that duplicate an earlier line;
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    non_blank_lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    text_columns = (
        text_or_empty().alias("text"),
        text_words().alias("words"),
        non_blank_lines.alias("lines"),
    )
    tokenized_df = docs.select("doc_id", *PEER_GROUP_COLUMNS, *text_columns)
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(col("windows")),
    }
    return tokenized_df.withColumn("windows", _sorted_trigrams(words)).select(
        "doc_id",
        *PEER_GROUP_COLUMNS,
        xxhash64(text).alias("text_hash"),
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def build_signal_sketches(
    stats_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build a sketch per language, source and `signal` from the `compute_text_statistics` rows passing the base rules."""
    values = (
        struct(lit(signal.name).alias("signal"), signal.value.alias("value"))
        for signal in rules.signals
    )
    valid_df = stats_df.filter(~rules.base_failed)
    return build_quantile_sketch(
        valid_df.select(*PEER_GROUP_COLUMNS, inline(array(*values))),
        [*PEER_GROUP_COLUMNS, "signal"],
        "value",
    )


def compute_adaptive_thresholds(
    stats_df: DataFrame, sketches_df: DataFrame, rules: QualityRules
) -> DataFrame:
    """Return one row per language and source in `stats_df`, with a (low, high) threshold struct for each signal."""
    level = col("level")
    rollup_df = sketches_df.withColumn(
        "level", explode(lit([_CORPUS, _LANGUAGE, _SOURCE]))
    )
    rollup_df = rollup_df.withColumns(
        {name: when(level > i, col(name)) for i, name in enumerate(PEER_GROUP_COLUMNS)}
    )
    quartiles_by_signal = map_from_entries(collect_list(struct("signal", "quantiles")))
    level_stats = quantiles(
        rollup_df, ["level", *PEER_GROUP_COLUMNS, "signal"], [0.25, 0.75]
    ).groupBy("level", *PEER_GROUP_COLUMNS)
    level_stats = level_stats.agg(
        F.max("n").alias("peers"), quartiles_by_signal.alias("quartiles")
    )
    eligible_df = materialise(
        level_stats.filter((col("peers") >= rules.min_peers) | (level == _CORPUS))
    )

    source_level_df = eligible_df.filter(level == _SOURCE).select(
        *PEER_GROUP_COLUMNS, col("quartiles").alias("of_source")
    )
    language_level_df = eligible_df.filter(level == _LANGUAGE).select(
        "lang", col("quartiles").alias("of_language")
    )
    corpus_quartiles = eligible_df.filter(level == _CORPUS).select("quartiles").scalar()
    quartiles_df = lookup(
        stats_df.select(*PEER_GROUP_COLUMNS).distinct(),
        source_level_df,
        PEER_GROUP_COLUMNS,
        null_safe=True,
    )
    quartiles_df = lookup(quartiles_df, language_level_df, "lang", null_safe=True)
    quartiles_df = quartiles_df.select(
        *PEER_GROUP_COLUMNS,
        coalesce("of_source", "of_language", corpus_quartiles).alias("quartiles"),
    )

    def compute_fences(signal: Signal) -> Column:
        q1, q3 = (col("quartiles")[signal.name][i] for i in range(2))
        distance = greatest(rules.reach * (q3 - q1), lit(signal.margin))
        low = q1 - distance if signal.two_sided else lit(0.0)
        return struct(low.alias("low"), (q3 + distance).alias("high")).alias(
            signal.name
        )

    return quartiles_df.select(*PEER_GROUP_COLUMNS, *map(compute_fences, rules.signals))


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their positions, sorted so that equal trigrams are adjacent."""
    shifted_words = (
        F.slice(words, start, size(words)).alias(name)
        for start, name in ((2, "second"), (3, "third"))
    )
    return sort_array(
        arrays_zip(
            words.alias("first"),
            *shifted_words,
            sequence(lit(1), size(words)).alias("at"),
        )
    )


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def get_duplicate_positions(left: Column, right: Column) -> Column:
        is_equal = (
            (left["third"] == right["third"])
            & (left["second"] == right["second"])
            & (left["first"] == right["first"])
        )
        return when(
            is_equal,
            array(
                *(
                    trigram["at"] + offset
                    for trigram in (left, right)
                    for offset in range(3)
                )
            ),
        )

    positions = zip_with(
        trigrams, F.slice(trigrams, 2, size(trigrams)), get_duplicate_positions
    )
    return size(array_distinct(flatten(array_compact(positions))))
