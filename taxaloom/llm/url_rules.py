"""Allow or block URLs based on a table of pattern rules, using only built-in Spark functions.

Testing every rule against every URL would require a cross join. Instead, each rule is indexed by one literal token
that any matching URL must contain, choosing the one that is rarest among the URLs. An equi-join on a URL's tokens
finds the candidate rules, and only their regular expressions are evaluated.

A rule has a `host` and a `path` pattern. It matches that host and all its subdomains if the URL's path starts with the
rule's path. In a pattern, `*` matches any characters and `^` matches any position not inside a token. An empty host
matches every URL that has a host. Among matching rules, the highest `priority` wins, then the longest, then a block.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from taxaloom.llm.texts import ascii_lower
from taxaloom.operators.joins import lookup, skew_inner_join
from taxaloom.sources.scratch import materialise_for_join

_TOKEN_CHARACTERS = "A-Za-z0-9"

# Join key for rules with no literal token. It is added to every URL's tokens.
_WILDCARD_TOKEN = ""


class Rule(NamedTuple):
    """A row of a rule table."""

    verdict: str
    host: str
    path: str = ""
    priority: int = 0


# Host keywords for advertising, tracking, gambling and adult sites, and paths of non-content pages.
BLOCKED_HOST_WORDS = (
    "ads",
    "adserver",
    "casino",
    "poker",
    "porn",
    "spam",
    "tracker",
    "xxx",
)
BLOCKED_PATHS = ("/cart^", "/checkout^", "/login^", "/wp-admin/", "*/wp-login.php")

FALLBACK_RULES = (
    *(Rule("block", f"*^{word}^*", priority=-1) for word in BLOCKED_HOST_WORDS),
    *(Rule("block", "", path, priority=-1) for path in BLOCKED_PATHS),
)


def create_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a DataFrame from a short list of rules. Prefer reading large rule sets from files."""
    rows = (
        struct(*(lit(value).alias(name) for name, value in rule._asdict().items()))
        for rule in rules
    )
    rule_array = array(*rows).cast(
        "array<struct<verdict: string, host: string, path: string, priority: int>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rule_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` parsed from `url`, the best matching `rule`, its `priority` and the `verdict`.

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lowercased, and the path from there to `?` or `#`.
    If the URL is null or has no `://`, both are empty and no rule matches. Unmatched rows get the `default` verdict.
    Null rule patterns are treated as empty and a null priority as 0; rules with a null verdict are ignored. Duplicate
    rows are preserved, input columns named like the added ones are replaced, and either input may be empty.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed = pages.select(
        ascii_lower(host).alias("host"), path.alias("path"), struct("*").alias("row")
    )
    token_array = array_append(
        _extract_url_tokens("host", "path", f"[{_TOKEN_CHARACTERS}]+"), _WILDCARD_TOKEN
    )
    tokens = parsed.filter(col("host") != "").select(
        "host", "path", explode(token_array).alias("token")
    )

    candidates = skew_inner_join(
        tokens, materialise_for_join(index_rules(rules, tokens)), "token"
    )
    matches = candidates.filter(
        regexp_like("host", "host_regex") & regexp_like("path", "path_regex")
    )
    precedence = struct(
        "priority", length("rule"), col("verdict") == "block", "rule", "verdict"
    )
    top_rules = matches.groupBy("host", "path").agg(F.max(precedence).alias("winner"))
    added = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("winner.rule"),
        "verdict": coalesce("winner.verdict", lit(default)),
        "priority": col("winner.priority"),
    }
    page_cols = (
        col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added
    )
    return lookup(parsed, top_rules, ["host", "path"]).select(
        *page_cols, *(c.alias(name) for name, c in added.items())
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its regular expressions and its least frequent `token` in `url_tokens`."""
    host = ascii_lower(coalesce("host", lit("")))
    path = coalesce("path", lit(""))
    # Skip literals next to a wildcard or at the end of the path prefix, as they may be only part of a URL token.
    full_token_regex = (
        f"(?<![*{_TOKEN_CHARACTERS}])[{_TOKEN_CHARACTERS}]+(?![*{_TOKEN_CHARACTERS}])"
    )
    literals = _extract_url_tokens(host, concat(path, lit("*")), full_token_regex)
    host_regex = concat(lit(r"(?s)(\A|\.)"), _pattern_to_regex(host), lit(r"\z"))
    compiled = rules.dropna(subset="verdict").select(
        concat(host, path).alias("rule"),
        "verdict",
        coalesce("priority", lit(0)).alias("priority"),
        when(host == "", "").otherwise(host_regex).alias("host_regex"),
        concat(lit(r"(?s)\A"), _pattern_to_regex(path)).alias("path_regex"),
        explode(
            when(size(literals) > 0, literals).otherwise(array(lit(_WILDCARD_TOKEN)))
        ).alias("token"),
    )
    rule_tokens = materialise_for_join(compiled.select("token").distinct())
    token_counts = (
        skew_inner_join(url_tokens.select("token"), rule_tokens, "token")
        .groupBy("token")
        .count()
    )
    rarest = F.min(struct(zeroifnull("count"), -length("token"), "token"))["token"]
    return (
        lookup(compiled, token_counts, "token")
        .groupBy(*compiled.drop("token").columns)
        .agg(rarest.alias("token"))
    )


def _extract_url_tokens(host: Column | str, path: Column | str, pattern: str) -> Column:
    """Extract the distinct host and path tokens. Path tokens get a leading slash to distinguish them."""
    host_tokens, path_tokens = (
        regexp_extract_all(part, lit(pattern), 0) for part in (host, path)
    )
    return array_union(
        host_tokens, transform(path_tokens, lambda token: concat(lit("/"), token))
    )


def _pattern_to_regex(pattern: Column) -> Column:
    escaped = regexp_replace(pattern, r"[\\.+?$|()\[\]{}]", r"\\$0")
    boundary = f"(?:(?<![{_TOKEN_CHARACTERS}])|(?![{_TOKEN_CHARACTERS}]))"
    return replace(regexp_replace(escaped, r"\*+", ".*"), lit("^"), lit(boundary))
