"""Test token-indexed rule matching against brute-force evaluation of every rule on every URL."""

import random
import re
from fnmatch import fnmatchcase

from taxaloom.llm.queries import SITE_RULES, url_verdicts
from taxaloom.llm.url_rules import (
    FALLBACK_RULES,
    Rule,
    index_rules,
    apply_url_rules,
    create_rule_table,
)
from taxaloom.sources import scratch
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_partitioned_df,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan, read_rows

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "verdict string, host string, path string, priority int"


def brute_force_verdict(url, rules):
    """Return (host, path, rule, verdict), where rule and verdict are None if no rule matches."""
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = host.encode().lower().decode(), slash + path
    matches = [
        (
            rule.priority,
            len(rule.host + rule.path),
            rule.verdict == "block",
            rule.host + rule.path,
            rule.verdict,
        )
        for rule in rules
        if host
        and fnmatchcase(f".{host}", f"*.{rule.host or '*'}")
        and fnmatchcase(path, f"{rule.path}*")
    ]
    return host, path, *(max(matches)[-2:] if matches else (None, None))


def collect_url_verdicts(spark, urls, rules_df):
    rows = (
        apply_url_rules(
            create_partitioned_df(spark, enumerate(urls), PAGE_SCHEMA),
            rules_df,
            default=None,
        )
        .orderBy("page_id")
        .collect()
    )
    return [(row.host, row.path, row.rule, row.verdict) for row in rows]


def test_verdicts_match_brute_force_with_broadcast_disabled(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = random.Random(0)

    def generate_string(fragments, max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    host_fragments = ["a", "b", "ab", ".", ".", "-", "é"]
    path_fragments = ["/", "/", "x", "X", "1", ".", "+", "(", "\\", "$"]
    rules = [
        Rule(
            rng.choice(["allow", "block"]),
            generate_string([*host_fragments, "*"], 4),
            "/" + generate_string([*path_fragments, "*"], 3),
            rng.randrange(2),
        )
        for _ in range(150)
    ]
    urls = [
        f"http://{generate_string([*host_fragments, 'A'], 6)}/{generate_string([*path_fragments, '?', chr(10)], 5)}"
        for _ in range(2000)
    ]
    assert collect_url_verdicts(
        spark, urls, create_partitioned_df(spark, rules, RULE_SCHEMA)
    ) == [brute_force_verdict(url, rules) for url in urls]


def test_handles_edge_case_urls(spark):
    expected = {
        None: ("", "", None, None),
        "example.org/es/": ("", "", None, None),
        "HTTP://WWW.Example.ORG/en/17?x=/es/": (
            "www.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org#/es/": ("example.org", "", None, None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, None),
        "http://É.example.org\n/es/": ("É.example.org\n", "/es/", None, None),
        "://com/de/http://example.org/": (
            "com",
            "/de/http://example.org/",
            "com/de/",
            "block",
        ),
        "http://com/fr/"
        + "a/" * 100_000: ("com", "/fr/" + "a/" * 100_000, "com/fr/", "allow"),
    }
    assert collect_url_verdicts(
        spark, expected, create_rule_table(spark, SITE_RULES)
    ) == list(expected.values())


def test_rules_respect_token_boundaries(spark):
    urls = [
        "x://ads-1.example.com/",
        "x://roads.example.com/",
        "x://example.com/cart",
        "x://example.com/cartoons",
    ]
    assert [
        row[-1]
        for row in collect_url_verdicts(
            spark, urls, create_rule_table(spark, FALLBACK_RULES)
        )
    ] == ["block", None, "block", None]


def test_rules_are_indexed_by_their_rarest_whole_token(spark):
    tokens_df = create_partitioned_df(
        spark,
        [("org",)] * 5 + [("example",)] * 3 + [("/en",)] * 4 + [("/es",)],
        "token string",
    )
    index_df = index_rules(
        create_rule_table(spark, [*SITE_RULES[:3], Rule("block", "ad*", "/x")]),
        tokens_df,
    )
    assert dict(index_df.select("rule", "token").collect()) == {
        "org/": "org",
        "example.org/es/": "/es",
        "example.org/en/1": "example",
        "ad*/x": "",
    }


def test_handles_duplicate_rows_null_rule_fields_and_empty_input(spark):
    pages_df = add_conflicting_columns(
        create_partitioned_df(spark, [(None, "x://example.com/a")] * 2, PAGE_SCHEMA),
        "host",
        "verdict",
    )
    rules_df = create_partitioned_df(
        spark,
        [("block", "Example.com", None, None)] * 2 + [(None, "example.com", "/a", 9)],
        RULE_SCHEMA,
    )
    result_df = apply_url_rules(pages_df, rules_df)
    assert result_df.columns == [
        "page_id",
        "url",
        *CONFLICTING_COLUMNS,
        "host",
        "path",
        "rule",
        "verdict",
        "priority",
    ]
    assert [(row.token, row.rule, row.verdict) for row in result_df.collect()] == [
        ("extra", "example.com", "block")
    ] * 2
    assert [
        row.verdict
        for row in apply_url_rules(pages_df, create_rule_table(spark, [])).collect()
    ] == ["allow"] * 2
    assert (
        apply_url_rules(create_partitioned_df(spark, [], PAGE_SCHEMA), rules_df).count()
        == 0
    )


def test_url_verdicts_on_sample_pages(spark, sample):
    verdicts_df = url_verdicts(spark, sample)
    expected = [
        (row["page_id"], *brute_force_verdict(row["url"], SITE_RULES))
        for row in read_rows(sample, "pages")
    ]
    assert to_multiset(
        (*row[:4], row.rule and row.verdict) for row in verdicts_df.collect()
    ) == to_multiset(expected)
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_executed_plan(verdicts_df)
    )
