import random
from bisect import bisect
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from shelfscope.llm import prefix_join
from shelfscope.llm.jobs import URL_RULES
from shelfscope.llm.url_rules import filter_allowed_pages, apply_url_rules
from tests.llm.helpers import table

# Synthetic URLs with their expected host, path and matching rule.
CASES = [
    (
        "https://WWW.Example.com/en/a?x=/y#z",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    ("http://awww.example.com/en/", "awww.example.com", "/en/", "example.com/en/"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/"),
    ("http://example.com/en", "example.com", "/en", "com/"),
    ("http://example.com?/en/", "example.com", "", None),
    ("http://example.com:80/en/", "example.com:80", "/en/", None),
    ("http://example.community/en/", "example.community", "/en/", None),
    ("://net/fr/\nx://com/", "net", "/fr/\nx://com/", "net/fr/"),
    ("ftp://É.NET/es/" + "long/" * 5000, "É.net", "/es/" + "long/" * 5000, "net/es/"),
    ("file:///en/", "", "/en/", None),
    ("example.com/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def pages(spark, rows):
    return table(
        spark,
        [(*row, "old") for row in rows],
        page_id="int64",
        url="string",
        verdict="string",
    )


def make_rule_table(spark, rules):
    return table(spark, rules, host="string", path="string", verdict="string")


def test_parses_and_matches_hosts_and_paths_as_documented(spark):
    rows = [(page_id, case[0]) for case in CASES for page_id in (1, 1, None)]
    verdicts = {host + path: verdict for host, path, verdict in URL_RULES}
    result_df = apply_url_rules(
        pages(spark, rows), make_rule_table(spark, URL_RULES), default="block"
    )
    actual = result_df.select(
        "url", "host", "path", "rule", "verdict", "address", "`a.b`"
    ).collect()
    expected = [
        (*case, verdicts.get(case[3], "block"), "extra", "extra") for case in CASES
    ]
    assert Counter(map(tuple, actual)) == dict.fromkeys(expected, 3)


def test_nested_rules_match_brute_force_across_ranges_and_batches(spark, small_batches):
    rng = random.Random(3)

    def make_host_and_path(depth):
        host = ".".join(rng.choices(["a", "ab", "a-", "é"], k=rng.randint(1, depth)))
        return rng.choice([host, host, "hot.a"]), "/" + "".join(
            rng.choices("x/🌱", k=rng.randint(0, depth))
        )

    rules = [
        (*make_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    url_parts = [make_host_and_path(5) for _ in range(900)]

    def reference_match(host, path):
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        return max(matching_rules, default=(None, "allow"))[-2:]

    pages_df = pages(
        spark,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(url_parts)
        ],
    )
    actual = (
        apply_url_rules(pages_df, make_rule_table(spark, rules))
        .orderBy("page_id")
        .collect()
    )
    assert [(row.rule, row.verdict) for row in actual] == [
        reference_match(*parts) for parts in url_parts
    ]


def test_filter_preserves_allowed_rows_and_handles_edge_case_rules(spark):
    rules = [("A.org", None, "block"), ("a.org", "", "allow")]
    rules += [(None, "/", "block"), ("", "", "block"), ("org", "/", None)]
    pages_df = pages(spark, [(1, "http://a.org"), (2, "http://b.org/"), (3, None)])
    assert (
        sorted(filter_allowed_pages(pages_df, make_rule_table(spark, rules)).collect())
        == pages_df.collect()[1:]
    )


def test_rejects_unknown_verdict(spark):
    with pytest.raises(PySparkException, match="must be allow or block"):
        apply_url_rules(
            pages(spark, [(1, "http://a.org/")]),
            make_rule_table(spark, [("a.org", "/", "deny")]),
        )


def test_empty_tables(spark):
    assert (
        apply_url_rules(pages(spark, []), make_rule_table(spark, URL_RULES)).collect()
        == []
    )
    assert (
        apply_url_rules(
            pages(spark, [(1, "http://a.org/")]), make_rule_table(spark, [])
        )
        .first()
        .verdict
        == "allow"
    )


def test_home_pages_matching_one_rule_do_not_skew_range_partitions(spark, monkeypatch):
    def spy_range_cuts(df, range_cuts=prefix_join._range_cuts):
        boundaries = range_cuts(df)
        partition_sizes = Counter(
            bisect(boundaries, bytes(row.key)) for row in df.select("key").collect()
        )
        max_fractions.append(max(partition_sizes.values()) / partition_sizes.total())
        return boundaries

    max_fractions = []
    monkeypatch.setattr(prefix_join, "_range_cuts", spy_range_cuts)
    pages_df = table(
        spark,
        [(n, f"https://site{n}.com/") for n in range(20_000)],
        page_id="int64",
        url="string",
    )
    rules_df = table(
        spark,
        [*URL_RULES, ("com", "/?site", "block")],
        host="string",
        path="string",
        verdict="string",
    )
    assert apply_url_rules(pages_df, rules_df).groupBy("rule").count().collect() == [
        ("com/", 20_000)
    ]
    assert len(max_fractions) == 2 and max(max_fractions) < 2 / 8
