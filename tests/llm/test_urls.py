"""Tests for URL classification with listed rules and for mining rules from URL tokens."""

from __future__ import annotations

from itertools import product
from random import Random

import pytest

from skyledger.llm import expected, queries, urls
from skyledger.sources.values import literal_rows
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.texts import with_clashing_columns, write_tables

# Synthetic URLs, each with its expected host, path, rule and verdict.
EDGE_CASE_URLS = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/de/", "", "", None, "allow"),
    (
        "http://A.Example.NET/en/1?x#y",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?a=/en/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("x://internet/", "internet", "/", None, "allow"),
    ("://org/fr/\nÉ://net/", "org", "/fr/\nÉ://net/", "org/fr/", "allow"),
    ("http://É.example.com/de/#", "É.example.com", "/de/", "example.com/de/", "block"),
    ("http://net" + "/a" * 100_000, "net", "/a" * 100_000, "net/", "block"),
]


def make_synthetic_site():
    """Yield labelled URLs: casino and free-pills pages are unwanted, plus every 11th as noise."""
    parts = product(
        ["casino", "news", "shop", "wiki"], ["free", "paid"], ["pills", "maps", "art"]
    )
    for i, (host, price, topic) in enumerate(list(parts) * 25):
        unwanted = (
            host == "casino" or (price, topic) == ("free", "pills") or i % 11 == 0
        )
        yield i, f"https://{host}.example.com/{price}/{topic}/{i}", unwanted


def test_edge_case_urls_get_expected_verdicts(spark):
    indexed_urls = [(i, row[0]) for i, row in enumerate(EDGE_CASE_URLS)]
    pages_df = literal_rows(spark, indexed_urls, "n int, url string")
    pages_df = with_clashing_columns(pages_df, "host", "rule", "verdict", "tokens")
    classified_df = urls.classify_urls(pages_df, queries.LISTED_URL_RULES, [])
    actual = collect_sorted_rows(
        classified_df.select("n", "url", "host", "path", "rule", "verdict")
    )
    assert [row[1:] for row in actual] == EDGE_CASE_URLS


def test_listed_rules_override_mined_rules_and_ties_block(spark):
    listed_rules = [
        urls.ListedRule(*rule)
        for rule in [("allow", "a"), ("block", "b"), ("allow", "b")]
    ]
    mined_rules = [urls.MinedRule(("path:x",), 10, 1.0)]
    pages_df = literal_rows(spark, [(f"x://{host}/x",) for host in "abc"], "url string")
    verdicts_df = urls.classify_urls(pages_df, listed_rules, mined_rules).select(
        "host", "verdict"
    )
    assert collect_sorted_rows(verdicts_df) == [
        ("a", "allow"),
        ("b", "block"),
        ("c", "block"),
    ]


def test_mining_finds_only_minimal_rules(spark):
    rare_rows = [(0, f"https://rare.example.com/{i}", True) for i in range(5)]
    invalid_rows = [(0, None, True), (0, "https://casino.example.com/", None)]
    rows = [*make_synthetic_site(), *rare_rows * 10, *invalid_rows]
    examples_df = literal_rows(spark, rows, "tokens int, url string, unwanted boolean")
    rules = urls.mine_rules(examples_df)
    assert [({*rule.tokens}, rule.support, rule.confidence) for rule in rules] == [
        ({"host:casino"}, 150, 1.0),
        ({"path:free", "path:pills"}, 100, 1.0),
    ]
    assert urls.mine_rules(examples_df.limit(0)) == []
    assert urls.mine_rules(examples_df.where("NOT unwanted")) == []


def test_shared_long_path_does_not_cause_combinatorial_explosion(spark):
    path = "/".join(a + b for a, b in product("abcdefgh", repeat=2))
    rows = [(f"https://spam.example.com/{path}/{i}", True) for i in range(50)]
    assert (
        len(urls.mine_rules(literal_rows(spark, rows, "url string, unwanted boolean")))
        == 67
    )


def test_mining_finds_pair_among_individually_more_predictive_tokens(spark):
    path = "/".join(a + b for a, b in product("abcd", "vwxyz"))
    url_groups = [(f"{path}/free/pills", True, 30), (path, False, 10)]
    for token in ("free", "pills"):
        url_groups += [(f"{path}/{token}", False, 20), (token, False, 60)]
    rows = [
        (f"x://a/{prefix}/{i}", unwanted)
        for prefix, unwanted, count in url_groups
        for i in range(count)
    ]
    rules = urls.mine_rules(literal_rows(spark, rows, "url string, unwanted boolean"))
    assert rules == [urls.MinedRule(("path:free", "path:pills"), 30, 1.0)]


def test_levelwise_mining_matches_fp_growth(spark, monkeypatch):
    rng, rows = Random(0), []
    for i in range(1_000):
        path = rng.sample("abcdefghijkl", rng.randint(1, 7))
        unwanted = {*"abc"} <= {*path} or {*"de"} <= {*path} or rng.random() < 0.5
        rows.append((f"x://site/{'/'.join(path)}/{i}", unwanted))
    examples_df = literal_rows(spark, rows, "url string, unwanted boolean")
    rules = urls.mine_rules(examples_df)
    monkeypatch.setattr(urls, "SHORT_BASKET", 0)
    assert urls.mine_rules(examples_df) == rules and {
        len(rule.tokens) for rule in rules
    } == {2, 3}


@pytest.mark.parametrize("size", [600, 0])
def test_url_verdicts_blocks_unlabelled_pages_using_mined_rules(spark, tmp_path, size):
    site_df = literal_rows(
        spark, list(make_synthetic_site())[:size], "id bigint, url string, bad boolean"
    )
    labels_df = site_df.where("id < 300").selectExpr(
        "id AS doc_id", "1 AS quality", "int(bad) AS toxic"
    )
    folder = write_tables(
        tmp_path, pages=site_df.selectExpr("-id AS page_id", "url"), labels=labels_df
    )
    blocked_df = (
        queries.url_verdicts(spark, folder).where("verdict = 'block'").select("page_id")
    )
    expected_df = site_df.where("url RLIKE 'casino|free/pills'").selectExpr("-id")
    assert collect_sorted_rows(blocked_df) == collect_sorted_rows(expected_df)


def test_url_verdicts_matches_reference_sql(spark, small):
    result_df = queries.url_verdicts(spark, small).select(
        "page_id", "host", "path", "rule"
    )
    assert_matches_sql(result_df, expected.LISTED_URL_RULE_MATCHES, small)
