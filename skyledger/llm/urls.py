"""Allow or block URLs using allowlist/blocklist rules and association rules mined from labels.

A mined rule identifies a combination of tokens whose URLs are nearly always unwanted. Both kinds
of rules are compiled into hash indexes embedded in the query, so classification needs no shuffle.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import ascii_lower
from skyledger.llm.frames import bind, text_or_empty
from skyledger.operators.merge import union_all
from skyledger.sources.scratch import materialize, materialize_and_count, scratch_scope

ALLOW, BLOCK = "allow", "block"
URL_PARTS = ("host", "path", "query")
URL_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"
# FP-growth enumerates itemsets of all sizes, so their number doubles with each token in a basket.
SHORT_BASKET = 10


class ListedRule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


class MinedRule(NamedTuple):
    """Blocks URLs that contain all `tokens`, which are ordered rarest first.

    `support` is the number of unwanted examples matched; `confidence` is their share of matches.
    """

    tokens: tuple[str, ...]
    support: int
    confidence: float


def mine_rules(
    examples: DataFrame,
    min_support: float = 0.005,
    min_examples: int = 10,
    min_confidence: float = 0.8,
    max_tokens: int = 3,
) -> list[MinedRule]:
    """Mine rules, highest confidence first, from all distinct `url`s with a boolean `unwanted`.

    A rule must match at least a `min_support` fraction of the unwanted URLs, and at least
    `min_examples` of them. Candidate itemsets of up to `max_tokens` come from FP-growth, or from
    Apriori if any URL has too many frequent tokens for FP-growth. Both consider all tokens. The
    candidates are then counted on all examples, and supersets of other rules are pruned.

    Null URLs and labels are ignored, and a URL with conflicting labels is treated as unwanted.
    """
    with scratch_scope(examples.sparkSession):
        labelled, num_unwanted = materialize_and_count(
            examples.select("url", "unwanted")
            .dropna()
            .groupBy("url")
            .agg(F.max("unwanted").alias("unwanted"))
            .select(
                F.md5("url").alias("example"),
                "unwanted",
                _extract_url_tokens().alias("tokens"),
            ),
            F.col("unwanted"),
        )
        min_count = max(min_examples, math.ceil(min_support * num_unwanted))
        candidates = _find_candidate_itemsets(
            labelled, min_count, min_confidence, max_tokens
        )
        matches = F.explode(_match_mined_rules(F.col("tokens"), candidates)).alias(
            "number"
        )
        match_counts = (
            labelled.select(matches, "unwanted")
            .groupBy("number")
            .agg(F.count_if("unwanted"), F.count("*"))
            .collect()
        )
    rules = [
        MinedRule(candidates[i], support, support / total)
        for i, support, total in match_counts
    ]
    confident = {
        rule.tokens: rule for rule in rules if rule.confidence >= min_confidence
    }
    minimal = [
        rule
        for rule in confident.values()
        if confident.keys().isdisjoint(_proper_subsets(rule.tokens))
    ]
    return sorted(
        minimal, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: Sequence[MinedRule],
) -> DataFrame:
    """Add each `url`'s `host` and `path`, its listed `rule`, its `mined_rule` and the `verdict`.

    The longest matching listed rule takes precedence, and ties resolve to block. If none matches,
    a URL is blocked if it matches a mined rule. The host follows the first `://` and is lowercased
    (ASCII only). A null URL, or one without `://`, has an empty host and path and is allowed.
    """
    host = ascii_lower(_extract_url_part("host"))
    path = _extract_url_part("path")
    rule_names = _nested_literal(
        [" ".join(rule.tokens) for rule in mined_rules], "array<string>"
    )
    indices = bind(
        _extract_url_tokens(),
        lambda tokens: _match_mined_rules(
            tokens, [rule.tokens for rule in mined_rules]
        ),
    )
    with_rules = pages.withColumns({"host": host, "path": path}).withColumns(
        {
            "rule": _longest_matching_rule(listed_rules),
            "mined_rule": F.get(rule_names, F.array_min(indices)),
        }
    )
    mined_verdict = F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    verdict = F.coalesce("rule.verdict", mined_verdict)
    return with_rules.withColumns({"rule": F.col("rule.name"), "verdict": verdict})


def _proper_subsets(tokens: tuple[str, ...]) -> list[tuple[str, ...]]:
    return [
        subset
        for size in range(1, len(tokens))
        for subset in combinations(tokens, size)
    ]


def _extract_url_part(name: str) -> Column:
    return F.regexp_extract(
        text_or_empty("url"), URL_PATTERN, URL_PARTS.index(name) + 1
    )


def _extract_url_tokens() -> Column:
    """Extract distinct alphabetic tokens, each prefixed with its URL part, as in `host:example`."""

    def tokenize_part(name: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(name)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))

    return F.array_distinct(F.concat(*map(tokenize_part, URL_PARTS)))


def _find_candidate_itemsets(
    labelled: DataFrame, min_count: int, min_confidence: float, max_tokens: int
) -> list[tuple[str, ...]]:
    """Find itemsets in at least `min_count` unwanted URLs, including all minimal confident ones."""
    occurrences = labelled.select(
        "example", "unwanted", F.explode("tokens").alias("token")
    )
    token_counts = occurrences.where("unwanted").groupBy("token").count()
    frequent_tokens = materialize(token_counts.where(F.col("count") >= min_count))
    baskets, num_unwanted = materialize_and_count(
        occurrences.join(frequent_tokens, "token")
        .groupBy("example", "unwanted")
        .agg(F.collect_list("token").alias("items"))
        .drop("example"),
        F.col("unwanted"),
    )
    if not num_unwanted:
        return []
    unwanted = baskets.where("unwanted")
    if unwanted.where(F.size("items") > SHORT_BASKET).isEmpty():
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / num_unwanted)
            .fit(unwanted)
            .freqItemsets
        )
    else:
        itemsets = _run_apriori(baskets, min_count, min_confidence, max_tokens)
    candidates = itemsets.where(F.size("items") <= max_tokens).select("items").collect()
    sort_keys = {
        token: (support, token) for token, support in frequent_tokens.collect()
    }
    return [tuple(sorted(items, key=sort_keys.get)) for (items,) in candidates]


def _run_apriori(
    baskets: DataFrame, min_count: int, min_confidence: float, max_tokens: int
) -> DataFrame:
    """Find confident itemsets by extending `items` one token at a time (Agrawal and Srikant, 1994).

    An itemset is not extended if it is infrequent, already meets `min_confidence`, or its last
    token excluded no URL, because no larger minimal rule can contain it.
    """
    count_exprs = F.count_if("unwanted").alias("hits"), F.count("*").alias("fits")
    distinct_baskets = baskets.groupBy(F.sort_array("items").alias("rest")).agg(
        *count_exprs
    )
    frontier = materialize(distinct_baskets).withColumns(
        {"items": F.array().cast("array<string>"), "fitted": F.lit(None).cast("bigint")}
    )
    is_confident = F.col("hits") / F.col("fits") >= min_confidence
    confident_itemsets = []
    for _ in range(max_tokens):
        extended = frontier.select("*", F.posexplode("rest").alias("at", "token"))
        extended = extended.withColumn("items", F.array_append("items", F.col("token")))
        itemset_counts = materialize(
            extended.groupBy("items", "fitted")
            .agg(F.sum("hits").alias("hits"), F.sum("fits").alias("fits"))
            .where(f"hits >= {min_count} AND NOT fits <=> fitted")
        )
        confident_itemsets.append(itemset_counts.where(is_confident).select("items"))
        to_extend = itemset_counts.where(~is_confident).select(
            "items", F.col("fits").alias("fitted")
        )
        extended = extended.withColumn(
            "rest", F.expr("slice(rest, at + 2, size(rest))")
        )
        frontier = extended.select("items", "rest", "hits", "fits").join(
            to_extend, "items"
        )
    return union_all(confident_itemsets)


def _match_mined_rules(tokens: Column, rules: Sequence[tuple[str, ...]]) -> Column:
    """Return the indices of the matching rules, using an inverted index on their first tokens."""
    entries = [
        {"key": key, "others": rest, "number": i}
        for i, (key, *rest) in enumerate(rules)
    ]
    candidates = _lookup_entries(tokens, entries, "others: array<string>, number: int")

    def is_match(rule: Column) -> Column:
        return F.forall(rule["others"], lambda token: F.array_contains(tokens, token))

    return F.filter(candidates, is_match)["number"]


def _longest_matching_rule(rules: Sequence[ListedRule]) -> Column:
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"unknown verdicts: {sorted(unknown)}")
    entries = [
        dict(
            length=len(host + path),
            verdict=verdict,
            name=host + path,
            path=path,
            key=host,
        )
        for verdict, host, path in rules
    ]
    max_depth = max((rule.host.count(".") for rule in rules), default=0) + 1
    domains = F.array(
        *(F.substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
    )
    candidates = _lookup_entries(
        domains, entries, "length: int, verdict: string, name: string, path: string"
    )
    return F.array_max(
        F.filter(candidates, lambda rule: F.col("path").startswith(rule["path"]))
    )


def _lookup_entries(keys: Column, entries: Sequence[dict], fields_ddl: str) -> Column:
    """Look up the entries for `keys` in a hash index, as a Spark map lookup is a linear scan."""
    buckets: list[list[dict]] = [[] for _ in range(len(entries) + 1)]
    for entry in entries:
        buckets[zlib.crc32(entry["key"].encode()) % len(buckets)].append(entry)
    index = _nested_literal(buckets, f"array<array<struct<{fields_ddl}, key: string>>>")

    def lookup_key(key: Column) -> Column:
        bucket = F.get(index, (F.crc32(key) % len(buckets)).cast("int"))
        return F.filter(bucket, lambda entry: entry["key"] == key)

    return F.flatten(F.transform(keys, lookup_key))


def _nested_literal(value: list, ddl: str) -> Column:
    """Build a nested literal from JSON, which Spark parses once during query planning."""
    return F.from_json(F.lit(json.dumps(value)), ddl)
