"""Test URL filtering. All URLs are synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col

from tallylake.llm.url_filter import BlockedBloomFilter, UrlRule, classify_urls
from tests.llm.corpus import create_padded_df, add_conflicting_columns

PAGE_SCHEMA = "page_id long, url string"
RULES = [
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
]
LISTED_URLS = [
    "http://example.org/ad?a=1&b=2",
    "http://example.org/ad?b=2&a=1",
    "http://example.com/ad",
    None,
    "junk",
]
CASES = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "junk": ("", "", None, "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.com/ad": ("example.com", "/ad", "com/", "allow"),
    "x://A.Example.COM/en/Ä#/de/": (
        "a.example.com",
        "/en/Ä",
        "example.com/en/",
        "block",
    ),
    "://m.www.example.com/en/?u=a://b": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://É.telecom/a\nb": ("É.telecom", "/a\nb", None, "allow"),
    "https://WWW.example.org:443/ad/?utm_source=x&b=2&a=1#top": (
        "www.example.org:443",
        "/ad/",
        None,
        "block",
    ),
    "https://example.org/ad?a=1": ("example.org", "/ad", None, "allow"),
    "https://example.org/"
    + "long/" * 50_000: ("example.org", "/" + "long/" * 50_000, None, "allow"),
}


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    pages = create_padded_df(
        spark, PAGE_SCHEMA, [*enumerate(CASES), *((None, url) for url in CASES)]
    )
    pages = add_conflicting_columns(
        pages, "host", "key", "block", "words", "listed", "verdict"
    )
    classified_df = classify_urls(
        pages, create_padded_df(spark, "url string", zip(LISTED_URLS)), RULES
    )
    rows = classified_df.collect()
    assert len(rows) == 2 * len(CASES) and {row.block for row in rows} == {"in the way"}
    assert {
        (row.url, (row.host, row.path, row.rule, row.verdict)) for row in rows
    } == set(CASES.items())
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and not re.search(
        "Python|Cartesian|NestedLoop", plan
    )


@pytest.fixture(scope="module")
def many(spark):
    return spark.range(20_000).selectExpr(
        "id AS page_id", "'http://example.org/' || id AS url"
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(many):
    bloom = BlockedBloomFilter.of(
        many.filter("page_id < 3200").selectExpr("url AS key"), blocks=100
    )
    candidate_ids = {
        row.page_id
        for row in bloom.probe(many, col("url"), "maybe").filter("maybe").collect()
    }
    assert set(range(3200)) <= candidate_ids and len(candidate_ids) < 3200 + 60


@pytest.mark.parametrize("listed", [0, 5000])
def test_empty_or_saturated_bloom_filter_does_not_affect_classification(many, listed):
    classified_df = classify_urls(
        many, many.filter(f"page_id < {listed}"), max_blocks=1
    ).select("page_id", "verdict")
    assert sorted(map(tuple, classified_df.collect())) == [
        (n, "block" if n < listed else "allow") for n in range(20_000)
    ]
