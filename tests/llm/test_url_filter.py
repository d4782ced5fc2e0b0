"""Tests for URL rules, URL canonicalization and the blocked Bloom filter. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_preserves_columns, documents
from tests.samples import create_string_df
from tieout.llm.url_filter import (
    ALLOW,
    BLOCK,
    BlockedBloomFilter,
    Rule,
    canonical_url,
    classify_urls,
)

PAGES_SCHEMA = "page_id long, url string"
RULES = [
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(ALLOW, "a.net", "/"),
    Rule(BLOCK, "net", "/ab"),
]


def test_rules_override_blocklist_and_malformed_urls_are_allowed(spark):
    long_path = "/" + "x" * 1_000_000
    expected = [
        (None, "", "", None, ALLOW, False),
        ("", "", "", None, ALLOW, False),
        ("bad.com/x", "", "", None, ALLOW, False),
        ("http://example.org", "example.org", "", None, ALLOW, False),
        (
            "http://WWW.Example.ORG/es/1?a=/b#c",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
            False,
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW, False),
        ("http://É.org:80/ES/\n", "É.org:80", "/ES/\n", None, ALLOW, False),
        ("x?://org/://y", "org", "/://y", "org/", ALLOW, False),
        ("http://a.net/abc", "a.net", "/abc", "net/ab", BLOCK, False),
        ("https://m.bad.com/x/?utm_source=feed", "m.bad.com", "/x/", None, BLOCK, True),
        ("http://bad.com/x?page=2", "bad.com", "/x", None, ALLOW, False),
        ("http://bad.org/x", "bad.org", "/x", "org/", ALLOW, True),
        (f"http://bad.com{long_path}", "bad.com", long_path, None, ALLOW, False),
    ] * 2
    pages = documents(spark, [(None, row[0]) for row in expected], PAGES_SCHEMA)
    blocklist = documents(
        spark,
        enumerate(
            ["http://bad.com/x", "http://bad.com/x", "http://bad.org/x", None, ""]
        ),
        PAGES_SCHEMA,
    )
    classified = classify_urls(pages, RULES, blocklist)
    assert_preserves_columns(classified, pages, "judgement")
    assert_same_rows(classified.select("url", "judgement.*"), expected)


def test_handles_empty_pages_rules_and_blocklist(spark):
    pages = documents(spark, [(1, "http://a.com/")], PAGES_SCHEMA)
    assert classify_urls(pages, [], pages.limit(0)).first().judgement == (
        "a.com",
        "/",
        None,
        ALLOW,
        False,
    )
    assert classify_urls(pages.limit(0), RULES, pages).collect() == []


def test_canonicalizes_url_variants(spark):
    expected = [
        (
            "HTTPS://user@WWW.Example.com.:443/A/?b=2&utm_medium=x&a=1&ref#top",
            "example.com/A?a=1&b=2",
        ),
        ("http://example.com", "example.com"),
        ("http://m.com:8080/?referrer=1", "m.com:8080?referrer=1"),
        ("file:///etc", None),
    ]
    urls = create_string_df(spark, [row[:1] for row in expected], ["url"])
    assert_same_rows(urls.select("url", canonical_url(F.col("url"))), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values = spark.range(100_000).selectExpr(
        "id < 5000 as member", "string(id) as value"
    )
    probed = BlockedBloomFilter(values.filter("member"), "value").probe(
        values, "value", "possible"
    )
    positive_counts = dict(
        probed.filter("possible").groupBy("member").count().collect()
    )
    assert positive_counts[True] == 5000 and positive_counts.get(False, 0) < 300


@pytest.mark.usefixtures("as_if_large")
def test_exact_hash_join_removes_false_positives_of_saturated_bloom_filter(spark):
    pages = spark.range(3000).selectExpr(
        "id", "concat('http://a.com/', if(id % 3 = 0, 0, id)) as url"
    )
    classified = classify_urls(pages, [], pages.filter("id < 1000"), most_blocks=1)
    assert (
        "ShuffledHashJoin" in classified._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(
        classified.select("id", "judgement.listed"),
        [(n, n < 1000 or n % 3 == 0) for n in range(3000)],
    )
