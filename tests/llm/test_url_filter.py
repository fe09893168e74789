"""Test URL filtering. All hostnames are fictitious."""

import re
from random import Random

import pyarrow as pa

from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from titlemart.llm.queries import SITE_RULES
from titlemart.llm.url_filter import SiteRule, TermBlocklist, classify_urls
from titlemart.operators.sets import create_literal_df


def make_pages(spark, urls):
    return with_conflicting_columns(
        create_literal_df(spark, zip(urls), "url string"), "HOST", "rule", "record"
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://WWW.Example.com/en/casino?x#y",
            "www.example.com",
            "/en/casino",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("ftp://net/es/a\nb", "net", "/es/a\nb", "net/es/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        ("http://casino.com?u=http://a.net/fr/", "casino.com", "", None, "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(
        make_pages(spark, [row[0] for row in expected]), SITE_RULES
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict").collect(),
        expected,
    )
    assert classified_df.first().record == "extra"


def test_blocks_urls_with_one_strict_term_or_multiple_soft_terms(spark):
    expected = {
        "http://best-casino777.test/": "block",
        "http://a.test/%43asino": "block",
        "http://occasino.test/essex-middlesex": "allow",
        "http://cheap-pills.test/": "block",
        "http://pills.test/pills/pills": "allow",
        "http://a.test/free-hot-soup": "allow",
        "http://a.test/free-hot-girls": "block",
        "http://a.test/" + "x/" * 500_000 + "viagra": "block",
    }
    assert (
        dict(
            classify_urls(make_pages(spark, expected))
            .select("url", "verdict")
            .collect()
        )
        == expected
    )


def test_overlapping_term_detection_matches_per_term_regex():
    blocklist = TermBlocklist(["ab", "b-a"], {"a": 1, "aba": 1, "ab-ab": 1})
    urls = ["".join(Random(seed).choices("ab-1é", k=seed % 15)) for seed in range(2000)]
    terms = sorted([*blocklist.strict, *blocklist.soft])
    expected = [
        [t for t in terms if re.search(f"(?<![abé]){t}(?![abé])", url)] for url in urls
    ]
    assert blocklist.hits(pa.array(urls)).field("terms").to_pylist() == expected


def test_tied_rules_resolve_to_block_and_empty_inputs_are_accepted(spark):
    tied_rules = [SiteRule("allow", "a.test", "/"), SiteRule("block", "a.test", "/")]
    pages_df = make_pages(spark, ["http://a.test/", "http://casino.test/"]).coalesce(1)
    rules_only_df = classify_urls(pages_df, tied_rules, TermBlocklist((), {}))
    assert [row.verdict for row in rules_only_df.collect()] == ["block", "allow"]
    assert classify_urls(make_pages(spark, [])).collect() == []
