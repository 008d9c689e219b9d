"""Tests for URL filtering against a brute-force reference that evaluates every rule on every URL."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import InputError
from shelfcast.llm import queries, url_filter
from shelfcast.llm.url_filter import drop_blocked, evaluate_urls, create_rule_table
from tests.llm.corpus import sort_rows, pages, read_sample_rows

TIED_RULES = [
    ("allow", "b.c", "/"),
    ("block", "b.c", "/"),
    ("block", "a.org", ""),
    ("block", "org", "/é"),
]
RULES = [*queries.URL_RULES, *TIED_RULES]
HOSTS = [
    "net",
    "EXAMPLE.Net",
    "a.example.net",
    "myexample.net",
    "example.com",
    "x.net:80",
    "a.org",
    "b.c",
    "É.org",
    "",
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/1",
    "/EN/",
    "/de/?x=/en/",
    "/fr/#top",
    "?/fr/",
    "/été",
    "/a://b.c/",
]
EDGE_CASE_URLS = [
    None,
    None,
    "",
    "example.net/en/",
    "://",
    "http://" + "a." * 3000 + "net/" + "x/" * 3000,
    "a://net/\nb",
]


def verdict(url, rules):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (len(suffix + prefix), action, len(suffix), suffix + prefix)
        for action, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    _, action, _, rule = max(matching_rules, default=(0, "allow", 0, None))
    return host, path, rule, action


@pytest.fixture(scope="module")
def rows():
    urls = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
    return [
        *((n, url, None) for n, url in enumerate(urls)),
        (1, urls[1], None),
        *((None, url, "") for url in EDGE_CASE_URLS),
    ]


def test_sample_verdicts_match_reference_without_python_udfs(spark, medium_data):
    verdicts_df = queries.url_verdicts(spark, medium_data)
    expected = [
        (page_id, *verdict(url, queries.URL_RULES))
        for page_id, url in read_sample_rows(medium_data, "pages", "page_id", "url")
    ]
    assert sort_rows(verdicts_df) == sort_rows(expected)
    assert not re.search(
        "Python|Arrow|Pandas|RDD|html",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_handles_edge_cases_when_all_hash_prefixes_collide(
    spark, rows, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(url_filter, "_prefix", lambda digest: F.substring(digest, 1, 0))
    verdicts_df = evaluate_urls(pages(spark, rows), create_rule_table(spark, RULES))
    assert sort_rows(verdicts_df) == sort_rows(
        (page_id, url, *verdict(url, RULES)) for page_id, url, _ in rows
    )


def test_blocked_pages_are_dropped(spark, rows):
    pages_df = pages(spark, rows)
    allowed_df = drop_blocked(pages_df, create_rule_table(spark, RULES))
    assert allowed_df.columns == pages_df.columns
    expected = [row for row in rows if verdict(row[1], RULES)[-1] == "allow"]
    assert sort_rows(allowed_df.select("page_id", "url", "html")) == sort_rows(expected)


def test_handles_empty_inputs_and_rejects_malformed_rules(spark):
    rules_df = create_rule_table(spark, RULES)
    pages_df = pages(spark, [(1, "http://a.net/", None)])
    assert evaluate_urls(pages(spark, []), rules_df).collect() == []
    assert evaluate_urls(pages_df, rules_df.limit(0), default="block").select(
        "rule", "verdict"
    ).collect() == [(None, "block")]
    with pytest.raises(InputError, match="verdict"):
        evaluate_urls(pages_df, create_rule_table(spark, [("deny", "net", "/")]))
