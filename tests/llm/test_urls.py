from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, format_string, lit

from coppice.llm import queries, urls
from tests.llm.corpora import collect_by_id, make_df

PAGES_SCHEMA = "page_id bigint, url string"


def reference_match_url(url: str | None) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(rule_host + rule_path), rule_host + rule_path, verdict)
        for verdict, rule_host, rule_path in queries.URL_RULES
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *max(matching_rules, default=(0, None, None))[1:]


def test_longest_matching_rule_takes_precedence(spark):
    page_urls = [
        "http://a.net/",
        "http://a.net",
        "x://NET/",
        "http://internet/",
        "http://a.net:80/",
    ]
    page_urls += [
        "http://Sub.Example.NET/en/x?y#z",
        "http://example.net/EN/",
        "http://example.net/en",
    ]
    page_urls += [
        "http://myexample.net/en/",
        "http://b.example.com/de/",
        "http://É.org/fr/a/b",
    ]
    page_urls += [
        "http://a.org?/fr/",
        "a.net/x",
        "",
        None,
        "://",
        "a://b://c.net/",
        "http://.net/\n",
    ]
    page_urls += ["http://" + "a." * 5_000 + "net" + "/b" * 5_000]
    pages = make_df(spark, list(enumerate(page_urls)), PAGES_SCHEMA)
    actual = collect_by_id(
        urls.filter_urls(pages, urls.build_rule_entries(spark, queries.URL_RULES)),
        "page_id",
    )
    for page_id, url in enumerate(page_urls):
        *expected, verdict = reference_match_url(url)
        row = actual[page_id]
        assert [row.host, row.path, row.rule, row.verdict] == [
            *expected,
            verdict or "allow",
        ]


@pytest.mark.parametrize("bits_per_entry", [16, 0.01])
def test_blocklist_matching_is_exact_regardless_of_bloom_filter_saturation(
    spark, bits_per_entry
):
    pages = spark.range(2_000).select(
        "id", format_string("http://h.com/%d?b&a", "id").alias("url")
    )
    non_canonical_url = format_string(
        "HTTPS://me@WWW.H.com:443//%d/?a&utm_source=x&b#top", "id"
    )
    entries = urls.build_url_entries(
        pages.filter("id % 3 = 0").withColumn("url", non_canonical_url)
    )
    result_df = urls.filter_urls(pages, entries, bits_per_entry=bits_per_entry)
    assert sorted(
        row.id for row in result_df.filter("verdict = 'block'").collect()
    ) == [*range(0, 2_000, 3)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(40_000).select("id", col("id").cast("string").alias("entry"))
    candidates_df = urls.probe_bloom_filter(
        keys, urls.build_bloom_filter(keys.filter("id < 4000"), 250), 250
    )
    assert candidates_df.filter("id < 4000").count() == 4_000
    assert candidates_df.filter("id >= 4000").count() < 200


def test_query_matches_reference_without_python_udfs(spark, medium_dir):
    result_df = queries.url_verdicts(spark, medium_dir)
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
    actual = collect_by_id(result_df, "page_id")
    for page in queries.read(spark, medium_dir, "pages").collect():
        *expected, verdict = reference_match_url(page.url)
        row = actual[page.page_id]
        assert row[1:5] == (*expected, verdict or ("block" if row.listed else "allow"))


def test_handles_edge_case_rows_rule_ties_and_column_name_collisions(spark):
    rows = [(None, "http://a.org/x"), (1, "http://a.org/x"), (1, "http://a.org/x")]
    pages = make_df(spark, rows, PAGES_SCHEMA).withColumns(
        {"Verdict": lit(0), "entry.x": lit(7)}
    )
    entries = urls.build_rule_entries(
        spark, [("allow", "org", "/"), ("block", "ORG", "/")]
    )
    actual = urls.filter_urls(pages, entries).collect()
    assert [(row.verdict, row["entry.x"]) for row in actual] == [("block", 7)] * 3


def test_handles_empty_pages_and_rules(spark):
    empty_entries = urls.build_rule_entries(spark, [])
    assert (
        urls.filter_urls(make_df(spark, [], PAGES_SCHEMA), empty_entries).collect()
        == []
    )
    assert (
        urls.filter_urls(make_df(spark, [(1, "a://b/")], PAGES_SCHEMA), empty_entries)
        .first()
        .verdict
        == "allow"
    )
