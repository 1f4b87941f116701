"""Very long texts and urls, made up, take time in proportion to their length."""

import time

from pyspark.sql import functions as F

from marketflow.llm.personal_data import SpanModel, candidate_spans
from marketflow.llm.url_rules import judge_urls


def test_spans_of_a_text_full_of_numbers():
    """Without trees no candidate is scored, so this times the search for overlaps alone."""
    text = "call 415 555 0100 or 10.0.0.1, " * 20_000
    known = [("ip", i * 31 + 21, i * 31 + 29) for i in range(20_000)]
    model = SpanModel({kind: [] for kind in ("email",)}, {"email": 2.0})
    start = time.process_time()
    list(candidate_spans(text))
    alone = time.process_time() - start
    assert model.added([text], [known]) == [[]]
    assert time.process_time() - start < 3 * alone + 2


def test_urls_with_many_folders_and_labels(spark):
    deep = "https://www.example.org/a/b/" + "c/" * 30_000
    wide = "https://" + "x." * 30_000 + "example.org/a/bc"
    pages = spark.createDataFrame([(1, deep), (2, wide), (3, "https://example.org/a"), (4, "http://org/a/b/"), (5, None), (6, "no url")], "page_id long, url string")
    rules = spark.createDataFrame([("example.org", "/a/b/", "block"), ("org", "/", "allow"), ("example.org", "/a/bc", "block"), (None, "/", "block")], "host string, path string, verdict string")
    found = {r.page_id: r.rule for r in judge_urls(pages, rules).collect()}
    assert found == {1: "example.org/a/b/", 2: "example.org/a/bc", 3: "org/", 4: "org/", 5: None, 6: None}


def test_no_pages_or_no_rules(spark):
    pages = spark.createDataFrame([(1, "https://example.org/")], "page_id long, url string").withColumn("rule", F.lit("clash"))
    rules = spark.createDataFrame([("org", "/", "block")], "host string, path string, verdict string")
    assert judge_urls(pages.limit(0), rules).collect() == []
    assert [(r.rule, r.verdict) for r in judge_urls(pages, rules.limit(0)).collect()] == [(None, "allow")]
