"""Odd but valid input of the raw log and of uploaded files."""

import json

from conftest import rows
from marketflow.functions.text import csv_fields
from marketflow.plans import reports
from marketflow.sources.requests import request_volume_by_hour
from conftest import scale_dir

LOG = "seq BIGINT, ts TIMESTAMP_NTZ, kind STRING, actor STRING, role STRING, issued_at TIMESTAMP_NTZ, body STRING, key_check STRING"


def test_very_long_quoted_field(spark):
    # A made-up line whose first field is far longer than any real one.
    long = "a,\"\"b" * 25_000
    df = rows(spark, "line STRING", [(f'"{long}",x,1',)])
    assert df.select(csv_fields(df.line).alias("f")).first().f == [long.replace('""', '"'), "x", "1"]


def test_counting_requests_reads_no_bodies(spark):
    log = spark.read.parquet(f"{scale_dir('sf0.001')}/request_log.parquet")
    plan = request_volume_by_hour(log)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "body" not in plan


def test_exported_documents_hold_three_keys(spark):
    documents = reports.export_statistics_json(spark, scale_dir("sf0.001")).collect()
    assert documents and all(set(json.loads(r.doc)) == {"name", "sold", "waiting"} for r in documents)
