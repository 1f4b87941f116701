import pytest

import model
from marketflow.sources import requests

SCALES = ["sf0.001", "odd", "sf0.01"]


def test_email_rule_cases(spark):
    from pyspark.sql import functions as F
    from marketflow.functions.text import is_valid_email

    # Made-up addresses exercising each part of the rule.
    cases = {
        "ab@x.io": True, "a.b@x.io": True, "a_b@x.com": True, "a@x.io": False, "a..b@x.io": False,
        ".ab@x.io": False, "ab@x.i": False, "ab@x.info": False, "AB@x.io": False, "ab@é.io": True,
        "ab@x.io\n": False, " ab@x.io": False, "ab@x.y.io": False, "ab@@x.io": False, "": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "e string")
    got = {r.e: r.ok for r in df.select("e", is_valid_email(F.col("e")).alias("ok")).collect()}
    assert got == cases
    assert all(model.valid_email(k) == v for k, v in cases.items())
