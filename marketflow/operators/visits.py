"""Visits: a caller's requests between two breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.sources.requests import distinct_requests


def customer_sessions(log: DataFrame) -> DataFrame:
    """One row per visit of a caller: it ends when an hour or more passes without a request.

    Requests of one clock hour are less than an hour apart and so belong to one visit. They are
    added up first; a caller then has a row for each hour, however busy it was, and only those
    rows are put in order.
    """
    requests = distinct_requests(log, columns=("ts", "kind", "actor")).where("actor is not null and ts is not null")
    of_kind = lambda kind: F.count(F.when(F.col("kind") == kind, 1))
    counts = {"requests": F.count("*"), "searches": of_kind("search"), "orders": of_kind("order"), "payments": of_kind("pay")}
    hours = requests.groupBy("actor", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), *(c.alias(n) for n, c in counts.items())
    )
    in_order = Window.partitionBy("actor").orderBy("hour")
    before = F.lag("ended_at").over(in_order)
    new = before.isNull() | (F.col("started_at") >= before + F.expr("interval 1 hour"))
    visits = hours.withColumn("new", new.cast("int")).withColumn("visit", F.sum("new").over(in_order))
    return (
        visits.groupBy("actor", "visit")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *(F.sum(n).alias(n) for n in counts))
        .drop("visit")
    )


CUSTOMER_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT seq, ts, kind, actor FROM request_log WHERE seq IS NOT NULL AND actor IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, LAG(ts) OVER (PARTITION BY actor ORDER BY ts, seq) AS before FROM r),
v AS (
  SELECT *, SUM(CASE WHEN before IS NULL OR ts - before >= INTERVAL 1 HOUR THEN 1 ELSE 0 END)
    OVER (PARTITION BY actor ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS visit
  FROM g
)
SELECT actor, MIN(ts) AS started_at, MAX(ts) AS ended_at, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE kind = 'search') AS searches, COUNT(*) FILTER (WHERE kind = 'order') AS orders,
       COUNT(*) FILTER (WHERE kind = 'pay') AS payments
FROM v GROUP BY actor, visit
"""
