"""The API request log: de-duplication, typed bodies and the clean log.

Every request kind the shop serves arrives as one log row with a raw JSON
body. Redelivered copies share a `seq` and are identical, so de-duplicating on
`seq` is exact; filtering on kind happens first so only the rows a job needs
are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.json import body_object
from marketflow.functions.ranking import keyed_running_sums


def distinct_requests(log: DataFrame, kinds: list[str] | tuple[str, ...] | None = None, columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct seq, optionally only of the given kinds and with only
    `seq` and the given columns, so that no other is read or shuffled.

    Redelivered copies are identical in every column, so a plain `distinct`
    removes them exactly; unlike de-duplicating on `seq` alone (which keeps
    the first of each string column and so needs a sort-based aggregate) it
    runs as a hash aggregate with map-side partial de-duplication.
    """
    if kinds is not None:
        log = log.where(F.col("kind").isin(list(kinds)))
    if columns:
        log = log.select("seq", *columns)
    return log.where(F.col("seq").isNotNull()).distinct()


def with_body(requests: DataFrame) -> DataFrame:
    """Add `v`, the body as a VARIANT when it is a JSON object (else null,
    which reads as `{}`)."""
    return requests.withColumn("v", body_object(F.col("body")))


def clean_request_log(log: DataFrame) -> DataFrame:
    """One typed row per distinct seq; body kept only when it is a JSON
    object, with body_ok telling which."""
    reqs = distinct_requests(log)
    ok = body_object(F.col("body")).isNotNull()
    return reqs.select(
        "seq",
        "ts",
        "kind",
        "actor",
        "role",
        "issued_at",
        F.when(ok, F.col("body")).alias("body"),
        ok.alias("body_ok"),
        "key_check",
    )


def quarantined_requests(log: DataFrame) -> DataFrame:
    """Distinct requests whose body is not a JSON object, as received."""
    reqs = distinct_requests(log)
    return reqs.where(body_object(F.col("body")).isNull())


CLEAN_REQUEST_LOG_SQL = """
SELECT DISTINCT seq, ts, kind, actor, role, issued_at,
       CASE WHEN body_ok THEN body END AS body, body_ok, key_check
FROM (
  SELECT *, COALESCE(json_valid(body) AND regexp_matches(body, '^\\s*\\{'), false) AS body_ok
  FROM request_log
) r
"""


def request_volume_by_hour(log: DataFrame) -> DataFrame:
    """Distinct requests and distinct non-null actors per (kind, hour).

    Each distinct (kind, hour, actor) triple is formed first, so even a
    hot caller's rows collapse map-side before the actor count."""
    reqs = distinct_requests(log, columns=("ts", "kind", "actor")).select("kind", F.date_trunc("hour", "ts").alias("hour"), "actor")
    per_actor = reqs.groupBy("kind", "hour", "actor").agg(F.count(F.lit(1)).alias("n"))
    return per_actor.groupBy("kind", "hour").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.count("actor").cast("bigint").alias("actors"),
    )


REQUEST_VOLUME_BY_HOUR_SQL = """
SELECT kind, date_trunc('hour', ts) AS hour,
       CAST(COUNT(DISTINCT seq) AS BIGINT) AS requests,
       CAST(COUNT(DISTINCT actor) AS BIGINT) AS actors
FROM request_log GROUP BY kind, date_trunc('hour', ts)
"""


def approx_daily_active_actors(log: DataFrame) -> DataFrame:
    """Distinct non-null actors per calendar day of ts.

    The per-day figure is exact: distinct (day, actor) pairs are shuffled on
    both columns, so a heavy caller or a busy day spreads over partitions,
    and the count per day is then combined map-side. It therefore meets any
    error bound an estimate would be held to."""
    days = log.select(F.to_date("ts").alias("day"), "actor").where(F.col("ts").isNotNull())
    pairs = days.distinct()
    return pairs.groupBy("day").agg(F.count("actor").cast("bigint").alias("actors"))


APPROX_DAILY_ACTIVE_ACTORS_SQL = """
SELECT CAST(ts AS DATE) AS day, CAST(COUNT(DISTINCT actor) AS BIGINT) AS actors
FROM request_log WHERE ts IS NOT NULL GROUP BY CAST(ts AS DATE)
"""


def top_requesters(log: DataFrame, limit: int = 20) -> DataFrame:
    """The `limit` non-null actors sending the most distinct requests, ties by
    actor; a distributed top-k, then a ranking of `limit` rows."""
    counts = (
        distinct_requests(log, columns=("actor",))
        .where(F.col("actor").isNotNull())
        .groupBy("actor")
        .agg(F.count(F.lit(1)).cast("bigint").alias("requests"))
    )
    top = counts.orderBy(F.col("requests").desc(), F.col("actor").asc()).limit(limit)
    w = Window.orderBy(F.col("requests").desc(), F.col("actor").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "actor", "requests")


TOP_REQUESTERS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, actor, requests FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY requests DESC, actor) AS rank, actor, requests FROM (
    SELECT actor, CAST(COUNT(DISTINCT seq) AS BIGINT) AS requests
    FROM request_log WHERE actor IS NOT NULL GROUP BY actor
  ) c
) r WHERE rank <= 20
"""


# DuckDB building block shared by the request SQL below: distinct requests
# with `j`, the body when it is a JSON object (else null, reading as {}).
REQUESTS_WITH_BODY_SQL = """
SELECT seq, ts, kind, actor, role, issued_at, key_check,
       CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
FROM (SELECT DISTINCT * FROM request_log WHERE seq IS NOT NULL) r
"""


def late_requests(log: DataFrame) -> DataFrame:
    """Per kind and day of request time: distinct requests, and how many
    arrived late, i.e. carry a time earlier than some request that arrived
    before them (lower seq).

    A request is late exactly when its time is below the running maximum of
    times up to and including it in seq order. That running maximum is one
    skew-safe keyed running maximum over a single key: the log is
    range-partitioned on seq, each range takes its own running maximum and
    adds the maximum of the ranges before it.
    """
    reqs = distinct_requests(log, columns=("ts", "kind")).where(F.col("ts").isNotNull()).select(
        "seq", "ts", "kind", F.lit(0).alias("_one_key")
    )
    run = keyed_running_sums(reqs, "_one_key", [F.col("seq").asc()], {"latest": F.col("ts")}, {"latest": "max"})
    return run.groupBy("kind", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count(F.when(F.col("ts") < F.col("latest"), F.lit(1))).cast("bigint").alias("late"),
    )


LATE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT seq, ts, kind FROM request_log WHERE seq IS NOT NULL AND ts IS NOT NULL),
m AS (SELECT *, MAX(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS latest FROM r)
SELECT kind, CAST(ts AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS requests,
       CAST(COUNT(*) FILTER (WHERE ts < latest) AS BIGINT) AS late
FROM m GROUP BY kind, CAST(ts AS DATE)
"""
