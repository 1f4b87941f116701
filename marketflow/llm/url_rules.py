"""Allow and block rules for URLs: hashed host suffixes and path prefixes, joined to the rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hexadecimal digits of a digest that the join compares; matches are confirmed on whole digests.
SHORT_DIGITS = 8
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _folder(path: Column) -> Column:
    """A path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def _expressions(host: Column, path: Column, labels_deep: int, folders_deep: int) -> Column:
    """Every suffix of the host that begins at a label, with every folder that the path is in, as
    far as `labels_deep` labels and `folders_deep` slashes go."""
    labels, steps = F.split(host, r"\."), F.split(path, "/", folders_deep + 1)
    hosts = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - labels_deep + 1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    folders = F.transform(
        F.sequence(F.lit(0), F.size(steps) - 1),
        lambda k: F.when(k == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(steps, F.lit(1), k), "/"), F.lit("/"))),
    )
    return F.flatten(F.transform(hosts, lambda h: F.transform(folders, lambda p: F.concat_ws("\n", h, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", default: str = "allow") -> DataFrame:
    """(id, host, path, rule, verdict) of each row of `pages`.

    `rules` has columns host, path and verdict. A rule fits its host and all subdomains, for
    paths that start with its own. Of several that fit, the one with the most characters
    decides; of equal ones, the one that sorts last, so block before allow. Without a rule the
    verdict is `default`. A null url, or one without ://, has an empty host and path. Rules
    with a null host or path fit nothing. Repeated rows each return a row.

    Different urls are judged once. Each is expanded into host suffixes and folders, whose short
    digests are joined to those of the rules; whole digests and the rest of the path confirm. No
    url is expanded deeper than the deepest rule, so a very long one costs no more than others.
    """
    slashes, dots = (F.coalesce(F.max(F.length(c) - F.length(F.replace(c, F.lit(mark)))), F.lit(0)) for c, mark in (("path", "/"), ("host", ".")))
    folders_deep, dots_deep = rules.agg(slashes, dots).first()
    located = pages.select(F.col(id_column).alias("id"), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    digest = F.sha2("expression", 256)
    wanted = (
        located.select("host", "path").distinct()
        .withColumn("expression", F.explode(F.array_distinct(_expressions(F.col("host"), F.col("path"), dots_deep + 1, folders_deep))))
        .select("host", "path", digest.alias("digest"))
        .withColumn("short", F.substring("digest", 1, SHORT_DIGITS))
    )
    held = (
        rules.where("host is not null and path is not null")
        .select(F.translate("host", _UPPER, _LOWER).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"))
        .withColumn("expression", F.concat_ws("\n", "rule_host", _folder(F.col("rule_path"))))
        .withColumn("rule_digest", digest)
        .withColumn("short", F.substring("rule_digest", 1, SHORT_DIGITS))
        .drop("expression")
    )
    rule = F.concat("rule_host", "rule_path")
    decided = (
        wanted.join(held, "short")
        .where((F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length(rule).alias("length"), F.col("rule_verdict").alias("verdict"), rule.alias("rule"))).alias("best"))
    )
    return located.join(decided, ["host", "path"], "left").select(
        F.col("id").alias(id_column), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
