"""Many search terms at once: an index of the letter pieces in names leads each term to the few
names that it may match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.json import json_string
from marketflow.session import materialize
from marketflow.sources.requests import distinct_requests, with_body

PIECE = 3


def term_pattern(term: Column) -> Column:
    """The LIKE pattern, in lower case, of names that contain a search term. LIKE takes a backslash
    only before '%', '_' and itself, so others go, and one at the end is doubled."""
    plain = F.regexp_replace(term, r"(?s)(\\[%_\\])|\\(.)|(\\)\z", "$1$2$3$3")
    return F.lower(F.concat(F.lit("%"), plain, F.lit("%")))


def _pieces(text: Column, size: int) -> Column:
    """All runs of `size` letters in a text."""
    starts = F.sequence(F.lit(1), F.length(text) - size + 1)
    return F.when(F.length(text) >= size, F.transform(starts, lambda i: F.substring(text, i, F.lit(size)))).otherwise(F.array().cast("array<string>"))


def _term_pieces(pattern: Column) -> Column:
    """Pieces that every name of a pattern has: those of PIECE letters, else the longest run between
    wildcards, which is shorter, else the empty piece, which all names have."""
    runs = F.transform(F.regexp_extract_all(pattern, F.lit(r"(?s)((?:\\.|[^%_\\])+)"), 1), lambda r: F.regexp_replace(r, r"(?s)\\(.)", "$1"))
    long = F.flatten(F.transform(runs, lambda r: _pieces(r, PIECE)))
    longest = F.reduce(runs, F.lit(""), lambda a, b: F.when(F.length(b) > F.length(a), b).otherwise(a))
    return F.when(F.size(long) > 0, F.array_distinct(long)).otherwise(F.array(longest))


def match_terms(terms: DataFrame, names: DataFrame) -> DataFrame:
    """(term, id) for each of `terms` (term) and each of `names` (id, name) that contains it, ignoring
    case. '%' and '_' are wildcards, a backslash makes the next letter plain.

    Names are indexed by their pieces of up to PIECE letters, but only by those that terms ask
    for. A term is compared with the names that have its rarest piece.
    """
    asked = terms.select("term", term_pattern(F.col("term")).alias("pattern"))
    asked = asked.select("term", "pattern", F.explode(_term_pieces(F.col("pattern"))).alias("piece"))
    name = F.lower("name")
    every = F.array_distinct(F.concat(F.array(F.lit("")), *(_pieces(name, size) for size in range(1, PIECE + 1))))
    index = names.select("id", name.alias("lowered"), F.explode(every).alias("piece"))
    index = materialize(index.join(asked.select("piece").distinct(), "piece", "left_semi"))
    counts = index.groupBy("piece").agg(F.count("*").alias("names"))
    # A piece that no name has is the rarest: its term finds nothing.
    rarity = F.struct(F.coalesce("names", F.lit(0)), "piece")
    rarest = asked.join(counts, "piece", "left").groupBy("term", "pattern").agg(F.min_by("piece", rarity).alias("piece"))
    return rarest.join(index, "piece").where(F.expr("lowered like pattern escape '\\\\'")).select("term", "id")


def asked_searches(log: DataFrame) -> DataFrame:
    """(name_term, category_term, searches) of the logged search requests."""
    bodies = with_body(distinct_requests(log, ["search"], columns=("body",)))
    term = lambda key: F.coalesce(json_string(F.col("v"), key), F.lit(""))
    return bodies.groupBy(term("name").alias("name_term"), term("category").alias("category_term")).agg(F.count("*").alias("searches"))


def search_report(log: DataFrame, products: DataFrame, product_categories: DataFrame, categories: DataFrame) -> DataFrame:
    """Each pair of terms that customers searched for, how often, and how many products and
    categories it finds; 0 if none. An empty category term also finds products without one."""
    asked = materialize(asked_searches(log))
    terms = lambda column: asked.select(F.col(column).alias("term")).distinct()
    found = materialize(match_terms(terms("name_term"), products.select(F.col("product_id").alias("id"), "name"))).toDF("name_term", "product_id")
    matched = match_terms(terms("category_term"), categories.select(F.col("category_id").alias("id"), "name")).toDF("category_term", "category_id")
    links = product_categories.select("product_id", "category_id").distinct()
    # Links of each name term first: the pairs of terms meet no more rows than they find.
    linked = found.join(links, "product_id").join(matched, "category_id").join(asked.select("name_term", "category_term"), ["name_term", "category_term"])
    pair = ["name_term", "category_term"]
    in_category = linked.select(*pair, "product_id").distinct().groupBy(*pair).agg(F.count("*").alias("in_category"))
    held = linked.select(*pair, "category_id").distinct().groupBy(*pair).agg(F.count("*").alias("categories"))
    anywhere = found.groupBy("name_term").agg(F.count("*").alias("anywhere"))
    products_found = F.when(F.col("category_term") == "", F.col("anywhere")).otherwise(F.col("in_category"))
    joined = asked.join(anywhere, "name_term", "left").join(in_category, pair, "left").join(held, pair, "left")
    return joined.select(*pair, "searches", F.coalesce(products_found, F.lit(0)).alias("products"), F.coalesce("categories", F.lit(0)).alias("categories"))
