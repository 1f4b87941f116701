"""How far the sources of a language differ in their words: chi-square distances between term
shares, by a row-wise sparse product."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.llm.shingles import text_pieces
from marketflow.llm.words import find_words
from marketflow.session import materialize

# Documents of its language that a term is in, at least, and terms that are listed for a source.
MIN_DOCUMENTS, TOP_TERMS = 3, 200
# Shares are whole numbers of this part.
PARTS = 1_000_000_000
# Terms are runs of ASCII letters and of all characters beyond ASCII.
_TERMS = np.arange(256, dtype=np.uint8)
_TERMS[:128] = 32
_TERMS[97:123] = _TERMS[65:91] = np.arange(97, 123)
# Entries of one product that are made at once.
TOGETHER = 1 << 20


def share(count, total, divide):
    """1 + floor(PARTS * (count + 1) / total) in 64 bits, digit group by digit group, so that no
    product overflows. `divide` divides two whole numbers and drops the rest."""
    rest, quotient = count + 1, 0
    for _ in range(3):
        rest = rest * 1000
        quotient = quotient * 1000 + divide(rest, total)
        rest = rest % total
    return quotient + 1


def _column_share(count: Column, total: Column) -> Column:
    # `div` keeps whole numbers exact, which a plain division in SQL does not.
    return share(count, total, lambda a, b: F.call_function("div", a, b))


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_pieces(batches, "text", 4 << 20):
        index: dict[tuple[str, str], int] = {}
        group = np.array([index.setdefault(k, len(index)) for k in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())])
        words = find_words(batch.column("text").to_pylist(), _TERMS)
        _, first, kind = np.unique(words.hashes, return_index=True, return_inverse=True)
        kinds = max(1, len(first))
        found, times = np.unique(words.texts() * kinds + kind, return_counts=True)
        found, at = np.unique(group[found // kinds] * kinds + found % kinds, return_inverse=True)
        names = list(zip(*index))
        yield pa.RecordBatch.from_arrays(
            [
                *(pa.array(n, pa.string()).take(pa.array(found // kinds)) for n in names),
                pa.array(words.spelt(first), pa.binary()).cast(pa.string()).take(pa.array(found % kinds)),
                pa.array(np.bincount(at, minlength=len(found))),
                pa.array(np.bincount(at, times, len(found)).astype(np.int64)),
            ],
            ["lang", "source", "term", "documents", "count"],
        )


def kept_terms(documents: DataFrame, least: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, term, postings) of each term in at least `least` documents of its language, with
    how often each source has it. `documents` has lang, source and text, without nulls."""
    counts = documents.mapInArrow(_term_counts, "lang string, source string, term string, documents long, count long")
    # Summed by source first: the commonest words then have one row for each source.
    by_source = counts.groupBy("lang", "term", "source").agg(F.sum("documents").alias("documents"), F.sum("count").alias("count"))
    terms = by_source.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "count")).alias("postings"))
    return terms.where(F.col("documents") >= least).select("lang", "term", "postings")


class PeerSums:
    """For the sources of one language, sums of distances of each to each other over some terms,
    less what they would be if no source had any of the terms."""

    def __init__(self, sources: list[str], totals: np.ndarray):
        """`totals` has what each source's shares are parts of: its terms' count and their number."""
        self.place = {s: i for i, s in enumerate(sources)}
        self.totals = totals
        self.zero = share(np.zeros_like(totals), totals, np.floor_divide)
        self.sums = np.zeros((len(totals), len(totals)), np.int64)

    def add(self, bounds: np.ndarray, peers: np.ndarray, counts: np.ndarray) -> None:
        """Adds terms: term i has the entries of `peers` and `counts` from bounds[i] on."""
        shares, zero = share(counts, self.totals[peers], np.floor_divide), self.zero
        term = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        order = np.argsort(peers, kind="stable")
        rows = np.searchsorted(peers[order], np.arange(len(zero) + 1))
        for group, (low, high) in enumerate(zip(rows, rows[1:])):
            own = order[low:high]
            # Terms that only one of both sources has, by how many have the same share.
            values, many = np.unique(shares[own], return_counts=True)
            self.sums[group] += ((distance(values[:, None], zero) - distance(zero[group], zero)) * many[:, None]).sum(axis=0)
            self.sums[:, group] += ((distance(zero, values[:, None]) - distance(zero, zero[group])) * many[:, None]).sum(axis=0)
            # Terms that both have: each row scatters its terms over all sources that share them.
            sizes = np.diff(bounds)[term[own]]
            ends = np.cumsum(sizes)
            start = 0
            while start < len(own):
                stop = max(start + 1, int(np.searchsorted(ends, ends[start] - sizes[start] + TOGETHER, "right")))
                some, size = own[start:stop], sizes[start:stop]
                other = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(bounds[term[some]], size)
                p, q, peer = np.repeat(shares[some], size), shares[other], peers[other]
                base = distance(p, zero[peer]) + distance(zero[group], q) - distance(zero[group], zero[peer])
                np.add.at(self.sums[group], peer, distance(p, q) - base)
                start = stop


def _peer_rows(batches: Iterator[pa.RecordBatch], groups: dict[str, tuple[list[str], np.ndarray]]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, PeerSums] = {}
    for batch in batches:
        langs = batch.column("lang").to_numpy(zero_copy_only=False)
        for lang in dict.fromkeys(langs.tolist()):
            if lang not in sums:
                sums[lang] = PeerSums(*groups[lang])
            postings = batch.column("postings").filter(pa.array(langs == lang))
            sizes, entries = postings.value_lengths().to_numpy(), postings.flatten()
            peers = np.array([sums[lang].place[s] for s in entries.field("source").to_pylist()], np.int64)
            sums[lang].add(np.concatenate([[0], np.cumsum(sizes)]), peers, entries.field("count").to_numpy())
    for lang, made in sums.items():
        names = pa.array(groups[lang][0])
        row, peer = (pa.array(x.ravel()) for x in np.indices(made.sums.shape))
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(row)), names.take(row), names.take(peer), pa.array(made.sums.ravel())], ["lang", "source", "item", "value"]
        )


def source_divergence(documents: DataFrame, least: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): for each source of a language, its distance to
    every other source (part `pair`), and the `top` terms that it uses most beyond their share in
    the language (part `term`), highest first. `documents` has lang, source and text.

    A source's share of a term is PARTS * (count + 1) / (all counts + number of terms), rounded
    down, plus 1; a distance is the sum of (p - q)² / q over all terms of the language, each
    rounded down. Nulls count as ''. Sources without terms have distances too; a language
    without terms has distances of 0. A very long text is read whole.

    Tasks hold some terms each, with all sources that have them, and return one sum for each two
    sources; so what they return, like the list of sources sent to them, is bounded by the result.
    """
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    documents = documents.select(*columns)
    kept = materialize(kept_terms(documents, least))
    entries = kept.select("lang", "term", F.aggregate("postings", F.lit(0).cast("long"), lambda a, x: a + x["count"]).alias("all"), F.inline("postings"))
    totals = entries.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    terms = F.coalesce("terms", F.lit(0))
    groups = materialize(groups.select("lang", "source", terms.alias("terms"), (F.coalesce("total", F.lit(0)) + terms).alias("total")))

    known = {lang: (rows.source.tolist(), rows.total.to_numpy()) for lang, rows in groups.where("terms > 0").toPandas().groupby("lang")}
    shared = documents.sparkSession.sparkContext.broadcast(known)
    sums = kept.select("lang", "postings").mapInArrow(lambda x: _peer_rows(x, shared.value), "lang string, source string, item string, value long")
    other = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("other_total"))
    p, q = (_column_share(F.lit(0).cast("long"), F.col(c)) for c in ("total", "other_total"))
    without = F.when(F.col("terms") > 0, F.col("terms") * F.call_function("div", (p - q) * (p - q), q)).otherwise(0)
    empty = groups.join(other, "lang").select("lang", "source", "item", without.alias("value"))
    pairs = sums.unionByName(empty).where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(best_first).alias("rank"))

    languages = groups.groupBy("lang").agg((F.sum(F.col("total") - F.col("terms")) + F.first("terms")).alias("lang_total"))
    sized = entries.join(F.broadcast(groups.join(languages, "lang")), ["lang", "source"])
    shares = sized.select("lang", "source", F.col("term").alias("item"), _column_share(F.col("count"), F.col("total")).alias("p"), _column_share(F.col("all"), F.col("lang_total")).alias("q"))
    value = F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q"))
    more = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", value.alias("value"))
    more = more.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return pairs.unionByName(more)


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of the documents table differ, by language."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
