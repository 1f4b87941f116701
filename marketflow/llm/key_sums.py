"""Sums, for each document, of what a table says about the keys that the document has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.session import materialize

# Keys that are sent to all tasks, at most. The others are joined.
COMMON_KEYS = 500_000


def _key_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, at = np.unique(batch.column("keys").flatten().to_numpy(), return_inverse=True)
        times = np.bincount(at, batch.column("times").flatten().to_numpy(), len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(times)], ["key", "count"])


def key_counts(documents: DataFrame) -> DataFrame:
    """(key, count): how often all documents have each key. `documents` has `keys`, without
    repeats, and `times`, how often each occurs."""
    return documents.select("keys", "times").mapInArrow(_key_totals, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))


def _row_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    out = np.zeros(len(sizes), values.dtype)
    starts, some = np.cumsum(sizes) - sizes, sizes > 0
    if some.any():
        out[some] = np.add.reduceat(values, starts[some])
    return out


def key_sums(documents: DataFrame, values: DataFrame, common: int = COMMON_KEYS) -> DataFrame:
    """`documents` (`row`, different in each, `keys` and `times`) as (row, *names), where `values`
    has a row (key, count, *names) for each key: the sum over a document's keys of times * value.
    Keys that `values` lacks add nothing.

    The keys with the highest counts, at most `common` of them, make up most of a text and are
    looked up in every task. All others are joined, so that the table may be of any size and
    no key in the join is a frequent one."""
    _, _, *names = values.columns
    kinds = dict(values.dtypes)
    bits = F.length(F.bin("count"))
    sizes = dict(values.groupBy(bits.alias("bits")).count().collect())
    least = 65
    while least > 1 and sum(n for b, n in sizes.items() if b >= least - 1) <= common:
        least -= 1
    top = values.where(bits >= least).select("key", *names).toPandas().sort_values("key")
    shared = documents.sparkSession.sparkContext.broadcast([top[c].to_numpy() for c in top])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, *tables = shared.value
        for batch in batches:
            sizes = batch.column("keys").value_lengths().to_numpy()
            keys, times = (batch.column(c).flatten().to_numpy() for c in ("keys", "times"))
            at = np.searchsorted(known, keys)
            found = np.append(known, 0)[at] == keys
            found &= at < len(known)
            made = [_row_sums(np.where(found, times * np.append(t, 0).astype(t.dtype)[at], 0), sizes) for t in tables]
            rest = pa.array(np.concatenate([[0], np.cumsum(_row_sums(~found + 0, sizes))]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(rest, pa.array(x[~found])) for x in (keys, times)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(m) for m in made), *lists], ["row", *names, "keys", "times"])

    schema = ", ".join(f"{n} {kinds[n]}" for n in names)
    done = materialize(documents.select("row", "keys", "times").mapInArrow(look_up, f"row long, {schema}, keys array<long>, times array<long>"))
    rare = done.select("row", F.inline(F.arrays_zip("keys", "times"))).withColumnRenamed("keys", "key")
    rare = rare.join(values.where(bits < least), "key").select("row", *((F.col("times") * F.col(n)).alias(n) for n in names))
    return done.select("row", *names).unionByName(rare).groupBy("row").agg(*(F.sum(n).alias(n) for n in names))
