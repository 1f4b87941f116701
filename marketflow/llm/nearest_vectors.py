"""Exact nearest neighbours by a block matrix join over 8-bit codes with error bounds."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketflow.llm.vector_columns import is_usable

# Rows of each side that one task holds.
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 32768
_SLICE = 4096
# Sums of so many products of two 8-bit codes are exact in single precision.
_EXACT_DIMENSIONS = 1024


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes of each row, its scale, and the length of what the codes leave out."""
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(vectors - codes * scale[:, None], axis=1)


def code_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of all rows of two code matrices."""
    out = np.zeros((len(a), len(b)))
    for k in range(0, a.shape[1], _EXACT_DIMENSIONS):
        piece = slice(k, k + _EXACT_DIMENSIONS)
        out += a[:, piece].astype(np.float32) @ b[:, piece].astype(np.float32).T
    return out


def _nearest_in_tile(rows: pd.DataFrame, count: int) -> pd.DataFrame:
    """The `count` nearest candidates of each query in one tile.

    A product of codes is off by at most |query| * rest(candidate) + |coded candidate| *
    rest(query), by Cauchy and Schwarz. Candidates whose upper bound is below the
    `count`-th best lower bound can't be among the nearest; the others are computed again
    from the vectors in double precision and merged into the query's heap.
    """
    asked, held = rows[rows.is_query].sort_values("id"), rows[~rows.is_query].sort_values("id")
    if not len(asked) or not len(held):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
    queries = np.stack(asked.vector.to_numpy()).astype(np.float64)
    codes, scale, rest = quantise(queries)
    lengths, query_ids = np.linalg.norm(queries, axis=1), asked.id.to_numpy()
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    for start in range(0, len(held), _SLICE):
        part = held.iloc[start : start + _SLICE]
        vectors, ids = np.stack(part.vector.to_numpy()).astype(np.float64), part.id.to_numpy()
        part_codes, part_scale, part_rest = quantise(vectors)
        coded = np.linalg.norm(vectors, axis=1) + part_rest
        for low in range(0, len(queries), 512):
            q = slice(low, low + 512)
            near = code_products(codes[q], part_codes) * scale[q, None] * part_scale
            slack = (lengths[q, None] * part_rest + rest[q, None] * coded) * (1 + 1e-9) + 1e-12
            near[query_ids[q, None] == ids] = -np.inf
            k = min(count + 1, len(ids))
            least = np.partition(near - slack, -k, axis=1)[:, -k]
            floor = np.array([h[0][0] if len(h) == count else -np.inf for h in heaps[q]])
            row, column = np.nonzero((near + slack >= np.maximum(least, floor)[:, None]) & (near > -np.inf))
            for at in range(0, len(row), 1 << 16):
                r, c = row[at : at + (1 << 16)], column[at : at + (1 << 16)]
                scores = np.einsum("ij,ij->i", queries[low + r], vectors[c])
                for i, score, vec_id in zip((low + r).tolist(), scores.tolist(), ids[c].tolist()):
                    if len(heaps[i]) < count:
                        heapq.heappush(heaps[i], (score, -vec_id))
                    elif (score, -vec_id) > heaps[i][0]:
                        heapq.heapreplace(heaps[i], (score, -vec_id))
    found = [(int(q), -i, s) for q, heap in zip(query_ids, heaps) for s, i in heap]
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def nearest_vectors(
    vectors: DataFrame, is_query: Column, count: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where `is_query` holds, the `count`
    other rows with the largest inner product, best first, ties to the smaller id.

    Queries and candidates are dealt into blocks; each pair of blocks is one task of fixed
    size, which returns `count` rows a query. Vectors that are null, empty, zero or hold
    null or non-finite components take no part, as rows without an id; vectors of different
    lengths are not compared. Of rows that repeat an id, one per different vector is used,
    and none is a neighbour of its own id.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    ).where(is_usable(F.col("vector")) & F.col("id").isNotNull())
    sizes = rows.groupBy(F.size("vector").alias("width")).agg(
        F.ceil(F.count_if("is_query") / QUERY_BLOCK).cast("int").alias("query_blocks"),
        F.ceil(F.count("*") / CANDIDATE_BLOCK).cast("int").alias("candidate_blocks"),
    )
    sized = rows.withColumn("width", F.size("vector")).join(sizes, "width").where("query_blocks > 0")

    def dealt(side: DataFrame, own: str, other: str, flag: bool) -> DataFrame:
        return side.select(
            "width", "id", "vector", F.lit(flag).alias("is_query"),
            F.pmod(F.xxhash64("id"), own).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
        )

    tiles = dealt(sized.where("is_query"), "query_blocks", "candidate_blocks", True).unionByName(
        dealt(sized, "candidate_blocks", "query_blocks", False)
    )
    found = tiles.groupBy("width", "query_blocks", "candidate_blocks").applyInPandas(
        lambda x: _nearest_in_tile(x, count), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every twentieth id of the embeddings table."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0, 20)
