"""Near-duplicate vectors by range search on a flat, robust-pruned neighbour graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.components import connected_components
from marketflow.llm.vector_columns import is_usable
from marketflow.session import materialize

MIN_COSINE = 0.9
# Centroids are fitted on so many vectors for each, and rows of a shard that they aim at; every
# vector is then assigned.
SAMPLE, MAX_CENTROIDS, SHARD_SIZE = 20, 8192, 2000
# Shards that hold each vector at first, and neighbours that a shard adds to its list.
OVERLAP, DEGREE, POOL, ALPHA = 3, 16, 48, 1.2
# Vectors whose links are also looked for among all others.
CHECKED = 2000
BLOCK = 4096
# Neighbours that a search looks at from one row, with those that have the row in their own lists.
MOST_NEIGHBOURS = 48
BEAM, WIDEST_BEAM, AUDITED = 16, 64, 64
_WIDTH_SEED = 7


def unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def centroids(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means; a centroid without members stays where it is."""
    centres = sample[np.random.default_rng(_WIDTH_SEED).permutation(len(sample))[:count]].copy()
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.where(size > 0, size, 1), centres)
    return centres


def pruned_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Each row's neighbours after robust pruning: the nearest is kept, and those that lie
    much nearer to it than to the row are dropped, and so on. Rows that can't be reached
    from the medoid then get an edge from the nearest row that can."""
    n, pool = len(vectors), min(POOL, len(vectors) - 1)
    if not pool:
        return [np.zeros(0, np.int64)]
    kept: list[np.ndarray] = []
    for low in range(0, n, 256):
        block = vectors[low : low + 256]
        scores = block @ vectors.T
        scores[np.arange(len(block)), np.arange(low, low + len(block))] = -2
        near = np.argpartition(scores, -pool, axis=1)[:, -pool:]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(scores, near, 1), axis=1, kind="stable"), 1)
        away = np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(scores, near, 1)))
        members = vectors[near]
        between = np.sqrt(np.maximum(0, 2 - 2 * members @ members.transpose(0, 2, 1)))
        left, chosen = np.ones(near.shape, bool), np.zeros(near.shape, bool)
        rows = np.arange(len(block))
        for _ in range(DEGREE):
            first = left.argmax(axis=1)
            some = left[rows, first]
            chosen[rows[some], first[some]] = True
            left &= ALPHA * between[rows, first] > away
            left[rows, first] = False
        kept += [x[c] for x, c in zip(near, chosen)]
    start = medoid(vectors)
    seen = np.zeros(n, bool)
    frontier = np.array([start])
    while True:
        while len(frontier):
            seen[frontier] = True
            frontier = np.unique(np.concatenate([kept[i] for i in frontier]))
            frontier = frontier[~seen[frontier]]
        lost = np.flatnonzero(~seen)
        if not len(lost):
            return kept
        reached = np.flatnonzero(seen)
        nearest = int(reached[(vectors[reached] @ vectors[lost[0]]).argmax()])
        kept[nearest] = np.append(kept[nearest], lost[0])
        frontier = lost[:1]


def two_way(ids: np.ndarray, lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of each row's neighbours among `ids`, then of the rows that list it: as a
    matrix of the first MOST_NEIGHBOURS, filled up with -1, and whole, as where each row's
    begin and all of them one after another."""
    rows, near = np.repeat(np.arange(len(ids)), [len(x) for x in lists]), np.concatenate(lists)
    at = np.searchsorted(ids, near).clip(max=len(ids) - 1)
    here = ids[at] == near
    rows, at = rows[here], at[here]
    pairs = np.concatenate([rows * len(ids) + at, at * len(ids) + rows])
    _, first = np.unique(pairs, return_index=True)
    rows, at = np.divmod(pairs[np.sort(first)], len(ids))
    order = np.argsort(rows, kind="stable")
    rows, at = rows[order], at[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    out = np.full((len(ids), MOST_NEIGHBOURS), -1)
    fits = place < MOST_NEIGHBOURS
    out[rows[fits], place[fits]] = at[fits]
    return out, np.searchsorted(rows, np.arange(len(ids) + 1)), at


def medoid(vectors: np.ndarray) -> int:
    return int((vectors @ vectors.mean(axis=0)).argmax())


def range_search(vectors: np.ndarray, graph: tuple[np.ndarray, np.ndarray, np.ndarray], queries: np.ndarray, seeds: np.ndarray, width: int, least: float) -> np.ndarray:
    """Boolean matrix of (query, row) found with a cosine of `least` or more: a greedy beam
    search from the medoid, then steps along the graph for as long as they stay in range.
    `graph` comes from two_way; `seeds` has a start of each query's own or -1."""
    lists, begins, targets = graph
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True
    start = medoid(vectors)
    beam = np.full((len(queries), width), -1)
    score = np.full(beam.shape, -np.inf)
    beam[:, 0], score[:, 0] = start, queries @ vectors[start]
    seen[:, start] = True
    own = np.flatnonzero((seeds >= 0) & (seeds != start))
    if width > 1:
        beam[own, 1], score[own, 1] = seeds[own], np.einsum("ij,ij->i", queries[own], vectors[seeds[own]])
        seen[own, seeds[own]] = True
    opened = np.zeros(beam.shape, bool)
    inside = np.zeros((len(queries), len(vectors)), bool)
    while True:
        ahead = np.where(opened, -np.inf, score)
        pick = ahead.argmax(axis=1)
        live = rows[ahead[rows, pick] > -np.inf]
        if not len(live):
            break
        opened[live, pick[live]] = True
        near = lists[beam[live, pick[live]]]
        fresh = ~seen[live[:, None], near]
        near = np.where(fresh, near, -1)
        seen[live[:, None], near] = True
        scores = np.where(fresh, np.einsum("ij,ikj->ik", queries[live], vectors[near]), -np.inf)
        where, which = np.nonzero(scores >= least)
        inside[live[where], near[where, which]] = True
        joined, nodes = np.concatenate([score[live], scores], 1), np.concatenate([beam[live], near], 1)
        done = np.concatenate([opened[live], np.zeros(near.shape, bool)], 1)
        best = np.argpartition(-joined, width - 1, axis=1)[:, :width]
        beam[live], score[live] = np.take_along_axis(nodes, best, 1), np.take_along_axis(joined, best, 1)
        opened[live] = np.take_along_axis(done, best, 1)
    at, which = np.nonzero((score >= least) & (beam >= 0))
    inside[at, beam[at, which]] = True
    frontier = inside.copy()
    while frontier.any():
        at, node = np.nonzero(frontier)
        ahead = np.zeros_like(seen)
        many = begins[node + 1] - begins[node]
        places = np.arange(many.sum()) + np.repeat(begins[node] - np.cumsum(many) + many, many)
        ahead[np.repeat(at, many), targets[places]] = True
        ahead = ahead[:, :-1] & ~inside
        at, node = np.nonzero(ahead)
        close = np.einsum("ij,ij->i", queries[at], vectors[node]) >= least
        frontier = np.zeros_like(inside)
        frontier[at[close], node[close]] = True
        inside |= frontier
    return inside


def join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the trees of each pair of rows. `roots` holds each row's root, which is the first
    row of its tree, before and after."""
    while True:
        x, y = roots[a], roots[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("id")
    ids = rows.id.to_numpy()
    return pd.DataFrame({"id": ids, "near": [ids[x] for x in pruned_graph(unit(rows.vector))]})


def _search(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links from one block's queries to another block's graph: how many each query has, and a
    forest that joins what is linked. A pair that shares several shards counts in the first."""
    graph = rows[rows.in_graph].sort_values("id").reset_index(drop=True)
    # In mixed order, so that the first ones stand for all.
    asked = rows[rows.asks].sort_values("id").sample(frac=1, random_state=_WIDTH_SEED).reset_index(drop=True)
    if not len(graph) or not len(asked):
        return pd.DataFrame({"id": [], "links": [], "reached": []}).astype("int64")
    ids, vectors = graph.id.to_numpy(), unit(graph.vector)
    edges = two_way(ids, list(graph.near))
    shard, homes = int(rows.shard.iloc[0]), np.stack(graph.shards.to_numpy())
    copies = graph.copies.to_numpy()
    every = np.union1d(ids, asked.id.to_numpy())
    links, roots = np.zeros(len(every), np.int64), np.arange(len(every))
    # A member of another block is in none of this graph's lists, so no search can start beside it.
    width = BEAM if rows.block.iloc[0] == rows.graph.iloc[0] else WIDEST_BEAM + 1
    for low in range(0, len(asked), AUDITED):
        part = asked.iloc[low : low + AUDITED]
        queries, own = unit(part.vector), part.id.to_numpy()
        seeds = np.searchsorted(ids, own).clip(max=len(ids) - 1)
        seeds = np.where(ids[seeds] == own, seeds, -1)
        if width > WIDEST_BEAM:
            inside = queries @ vectors.T >= least
        else:
            inside = range_search(vectors, edges, queries, seeds, min(width, len(ids)), least)
        if low == 0:
            # The first queries are also compared with every row: the beam widens when it misses one.
            truth = queries @ vectors.T >= least
            while width <= WIDEST_BEAM and (truth & ~inside).any():
                width *= 2
                inside = range_search(vectors, edges, queries, seeds, min(width, len(ids)), least)
            inside = truth
        at, node = np.nonzero(inside)
        other = ids[node] != own[at]
        at, node = at[other], node[other]
        shards = np.stack(part.shards.to_numpy())
        common = np.where((shards[at][:, :, None] == homes[node][:, None, :]).any(2), shards[at], 1 << 30).min(axis=1)
        place = np.searchsorted(every, own)
        links[place] = np.bincount(at, weights=copies[node] * (common == shard), minlength=len(part))
        join_roots(roots, place[at], np.searchsorted(every, ids[node]))
    some = (links > 0) | (roots != np.arange(len(every)))
    return pd.DataFrame({"id": every[some], "links": links[some], "reached": every[roots[some]]})


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: id, n_links (other rows with a cosine of at least `min_cosine`),
    component_id (the smallest id reachable over links) and kept (it is that id).

    Equal vectors count as one with a multiplicity. The others are assigned to their OVERLAP
    nearest centroids; each shard builds a pruned graph, a vector's lists are united, and
    each shard is searched for the neighbours of its own members. Shards beyond BLOCK rows
    are dealt into blocks, and rows of different blocks are compared by matrix products. Each
    search audits its recall on some queries: it widens its beam while they miss a row,
    and compares all its rows if the widest beam does. Two similar vectors may still share no
    shard, the likelier the more shards there are. So some vectors are also compared with the
    whole table, and all are put in more shards until all of their links are found.
    Every link is verified in double precision.

    Vectors that are null, empty, zero or hold null or non-finite components have no links,
    nor have rows without an id; vectors of different lengths are not compared.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    usable = rows.where(is_usable(F.col("vector")) & F.col("id").isNotNull())
    classes = materialize(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    found = None
    # The widths in use: one, but for odd tables.
    for (width, total) in classes.groupBy(F.size("vector")).count().orderBy("size(vector)").collect():
        part = classes.where(F.size("vector") == width)
        links = audited_links(part, total, min_cosine)
        found = links if found is None else found.unionByName(links)
    if found is None:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = materialize(found)
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    reached = connected_components(found.select("id", "reached"))
    known = (
        classes.join(counts, "id", "left")
        .join(reached.withColumnRenamed("node", "id"), "id", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    joined = rows.withColumn("key", F.when(is_usable(F.col("vector")) & F.col("id").isNotNull(), F.col("vector"))).join(
        known.withColumnRenamed("vector", "key"), "key", "left"
    )
    component = F.coalesce("component", "id")
    return joined.select(
        F.col("id").alias(id_column),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def true_links(classes: DataFrame, least: float, checked: int = CHECKED) -> DataFrame:
    """(id, expected): links to other vectors that `checked` of them have, by comparing those
    with all."""
    some = classes.select("id", "vector").orderBy(F.xxhash64("id", F.lit(1)), "id").limit(checked).toPandas()
    shared = classes.sparkSession.sparkContext.broadcast((some.id.to_numpy(), unit(some.vector)))

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, queries = shared.value
        sums = np.zeros(len(ids), np.int64)
        for frame in frames:
            for low in range(0, len(frame), BLOCK):
                part = frame.iloc[low : low + BLOCK]
                near = queries @ unit(part.vector).T >= least
                near &= ids[:, None] != part.id.to_numpy()
                sums += near @ part.copies.to_numpy()
        yield pd.DataFrame({"id": ids, "expected": sums})

    return classes.select("id", "vector", "copies").mapInPandas(compared, "id long, expected long").groupBy("id").agg(F.sum("expected").alias("expected"))


def audited_links(classes: DataFrame, total: int, least: float, overlap: int = OVERLAP) -> DataFrame:
    """What `_links` returns, with as many shards for each vector as the audit asks for."""
    expected = materialize(true_links(classes, least))
    while True:
        links = materialize(_links(classes, total, least, overlap))
        found = links.join(F.broadcast(expected), "id").groupBy("id").agg(F.sum("links").alias("links"))
        found, wanted = found.agg(F.sum("links")).first()[0] or 0, expected.agg(F.sum("expected")).first()[0] or 0
        if found >= wanted or overlap >= shard_count(total, overlap):
            return links
        overlap *= 2


def shard_count(total: int, overlap: int) -> int:
    return min(MAX_CENTROIDS, max(1, round(total * overlap / SHARD_SIZE)))


def _links(classes: DataFrame, total: int, least: float, overlap: int) -> DataFrame:
    """(id, links, reached) of different vectors of one length, a row per search task. Each vector
    is in `overlap` shards."""
    count = shard_count(total, overlap)
    sample = classes.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(max(1000, SAMPLE * count)).toPandas()
    centres = centroids(unit(sample.vector), min(count, len(sample)))
    overlap = min(overlap, len(centres))

    def assign(frames):
        for frame in frames:
            if len(frame):
                near = np.argsort(-(unit(frame.vector) @ centres.T), axis=1, kind="stable")[:, :overlap]
                yield frame.assign(shards=list(near.astype(np.int32)))

    assigned = materialize(classes.mapInPandas(assign, "vector array<float>, id long, copies long, shards array<int>"))
    sizes = assigned.select(F.explode("shards").alias("shard")).groupBy("shard").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = assigned.withColumn("shard", F.explode("shards")).join(sizes, "shard").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    lists = (
        members.select("shard", "block", "id", "vector")
        .groupBy("shard", "block")
        .applyInPandas(_build, "id long, near array<long>")
        .groupBy("id")
        .agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    )
    full = members.join(lists, "id")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    within = full.withColumns({"graph": F.col("block"), "asks": F.lit(True), "in_graph": F.lit(True)})
    split = full.where("blocks > 1").withColumn("other", other).where("other != block")
    asking = split.withColumns({"graph": F.col("other"), "asks": F.lit(True), "in_graph": F.lit(False)})
    holding = split.withColumns({"graph": F.col("block"), "block": F.col("other"), "asks": F.lit(False), "in_graph": F.lit(True)})
    tasks = within.unionByName(asking.drop("other")).unionByName(holding.drop("other"))
    return tasks.drop("blocks").groupBy("shard", "block", "graph").applyInPandas(lambda x: _search(x, least), "id long, links long, reached long")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the embeddings table."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
