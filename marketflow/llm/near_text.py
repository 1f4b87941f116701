"""Near-duplicate documents by word shingles: fast similarity sketches, banding, and
verification on the full shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.components import connected_components, spanning_labels
from marketflow.llm.shingles import mix, shingle_set, text_pieces, text_words
from marketflow.session import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# A pair at the least similarity shares no band with probability (1 - 0.75**4)**28, or 2e-5.
BANDS, ROWS = 28, 4
# Sets compared in one task: about so many shingles, and so many documents, on each side.
TILE_SHINGLES, TILE_DOCUMENTS = 1_000_000, 512
_U = np.uint64


def sketches(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """One row per non-empty set: the share of coordinates in which two rows agree estimates
    the sets' Jaccard similarity.

    In each of the first `coordinates` rounds every element falls into one hashed bin and a
    bin keeps its least value; earlier rounds win. A set leaves once its bins are full. The
    last rounds put all elements into one fixed bin each, so every bin gets a value.
    """
    out = np.full((len(sets), coordinates), np.iinfo(_U).max, _U)
    open_rows = np.arange(len(sets))
    for number in range(2 * coordinates):
        if not len(open_rows):
            break
        sizes = np.array([len(sets[i]) for i in open_rows])
        hashed = mix(np.concatenate([sets[i] for i in open_rows]) + _U((number + 1) * 0x9E3779B97F4A7C15 % 2**64))
        values = (hashed >> _U(16)) | _U(number << 48)
        if number < coordinates:
            bins = (hashed & _U(0xFFFF)).astype(np.int64) % coordinates
        else:
            bins = np.full(len(hashed), number - coordinates)
        np.minimum.at(out.reshape(-1), np.repeat(open_rows, sizes) * coordinates + bins, values)
        open_rows = open_rows[(out[open_rows] == np.iinfo(_U).max).any(axis=1)]
    return out


def band_keys(sketch: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band of consecutive coordinates."""
    parts = sketch.reshape(len(sketch), bands, -1)
    keys = np.zeros(parts.shape[:2], _U)
    for k in range(parts.shape[2]):
        keys = mix(keys + parts[:, :, k])
    return keys.view(np.int64)


def _sets(batch: pa.RecordBatch, text: str) -> list[np.ndarray]:
    words, bounds = text_words(batch.column(text))
    return [shingle_set(words[a:b], SHINGLE_WORDS) for a, b in zip(bounds, bounds[1:])]


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_pieces(batches, "text"):
        sets = _sets(batch, "text")
        full = [x for x in sets if len(x)]
        keys = iter(band_keys(sketches(full, BANDS * ROWS), BANDS)) if full else iter(())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array([len(x) for x in sets], pa.int64()),
                pa.array([hashlib.blake2b(x, digest_size=16).digest() if len(x) else None for x in sets], pa.binary()),
                pa.array([next(keys) if len(x) else None for x in sets], pa.list_(pa.int64())),
            ],
            ["id", "n_shingles", "set_key", "bands"],
        )


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_pieces(batches, "text"):
        sets = pa.array([x.tobytes() for x in _sets(batch, "text")], pa.binary())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "tile_group", "parts")), sets], ["id", "tile_group", "parts", "shingles"])


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Boolean matrix: which sets of `left` and `right` have 100 * intersection >= percent *
    union. Counts by matrix products over the shingles that occur more than once."""
    sets = left + right if right is not left else left
    sizes = np.array([len(x) for x in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    owners, columns = owners[shared], (np.cumsum(counts > 1) - 1)[columns[shared]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    common = np.zeros((len(left), len(right)), np.float64)
    width = 8192
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        a, b = np.searchsorted(columns, [start, start + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owners[a:b], columns[a:b] - start] = 1
        common += held[: len(left)] @ held[len(sets) - len(right) :].T
    union = sizes[: len(left), None] + sizes[None, len(sets) - len(right) :] - common
    return 100 * common >= percent * union


def _tile_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links of one tile as a forest: each linked document with the first it reaches."""
    rows = rows.sort_values("id", kind="stable")
    sides = [rows[rows.part == p] for p in sorted(rows.part.unique())]
    sets = [[np.frombuffer(x, _U) for x in side.shingles] for side in sides]
    ids = np.concatenate([side.id.to_numpy() for side in sides])
    if len(sides) == 1:
        linked = similar_pairs(sets[0], sets[0], SIMILARITY_PERCENT)
    else:
        across = similar_pairs(sets[0], sets[1], SIMILARITY_PERCENT)
        n = len(sets[0])
        linked = np.zeros((len(ids), len(ids)), bool)
        linked[:n, n:], linked[n:, :n] = across, across.T
    labels = spanning_labels(linked)
    rest = labels != np.arange(len(ids))
    return pd.DataFrame({"a": ids[rest], "b": ids[labels[rest]]})


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, n_shingles, component_id and kept.

    Two documents are linked when their sets of distinct 5-word shingles have a Jaccard
    similarity of 0.75 or more. component_id is the smallest id a document reaches over
    links; the one document with that id is `kept`. Null and empty texts, and texts of
    white space, have no shingles and stand alone. Repeated rows each return a row. Rows
    without an id are kept, with a null component_id.

    Equal sets count as one from the start. Documents that share a band of their sketches
    form candidate groups; each group is dealt into tiles of bounded size, and each tile
    compares its full sets at once and returns a forest of links, never pairs. So a very
    large group is split over tasks, and nothing in it is left out.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    found = materialize(texts.mapInArrow(_sketch_batches, "id long, n_shingles long, set_key binary, bands array<long>"))
    sets = found.where("set_key is not null and id is not null").groupBy("set_key").agg(
        F.min("id").alias("first_id"), F.max("n_shingles").alias("size"), F.first("bands").alias("bands")
    )
    sets = materialize(sets)
    banded = sets.select("first_id", F.posexplode("bands").alias("band", "key"))
    hubs = banded.groupBy("band", "key").agg(F.min("first_id").alias("hub"), F.max("first_id").alias("last")).where("hub < last")
    candidates = banded.join(hubs, ["band", "key"]).where("first_id != hub").select("first_id", "hub")
    groups = connected_components(candidates).withColumnsRenamed({"node": "id", "component": "tile_group"})
    members = materialize(groups.join(sets.select(F.col("first_id").alias("id"), "size"), "id"))
    parts = members.groupBy("tile_group").agg(
        F.ceil(F.greatest(F.sum("size") / TILE_SHINGLES, F.count("*") / TILE_DOCUMENTS)).cast("int").alias("parts")
    )
    members = members.join(parts, "tile_group").select("id", "tile_group", "parts")
    # The candidates grow with the corpus, so they are never broadcast.
    chosen = texts.join(members.hint("merge"), "id")
    sides = (
        chosen.mapInArrow(_set_batches, "id long, tile_group long, parts int, shingles binary")
        .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
    tiles = sides.groupBy("tile_group", F.least("part", "other").alias("row"), F.greatest("part", "other").alias("column"))
    links = tiles.applyInPandas(_tile_links, "a long, b long")
    reached = connected_components(links)
    classes = sets.join(reached, sets.first_id == reached.node, "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component")
    )
    return found.join(classes, "set_key", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"),
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the documents table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
