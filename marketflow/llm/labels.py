"""Which labelled documents a model may learn from, and models as columns of scores."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.llm.shingles import text_pieces


def fold(id_column: str, folds: int) -> Column:
    """A document's fold: crc32 of its id as text, modulo the number of folds."""
    return F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(folds))


def labelled_texts(documents: DataFrame, labels: DataFrame, most: int, id_column: str, text_column: str) -> DataFrame:
    """(text, label) of the first `most` rows of `labels`, an id and a label, in an order that a
    hash of the ids fixes. Other labels than 0 and 1 and null texts are left out.

    The rows are chosen by `labels` alone and sent to all tasks, so no text is shuffled."""
    id_, label = labels.columns
    chosen = labels.select(F.col(id_).alias("id"), F.col(label).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(most)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.join(F.broadcast(chosen), "id").where("text is not null").select("text", "label")


def score_column(scores: Callable[[pa.Array], np.ndarray], text: Column, piece_bytes: int = 16 << 20) -> Column:
    """A score for each text, as a column. `scores` takes a part of the
    texts, nulls among them: about `piece_bytes` of them or one text."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        pieces = text_pieces([pa.RecordBatch.from_arrays([texts], ["text"])], "text", piece_bytes)
        return pa.array(np.concatenate([scores(piece.column("text")) for piece in pieces]))

    return scored(text)
