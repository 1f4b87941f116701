"""Conversations as training text, with the spans that a model learns to write."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.templates import compile_template

CONTROLS = ("<|", "|>", "</s>", "[INST]", "[/INST]")
TEMPLATE = (
    "{% for turn in turns %}<|{{ turn.role | escape }}|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</s>{% endfor %}"
)
_TURN = re.compile(r"<\|(.*?)\|>(.*?)</s>", re.S)
_SPECIAL = re.compile(r"\\|(?=" + "|".join(map(re.escape, CONTROLS)) + r").", re.S)
# A conversation longer than so many characters continues in another row, after a whole turn.
PART_CHARS = 1 << 20


def escape(text: str) -> str:
    """Puts a backslash after each backslash and after the first character of each control string."""
    return _SPECIAL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, dict[str, str]]]:
    for batch in batches:
        for id_, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            yield id_, {"role": role or "", "text": text or ""}


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """(conv_id, part, text, learnt) from columns conv_id, turn, role and text; `learnt` has the
    [start, end) spans of `text`, in characters, that lie in a generation block.

    Turns come in the order of `turn`, nulls first; equal ones by role and text, and repeated
    rows each count. A null role or text is empty; rows without a conv_id are one conversation.
    Turns are sorted by Spark and rendered as they stream by, so that a conversation of any
    length takes little memory. The rows of one conversation lie in one partition in order.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template, {"escape": escape})

        def row(id_: int | None, part: int, pieces: list[tuple[str, bool]]) -> tuple:
            spans, at = [], 0
            for text, learnt in pieces:
                if learnt:
                    spans.append([at, at + len(text)])
                at += len(text)
            return id_, part, "".join(text for text, _ in pieces), spans

        rows, size = [], 0
        for id_, own in groupby(_turns(batches), lambda x: x[0]):
            pieces, part, length = [], 0, 0
            for piece in write({"turns": (turn for _, turn in own)}):
                if piece is not None:
                    pieces.append(piece)
                    length += len(piece[0])
                elif length >= PART_CHARS:
                    yield _batch([row(id_, part, pieces)])
                    pieces, part, length = [], part + 1, 0
            if pieces or not part:
                rows.append(row(id_, part, pieces))
                size += length
            if size >= PART_CHARS or part:
                yield _batch(rows)
                rows, size = [], 0
        yield _batch(rows)

    ordered = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(render, "conv_id long, part int, text string, learnt array<array<long>>")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.string(), pa.list_(pa.list_(pa.int64())))
    columns = list(zip(*rows)) if rows else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "part", "text", "learnt"])


def read_turns(text: str) -> list[tuple[str, str]]:
    """The role and text of each turn that TEMPLATE wrote."""
    return [(unescape(role), unescape(said)) for role, said in _TURN.findall(text)]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its number of turns, a digest of
    them, the learnt characters with their digest, and the length of the whole."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (row for batch in batches for row in zip(*(c.to_pylist() for c in (batch.column(n) for n in ("conv_id", "text", "learnt")))))
        rows = []
        for id_, own in groupby(parts, lambda r: r[0]):
            count = learnt_chars = chars = 0
            said, learnt = hashlib.sha256(), hashlib.sha256()
            for _, text, spans in own:
                for role, words in read_turns(text):
                    count += 1
                    said.update(f"{role}\n{words}\n".encode())
                for start, end in spans:
                    words = unescape(text[start:end])
                    learnt_chars += len(words)
                    learnt.update(words.encode())
                chars += len(text)
            rows.append((id_, count, said.hexdigest(), learnt_chars, learnt.hexdigest(), chars))
        columns = list(zip(*rows)) if rows else [()] * 6
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return format_conversations(turns).mapInArrow(digest, schema)
