"""Personal data in text: e-mail and IP addresses, card and phone numbers. Fixed formats are
always found; boosted trees judge what looks like one in another format."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.boosted_trees import Tree, fit_trees, tree_scores
from marketflow.llm.shingles import text_pieces
from marketflow.session import materialize

KINDS = ("email", "ip", "card", "phone")
# Found spans of each kind that the trees learn from, at most, and how sure they must be on spans set aside.
TRAINING_SPANS, PRECISION = 5_000, 0.99
Span = tuple[str, int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# Formats that people use to write the same things otherwise.
_SPELT_IP = re.compile(r"(?<![\w.])[0-9]{1,3}(?:(?:\[\.\]|\(\.\)| \. )[0-9]{1,3}){3}(?![\w.])")
# What follows the name in an address with a spelt at: the dots may be spelt or not.
_SPELT_AT = re.compile(r"(?i)(?: ?[\[({] ?at ?[\])}] ?| at )[a-z0-9-]+(?:(?:\.| ?[\[({] ?dot ?[\])}] ?| dot )[a-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_DIGIT_RUN = re.compile(r"(?<!\w)[0-9]+(?:[ ()./_-]{1,3}[0-9]+)*(?!\w)")
_DIGIT_BEFORE, _DIGIT_AFTER = re.compile(r"[0-9][ ()./_-]{1,3}$"), re.compile(r"[ ()./_-]{1,3}[0-9]")
_HINT = re.compile(r"(?i)\b(?:call|phone|tel|fax|mobile|card|visa|e-?mail|contact|ip)\b")


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def fixed_spans(text: str) -> list[Span]:
    """All spans in fixed formats, by start and then kind: for each kind the leftmost matches
    that don't overlap, without those that fail the kind's check."""
    found: list[Span] = []
    last = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
            last = m.end()
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = _digits(m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidate_spans(text: str) -> list[Span]:
    """Spans, which may overlap, in any format that might be personal data: names before a spelt at,
    and groups of digits that stand together, 7 to 15 digits as a phone and 14 to 19 as a card."""
    found: list[Span] = []
    for m in _SPELT_AT.finditer(text):
        start = m.start()
        while start and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
    if not _DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in _SPELT_IP.finditer(text)]
    for run in _DIGIT_RUN.finditer(text):
        groups = [m.span() for m in _DIGITS.finditer(text, *run.span())]
        for first, (start, _) in enumerate(groups):
            size = 0
            for k in range(first, len(groups)):
                size += groups[k][1] - groups[k][0]
                if size > 19:
                    break
                end = groups[k][1]
                begin = start - 1 if start and text[start - 1] == "(" and ")" in text[start:end] else start
                found += [(kind, begin, end) for kind, least, most in (("phone", 7, 15), ("card", 14, 19)) if least <= size <= most]
    return found


def span_features(text: str, start: int, end: int) -> list[float]:
    """The format of a span, and what stands around it."""
    span, before = text[start:end], text[max(0, start - 40) : start]
    groups = re.findall(r"[0-9]+", span) or [""]
    digits = "".join(groups)
    return [
        len(span), len(digits), len(groups), len(groups[0]), len(groups[-1]), max(map(len, groups)),
        float(all(g and int(g) <= 255 for g in groups)), float(bool(digits) and passes_luhn(digits)),
        float("(" in span or "[" in span), len(set(re.sub(r"\w", "", span))), float(groups[0][:2] in ("19", "20")),
        float(bool(_HINT.search(before))), float(before[-1:].isspace() or not before), float(text[end : end + 1].isalnum()),
        float(digits[:1] or 0), float(len(groups[-1]) == 4 and groups[-1][:2] in ("19", "20")),
        float(bool(_DIGIT_BEFORE.search(before))), float(bool(_DIGIT_AFTER.match(text, end))),
        float("." in span), float(" AT " in span),
    ]


def _rewritten(kind: str, span: str, random: np.random.Generator) -> str:
    """The same value in one of the formats that candidates have."""
    if kind == "email":
        at = (" at ", " AT ", "(at)", " (at) ", "[at]", " [at] ")[random.integers(6)]
        dot = (".", " dot ", " DOT ", "(dot)", "[dot]", " [dot] ")[random.integers(6)]
        name, _, domain = span.partition("@")
        if random.integers(2):
            # One source's addresses may all be long and have digits, which others lack.
            name = re.sub("[^A-Za-z]", "", name)[:5] or name
            domain = ".".join(domain.split(".")[-2:])
        return name + at + domain.replace(".", dot)
    if kind == "ip":
        return span.replace(".", ("[.]", "(.)", " . ")[random.integers(3)])
    digits = _digits(span)
    if kind == "card":
        return ("/._"[random.integers(3)]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
    return (f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"({a}){b}-{c}", f"{a}{b}{c}", f"0{a}{b[0]} {b[1:]}{c}")[random.integers(7)]


# Formats of numbers that aren't personal; each # becomes a digit. In the last, words.
_HARMLESS = {
    "phone": ("20##-20##", "19##-20##", "#### ####", "### ### ###", "20## 20## ##", "20##-0#-1#", "1#.0#.20##", "20##0#1#", "1#########", "#.###.###", "20##-1#-2# 1#"),
    "card": ("####/####/####/####", "20##.20##.20##.20##"),
    "ip": ("###[.]###[.]###[.]###", "9## . 9## . 9## . 9##"),
    "email": ("look at it dot dot", "is at that dot point", "stop at once.Then", "are at home.They"),
}


def _covered(text: str, spans: Iterable[Span]) -> bytearray:
    """A 1 for each character that a span holds."""
    out = bytearray(len(text))
    for _, start, end in spans:
        out[start:end] = b"\1" * (end - start)
    return out


class SpanModel(NamedTuple):
    trees: dict[str, list[Tree]]
    thresholds: dict[str, float]

    def added(self, texts: list[str], fixed: list[list[Span]]) -> list[list[Span]]:
        """For each text, candidates that the trees accept, the surest and then the longest first
        where they overlap, and none that overlaps a span in a fixed format."""
        found: dict[str, list[tuple[int, int, int]]] = {kind: [] for kind in self.trees}
        for row, (text, known) in enumerate(zip(texts, fixed)):
            covered = _covered(text, known)
            for kind, start, end in candidate_spans(text):
                if kind in found and covered.find(1, start, end) < 0:
                    found[kind].append((row, start, end))
        scored: list[list[tuple[float, int, int, str]]] = [[] for _ in texts]
        for kind, spans in found.items():
            for low in range(0, len(spans), 10_000):
                part = spans[low : low + 10_000]
                scores = tree_scores(self.trees[kind], np.array([span_features(texts[row], start, end) for row, start, end in part]))
                for (row, start, end), score in zip(part, scores.tolist()):
                    if score >= self.thresholds[kind]:
                        scored[row].append((-score, start - end, start, kind))
        out = []
        for text, accepted in zip(texts, scored):
            taken: list[Span] = []
            covered = _covered(text, ()) if accepted else None
            for _, size, start, kind in sorted(accepted):
                if covered.find(1, start, start - size) < 0:
                    taken.append((kind, start, start - size))
                    covered[start : start - size] = b"\1" * -size
            out.append(taken)
        return out


def fit_spans(examples: list[tuple[str, str, str, str]]) -> SpanModel:
    """Learns from found spans (kind, text before, span, text after): each is written in another
    format, and a harmless number or phrase is put in its place; a part of a span is no span. A kind's threshold is the least
    at which PRECISION holds on a fifth of them that was set aside."""
    random = np.random.default_rng(3)
    trees, thresholds = {}, {}
    for kind in KINDS:
        rows, labels, sources = [], [], []
        for source, (_, before, span, after) in enumerate(e for e in examples if e[0] == kind):
            forms = _HARMLESS[kind]
            harmless = re.sub("#", lambda m: str(random.integers(10)), forms[random.integers(len(forms))])
            if kind == "card" and passes_luhn(_digits(harmless)):
                harmless = harmless[:-1] + str((int(harmless[-1]) + 1) % 10)
            written = _rewritten(kind, span, random)
            whole = (len(before), len(before) + len(written))
            text = before + written + after
            parts = [(a, b) for k, a, b in candidate_spans(text) if k == kind and whole[0] <= a and b <= whole[1] and (a, b) != whole]
            made = [(1, text, *whole), (0, before + harmless + after, len(before), len(before) + len(harmless)), *((0, text, *x) for x in parts[:1])]
            for label, *place in made:
                rows.append(span_features(*place))
                labels.append(label)
                sources.append(source)
        if sum(labels) < 25:
            continue
        x, y = np.array(rows), np.array(labels)
        aside = np.array(sources) % 5 == 0
        trees[kind] = fit_trees(x[~aside], y[~aside])
        scores = tree_scores(trees[kind], x[aside])
        order = np.argsort(-scores)
        precise = np.flatnonzero(np.cumsum(y[aside][order]) / np.arange(1, len(order) + 1) >= PRECISION)
        # Halfway to the next score, as other writers' formats score a little less than these.
        ranked = np.append(scores[order], 0)
        thresholds[kind] = max(0.5, float(ranked[precise[-1] : precise[-1] + 2].mean())) if len(precise) else 2.0
    return SpanModel(trees, thresholds)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (kind, text[max(0, a - 40) : a], text[a:b], text[b : b + 10])
            for text in batch.column("text").to_pylist() if text
            for kind, a, b in fixed_spans(text) if b - a < 100
        ]
        columns = list(zip(*rows)) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["kind", "before", "span", "after"])


def learn_spans(documents: DataFrame, text_column: str = "text") -> SpanModel:
    """A model from at most TRAINING_SPANS different spans of each kind in fixed formats, chosen by
    hash, so that a common kind leaves room for a rare one."""
    texts = documents.select(F.col(text_column).alias("text"))
    found = materialize(texts.mapInArrow(_examples, "kind string, before string, span string, after string").distinct())
    order = (F.xxhash64("span", "before"), "span", "before", "after")
    return fit_spans([tuple(r) for kind in KINDS for r in found.where(F.col("kind") == kind).orderBy(*order).limit(TRAINING_SPANS).collect()])


def find_personal_data(documents: DataFrame, model: SpanModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fixed, added): spans in fixed formats and those that the model adds, as arrays of
    (kind, start, end) by start and then kind, in characters, end exclusive. Null and empty texts
    have none; every row returns one."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            fixed = [fixed_spans(t) for t in texts]
            added = [sorted(a, key=lambda s: (s[1], KINDS.index(s[0]))) for a in model.added(texts, fixed)]
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in rows], kind) for rows in (fixed, added)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], [id_column, "fixed", "added"])

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    return texts.mapInArrow(find, f"`{id_column}` {dict(texts.dtypes)['id']}, fixed {spans}, added {spans}")


def redact(documents: DataFrame, model: SpanModel, text_column: str = "text") -> DataFrame:
    """The same rows with each span of personal data replaced by its kind in brackets, as [EMAIL];
    spans that overlap become one, named after the first. Null texts stay null."""

    @F.pandas_udf("string")
    def cleaned(texts):
        return pd.Series(redacted(texts.tolist(), model), texts.index, object)

    return documents.withColumn(text_column, cleaned(F.col(text_column)))


def redacted(texts: list[str | None], model: SpanModel) -> list[str | None]:
    fixed = [fixed_spans(t or "") for t in texts]
    cleaned = []
    for text, known, added in zip(texts, fixed, model.added([t or "" for t in texts], fixed)):
        out, last = [], 0
        for kind, start, end in sorted(known + added, key=lambda s: (s[1], KINDS.index(s[0]))):
            if start >= last:
                out += [text[last:start], f"[{kind.upper()}]"]
            last = max(last, end)
        cleaned.append("".join(out) + text[last:] if text else text)
    return cleaned


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How many spans of each kind in a fixed format the documents table has, with a digest of
    them, and all spans as text."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_personal_data(documents, learn_spans(documents))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    place = F.array(*map(F.lit, KINDS))
    ordered = F.transform(
        F.concat("fixed", "added"),
        lambda s: F.struct(s.start.alias("start"), F.array_position(place, s.kind).alias("place"), s.end.alias("end"), s.kind.alias("kind")),
    )
    kinds = F.col("fixed.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("fixed")), 256).alias("base_sha256"), listed(F.array_sort(ordered)).alias("spans"))
