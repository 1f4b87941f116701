"""Operators on documents, against brute force, round trips and held-out labels. All texts are
made up for the tests."""

import os
import random
import re
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_civil, keep_different, keep_good
from marketflow.llm.near_text import near_duplicates
from marketflow.llm.packing import VOCABULARY, pack
from marketflow.llm.personal_data import SpanModel, candidate_spans, find_personal_data, fixed_spans, learn_spans, redact
from marketflow.llm.quality import document_quality, learn_quality, quality
from marketflow.llm.sentence_pieces import MODEL, encode_texts, read_pieces
from marketflow.llm.toxicity import CONTEXT, DISCOUNT, document_ratios, document_toxicity, learn_toxicity, letter_ratios, toxicity
from marketflow.session import materialize

SCHEMA = "doc_id long, text string, score string, id string"
DATA = os.environ["TEST_DATA_DIR"]
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def texts(seed=1):
    """Nulls, blanks, very long words, repeats, and a family of copies that drift apart."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    base = [word() for _ in range(60)]
    out = [None, "", "  \n ", "One", "one", "x" * 5000, "a  b\t\n c ", "▁ 🙂", "a<|endoftext|>b", "one two three four five", "ONE two three four\tfive"]
    for _ in range(60):
        if rng.random() < 0.5:
            base = base[:]
            base[rng.randrange(60)] = word()
        out.append(" ".join(base))
    return out + [" ".join(word() for _ in range(rng.randint(1, 40))) for _ in range(30)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "taken", "taken") for i, t in enumerate(texts())], SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(documents):
    sets = [shingles(t) for t in texts()]
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents).collect()}
    assert got == {i: (len(s), component[i], component[i] == i) for i, s in enumerate(sets)}


def test_packing_keeps_every_token(documents):
    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    rows = pack(documents, os.path.join(TOKENIZERS, VOCABULARY), most=64).toPandas()
    for i, text in enumerate(texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = rows[rows.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length[1:] == 64).all()
        assert [crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    rows = rows.sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id").length.cumsum()
    assert (ends - rows.length == rows.offset).all() and ends.max() <= 64


def test_pieces_restore_every_text(documents):
    rows = encode_texts(documents, read_pieces(os.path.join(TOKENIZERS, MODEL))).collect()
    assert len(rows) == len(texts()) and all(r.restored for r in rows)


def test_fixed_spans():
    text = "to a.b@c.example and a@b, 1.2.3.4 1.2.3.999 4111 1111 1111 1111 4111111111111112 +1 (415) 555-0100"
    assert [(k, text[a:b]) for k, a, b in fixed_spans(text)] == [
        ("email", "a.b@c.example"), ("ip", "1.2.3.4"), ("phone", "+1 (415) 555-0100")
    ]


@pytest.mark.parametrize("span", [
    "jane (at) example.com", "jane[at]example.com", "jane AT example DOT com", "4155550100", "07700 900123", "(415)555-0100", "3782.822463.10005",
])
def test_candidates_in_common_formats(span):
    """Made-up addresses and numbers."""
    text = f"write to {span}, or not"
    assert span in [text[a:b] for _, a, b in candidate_spans(text)]


def test_rare_kinds_have_a_model(spark):
    """Made-up card numbers among many more made-up addresses, some of them repeated."""
    cards = [n for n in range(4111111111110000, 4111111111111000) if not fixed_spans(f"{n}") == []][:60]
    rows = [(f"card {n} ok",) for n in cards] + [(f"mail u{i}@a{i % 7}.example now",) for i in range(15_000)] + [("mail x@y.example now",)] * 5_000
    assert {"card", "email"} <= set(learn_spans(spark.createDataFrame(rows, "text string")).trees)


def test_redaction_keeps_other_columns_and_nulls(spark):
    rows = [(1, "mail x@y.example now", "s", "i"), (2, None, None, None), (3, "", "s", "i")]
    model = SpanModel({}, {})
    df = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in redact(df, model).orderBy("doc_id").collect()] == [(1, "mail [EMAIL] now", "s", "i"), *rows[1:]]
    assert [len(r.fixed) for r in find_personal_data(df, model).orderBy("doc_id").collect()] == [1, 0, 0]


@pytest.mark.parametrize(("job", "label", "recall", "precision"), [(document_quality, "quality", 0.97, 0.97), (document_toxicity, "toxic", 0.85, 0.85)])
def test_held_out_documents(spark, job, label, recall, precision):
    rows = job(spark, f"{DATA}/sf0.1").where("held_out").join(spark.read.parquet(f"{DATA}/sf0.1/labels.parquet"), "doc_id")
    found, wanted, right = rows.selectExpr("sum(predicted)", f"sum({label})", f"sum(predicted * {label})").first()
    assert wanted > 100 and right / wanted >= recall and right / found >= precision


def test_odd_texts_have_scores(spark, documents):
    """Learnt from made-up words; the documents hold null, blank and very long texts."""
    learnt = spark.createDataFrame([(i, ("good " if i % 2 else "vile ") * (i % 7 + 1), "x", "x") for i in range(200)], SCHEMA)
    labels = learnt.selectExpr("doc_id", "cast(doc_id % 2 as int) as label")
    nothing = labels.limit(0)
    for known in (labels, nothing):
        columns = quality(learn_quality(learnt, known)), toxicity(spark, learn_toxicity(learnt, known))
        for column in columns:
            scores = [r.made for r in documents.select(column.alias("made")).collect()]
            assert len(scores) == len(texts()) and all(0 <= s <= 1 for s in scores)
            assert documents.limit(0).select(column).count() == 0


def kneser_ney(words):
    """The log ratio of a word's letters, by the definition. `words` maps each known word to how
    often it counts in toxic and in ordinary texts."""
    padded = {f" {w} ": n for w, n in words.items()}
    grams = [(w[max(0, i - CONTEXT) : i], w[i], n) for w, n in padded.items() for i in range(1, len(w))]
    different = {(context, letter) for context, letter, _ in grams}

    def ratio(word):
        total, word = 0, f" {word} "
        for i in range(1, len(word)):
            context, letter = word[max(0, i - CONTEXT) : i], word[i]
            if (context, letter) not in different:
                continue
            rest = [x for c, x in different if c[1:] == context[1:] and len(c) == len(context)]
            # The first letter of a word has no shorter context than none.
            shared = rest.count(letter) / len(rest)
            odds = []
            for kind in (0, 1):
                after = {}
                for c, x, n in grams:
                    if c == context and n[kind]:
                        after[x] = after.get(x, 0) + n[kind]
                every = sum(after.values())
                odds.append((max(after.get(letter, 0) - DISCOUNT, 0) + DISCOUNT * len(after) * shared) / every if every else shared)
            total += np.log(odds[0] / odds[1])
        return total

    return ratio


def test_toxicity_equals_the_definition():
    """Every made-up word counts, with the sum of its letters' ratios, in capitals too."""
    rng = random.Random(4)
    spell = lambda: "".join(rng.choice("abcd") for _ in range(rng.randint(1, 14)))
    words = {spell(): (rng.randint(0, 3), rng.randint(1, 3)) for _ in range(40)}
    toxic, ordinary = np.array(list(words.values()), float).T
    model = letter_ratios([w.encode() for w in words], toxic, ordinary)
    ratio = kneser_ney(words)
    for a, b in zip([*words, "dcba"], ["abba", *words]):
        first, second = ratio(a), ratio(b)
        want = [max(first, second), max(first / (len(a) + 1), second / (len(b) + 1)), (first + second) / 2, sum({first, second})]
        assert np.allclose(document_ratios([f"{a.upper()}!! 12 {b}"], model), want)
    assert (document_ratios([None, "", "12 !!"], model) == 0).all()


def test_stages_keep_null_and_repeated_ids(spark):
    """Rows of the documents table, some without an id and one of them twice."""
    folder = f"{DATA}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 and toxic = 0"), "doc_id", "left_semi")
    docs = docs.orderBy("doc_id").limit(40)
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    both = materialize(docs.unionByName(nameless).unionByName(docs))
    for stage in (keep_good, keep_civil):
        named, without = stage(spark, both, folder).selectExpr("count(doc_id)", "count_if(doc_id is null)").first()
        assert named == 2 * without > 40
    named, different, without = keep_different(spark, both, folder).selectExpr("count(doc_id)", "count(distinct doc_id)", "count_if(doc_id is null)").first()
    assert named == different > 0 and without == 40


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == 0
    assert pack(empty, os.path.join(TOKENIZERS, VOCABULARY)).count() == 0
