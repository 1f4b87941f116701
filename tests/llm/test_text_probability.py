"""The attention model against its definition, and text probabilities against plain counting."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketflow.llm.attention import BLOCK, Attention, frequency_tree
from marketflow.llm.packing import VOCABULARY
from marketflow.llm.text_probability import END, _tokenizer, learn_subwords, passages, spell, text_probability, word_starts

STARTS = np.zeros(1, np.int64)


@pytest.fixture()
def model():
    return Attention.new(np.arange(1.0, 41.0), seed=3)


def made_nodes(model):
    """Gives the tree's nodes vectors, which a new model lacks."""
    model.weights["nodes"][:] = np.random.default_rng(5).standard_normal(model.weights["nodes"].shape) / 3
    return model


def test_untrained_model_gives_each_id_its_share():
    counts = np.array([5.0, 1.0, 30.0, 9.0])
    model = Attention.new(counts)
    found = [math.exp(model.scores([np.array([i])], STARTS)[0]) for i in range(4)]
    assert found == pytest.approx((counts + 0.01) / (counts + 0.01).sum(), rel=1e-4)


def test_probabilities_of_what_may_follow_add_up_to_one(model):
    before = list(np.random.default_rng(1).integers(0, 40, BLOCK + 5))
    scores = made_nodes(model).scores([np.array([*before, i]) for i in range(40)], np.zeros(40, np.int64))
    assert np.exp(scores - model.scores([np.array(before)], STARTS)).sum() == pytest.approx(1, rel=1e-3)


def test_frequent_ids_have_short_paths():
    tree, _ = frequency_tree(np.array([100.0, 1, 1, 1, 1, 1]))
    assert np.diff(tree.bounds)[0] == 1 and np.diff(tree.bounds)[1:].min() > 1


def test_texts_are_scored_alike_alone_and_together(model):
    random = np.random.default_rng(2)
    texts = [random.integers(0, 40, n) for n in (1, BLOCK, BLOCK + 1, 20_000, 0, 7)]
    together = made_nodes(model).scores(texts, np.zeros(6, np.int64))
    assert together == pytest.approx([model.scores([t], STARTS)[0] for t in texts], rel=1e-5)


def test_slopes_are_those_of_the_score(model):
    text = np.random.default_rng(4).integers(0, 40, 2 * BLOCK + 3)
    ((before, first, tokens),) = made_nodes(model)._batches([text], STARTS, 10)
    slopes = model._run(before, first, tokens, True)[1]
    for name, (rows, _, slope) in slopes.items():
        full = np.zeros_like(model.weights[name])
        full[rows] = slope
        place = np.unravel_index(np.abs(full).argmax(), full.shape)
        weights, step, found = model.weights[name], 2e-2, []
        for way in (step, -2 * step):
            weights[place] += way
            found.append(model._run(before, first, tokens, False)[0].sum())
        weights[place] += step
        assert (found[0] - found[1]) / (2 * step) == pytest.approx(full[place], rel=0.05), name


def plain_scores(rows):
    """(n_tokens, n_known, train_tokens, base_score) by id, from one pass over lists of words."""
    words = {i: [*re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""] for i, t, _ in rows}
    counts = Counter(w for i, _, learn in rows if learn for w in words[i])
    total, kinds = sum(counts.values()), len(counts)
    score = lambda w: math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1)))
    return {i: (len(w), sum(counts[x] > 0 for x in w), total, pytest.approx(sum(map(score, w)))) for i, w in words.items()}


def test_counts_and_base_scores_with_odd_rows(spark):
    texts = [None, "", "  \n", "The cat the CAT", "a b Été été", "x" * 5000, "the end", "word " * 3000, "<|endoftext|> the"]
    rows = [(i, t, i % 3 != 0) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").withColumn("row", F.lit("clash")).withColumn("score", F.lit(1))
    found = text_probability(table, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), one_in=1).collect()
    assert {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found} == plain_scores(rows)
    assert all(r.score < 0 and math.isfinite(r.score) for r in found)


@pytest.mark.parametrize("words", [[], ["the"], ["it's", "'s", "été,", "x" * 300, "12|ab", "猫が", "<|endoftext|>"], ["mot\u00a0:", "a\u3000", "b"], ["a\u00a0", "\u00a0b", "\u3000", "\u2003\u2003", "c"]])
def test_words_are_spelt_alike_alone_and_together(words):
    """White space other than ASCII belongs to words, also at their ends."""
    encoding = _tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    opens = word_starts(encoding)
    alone = [encoding.encode_ordinary(" " + word) for word in words]
    ids, sizes = spell(words, encoding, opens)
    assert len(opens) == END + 1 and sizes.tolist() == [len(a) for a in alone]
    assert ids.tolist() == [i for a in alone for i in a]


def test_every_subword_of_every_text_is_learnt(spark, monkeypatch):
    steps = []
    monkeypatch.setattr("marketflow.llm.text_probability._train", lambda texts, model, one_in: steps.append((texts, one_in)) or model)
    sizes = [0, 1, 127, 128, 129, 5000, *range(40)]
    learn_subwords(spark.createDataFrame([(i, np.full(n, i, "<u2").tobytes()) for i, n in enumerate(sizes)], "row long, subwords binary"))
    texts, one_in = steps[-1]
    rows = texts.collect()
    found, _ = passages([np.frombuffer(r.subwords, "<u2") for r in rows], [r.row for r in rows], one_in)
    assert np.bincount(np.concatenate(found), minlength=len(sizes)).tolist() == sizes


@pytest.mark.parametrize("texts", [[], ["none to learn from", None]])
def test_nothing_to_learn_from(spark, texts):
    table = spark.createDataFrame([(i, t, False) for i, t in enumerate(texts)], "doc_id long, text string, learn boolean")
    found = text_probability(table, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).collect()
    assert sorted((r.doc_id, r.n_known, r.train_tokens, r.base_score) for r in found) == [(i, 0, 0, 0) for i in range(len(texts))]


def test_order_of_words_counts_in_held_out_texts(spark):
    """Made-up texts whose words take turns: reading them in order must beat counting them."""
    words = ["red", "green", "blue", "one", "two", "three"]
    texts = [" ".join(words[(i + k) % 6] for k in range(600)) for i in range(300)]
    rows = [(i, t, zlib.crc32(str(i).encode()) % 10 != 0) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, learn boolean").repartition(3)
    found = text_probability(table, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).where("not learn").collect()
    assert len(found) > 10 and all(r.score > 0.5 * r.base_score for r in found)
