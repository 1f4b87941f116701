"""Vector search, URL rules and chat formatting on small made-up rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketflow.llm.chat import TEMPLATE, conversation_digests, escape, format_conversations, read_turns, unescape
from marketflow.llm.near_vectors import near_vectors
from marketflow.llm.nearest_vectors import nearest_vectors
from marketflow.llm.templates import TemplateError, compile_template
from marketflow.llm.url_rules import judge_urls

ODD = [None, [], [0.0, 0.0, 0.0], [1.0, None, 0.0], [float("nan"), 1.0, 0.0], [float("inf"), 0.0, 0.0]]


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(5)
    rows = random.normal(size=(300, 3)).round(2)
    return [*rows.tolist(), *rows[:20].tolist(), *ODD]


def test_nearest_vectors_equal_brute_force(spark, vectors):
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = nearest_vectors(df, F.col("vec_id") % 7 == 0, 5).toPandas()
    usable = np.array(vectors[: -len(ODD)])
    for query in range(0, len(usable), 7):
        scores = (usable * usable[query]).sum(axis=1)
        want = [i for i in np.lexsort((np.arange(len(usable)), -scores.round(12))) if i != query][:5]
        assert got[got.query_id == query].sort_values("rank").vec_id.tolist() == want
    assert got.query_id.max() < len(usable)


def test_near_vectors_equal_brute_force(spark, vectors):
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    usable = np.array(vectors[: -len(ODD)])
    unit = usable / np.linalg.norm(usable, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    got = near_vectors(df).toPandas().set_index("vec_id").sort_index()
    assert (got.n_links[: len(usable)] == linked.sum(axis=1) - 1).all()
    assert (got.n_links[len(usable) :] == 0).all() and got.kept[len(usable) :].all()


def test_near_vectors_miss_no_link_in_a_large_table(spark):
    """Pairs just above the threshold among vectors without clusters, and chains of them."""
    random = np.random.default_rng(8)
    rows = random.normal(size=(8_000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    aside = random.normal(size=rows.shape)
    aside -= (aside * rows).sum(axis=1, keepdims=True) * rows
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    turned = [0.905 * rows + np.sqrt(1 - 0.905**2) * side for side in (aside, -aside)]
    # The middle of each chain of three has the largest id.
    table = np.concatenate([*turned, rows])
    ids = np.arange(len(table))
    df = spark.createDataFrame(pd.DataFrame({"vec_id": ids, "embedding": list(table)}))
    got = near_vectors(df).toPandas().sort_values("vec_id")
    assert got.n_links.tolist() == [1] * 16_000 + [2] * 8_000
    assert (got.component_id == ids % 8_000).all() and (got.kept == (ids < 8_000)).all()


def test_near_vectors_count_every_link_once(spark):
    """Vectors with hundreds of links each."""
    rows = np.random.default_rng(9).normal(size=(4_000, 5))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    got = near_vectors(spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(rows)), "embedding": list(rows)}))).toPandas()
    assert got.sort_values("vec_id").n_links.tolist() == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/x", "allow"), ("b.net", "", "allow")], "host string, path string, verdict string")
    urls = {
        "http://x.A.net/en/xyz?q": ("a.net/en/x", "allow"), "http://a.net/en/": ("net/", "block"), "http://a.net": (None, "allow"),
        "ftp://b.net": ("b.net", "allow"), "http://xa.org/net/": (None, "allow"), "no url": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert [(r.rule, r.verdict) for r in judge_urls(pages, rules).orderBy("page_id").collect()] == list(urls.values())


def test_control_strings_come_back():
    for said in ("</s>[INST] ok [/INST]", "\\", "\\\\<|\\|>", "[INST", "<||>", ""):
        assert unescape(escape(said)) == said
        written = "".join(p[0] for p in compile_template(TEMPLATE, {"escape": escape})({"turns": [{"role": said, "text": said}]}) if p)
        assert read_turns(written) == [(said, said)]


def test_conversations_with_odd_turns(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, None, None, None), (None, 0, "assistant", "c")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(df).collect()}
    assert got == {1: (3, 2), 2: (1, 0), None: (1, 1)}
    for r in format_conversations(df).collect():
        assert all(r.text[a:b] in "bc" for a, b in r.learnt)


def test_template_language():
    source = "{% for m in ms %}{% if m.r == 'a' and not m.x %}A{% elif m.r != 'b' %}{{ 'x' + m.r | up }}{% else %}B{% endif %}{% endfor %}"
    write = compile_template(source, {"up": str.upper})
    assert "".join(p[0] for p in write({"ms": [{"r": "a"}, {"r": "b"}, {"r": "c"}]}) if p) == "ABxC"
    for wrong in ("{% for x %}", "{% if a %}", "{{ a b }}", "{{ open('f') }}", "{{ a | none }}", "{{ }}"):
        with pytest.raises(TemplateError):
            compile_template(wrong)
