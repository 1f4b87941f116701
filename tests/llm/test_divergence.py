"""Distances between sources against exact arithmetic over whole texts. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from marketflow.llm.divergence import share, source_divergence

SCHEMA = "lang string, source string, text string, item string, value string"


def expected(rows, least, top):
    terms = lambda t: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts, spread = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text, *_ in rows:
        counts[lang or "", source or ""].update(terms(text))
        spread[lang or ""].update(set(terms(text)))
    out = []
    for lang in spread:
        kept = [t for t, n in spread[lang].items() if n >= least]
        sources = {s: c for (l, s), c in counts.items() if l == lang}
        every = sum(sources.values(), Counter())

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        q = shares(every)
        for s, count in sources.items():
            p = shares(count)
            pairs = [(-sum((p[t] - x) ** 2 // x for t, x in shares(c).items()), o.encode()) for o, c in sources.items() if o != s]
            more = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept if count[t] and p[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(more)[:top])):
                out += [(lang, s, part, item.decode(), -v, k + 1) for k, (v, item) in enumerate(found)]
    return sorted(out)


def test_divergence_equals_exact_arithmetic(spark):
    rng = random.Random(2)
    words = ["Été", "naïve", "ALPHA", "beta", "gamma-ray", "x1y", "日本", "of", "of", "of", "É", "it's"]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", None, "é"]), " ".join(rng.choices(words, k=rng.randint(0, 30))), "x", "y") for _ in range(80)]
    rows += [("en", "quiet", None, "x", "y"), ("de", "only", "one text", "x", "y"), ("de", "other", "", "x", "y"), ("en", "a", "of " * 50_000, "x", "y")]
    rows += rows[:3]
    for least, top in ((3, 200), (6, 4)):
        got = source_divergence(spark.createDataFrame(rows, SCHEMA), least, top).select("lang", "source", "part", "item", "value", "rank").collect()
        assert sorted(map(tuple, got)) == expected(rows, least, top)
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_of_very_large_counts_are_exact():
    """A word may occur more often than 64 bits hold parts of."""
    counts = np.array([0, 7, 10**13, 3 * 10**14 - 1])
    assert share(counts, 10**15 + 7, np.floor_divide).tolist() == [1 + 10**9 * (c + 1) // (10**15 + 7) for c in counts.tolist()]
