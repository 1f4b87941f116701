"""Token overlaps against plain loops over bytes. All texts are made up."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from marketflow.llm.alignment import align, tokenizer_alignment
from marketflow.llm.key_sums import key_counts, key_sums

TOKENIZERS = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "one two", "one two", "naïve  café\n日本 🙂", "a ▁ b", "<s> and <|endoftext|> x</s>", "internationalisation unquestionably", "x" * 20_000, "a\r\n\tb"]


def tokens(text):
    """(id, bytes) of both tokenizers' tokens, or nothing where they don't restore the text."""
    a = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    # Byte-level tokens spell each byte as one character: printable ones as themselves, the others from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelt = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in plain)}
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    ids = a.encode(f" {text}", add_special_tokens=False).ids
    first = [(i, bytes(spelt[c] for c in a.id_to_token(i))) for i in ids]
    second = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text or "")]
    same = text and all(b"".join(t for _, t in side) == f" {text}".encode() for side in (first, second))
    return (first, second) if same else ([], [])


def expected(texts):
    rows, counts = [], Counter()
    for text in texts:
        a, b = tokens(text)
        a_bytes, b_bytes = ([k for k, (_, t) in enumerate(side) for _ in t] for side in (a, b))
        links = sorted(set(zip(a_bytes, b_bytes)))
        cuts = [i + 1 for i in range(len(a_bytes)) if i + 1 == len(a_bytes) or (a_bytes[i] != a_bytes[i + 1] and b_bytes[i] != b_bytes[i + 1])]
        groups = ["|".join(",".join(str(side[k][0]) for k in dict.fromkeys(of[start:stop])) for side, of in ((a, a_bytes), (b, b_bytes))) for start, stop in zip([0, *cuts], cuts)]
        pairs = [(a[i][0], b[j][0]) for i, j in links]
        counts.update(pairs)
        rows.append((len(a), len(b), len(groups), pairs, sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(a, b, g, len(p), sum(counts[x] == best[x[1]] for x in p), sum(counts[x] for x in p), h) for a, b, g, p, h in rows]


def test_alignment_equals_plain_loops(spark):
    rng = random.Random(3)
    texts = TEXTS + [" ".join("".join(rng.choices("abcdeé -_1", k=rng.randint(1, 9))) for _ in range(40)) for _ in range(20)]
    rows = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a long, id string")
    names = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    got = sorted(tuple(r[n] for n in names) for r in tokenizer_alignment(rows, TOKENIZERS).collect())
    assert got == [(i, *r) for i, r in enumerate(expected(texts))]
    assert tokenizer_alignment(rows.limit(0), TOKENIZERS).count() == 0


def test_links_within_a_group():
    """Tokens of 2, 2, 1 and 3 bytes against tokens of 3, 2 and 3."""
    found = align(np.array([2, 4, 5, 8]), np.array([3, 5, 8]))
    assert found.links.columns.tolist() == [0, 0, 1, 1, 2] and found.links.values.tolist() == [2, 1, 1, 1, 3]
    both = found.group_links()
    assert np.diff(both.bounds).tolist() == [2, 2, 2, 1] and both.columns.tolist() == [0, 1, 0, 1, 0, 1, 2]


def test_sums_are_the_same_for_common_and_rare_keys(spark):
    rng = random.Random(5)
    rows = [(i, sorted(rng.sample(range(60), rng.randint(0, 20)))) for i in range(50)]
    documents = spark.createDataFrame([(i, k, [x % 3 + 1 for x in k]) for i, k in rows], "row long, keys array<long>, times array<long>")
    counts = key_counts(documents).where("key % 7 > 0")
    values = counts.selectExpr("key", "count", "key * 10 as tens", "key / 4 as quarters")
    want = [(i, sum((x % 3 + 1) * x * 10 for x in k if x % 7), sum((x % 3 + 1) * x / 4 for x in k if x % 7)) for i, k in rows]
    for common in (0, 20, 1000):
        got = sorted(map(tuple, key_sums(documents, values, common).collect()))
        assert [g[:2] for g in got] == [w[:2] for w in want] and np.allclose(got, want)
