"""A small causal self-attention model of token ids, with its training, in numpy.

Texts stand in blocks of BLOCK tokens. Each block is one context window: its tokens attend to
the block before and to those before them in their own, so windows overlap and each token is
scored once, with BLOCK to 2 * BLOCK - 1 tokens before it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BLOCK, HEADS, WIDTH, HIDDEN = 16, 1, 24, 32
# Multiplications of a product that is made at once.
PRODUCT = 1 << 18
# Nodes next to the tree's root. Most steps of most paths are among them, so they are worked out for
# every token, in one product; the others only for the tokens below them.
TOP = 128
# Blocks that are scored together, those of a step of training, and its size.
TOGETHER, STEP, RATE = 512, 128, 0.1
_FAR = np.float32(-1e9)
# The largest log odds of a node, and what each id counts if it never occurred.
MOST_ODDS, RARE = 10, 0.01
# How far before a token of a block each token of the window is; negative ones are hidden.
_DISTANCE = np.arange(BLOCK)[:, None] + BLOCK - np.arange(2 * BLOCK)


class Tree(NamedTuple):
    """A binary tree with all ids as leaves, the frequent ones near the root. From bounds[i] on are
    the inner nodes above id i, and 1 or -1 for the side that each is left by."""

    bounds: np.ndarray
    nodes: np.ndarray
    sides: np.ndarray


def frequency_tree(counts: np.ndarray) -> tuple[Tree, np.ndarray]:
    """The Huffman tree of ids by count, and for each inner node the log odds of its sides, so
    that an untrained model gives each id its share of all counts."""
    size = len(counts)
    weights = np.concatenate([counts + RARE, np.zeros(size - 1)])
    heap = [(w, i) for i, w in enumerate(weights[:size].tolist())]
    heapq.heapify(heap)
    above, side = np.full(2 * size - 1, -1), np.zeros(2 * size - 1, np.float32)
    odds = np.zeros(size - 1, np.float32)
    for node in range(size, 2 * size - 1):
        (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
        above[left] = above[right] = node
        side[left], side[right] = 1, -1
        odds[node - size] = np.log(a / b)
        heapq.heappush(heap, (a + b, node))
    leaves, at, level = np.arange(size), np.arange(size), []
    while len(leaves):
        up = above[at]
        leaves, at, up = leaves[up >= 0], at[up >= 0], up[up >= 0]
        level.append((leaves, up - size, side[at]))
        at = up
    leaves, nodes, sides = (np.concatenate(x) for x in zip(*level))
    order = np.argsort(leaves, kind="stable")
    bounds = np.concatenate([[0], np.cumsum(np.bincount(leaves, minlength=size))])
    return Tree(bounds, nodes[order].astype(np.uint16 if size < 1 << 16 else np.int64), sides[order]), odds


def blocks_of(texts: list[np.ndarray], starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each token of some texts follows, at first the text's one of `starts`, in blocks; the
    token itself, or -1 after the end of a text; and which blocks begin a text."""
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = -(-sizes // BLOCK)
    begins = np.cumsum(counts) - counts
    tokens = np.full(counts.sum() * BLOCK, -1, np.int64)
    tokens[np.arange(sizes.sum()) + np.repeat(begins * BLOCK - np.cumsum(sizes) + sizes, sizes)] = np.concatenate(texts) if texts else []
    before = np.maximum(np.append(0, tokens[:-1])[: len(tokens)], 0)
    before[begins[counts > 0] * BLOCK] = np.asarray(starts)[counts > 0]
    first = np.zeros(counts.sum(), bool)
    first[begins[counts > 0]] = True
    return before.reshape(-1, BLOCK), tokens.reshape(-1, BLOCK), first


def _times(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """rows @ matrix, in products too small to be dealt to threads: a task has a core of its own."""
    out = np.empty((len(rows), matrix.shape[1]), np.float32)
    together = max(1, PRODUCT // matrix.size)
    for low in range(0, len(rows), together):
        np.matmul(rows[low : low + together], matrix, out=out[low : low + together])
    return out


def _summed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a.T @ b, likewise."""
    together = max(1, PRODUCT // (a.shape[1] * b.shape[1]))
    return sum(a[low : low + together].T @ b[low : low + together] for low in range(0, len(a), together))


def _row_sums(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different numbers in `rows`, how often each occurs, and the sums of their `values`."""
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(rows)])
    if not len(rows):
        return first, first, values
    return ordered[first].astype(np.int64), np.diff(np.append(first, len(rows))), np.add.reduceat(values[order], first)


class Attention:
    """`weights` holds, by name, the vectors of ids and of the tree's nodes, with a row for each,
    and the matrices of the layers."""

    def __init__(self, tree: Tree, weights: dict[str, np.ndarray]):
        self.tree, self.weights = tree, weights

    @classmethod
    def new(cls, counts: np.ndarray, seed: int = 1) -> Attention:
        tree, odds = frequency_tree(counts)
        random = np.random.default_rng(seed)
        made = lambda *shape, by=0.1: (random.standard_normal(shape) * by).astype(np.float32)
        inner, near = WIDTH**-0.5, np.zeros((HEADS, 2 * BLOCK), np.float32)
        # Heads start out looking at the last tokens, each at others.
        for head in range(HEADS):
            near[head, head + 1] = 2
        weights = {
            "ids": made(len(counts), WIDTH, by=0.3), "nodes": np.zeros((len(counts) - 1, WIDTH), np.float32), "odds": odds[:, None],
            "query": made(WIDTH, WIDTH, by=inner), "key": made(WIDTH, WIDTH, by=inner), "value": made(WIDTH, WIDTH, by=inner), "out": made(WIDTH, WIDTH, by=inner),
            "near": near, "up": made(WIDTH, HIDDEN, by=inner), "shift": np.zeros((1, HIDDEN), np.float32), "down": made(HIDDEN, WIDTH, by=HIDDEN**-0.5),
        }
        return cls(tree, weights)

    def _run(self, before: np.ndarray, first: np.ndarray, tokens: np.ndarray, learn: bool, tables: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, dict]:
        """Log probabilities of `tokens`, 0 where there is none, and their slopes by weight.
        `before` has one block more, which the first one attends to. `tables` may have the query,
        key and value of each id, ready made."""
        w, n = self.weights, len(tokens)
        heads = lambda x: x.reshape(*x.shape[:2], HEADS, -1).transpose(0, 2, 1, 3)
        pairs = lambda x: np.concatenate([x[:-1], x[1:]], axis=2)
        flat = lambda x: x.transpose(0, 2, 1, 3).reshape(-1, WIDTH)
        scale = np.float32((WIDTH // HEADS) ** -0.5)
        known = np.take(w["ids"], before, axis=0)
        every = known.reshape(-1, WIDTH)
        own = every[BLOCK:]
        if tables is None:
            query, key, value = (heads(_times(x, w[name]).reshape(-1, BLOCK, WIDTH)) for x, name in ((own, "query"), (every, "key"), (every, "value")))
        else:
            query, key, value = (heads(np.take(tables[name], x, axis=0)) for x, name in ((before[1:], "query"), (before, "key"), (before, "value")))
        query, key, value = query * scale, pairs(key), pairs(value)
        attention = query @ key.transpose(0, 1, 3, 2)
        attention += np.where(_DISTANCE >= 0, w["near"][:, np.maximum(_DISTANCE, 0)], _FAR)
        attention[first, :, :, :BLOCK] = _FAR
        attention -= attention.max(axis=3, keepdims=True)
        np.exp(attention, out=attention)
        attention /= attention.sum(axis=3, keepdims=True)
        seen = flat(attention @ value)
        mixed = own + _times(seen, w["out"])
        hidden = np.maximum(_times(mixed, w["up"]) + w["shift"], 0)
        state = mixed + _times(hidden, w["down"])

        places = np.flatnonzero(tokens.ravel() >= 0)
        bounds, some = self.tree.bounds, tokens.ravel()[places]
        sizes = bounds[some + 1] - bounds[some]
        ends = np.cumsum(sizes)
        steps = np.arange(ends[-1] if len(ends) else 0) + np.repeat(bounds[some] - ends + sizes, sizes)
        nodes, sides = np.take(self.tree.nodes, steps), np.take(self.tree.sides, steps)
        # Nodes are numbered towards the root.
        low = max(0, len(w["nodes"]) - TOP)
        top, states, token = w["nodes"][low:], state[places], np.repeat(np.arange(len(places)), sizes)
        near, far = np.flatnonzero(nodes >= low), np.flatnonzero(nodes < low)
        cells = token[near] * len(top) + (nodes[near] - low)
        below, ways = np.take(states, token[far], axis=0), np.take(w["nodes"], nodes[far], axis=0)
        odds = np.take(w["odds"], nodes)
        odds[near] += np.take(_times(states, top.T), cells)
        odds[far] += np.einsum("ij,ij->i", below, ways)
        odds *= sides
        # Bounded, so that no path has a probability of 0; both sides of a node still add up to 1.
        side = np.tanh(np.clip(odds, -MOST_ODDS, MOST_ODDS) / 2) / 2 + np.float32(0.5)
        logs = np.zeros(n * BLOCK)
        if len(places):
            logs[places] = np.log(np.multiply.reduceat(side, ends - sizes, dtype=np.float64))
        if not learn or not len(places):
            return logs.reshape(n, BLOCK), {}

        slope = sides * (1 - side)
        table = np.zeros((len(places), len(top)), np.float32)
        table.ravel()[cells] = slope[near]
        found, often, sums = _row_sums(nodes[far], np.column_stack([below, np.ones(len(far), np.float32)]) * slope[far, None])
        found, often = np.append(found, np.arange(low, low + len(top))), np.append(often, np.bincount(nodes[near] - low, minlength=len(top)))
        sums = np.concatenate([sums, np.column_stack([_summed(table, states), table.sum(axis=0)])])
        slopes = {"nodes": (found, often, sums[:, :-1]), "odds": (found, often, sums[:, -1:])}
        d_states = _times(table, top)
        if len(far):
            above, first_far = token[far], np.flatnonzero(np.diff(token[far], prepend=-1))
            d_states[above[first_far]] += np.add.reduceat(ways * slope[far, None], first_far)
        d_state = np.zeros_like(state)
        d_state[places] = d_states
        d_hidden = _times(d_state, w["down"].T) * (hidden > 0)
        d_mixed = d_state + _times(d_hidden, w["up"].T)
        d_seen = heads(_times(d_mixed, w["out"].T).reshape(n, BLOCK, WIDTH))
        d_attention = d_seen @ value.transpose(0, 1, 3, 2)
        d_attention = attention * (d_attention - (attention * d_attention).sum(axis=3, keepdims=True))
        d_near = np.zeros_like(w["near"])
        summed, shown = d_attention.sum(axis=0), _DISTANCE >= 0
        for head in range(HEADS):
            d_near[head] = np.bincount(_DISTANCE[shown], summed[head][shown], 2 * BLOCK)

        def unpaired(x: np.ndarray) -> np.ndarray:
            out = np.zeros((n + 1, HEADS, BLOCK, x.shape[3]), np.float32)
            out[:-1] += x[:, :, :BLOCK]
            out[1:] += x[:, :, BLOCK:]
            return flat(out)

        d_query = flat(d_attention @ key) * scale
        d_key, d_value = unpaired(d_attention.transpose(0, 1, 3, 2) @ query), unpaired(attention.transpose(0, 1, 3, 2) @ d_seen)
        d_known = _times(d_key, w["key"].T) + _times(d_value, w["value"].T)
        d_known[BLOCK:] += d_mixed + _times(d_query, w["query"].T)
        slopes |= {"ids": _row_sums(before.ravel().astype(nodes.dtype), d_known)}
        dense = {
            "query": _summed(own, d_query), "key": _summed(every, d_key), "value": _summed(every, d_value), "out": _summed(seen, d_mixed), "near": d_near,
            "up": _summed(mixed, d_hidden), "shift": d_hidden.sum(axis=0, keepdims=True), "down": _summed(hidden, d_state),
        }
        return logs.reshape(n, BLOCK), slopes | {name: (slice(None), len(places), d) for name, d in dense.items()}

    def _batches(self, texts: list[np.ndarray], starts: np.ndarray, together: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        before, tokens, first = blocks_of(texts, starts)
        before = np.concatenate([np.zeros((1, BLOCK), np.int64), before])
        for low in range(0, len(tokens), together):
            high = low + together
            yield before[low : high + 1], first[low:high], tokens[low:high]

    def scores(self, texts: list[np.ndarray], starts: np.ndarray) -> np.ndarray:
        """The natural log of each text's probability. `starts` has the id before each text."""
        tables = {name: _times(self.weights["ids"], self.weights[name]) for name in ("query", "key", "value")}
        logs = [self._run(*batch, False, tables)[0].sum(axis=1) for batch in self._batches(texts, starts, TOGETHER)]
        text = np.repeat(np.arange(len(texts)), [-(-len(t) // BLOCK) for t in texts])
        return np.bincount(text, np.concatenate(logs) if logs else [], len(texts))


class Training:
    """Gradient steps (Adagrad) on a copy of a model's weights. `times` counts for each row of each
    weight the tokens that it was trained on."""

    def __init__(self, model: Attention):
        self.model = Attention(model.tree, {name: w.copy() for name, w in model.weights.items()})
        self.squares = {name: np.full((len(w), 1 if name in ("ids", "nodes") else w.shape[1]), 1e-4, np.float32) for name, w in model.weights.items()}
        self.times = {name: np.zeros(len(w), np.float32) for name, w in model.weights.items()}

    def learn(self, texts: list[np.ndarray], starts: np.ndarray) -> None:
        for batch in self.model._batches(texts, starts, STEP):
            for name, (rows, times, slope) in self.model._run(*batch, True)[1].items():
                squares = self.squares[name]
                square = slope * slope
                squares[rows] += square.mean(axis=1, keepdims=True) if squares.shape[1] == 1 else square
                self.model.weights[name][rows] += RATE * slope / np.sqrt(squares[rows])
                self.times[name][rows] += times
