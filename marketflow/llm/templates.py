"""A small, closed template language for chat formats, compiled to Python closures.

    {{ value }}                          writes a value
    {% for name in value %} {% endfor %}
    {% if value %} {% elif value %} {% else %} {% endif %}
    {% generation %} {% endgeneration %} marks what a model learns to write

A value is a quoted string, a name, name.field, a filter (value | name), a comparison (== or
!=), a sum of strings (+), or these joined by and, or and not. A template sees only the names
and filters it is given: it can't call functions or reach Python attributes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import Any

# A piece of output with whether it lies in a generation block; None where a turn of a loop ends.
Piece = tuple[str, bool] | None
Value = Callable[[dict], Any]
_TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKENS = re.compile(r"\s*('(?:[^'\\]|\\.)*'|==|!=|[A-Za-z_]\w*|[+|.()])")
_ESCAPES = {"\\n": "\n", "\\t": "\t", "\\'": "'", "\\\\": "\\"}


class TemplateError(ValueError):
    """A template that doesn't follow the language."""


class _Parser:
    """Syntax trees are tuples: a kind and its parts. ("text", s) is a constant."""

    def __init__(self, source: str):
        self.parts = [p for p in _TAGS.split(source) if p]
        self.at = 0

    def block(self, *ends: str) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []
        while self.at < len(self.parts):
            part = self.parts[self.at]
            self.at += 1
            if part.startswith("{{"):
                nodes.append(("write", self.value(part[2:-2])))
            elif part.startswith("{%"):
                tag = part[2:-2].strip()
                word, _, rest = tag.partition(" ")
                if word in ends:
                    return nodes, tag
                nodes.append(self.tag(word, rest))
            else:
                nodes.append(("write", ("text", part)))
        if ends:
            raise TemplateError(f"{ends[0]} is missing")
        return nodes, ""

    def tag(self, word: str, rest: str) -> tuple:
        if word == "for" and (m := re.fullmatch(r"\s*(\w+)\s+in\s+(.+)", rest, re.S)):
            return ("for", m[1], self.value(m[2]), self.block("endfor")[0])
        if word == "generation":
            return ("generation", self.block("endgeneration")[0])
        if word == "if":
            body, end = self.block("elif", "else", "endif")
            other: list[tuple] = []
            if end.startswith("elif"):
                other = [self.tag("if", end[4:])]
            elif end == "else":
                other = self.block("endif")[0]
            return ("if", self.value(rest), body, other)
        raise TemplateError(f"unknown tag: {word} {rest}")

    def value(self, source: str) -> tuple:
        self.tokens, at, source = [], 0, source.rstrip()
        while at < len(source):
            found = _TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:]}")
            self.tokens.append(found[1])
            at = found.end()
        tree = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]}")
        return tree

    def next_is(self, *words: str) -> str:
        return self.tokens.pop(0) if self.tokens and self.tokens[0] in words else ""

    def either(self) -> tuple:
        left = self.both()
        while self.next_is("or"):
            left = ("or", left, self.both())
        return left

    def both(self) -> tuple:
        left = self.negation()
        while self.next_is("and"):
            left = ("and", left, self.negation())
        return left

    def negation(self) -> tuple:
        if self.next_is("not"):
            return ("not", self.negation())
        left = self.sum()
        if sign := self.next_is("==", "!="):
            return (sign, left, self.sum())
        return left

    def sum(self) -> tuple:
        left = self.filtered()
        while self.next_is("+"):
            left = ("+", left, self.filtered())
        return left

    def filtered(self) -> tuple:
        left = self.atom()
        while self.next_is("|"):
            left = ("filter", left, self.tokens.pop(0) if self.tokens else "")
        return left

    def atom(self) -> tuple:
        token = self.tokens.pop(0) if self.tokens else ""
        if token.startswith("'"):
            return ("text", re.sub(r"\\.", lambda m: _ESCAPES.get(m[0], m[0]), token[1:-1]))
        if token == "(":
            inner = self.either()
            if not self.next_is(")"):
                raise TemplateError(") is missing")
            return inner
        if not re.fullmatch(r"[A-Za-z_]\w*", token):
            raise TemplateError(f"a value is missing before {token!r}")
        tree: tuple = ("name", token)
        while self.next_is("."):
            tree = ("field", tree, self.tokens.pop(0) if self.tokens else "")
        return tree


_OPERATIONS = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: a + b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
}


def fold_value(tree: tuple, filters: dict[str, Callable]) -> tuple:
    """The tree with everything that depends on no name worked out."""
    kind, *parts = tree
    if kind in ("text", "name"):
        return tree
    inner = [fold_value(p, filters) if isinstance(p, tuple) else p for p in parts]
    if kind == "filter" and inner[1] not in filters:
        raise TemplateError(f"unknown filter: {inner[1]}")
    if any(isinstance(p, tuple) and p[0] != "text" for p in inner) or kind == "field":
        return (kind, *inner)
    if kind == "filter":
        return ("text", filters[inner[1]](inner[0][1]))
    return ("text", not inner[0][1] if kind == "not" else _OPERATIONS[kind](inner[0][1], inner[1][1]))


def fold_block(nodes: list[tuple], filters: dict[str, Callable]) -> list[tuple]:
    """Constants worked out, branches that can't run left out, and neighbouring texts joined."""
    out: list[tuple] = []
    for kind, *parts in nodes:
        if kind == "write":
            value = fold_value(parts[0], filters)
            if value[0] == "text" and out and out[-1][0] == "write" and out[-1][1][0] == "text":
                out[-1] = ("write", ("text", f"{out[-1][1][1]}{value[1]}"))
            else:
                out.append(("write", value))
        elif kind == "if":
            value, body, other = fold_value(parts[0], filters), fold_block(parts[1], filters), fold_block(parts[2], filters)
            out += (body if value[1] else other) if value[0] == "text" else [("if", value, body, other)]
        elif kind == "for":
            out.append(("for", parts[0], fold_value(parts[1], filters), fold_block(parts[2], filters)))
        else:
            out.append((kind, fold_block(parts[0], filters)))
    return out


def _value(tree: tuple, filters: dict[str, Callable]) -> Value:
    kind, *parts = tree
    if kind == "text":
        return lambda names: parts[0]
    if kind == "name":
        return lambda names: names.get(parts[0], "")
    inner = _value(parts[0], filters)
    if kind == "field":
        return lambda names: inner(names).get(parts[1], "")
    if kind == "filter":
        change = filters[parts[1]]
        return lambda names: change(inner(names))
    if kind == "not":
        return lambda names: not inner(names)
    other, operation = _value(parts[1], filters), _OPERATIONS[kind]
    return lambda names: operation(inner(names), other(names))


def _block(nodes: list[tuple], filters: dict[str, Callable], learnt: bool) -> Callable[[dict], Iterator[Piece]]:
    steps = [_step(node, filters, learnt) for node in nodes]

    def run(names: dict) -> Iterator[Piece]:
        for step in steps:
            yield from step(names)

    return run


def _step(node: tuple, filters: dict[str, Callable], learnt: bool) -> Callable[[dict], Iterator[Piece]]:
    kind, *parts = node
    if kind == "write":
        value = _value(parts[0], filters)
        return lambda names: iter(((str(value(names)), learnt),))
    if kind == "generation":
        return _block(parts[0], filters, True)
    if kind == "if":
        test, body, other = _value(parts[0], filters), _block(parts[1], filters, learnt), _block(parts[2], filters, learnt)
        return lambda names: (body if test(names) else other)(names)
    items, body = _value(parts[1], filters), _block(parts[2], filters, learnt)

    def loop(names: dict) -> Iterator[Piece]:
        for item in items(names):
            yield from body({**names, parts[0]: item})
            yield None

    return loop


def compile_template(source: str, filters: dict[str, Callable[[str], str]] | None = None) -> Callable[[dict], Iterator[Piece]]:
    """A function from names to pieces of output. It reads what a loop goes over one by one."""
    filters = filters or {}
    return _block(fold_block(_Parser(source).block()[0], filters), filters, False)
