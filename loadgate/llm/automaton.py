"""Deterministic byte automata compiled from regular expressions.

Supports what credential patterns need: literals, ``\\xHH`` and escaped
characters, classes with ranges and negation, groups, ``|``, ``?``, ``*``,
``+`` and ``{m}``, ``{m,}``, ``{m,n}``.  Patterns are over ASCII bytes.
"""

from __future__ import annotations

import re
from itertools import count

ANY = frozenset(range(256))
_CHARACTER = r"\\x[0-9A-Fa-f]{2}|\\.|[^\\]"


def _byte(text: str) -> int:
    return int(text[2:], 16) if text.startswith("\\x") else ord(text[-1])


def parse(pattern: str, either_case: bool = False):
    """The pattern as nested tuples: ("set", bytes), ("cat", parts),
    ("alt", parts) and ("rep", part, least, most or None)."""
    tokens = re.findall(rf"\[\^?(?:{_CHARACTER.replace('[^', '[^]')})+\]|\{{\d+,?\d*\}}|{_CHARACTER}", pattern)
    at = 0

    def members(values) -> tuple:
        values = set(values)
        if either_case:
            values |= {ord(chr(v).swapcase()) for v in values if v < 128}
        return ("set", frozenset(values))

    def character_class(token: str) -> tuple:
        negated = token.startswith("[^")
        parts = re.findall(_CHARACTER, token[1 + negated : -1])
        values: set[int] = set()
        i = 0
        while i < len(parts):
            if parts[i + 1 : i + 2] == ["-"] and i + 2 < len(parts):
                values |= set(range(_byte(parts[i]), _byte(parts[i + 2]) + 1))
                i += 3
            else:
                values.add(_byte(parts[i]))
                i += 1
        kind, found = members(values)
        return (kind, ANY - found if negated else found)

    def alternatives() -> tuple:
        nonlocal at
        options = [[]]
        while at < len(tokens) and tokens[at] != ")":
            token = tokens[at]
            at += 1
            if token == "|":
                options.append([])
            elif token == "(":
                options[-1].append(alternatives())
                at += 1
            elif token in "?*+" or re.fullmatch(r"\{\d+,?\d*\}", token):
                low, high = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(token, (None, None))
                if low is None:
                    first, comma, last = token[1:-1].partition(",")
                    low, high = int(first), int(last) if last else None if comma else int(first)
                options[-1].append(("rep", options[-1].pop(), low, high))
            elif len(token) > 1 and token[0] == "[":
                options[-1].append(character_class(token))
            else:
                options[-1].append(members([_byte(token)]))
        return ("alt", [("cat", parts) for parts in options])

    return alternatives()


def backwards(node: tuple) -> tuple:
    """The expression that matches the reversed texts."""
    kind = node[0]
    if kind == "set":
        return node
    if kind == "rep":
        return (kind, backwards(node[1]), *node[2:])
    parts = [backwards(p) for p in node[1]]
    return (kind, parts[::-1] if kind == "cat" else parts)


class Automaton:
    """One table for all ``expressions``, each with its place in the list.

    ``rows[state]`` holds the next state of each byte, ``accepts[state]`` the
    expressions that match up to there.  State 0 is the start.  With
    ``anywhere`` a match may begin at any byte.  ``dead`` is the state from
    which nothing can match any more, or -1.
    """

    def __init__(self, expressions: list[tuple], anywhere: bool = False):
        self._empty: dict[int, list[int]] = {}
        self._moves: dict[int, tuple[frozenset, int]] = {}
        self._ids = count()
        start = next(self._ids)
        self._ends: dict[int, int] = {}
        for place, expression in enumerate(expressions):
            begin, end = next(self._ids), next(self._ids)
            self._empty.setdefault(start, []).append(begin)
            self._build(expression, begin, end)
            self._ends[end] = place
        self._determinise(start, anywhere)
        self._minimise()
        self.dead = next(
            (s for s, row in enumerate(self.table) if not self.accepts[s] and set(row) == {s}), -1
        )
        self.rows = [[row[c] for c in self.columns] for row in self.table]

    def _build(self, node: tuple, begin: int, end: int) -> None:
        kind = node[0]
        if kind == "set":
            self._moves[begin] = (node[1], end)
        elif kind == "alt":
            for part in node[1]:
                first = next(self._ids)
                self._empty.setdefault(begin, []).append(first)
                self._build(part, first, end)
        elif kind == "cat":
            for part in node[1]:
                after = next(self._ids)
                self._build(part, begin, after)
                begin = next(self._ids)
                self._empty.setdefault(after, []).append(begin)
            self._empty.setdefault(begin, []).append(end)
        else:
            _, part, low, high = node
            if high is None:
                loop = next(self._ids)
                self._build(("cat", [part] * low), begin, loop)
                first, after = next(self._ids), next(self._ids)
                self._empty.setdefault(loop, []).extend((first, end))
                self._build(part, first, after)
                self._empty.setdefault(after, []).append(loop)
            else:
                for taken in range(low, high + 1):
                    first = next(self._ids)
                    self._empty.setdefault(begin, []).append(first)
                    self._build(("cat", [part] * taken), first, end)

    def _closures(self) -> list[int]:
        """For each state, the states reachable without a byte, as a bit set."""
        closures = []
        for state in range(next(self._ids)):
            seen, todo = {state}, [state]
            while todo:
                new = set(self._empty.get(todo.pop(), ())) - seen
                seen |= new
                todo += new
            closures.append(sum(1 << s for s in seen if s in self._moves or s in self._ends))
        return closures

    def _determinise(self, start: int, anywhere: bool) -> None:
        """Subset construction over bit sets; bytes that no expression tells
        apart share a column."""
        closures = self._closures()
        labels = list({label for label, _ in self._moves.values()})
        columns: dict[tuple, int] = {}
        self.columns = [
            columns.setdefault(tuple(byte in label for label in labels), len(columns)) for byte in range(256)
        ]
        steps = {
            s: [(c, closures[end]) for c in range(len(columns)) if self.columns.index(c) in label]
            for s, (label, end) in self._moves.items()
        }
        always = closures[start] if anywhere else 0
        states = {closures[start]: 0}
        todo = [closures[start]]
        self.table, self.accepts = [], []
        for subset in todo:
            targets, accepted, rest = [always] * len(columns), [], subset
            while rest:
                s = (rest & -rest).bit_length() - 1
                rest &= rest - 1
                for column, reached in steps.get(s, ()):
                    targets[column] |= reached
                if s in self._ends:
                    accepted.append(self._ends[s])
            for target in targets:
                if target not in states:
                    states[target] = len(states)
                    todo.append(target)
            self.table.append([states[t] for t in targets])
            self.accepts.append(tuple(sorted(accepted)))

    def _minimise(self) -> None:
        """Merge states that no continuation tells apart, splitting until stable."""
        numbers: dict = {}
        block = [numbers.setdefault(a, len(numbers)) for a in self.accepts]
        while True:
            before, numbers = len(numbers), {}
            signatures = ((block[s], *[block[t] for t in row]) for s, row in enumerate(self.table))
            block = [numbers.setdefault(x, len(numbers)) for x in signatures]
            if len(numbers) == before:
                break
        kept = {b: s for s, b in reversed(list(enumerate(block)))}
        self.accepts = [self.accepts[kept[b]] for b in range(len(kept))]
        self.table = [[block[t] for t in self.table[kept[b]]] for b in range(len(kept))]

    def longest(self, data, at: int, end: int, step: int = 1) -> int:
        """Where the longest match that begins at ``at`` ends, or -1; a step of
        -1 reads towards the front, down to ``end``."""
        state, found = 0, at if self.accepts[0] else -1
        while at != end:
            state = self.rows[state][data[at if step > 0 else at - 1]]
            if state == self.dead:
                break
            at += step
            if self.accepts[state]:
                found = at
        return found

    def first_end(self, data, at: int) -> int:
        """The first position after ``at`` up to which something matches, or -1."""
        state = 0
        for place in range(at, len(data)):
            state = self.rows[state][data[place]]
            if self.accepts[state]:
                return place + 1
        return -1
