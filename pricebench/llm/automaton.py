"""Compiles byte patterns of many rules into one deterministic automaton.

The pattern language is the regular core of the usual syntax: literals,
``\\xNN`` and escaped characters, classes with ranges, groups, ``|``, ``?``,
``*``, ``+``, ``{m}``, ``{m,}`` and ``{m,n}``.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

QUANTIFIERS = {"?": (0, 1), "*": (0, None), "+": (1, None)}


class _Parser:
    """Recursive descent over one pattern; nodes are ("set", bytes), ("cat", [..]), ("alt", [..]), ("rep", node, min, max)."""

    def __init__(self, pattern: str):
        self.text, self.at = pattern, 0

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def parse(self):
        node = self.alternatives()
        if self.peek():
            raise ValueError(f"unexpected {self.peek()!r} at {self.at} in {self.text!r}")
        return node

    def alternatives(self):
        options = [self.sequence()]
        while self.peek() == "|":
            self.take()
            options.append(self.sequence())
        return options[0] if len(options) == 1 else ("alt", options)

    def sequence(self):
        parts = []
        while self.peek() and self.peek() not in "|)":
            parts.append(self.quantified(self.atom()))
        return ("cat", parts)

    def atom(self):
        c = self.take()
        if c == "(":
            node = self.alternatives()
            if self.peek() != ")":
                raise ValueError(f"unclosed group in {self.text!r}")
            self.take()
            return node
        if c == "[":
            members: set[int] = set()
            while self.peek() != "]":
                low = high = self.character(self.take())
                if self.peek() == "-" and self.text[self.at + 1] != "]":
                    self.take()
                    high = self.character(self.take())
                members.update(range(low, high + 1))
            self.take()
            return ("set", frozenset(members))
        return ("set", frozenset([self.character(c)]))

    def character(self, c: str) -> int:
        if c == "\\":
            c = self.take()
            if c == "x":
                return int(self.take() + self.take(), 16)
        return ord(c)

    def quantified(self, node):
        while (c := self.peek()) and c in "?*+{":
            self.take()
            if c == "{":
                least, comma, most = self.text[self.at : (end := self.text.index("}", self.at))].partition(",")
                self.at = end + 1
                node = ("rep", node, int(least), (int(most) if most else None) if comma else int(least))
            else:
                node = ("rep", node, *QUANTIFIERS[c])
        return node


def _reversed(node):
    if node[0] == "cat":
        return ("cat", [_reversed(part) for part in reversed(node[1])])
    if node[0] == "alt":
        return ("alt", [_reversed(option) for option in node[1]])
    if node[0] == "rep":
        return ("rep", _reversed(node[1]), *node[2:])
    return node


def _either_case(node):
    if node[0] == "set":
        return ("set", frozenset(x for c in node[1] for x in (c, ord(chr(c).swapcase()) if chr(c).isascii() else c)))
    if node[0] == "rep":
        return ("rep", _either_case(node[1]), *node[2:])
    return (node[0], [_either_case(x) for x in node[1]])


class _Nfa:
    def __init__(self):
        self.empty: dict[int, list[int]] = defaultdict(list)
        self.step: dict[int, tuple[frozenset[int], int]] = {}
        self.size = 0

    def state(self) -> int:
        self.size += 1
        return self.size - 1

    def add(self, node, start: int) -> int:
        """Adds ``node`` behind ``start``; returns the state that follows it."""
        if node[0] == "set":
            self.step[(s := self.state())] = (node[1], end := self.state())
            self.empty[start].append(s)
            return end
        if node[0] == "cat":
            for part in node[1]:
                start = self.add(part, start)
            return start
        end = self.state()
        if node[0] == "alt":
            for option in node[1]:
                self.empty[self.add(option, start)].append(end)
            return end
        _, inner, least, most = node
        for _ in range(least):
            start = self.add(inner, start)
        if most is None:
            loop = self.state()
            self.empty[start].append(loop)
            self.empty[self.add(inner, loop)].append(loop)
            start = loop
        for _ in range((most or least) - least):
            self.empty[start].append(end)
            start = self.add(inner, start)
        self.empty[start].append(end)
        return end

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.empty.get(todo.pop(), ()):
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


@dataclass(frozen=True)
class Automaton:
    """``table[state][byte]`` is the next state; state 0 starts. ``accepts[state]``
    has a bit for each rule that matches there; ``dead`` leads nowhere (-1: none)."""

    table: list[list[int]]
    accepts: list[int]
    dead: int

    def linked(self) -> list:
        """The start row of a form for tight loops: ``row[byte]`` is the next
        row itself and ``row[256]`` its accepted rules."""
        rows: list[list] = [[] for _ in self.table]
        for row, targets, mask in zip(rows, self.table, self.accepts, strict=True):
            row.extend(rows[t] for t in targets)
            row.append(mask)
        return rows[0]


def compile_rules(patterns: list[tuple[str, bool]], backward: bool = False, anywhere: bool = False) -> Automaton:
    """Subset construction, then minimisation, over ``(pattern, ignore case)``
    rules. ``backward`` reads texts from their end; ``anywhere`` lets matches
    begin at every byte instead of only the first."""
    nfa, start, finals = _Nfa(), 0, {}
    nfa.state()
    for k, (pattern, ignore_case) in enumerate(patterns):
        node = _Parser(pattern).parse()
        node = _either_case(node) if ignore_case else node
        finals[nfa.add(_reversed(node) if backward else node, start)] = 1 << k
    first = nfa.closure([start])
    numbers, todo, table, accepts = {first: 0}, [first], [], []
    for states in todo:
        moves: dict[int, set[int]] = defaultdict(set)
        for s in states:
            if s in nfa.step:
                for c in nfa.step[s][0]:
                    moves[c].add(nfa.step[s][1])
        row, known = [], {}
        for c in range(256):
            key = frozenset(moves.get(c, ()))
            if key not in known:
                target = nfa.closure(key | {start} if anywhere else key)
                if target not in numbers:
                    numbers[target] = len(numbers)
                    todo.append(target)
                known[key] = numbers[target]
            row.append(known[key])
        table.append(row)
        accepts.append(sum({finals[s] for s in states if s in finals}))
    return _minimised(table, accepts)


def _minimised(table: list[list[int]], accepts: list[int]) -> Automaton:
    """Splits classes of states until all members of a class move alike."""
    columns = [list(x) for x in dict.fromkeys(zip(*table, strict=True))]
    group, count = accepts, len(set(accepts))
    while True:
        numbers: dict[tuple, int] = {}
        split = [numbers.setdefault((group[s], *(group[c[s]] for c in columns)), len(numbers)) for s in range(len(table))]
        if len(numbers) == count:
            break
        group, count = split, len(numbers)
    first = {g: s for s, g in reversed(list(enumerate(split)))}
    small = [[split[t] for t in table[first[g]]] for g in range(count)]
    masks = [accepts[first[g]] for g in range(count)]
    dead = next((g for g in range(count) if not masks[g] and set(small[g]) == {g}), -1)
    return Automaton(small, masks, dead)
