"""Deterministic automata over bytes, compiled from regular expressions.

A pattern is read with Python's own regex parser, turned into a nondeterministic
automaton, made deterministic by subset construction and minimised by partition
refinement. Supported are literals, character sets, groups, alternatives and
greedy repeats over ASCII, which is what rules for credentials need.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from re import _constants as op
from re import _parser

ALPHABET = range(256)


@dataclass
class Fragments:
    """A nondeterministic automaton: byte edges and empty moves between states."""

    edges: list[list[tuple[frozenset[int], int]]] = field(default_factory=list)
    empty: list[list[int]] = field(default_factory=list)

    def state(self) -> int:
        self.edges.append([])
        self.empty.append([])
        return len(self.edges) - 1

    def add(self, items, start: int, ignore_case: bool) -> int:
        """Append a parsed sequence behind ``start`` and return its end state."""
        for kind, value in items:
            if kind in (op.LITERAL, op.IN):
                end = self.state()
                self.edges[start].append((_bytes_of(kind, value, ignore_case), end))
                start = end
            elif kind is op.SUBPATTERN:
                start = self.add(value[3], start, ignore_case)
            elif kind is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.empty[self.add(branch, start, ignore_case)].append(end)
                start = end
            elif kind is op.MAX_REPEAT:
                least, most, body = value
                for _ in range(least):
                    start = self.add(body, start, ignore_case)
                if most is op.MAXREPEAT:
                    loop, end = self.state(), self.state()
                    self.empty[start].append(loop)
                    self.empty[self.add(body, loop, ignore_case)].append(loop)
                    self.empty[loop].append(end)
                    start = end
                else:
                    end = self.state()
                    self.empty[start].append(end)
                    for _ in range(most - least):
                        start = self.add(body, start, ignore_case)
                        self.empty[start].append(end)
                    start = end
            else:
                raise ValueError(f"unsupported in a rule: {kind}")
        return start

    def reversed(self) -> Fragments:
        back = Fragments([[] for _ in self.edges], [[] for _ in self.edges])
        for a, out in enumerate(self.edges):
            for chars, b in out:
                back.edges[b].append((chars, a))
        for a, out in enumerate(self.empty):
            for b in out:
                back.empty[b].append(a)
        return back

    def closure(self, states) -> frozenset[int]:
        seen, stack = set(states), list(states)
        while stack:
            for b in self.empty[stack.pop()]:
                if b not in seen:
                    seen.add(b)
                    stack.append(b)
        return frozenset(seen)


def _bytes_of(kind, value, ignore_case: bool) -> frozenset[int]:
    found, negate = set(), False
    for k, v in [(kind, value)] if kind is op.LITERAL else value:
        if k is op.LITERAL:
            found.add(v)
        elif k is op.RANGE:
            found.update(range(v[0], v[1] + 1))
        elif k is op.NEGATE:
            negate = True
        else:
            raise ValueError(f"unsupported in a character set: {k}")
    if max(found) > 127:
        raise ValueError("rules are written over ASCII characters")
    if ignore_case:
        found |= {ord(f(chr(c))) for c in found for f in (str.lower, str.upper)}
    return frozenset(set(ALPHABET) - found if negate else found)


@dataclass
class Automaton:
    """``rows[state][column[byte]]`` is the next state, ``labels[state]`` a bit
    mask of the patterns that end there. States with labels come first; state
    ``dead`` accepts nothing any more (-1 if there is none)."""

    column: bytes
    rows: list[tuple[int, ...]]
    labels: list[int]
    start: int
    accepting: int
    dead: int

    def longest(self, text: bytes, at: int, stop: int, step: int = 1) -> tuple[int, int]:
        """End and labels of the longest match that begins at ``at`` and runs
        towards ``stop``; end -1 where there is none."""
        state, end, labels = self.start, -1, 0
        for i in range(at, stop, step):
            state = self.rows[state][self.column[text[i]]]
            if state < self.accepting:
                end, labels = i + step, self.labels[state]
            elif state == self.dead:
                break
        return end, labels

    def first_end(self, text: bytes, at: int) -> int:
        """Where the first match after ``at`` ends for the first time, or -1."""
        state, rows, accepting = self.start, self.rows, self.accepting
        for i, c in enumerate(text[at:].translate(self.column), at + 1):
            state = rows[state][c]
            if state < accepting:
                return i
        return -1

    def first_ends(self, text: bytes) -> dict[int, int]:
        """For each label bit that occurs, where its first match ends: one pass."""
        state, rows, accepting, labels = self.start, self.rows, self.accepting, self.labels
        found: dict[int, int] = {}
        seen = 0
        for i, c in enumerate(text.translate(self.column), 1):
            state = rows[state][c]
            if state < accepting and labels[state] & ~seen:
                new = labels[state] & ~seen
                seen |= new
                while new:
                    bit = new.bit_length() - 1
                    found[bit] = i
                    new ^= 1 << bit
        return found


def compile_patterns(patterns: list[tuple[str, bool]], anywhere: bool = False, backwards: bool = False) -> Automaton:
    """One minimal automaton for all ``(pattern, ignore_case)``; pattern ``i``
    sets label bit ``i``. ``anywhere`` lets matches begin at every byte,
    ``backwards`` reads them from their last byte to their first."""
    nfa = Fragments()
    starts, ends = [], []
    for pattern, ignore_case in patterns:
        starts.append(nfa.state())
        ends.append(nfa.add(_parser.parse(pattern), starts[-1], ignore_case))
    if backwards:
        nfa, starts, ends = nfa.reversed(), ends, starts
    column, samples = _byte_columns({chars for out in nfa.edges for chars, _ in out})
    first = nfa.closure(starts)
    number, rows, order = {first: 0}, [], [first]
    for states in order:
        row = []
        for byte in samples:
            target = {b for a in states for chars, b in nfa.edges[a] if byte in chars}
            after = nfa.closure(target | set(starts) if anywhere else target)
            if after not in number:
                number[after] = len(order)
                order.append(after)
            row.append(number[after])
        rows.append(tuple(row))
    labels = [sum(1 << i for i, end in enumerate(ends) if end in states) for states in order]
    return _minimised(column, rows, labels)


def _byte_columns(sets: set[frozenset[int]]) -> tuple[bytes, list[int]]:
    """Bytes that no pattern tells apart share a column of the table."""
    groups = defaultdict(list)
    for byte in ALPHABET:
        groups[tuple(byte in chars for chars in sets)].append(byte)
    column = bytearray(256)
    for i, members in enumerate(groups.values()):
        for byte in members:
            column[byte] = i
    return bytes(column), [members[0] for members in groups.values()]


def _minimised(column: bytes, rows: list[tuple[int, ...]], labels: list[int]) -> Automaton:
    """Merge states that no continuation tells apart."""
    block = labels
    count = len(set(block))
    while True:
        signature: dict[tuple, int] = {}
        refined = [signature.setdefault((block[s], *(block[t] for t in row)), len(signature)) for s, row in enumerate(rows)]
        if len(signature) == count:
            break
        block, count = refined, len(signature)
    member = {b: s for s, b in reversed(list(enumerate(refined)))}
    ranked = sorted(member, key=lambda b: (labels[member[b]] == 0, b))
    place = {b: i for i, b in enumerate(ranked)}
    table = [tuple(place[refined[t]] for t in rows[member[b]]) for b in ranked]
    marks = [labels[member[b]] for b in ranked]
    dead = next((i for i, row in enumerate(table) if not marks[i] and set(row) == {i}), -1)
    return Automaton(column, table, marks, place[refined[0]], sum(m > 0 for m in marks), dead)
