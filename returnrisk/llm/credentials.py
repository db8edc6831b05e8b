"""Finding credentials in texts: all rules in one automaton that reads each byte once."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from re import _parser as syntax

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.llm.frames import ship_with_tasks

ship_with_tasks(__name__)


@dataclass(frozen=True)
class Rule:
    """A kind of secret: an ASCII pattern and the least length of a match or of its group ``part``."""

    kind: str
    pattern: str
    least: int = 1
    part: int = 0


# In the order in which equal starts are listed. Patterns hold no look-around,
# anchors, lazy repeats or back-references.
RULES = (
    Rule(
        "assign",
        r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6,
        part=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}", least=24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]+", least=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", least=20),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least=40),
)
BASE_KINDS = ("assign", "access", "hex")

_DEAD = 0


class _Nfa:
    """States with free moves and moves on a set of bytes; built backwards from the accepting state."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.moves: list[tuple[frozenset[int], int] | None] = []

    def state(self, free: Iterable[int] = (), move: tuple[frozenset[int], int] | None = None) -> int:
        self.free.append(list(free))
        self.moves.append(move)
        return len(self.free) - 1

    def add(self, parts, goal: int, backwards: bool) -> int:
        """The state from which ``parts`` (a parsed pattern) lead to ``goal``."""
        for op, value in parts if backwards else reversed(list(parts)):
            goal = self._one(str(op), value, goal, backwards)
        return goal

    def _one(self, op: str, value, goal: int, backwards: bool) -> int:
        if op == "LITERAL":
            return self.state(move=(frozenset([value]), goal))
        if op == "IN":
            return self.state(move=(_byte_set(value), goal))
        if op == "SUBPATTERN":
            return self.add(value[-1], goal, backwards)
        if op == "BRANCH":
            return self.state(free=[self.add(choice, goal, backwards) for choice in value[1]])
        if op == "MAX_REPEAT":
            least, most, body = value
            if most == syntax.MAXREPEAT:
                again = self.state(free=[goal])
                self.free[again].append(self.add(body, again, backwards))
                goal = again
            else:
                for _ in range(most - least):
                    goal = self.state(free=[goal, self.add(body, goal, backwards)])
            for _ in range(least):
                goal = self.add(body, goal, backwards)
            return goal
        raise ValueError(f"{op} is not supported in a rule")

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        seen, todo = set(), list(states)
        while todo:
            if (state := todo.pop()) not in seen:
                seen.add(state)
                todo += self.free[state]
        return frozenset(seen)


def _byte_set(choices) -> frozenset[int]:
    found: set[int] = set()
    for op, value in choices:
        if str(op) not in ("LITERAL", "RANGE"):
            raise ValueError(f"{op} is not supported in a character class")
        found |= {value} if str(op) == "LITERAL" else set(range(value[0], value[1] + 1))
    return frozenset(found)


def compile_automaton(patterns: Sequence[str], anywhere: bool, backwards: bool = False) -> tuple[list[int], list[int]]:
    """One minimal automaton for all patterns: ``(moves, labels)``.

    ``moves[state + byte]`` is the next state; states are multiples of 256, the
    first real state is 256 and 0 is dead. ``labels[state >> 8]`` has bit i set if
    pattern i has a match that ends here. ``anywhere`` lets matches begin at
    every byte; ``backwards`` reads the patterns from their end.
    """
    nfa = _Nfa()
    goals = [nfa.state() for _ in patterns]
    starts = [nfa.add(syntax.parse(p), goal, backwards) for p, goal in zip(patterns, goals, strict=True)]

    # Bytes that no pattern tells apart share a column.
    alphabet = defaultdict(list)
    for byte in range(256):
        alphabet[tuple(bool(m) and byte in m[0] for m in nfa.moves)].append(byte)
    groups = list(alphabet.values())

    first = nfa.closure(starts)
    numbers = {frozenset(): _DEAD, first: 1}
    table, todo = {_DEAD: [_DEAD] * len(groups)}, [first]
    if anywhere:
        table[_DEAD] = [1] * len(groups)  # never entered
    while todo:
        states = todo.pop()
        row = []
        for group in groups:
            after = {m[1] for s in states if (m := nfa.moves[s]) and group[0] in m[0]}
            after = nfa.closure([*after, *starts] if anywhere else after)
            if after not in numbers:
                numbers[after] = len(numbers)
                todo.append(after)
            row.append(numbers[after])
        table[numbers[states]] = row
    rows = np.array([table[i] for i in range(len(numbers))])
    labels = np.zeros(len(numbers), dtype=np.int64)
    for states, number in numbers.items():
        labels[number] = sum(1 << i for i, goal in enumerate(goals) if goal in states)

    # Split states until those of a class have equal labels and moves; the dead and the first state stay first.
    classes = np.unique(labels, return_inverse=True)[1]
    while True:
        split = np.unique(np.column_stack([classes, classes[rows]]), axis=0, return_inverse=True)[1].ravel()
        if split.max() == classes.max():
            break
        classes = split
    order = {classes[i]: None for i in range(len(classes))}  # in order of first appearance
    names = {c: i for i, c in enumerate(order)}
    example = {names[c]: i for i, c in reversed(list(enumerate(classes)))}
    moves = np.zeros((len(names), 256), dtype=np.int64)
    for state, i in example.items():
        for column, group in enumerate(groups):
            moves[state, group] = names[classes[rows[i, column]]] * 256
    return moves.ravel().tolist(), [int(labels[example[s]]) for s in range(len(names))]


class Scanner:
    """Finds the leftmost, longest, non-overlapping matches of each rule."""

    def __init__(self, rules: Sequence[Rule] = RULES) -> None:
        patterns = [rule.pattern for rule in rules]
        self.rules = tuple(rules)
        self.moves, self.labels = compile_automaton(patterns, anywhere=True)
        self.forward = [compile_automaton([p], anywhere=False) for p in patterns]
        self.backward = [compile_automaton([p], anywhere=False, backwards=True) for p in patterns]
        self.parts = [re.compile(p.encode()) for p in patterns]

    def find(self, data: bytes) -> list[tuple[int, int, int]]:
        """Matches as (start, rule number, end) in bytes, in order."""
        moves, labels = self.moves, self.labels
        hits, free = [], [0] * len(self.rules)
        state = 256
        for at, byte in enumerate(data, 1):
            state = moves[state + byte]
            if label := labels[state >> 8]:
                for i, end in enumerate(free):
                    if label >> i & 1 and at > end:
                        # A match ends here: its start lies behind, and it may go on.
                        # None is found if it overlaps the rule's last match.
                        if back := _longest(self.backward[i], data[end:at][::-1]):
                            start = at - back
                            free[i] = start + _longest(self.forward[i], data, start)
                            hits.append((start, i, free[i]))
        return sorted(hit for hit in hits if self._long_enough(data, *hit))

    def _long_enough(self, data: bytes, start: int, i: int, end: int) -> bool:
        rule = self.rules[i]
        if not rule.part:
            return end - start >= rule.least
        return len(self.parts[i].fullmatch(data, start, end)[rule.part]) >= rule.least

    def spans(self, text: str | None) -> list[tuple[str, int, int]]:
        """Matches as (kind, start, end) in code points."""
        data = (text or "").encode("utf-8", "surrogatepass")
        found = self.find(data)
        if len(data) != len(text or ""):
            ends = sorted({x for start, _, end in found for x in (start, end)})
            points, last, count = {}, 0, 0
            for end in ends:
                count += len(data[last:end].decode("utf-8", "surrogatepass"))
                points[end], last = count, end
            found = [(points[start], i, points[end]) for start, i, end in found]
        return [(self.rules[i].kind, start, end) for start, i, end in found]


def _longest(automaton: tuple[list[int], list[int]], data: bytes, start: int = 0) -> int:
    """Length of the longest match that begins at ``start``."""
    moves, labels = automaton
    state, best = 256, 0
    for at in range(start, len(data)):
        state = moves[state + data[at]]
        if labels[state >> 8]:
            best = at + 1 - start
        elif not state:
            break
    return best


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...] = RULES) -> Scanner:
    """The compiled scanner; compiled once and sent to the workers as it is."""
    return Scanner(rules)


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the secrets of each whole text: an array of ``kind``, ``start`` and ``end`` (code points, exclusive).

    Ordered by start, then by the order of the rules. A null or empty text has none.
    """
    spans = scanner(tuple(rules)).spans

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in spans(t)] for t in texts], dtype=object)

    return docs.withColumn(into, scan(F.col(text)))
