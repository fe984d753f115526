"""Secret scan: all rules in one pass over the bytes of a text.

The regexes of the rules are compiled together: a nondeterministic automaton, then a
deterministic one by subset construction, then its minimal form as one transition array.
The pass tells for each rule where matches end; the automaton of the reversed rule then
finds the leftmost start. The result equals running each rule on its own for leftmost,
non-overlapping matches, as long as a rule ends in a repeated set of characters or has
one fixed length of ending (all rules here do).
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from re import _constants as op
from re import _parser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from brierworks.llm.tokens import slices


class Rule(NamedTuple):
    """``least`` is the number of characters that group ``part`` needs; shorter matches
    are dropped after they have taken their place in the text."""

    kind: str
    pattern: str
    least: int = 1
    part: int = 0


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_.-]+", 40),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
)


class Machine(NamedTuple):
    """A deterministic automaton. The next state is ``steps[state + byte]``; states are
    multiples of 256, and those from ``accepting`` on end a match of ``found[state]``."""

    steps: list[int]
    start: int
    accepting: int
    found: dict[int, tuple[int, ...]]


class _Graph:
    """A nondeterministic automaton: edges on sets of bytes and free edges."""

    def __init__(self) -> None:
        self.edges: list[tuple[int, frozenset[int], int]] = []
        self.free: list[tuple[int, int]] = []
        self.size = 0

    def state(self) -> int:
        self.size += 1
        return self.size - 1

    def add(self, parsed: Iterable, at: int, fold: bool = False) -> int:
        """Append a parsed regex after state ``at`` and return the state behind it."""
        for kind, value in parsed:
            if kind is op.BRANCH:
                behind = self.state()
                for branch in value[1]:
                    self.free.append((self.add(branch, at, fold), behind))
                at = behind
            elif kind is op.SUBPATTERN:
                at = self.add(value[3], at, fold or bool(value[1] & re.IGNORECASE))
            elif kind is op.MAX_REPEAT:
                low, high, inner = value
                for _ in range(low):
                    at = self.add(inner, at, fold)
                if high is op.MAXREPEAT:
                    loop, behind = self.state(), self.state()
                    self.free += [(at, loop), (loop, behind), (self.add(inner, loop, fold), loop)]
                    at = behind
                else:
                    behind = self.state()
                    for _ in range(high - low):
                        self.free.append((at, behind))
                        at = self.add(inner, at, fold)
                    self.free.append((at, behind))
                    at = behind
            else:
                behind = self.state()
                self.edges.append((at, _byte_set(kind, value, fold), behind))
                at = behind
        return at

    def reversed(self) -> _Graph:
        other = _Graph()
        other.size = self.size
        other.edges = [(b, chars, a) for a, chars, b in self.edges]
        other.free = [(b, a) for a, b in self.free]
        return other


def _byte_set(kind: object, value: object, fold: bool) -> frozenset[int]:
    if kind is op.LITERAL:
        found = {value}
    elif kind is op.IN and all(k in (op.LITERAL, op.RANGE) for k, _ in value):
        found = {c for k, v in value for c in (range(v[0], v[1] + 1) if k is op.RANGE else [v])}
    else:
        raise ValueError(f"rules may not use {kind}")
    if max(found) > 127:
        raise ValueError("rules may only name ASCII characters")
    if fold:
        found |= {ord(chr(c).swapcase()) for c in found if chr(c).isalpha()}
    return frozenset(found)


def compile_rules(patterns: Iterable[str]) -> Machine:
    """One machine that finds the ends of the matches of all patterns anywhere."""
    graph = _Graph()
    start = graph.state()
    ends = {graph.add(_parser.parse(p), start): i for i, p in enumerate(patterns)}
    return _determinize(graph, start, ends, anywhere=True)


def compile_reversed(pattern: str) -> Machine:
    """A machine that reads a match backwards from its end."""
    graph = _Graph()
    start = graph.state()
    end = graph.add(_parser.parse(pattern), start)
    return _determinize(graph.reversed(), end, {start: 0}, anywhere=False)


def _determinize(graph: _Graph, start: int, ends: dict[int, int], anywhere: bool) -> Machine:
    free = defaultdict(list)
    for a, b in graph.free:
        free[a].append(b)
    edges = defaultdict(list)
    for a, chars, b in graph.edges:
        edges[a].append((chars, b))

    def closed(states: Iterable[int]) -> frozenset[int]:
        found, open_states = set(), list(states)
        while open_states:
            state = open_states.pop()
            if state not in found:
                found.add(state)
                open_states += free[state]
        return frozenset(found)

    # Bytes that no edge tells apart share one column while the subsets are built.
    columns: dict[tuple, list[int]] = defaultdict(list)
    for byte in range(256):
        columns[tuple(byte in chars for _, chars, _ in graph.edges)].append(byte)
    samples = [bytes_[0] for bytes_ in columns.values()]
    always = [start] if anywhere else []
    numbers = {closed([start]): 0}
    subsets, moves = list(numbers), []
    for subset in subsets:
        row = []
        for byte in samples:
            target = closed([b for s in subset for chars, b in edges[s] if byte in chars] + always)
            if target not in numbers:
                numbers[target] = len(subsets)
                subsets.append(target)
            row.append(numbers[target])
        moves.append(row)
    labels = [tuple(sorted(ends[s] for s in subset if s in ends)) for subset in subsets]
    block = _minimal_blocks(labels, moves)
    # Accepting blocks come last, so one comparison tells them.
    order = sorted(set(block), key=lambda b: (bool(labels[block.index(b)]), b))
    place = {b: i * 256 for i, b in enumerate(order)}
    steps = []
    for b in order:
        row = [0] * 256
        for column, target in zip(columns.values(), moves[block.index(b)]):
            for byte in column:
                row[byte] = place[block[target]]
        steps += row
    found = {place[b]: labels[block.index(b)] for b in order if labels[block.index(b)]}
    return Machine(steps, place[block[0]], min(found, default=len(steps)), found)


def _minimal_blocks(labels: list[tuple], moves: list[list[int]]) -> list[int]:
    """Blocks of equivalent states, by refining the partition until it is stable."""
    block = [sorted(set(labels)).index(label) for label in labels]
    while True:
        names: dict[tuple, int] = {}
        finer = [names.setdefault((block[i], *(block[t] for t in row)), len(names)) for i, row in enumerate(moves)]
        if len(names) == len(set(block)):
            return block
        block = finer


def find_ends(machine: Machine, data: bytes) -> dict[int, list[int]]:
    """For each rule that occurs, the ends of its runs of matching positions."""
    steps, accepting, found = machine.steps, machine.accepting, machine.found
    state = machine.start
    ends: dict[int, list[int]] = defaultdict(list)
    for i, byte in enumerate(data):
        state = steps[state + byte]
        if state >= accepting:
            for rule in found[state]:
                runs = ends[rule]
                if runs and runs[-1] == i:
                    runs[-1] = i + 1
                else:
                    runs.append(i + 1)
    return ends


def find_start(machine: Machine, data: bytes, end: int, floor: int) -> int | None:
    """The leftmost start at or after ``floor`` of a match that ends at ``end``."""
    state, best = machine.start, None
    nothing = machine.steps[machine.start + 255]  # no rule takes this byte: the dead state
    for i in range(end - 1, floor - 1, -1):
        state = machine.steps[state + data[i]]
        if state >= machine.accepting:
            best = i
        elif state == nothing:
            break
    return best


class Scanner:
    """The compiled rules."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = rules
        self.machine = compile_rules(r.pattern for r in rules)
        self.backwards = [compile_reversed(r.pattern) for r in rules]
        self.exact = [re.compile(r.pattern.encode()) for r in rules]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """``(kind, start, end)`` in characters, by start, then in the rules' order."""
        data = text.encode("utf-8", "surrogatepass")
        found = []
        for rule, ends in find_ends(self.machine, data).items():
            floor = 0
            for end in ends:
                start = find_start(self.backwards[rule], data, end, floor)
                if start is not None:
                    floor = end
                    match = self.exact[rule].fullmatch(data, start, end)
                    if match and len(match[self.rules[rule].part]) >= self.rules[rule].least:
                        found.append((start, rule, end))
        found.sort()
        # Bytes before each start, as characters: matches themselves are ASCII.
        out, at, chars = [], 0, 0
        for start, rule, end in found:
            chars += len(data[at:start].decode("utf-8", "surrogatepass"))
            at = start
            out.append((self.rules[rule].kind, chars, chars + end - start))
        return out


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of ``docs`` but ``text``, and ``spans``: an array of ``kind``,
    ``start`` and ``end`` (characters from 0, end exclusive) of every secret in the
    text. Null and empty texts have none. An existing column ``spans`` is replaced."""
    kept = [c for c in docs.columns if c not in ("text", "spans")]
    shared = docs.sparkSession.sparkContext.broadcast(Scanner(rules))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                spans = [[{"kind": k, "start": a, "end": b} for k, a, b in scanner.spans(text or "")]
                         for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(spans, kind)],
                                                 [*kept, "spans"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema)
    return docs.select(*kept, "text").mapInArrow(
        scan, f"{fields}{', ' if kept else ''}spans array<struct<kind: string, start: int, end: int>>")
