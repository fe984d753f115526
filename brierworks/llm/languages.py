"""Language identification by cross-parsing entropy.

For each language a suffix automaton of labelled text recognises every substring of that
text. A document is parsed from left to right into the longest phrases that the automaton
knows: text of the same language needs few phrases, other text many. The phrase count
times the logarithm of the reference length, divided by the length of the text, estimates
the cross entropy; the language with the smallest estimate wins.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brierworks.llm.tokens import slices

UNDETERMINED = "und"
# Codes of characters before those of the letters.
UNKNOWN, GAP, END = 0, 1, 2


class Transitions(NamedTuple):
    """The steps of an automaton, all states in one pair of arrays.

    A state is a place, unlike all others; its step for a code lies that many entries
    further on, if ``codes`` holds the code there. Otherwise the phrase ends and the next
    one begins in ``starts[code]``. State 0 is the start.
    """

    codes: np.ndarray
    targets: np.ndarray
    starts: np.ndarray


class Automaton(NamedTuple):
    lang: str
    letters: str
    weight: float
    steps: Transitions


def learn_automata(labelled: DataFrame, reference_chars: int = 20_000) -> list[Automaton]:
    """One automaton for each non-null ``lang`` of ``labelled (text, lang)``.

    A language learns from its texts with the smallest hashes, copies counted once, until
    they have ``reference_chars`` letters, or from all; so every language with a letter
    gets an automaton, of at most 80 bytes for each of the ``reference_chars``.
    """
    keyed = labelled.where("lang is not null").select(
        "lang", "text", F.shiftrightunsigned(F.xxhash64("text"), 1).alias("text_key"))
    # Hashes with fewer binary digits are smaller: one count for each number of digits.
    digits = F.length(F.bin("text_key"))
    letters = F.length(F.regexp_replace("text", r"\P{L}+", ""))
    counts = (keyed.select("lang", "text_key", letters.alias("letters")).where("letters > 0")
              .groupBy("lang", "text_key").agg(F.max("letters").alias("letters"))
              .groupBy("lang", digits.alias("digits")).agg(F.sum("letters").alias("letters")).collect())
    if not counts:
        return []
    most: dict[str, int] = {}
    held: Counter = Counter()
    for r in sorted(counts, key=lambda r: r["digits"]):
        if held[r["lang"]] < reference_chars:
            most[r["lang"]] = r["digits"]
            held[r["lang"]] += r["letters"]
    limit = F.element_at(F.create_map(*[F.lit(x) for pair in most.items() for x in pair]), F.col("lang"))
    # No text gives more than the whole reference, so the rest of a long one stays behind.
    start = F.left(F.regexp_replace("text", r"\P{L}+", " "), F.lit(reference_chars + 1))
    drawn = (keyed.where((digits <= limit) & F.col("text").rlike(r"\p{L}"))
             .select("lang", "text_key", start.alias("text")).dropDuplicates(["lang", "text_key"]))

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        texts = group.sort_values("text_key")["text"]
        reference = " ".join(_words(" ".join(texts)))[:reference_chars]
        letters = "".join(sorted(set(reference) - {" "}))
        steps = build_transitions(reference, letters)
        return pd.DataFrame({"lang": group["lang"].iloc[:1], "letters": letters, "size": len(reference)}
                            | {name: [values.tobytes()] for name, values in steps._asdict().items()})

    rows = drawn.groupBy("lang").applyInPandas(
        learn, "lang string, letters string, size long, codes binary, targets binary, starts binary").collect()
    return [Automaton(r["lang"], r["letters"], float(np.log2(r["size"] + 2)),
                      Transitions(*[np.frombuffer(r[name], np.int32) for name in Transitions._fields]))
            for r in sorted(rows, key=lambda r: r["lang"])]


def _words(text: str) -> list[str]:
    return "".join(c if c.isalpha() else " " for c in text.lower()).split()


def build_transitions(reference: str, letters: str) -> Transitions:
    """The suffix automaton of the reference text, which has no characters but ``letters``
    and blanks."""
    following: list[dict[str, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for char in reference:
        state = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and char not in following[at]:
            following[at][char] = state
            at = link[at]
        if at >= 0:
            target = following[at][char]
            if length[at] + 1 != length[target]:
                clone = len(following)
                following.append(dict(following[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and following[at].get(char) == target:
                    following[at][char] = clone
                    at = link[at]
                link[target] = target = clone
            link[state] = target
        last = state
    code = {" ": GAP} | {c: i + END + 1 for i, c in enumerate(letters)}
    return _pack([{code[c]: target for c, target in steps.items()} for steps in following], len(letters) + END + 1)


def _pack(steps: list[dict[int, int]], width: int) -> Transitions:
    """Gives every state a place where its steps meet no other's. At most half of the
    entries are taken, so random places soon fit; states with many steps go first."""
    room = 2 * max(sum(map(len, steps)), len(steps))
    codes = [UNKNOWN] * (room + width)
    place = {0: 0}
    for code in steps[0]:
        codes[code] = code
    taken, rng = {0}, random.Random(1)
    for state in sorted(range(1, len(steps)), key=lambda s: -len(steps[s])):
        at = int(rng.random() * room)
        while at in taken or any(codes[at + code] for code in steps[state]):
            at = int(rng.random() * room)
        taken.add(at)
        place[state] = at
        for code in steps[state]:
            codes[at + code] = code
    targets = np.zeros(len(codes), np.int32)
    starts = np.zeros(width, np.int32)
    for state, row in enumerate(steps):
        for code, target in row.items():
            targets[place[state] + code] = place[target]
    for code, target in steps[0].items():
        starts[code] = place[target]
    return Transitions(np.array(codes, np.int32), targets, starts)


def predict_languages(docs: DataFrame, automata: list[Automaton], piece: int = 512) -> DataFrame:
    """All columns of ``docs`` but ``text``, and the predicted language of each text.

    Letters are lower-cased and every run of other characters is one gap. Texts are
    parsed in pieces of ``piece`` characters, all pieces of a batch step by step
    together, so long texts take no longer than many short ones. ``lang_pred`` is
    ``und`` for null texts, texts without letters, or without automata; equal estimates
    go to the first language by name. ``score`` is the share by which the best estimate
    lies below the second best: 0 for a tie or ``und``, 1 if there is no other language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automata)
    kept = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                names, scores = _predict_texts(part.column("text").to_pylist(), shared.value, piece)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    [*kept, "lang_pred", "score"])

    schema = docs.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.select(*kept, "text").mapInArrow(predict, schema)


@cache
def _is_letter() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _predict_texts(texts: list[str | None], automata: list[Automaton], piece: int) -> tuple[list[str], np.ndarray]:
    lowered = [(t or "").lower() for t in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    letter = _is_letter()[points]
    counted = letter.copy()  # letters, and the first of other characters after a letter
    counted[1:] |= letter[:-1] & (owner[1:] == owner[:-1])
    points, owner, letter = points[counted], owner[counted], letter[counted]
    lengths = np.bincount(owner, minlength=len(texts))
    if not automata or not len(points):
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    pieces = -(-lengths // piece)
    text_of = np.repeat(np.arange(len(texts)), pieces)
    first = np.cumsum(lengths) - lengths
    nth = np.arange(len(text_of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = first[text_of] + nth * piece
    end = np.minimum(begin + piece, (first + lengths)[text_of])
    places = begin + np.arange(piece)[:, None]
    beyond = places >= end
    places[beyond] = 0
    estimates = np.empty((len(automata), len(texts)))
    for k, automaton in enumerate(automata):
        column = np.zeros(0x110000, dtype=np.int32)
        column[[ord(c) for c in automaton.letters]] = np.arange(len(automaton.letters)) + END + 1
        codes = np.where(letter, column[points], GAP)[places]
        codes[beyond] = END
        phrases = np.bincount(text_of, weights=count_phrases(automaton.steps, codes), minlength=len(texts))
        estimates[k] = phrases * automaton.weight / np.maximum(lengths, 1)
    best = estimates.argmin(axis=0)
    low = estimates.min(axis=0)
    estimates[best, np.arange(len(texts))] = np.inf
    scores = np.where(lengths > 0, 1 - low / estimates.min(axis=0), 0.0)
    return [automata[b].lang if n else UNDETERMINED for b, n in zip(best, lengths)], scores


def count_phrases(steps: Transitions, codes: np.ndarray) -> np.ndarray:
    """Phrases of each column of ``codes``, all columns moving on together. ``END`` fills
    the rows after the last character."""
    state = np.zeros(codes.shape[1], dtype=np.int32)
    phrases = 1 - np.count_nonzero(codes == END, axis=0)  # each END is counted once below
    for row in codes:
        entry = state + row
        ends = (steps.codes[entry] != row) | (row == UNKNOWN)
        state = np.where(ends, steps.starts[row], steps.targets[entry])
        phrases += ends
    return phrases
