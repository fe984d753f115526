"""Line dedup: remove passages that an earlier document already holds.

A passage is a run of lines with enough words. Every shortest passage gets a hash, and
each hash leads to the first document that holds it, so a passage that a million documents
share gives a million rows, not their square. A passage is deleted from a document if all
of it stands in one earlier document, line after line; lines that only different
documents hold together stay. Passages may stand in any order. The first document keeps them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brierworks.llm.tokens import hash_tokens, mix, slices
from brierworks.session import materialize

# An odd number, so that its powers have inverses modulo 2**64.
_BASE = 0xD1342543DE82EF95


def remove_repeated_passages(docs: DataFrame, min_words: int = 25) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and two new columns:
    ``n_lines`` and ``n_removed`` (lines with words before, and how many went).

    Lines end at ``\\n``; they match when their characters are the same. Lines without
    words separate nothing and go with the lines around them. Every run of lines with at
    least ``min_words`` words that an earlier document holds is deleted, wherever it stands
    and however often. The document with the smaller ``doc_id`` is the earlier one (nulls
    come last; then the hash of the text decides); rows that repeat both ``doc_id`` and
    ``text`` count as one document and get the same result. A copy of an earlier document
    ends with an empty text; null texts stay null. Existing columns of the two new names
    are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    lines = materialize(_passages(keyed, min_words), "line-passages")
    rank = F.struct(F.col("doc_id").isNull().alias("late"), "doc_id", "text_key")
    placed = lines.select(rank.alias("rank"), F.explode("passages").alias("passage")).select(
        "rank", "passage.hash", "passage.start", "passage.stop")
    # Written first, so that a passage with very many holders can be split in the join.
    firsts = materialize(placed.groupBy("hash").agg(F.min("rank").alias("first"), F.max("rank").alias("last"))
                         .where(F.col("first") < F.col("last")).select("hash", "first"), "first-holders")
    repeated = (placed.join(firsts, "hash").where(F.col("first") < F.col("rank"))
                .groupBy("rank").agg(F.collect_set(F.struct("start", "stop")).alias("repeated")))
    sizes = lines.select(rank.alias("rank"), "numbers", "n_rows").distinct()
    kept = (sizes.join(repeated, "rank").select("rank.doc_id", "rank.text_key", "repeated", "numbers", "n_rows")
            .mapInArrow(_kept_ranges, f"kept_id {docs.schema['doc_id'].dataType.simpleString()}, kept_key bigint, "
                                      "gone int, ranges array<struct<first: int, length: int>>"))
    text_lines = F.split("text", "\n")
    rest = F.array_join(F.flatten(F.transform("ranges", lambda r: F.slice(text_lines, r["first"], r["length"]))), "\n")
    out = docs.withColumn("__key", F.xxhash64("text")).join(
        kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("__key") == F.col("kept_key")), "left")
    n_lines = F.coalesce(F.regexp_count("text", F.lit(r"(?m)^[^\n]*?[^\x20\x09-\x0D]")), F.lit(0))
    return out.select(*[F.when(F.col("gone") > 0, rest).otherwise(F.col("text")).alias("text") if c == "text"
                        else F.col(f"`{c}`") for c in docs.columns],
                      n_lines.alias("n_lines"), F.coalesce("gone", F.lit(0)).alias("n_removed"))


def _passages(keyed: DataFrame, min_words: int) -> DataFrame:
    """Per document: its shortest passages, the numbers of its lines with words, and the
    number of all lines."""
    ids = keyed.schema["doc_id"].dataType.simpleString()
    passage = pa.struct([("hash", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                full, words, numbers, n_rows = [], [], [], []
                for text in part.column("text").to_pylist():
                    lines = (text or "").split("\n")
                    counts = [_count_words(line) for line in lines]
                    numbers.append([i for i, n in enumerate(counts) if n])
                    full += [lines[i] for i in numbers[-1]]
                    words += [n for n in counts if n]
                    n_rows.append(len(lines))
                # A line is one token: only a byte that no UTF-8 text holds would end it.
                hashes, _ = hash_tokens(pa.array(full, pa.string()), b"\xff")
                bounds = np.cumsum([0, *map(len, numbers)])
                starts, stops = shortest_passages(np.array(words, np.int64), bounds, min_words)
                owner = np.searchsorted(bounds, starts, side="right") - 1
                found = pa.StructArray.from_arrays(
                    [pa.array(_hash_runs(hashes, starts, stops).view(np.int64)),
                     pa.array((starts - bounds[owner]).astype(np.int32)),
                     pa.array((stops - bounds[owner]).astype(np.int32))], fields=list(passage))
                offsets = np.searchsorted(starts, bounds).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.ListArray.from_arrays(offsets, found),
                     pa.array(numbers, pa.list_(pa.int32())), pa.array(n_rows, pa.int32())],
                    ["doc_id", "text_key", "passages", "numbers", "n_rows"])

    return keyed.mapInArrow(read, f"doc_id {ids}, text_key bigint, passages array<struct<hash: bigint, start: int, "
                                  "stop: int>>, numbers array<int>, n_rows int")


def _count_words(line: str) -> int:
    """Words between ASCII blanks (``str.split`` alone would also split at others)."""
    return len(line.encode("utf-8", "surrogatepass").split())


def shortest_passages(words: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First lines, ascending, and ends of the runs that reach ``min_words`` and would not
    without their last line, or without their first. They cover every longer run.

    ``words`` are the counts of all lines; those of document ``i`` lie between ``bounds[i]``
    and ``bounds[i + 1]``.
    """
    before = np.concatenate([[0], np.cumsum(words)])
    lines = np.arange(len(words))
    size = np.diff(bounds)
    first, end = np.repeat(bounds[:-1], size), np.repeat(bounds[1:], size)
    stop = np.searchsorted(before, before[:-1] + min_words)
    start = np.searchsorted(before, before[1:] - min_words, side="right") - 1
    down, up = stop <= end, start >= first
    pairs = np.unique(np.concatenate([np.stack([lines[down], stop[down]], axis=1),
                                      np.stack([start[up], lines[up] + 1], axis=1)]), axis=0)
    return pairs[:, 0], pairs[:, 1]


def _hash_runs(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """One hash for each run of line hashes, the same wherever the run stands."""
    def powers(base: int) -> np.ndarray:
        table = np.full(len(hashes) + 1, base, dtype=np.uint64)
        table[0] = 1
        return np.multiply.accumulate(table)

    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(_BASE)[:-1], dtype=np.uint64)])
    return mix((sums[stops] - sums[starts]) * powers(pow(_BASE, -1, 1 << 64))[starts] + (stops - starts).astype(np.uint64))


def _kept_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns repeated passages into the ranges of text lines that stay."""
    for batch in batches:
        gone, ranges = [], []
        for row in batch.select(["repeated", "numbers", "n_rows"]).to_pylist():
            deleted = _united(sorted((r["start"], r["stop"]) for r in row["repeated"]))
            gone.append(sum(stop - start for start, stop in deleted))
            ranges.append(_complement(deleted, row["numbers"], row["n_rows"]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(gone, pa.int32()),
             pa.array(ranges, pa.list_(pa.struct([("first", pa.int32()), ("length", pa.int32())])))],
            ["kept_id", "kept_key", "gone", "ranges"])


def _united(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ascending runs ``(start, stop)``, with those that touch or overlap made one."""
    blocks: list[tuple[int, int]] = []
    for start, stop in runs:
        if blocks and start <= blocks[-1][1]:
            start, last = blocks.pop()
            stop = max(stop, last)
        blocks.append((start, stop))
    return blocks


def _complement(deleted: list[tuple[int, int]], numbers: list[int], n_rows: int) -> list[dict[str, int]]:
    """The text lines outside the deleted blocks, as 1-based ranges. Lines without
    words inside a block or right after it go with it."""
    out, at = [], 0
    for start, stop in deleted:
        out.append((at, numbers[start]))
        at = numbers[stop] if stop < len(numbers) else n_rows
    out.append((at, n_rows))
    return [{"first": a + 1, "length": b - a} for a, b in out if b > a]
