"""Packing of tokenized documents into sequences of fixed length: concatenate and cut.

The first pass tokenizes the documents and stores, with each text's token ids, how many
ids precede it in its partition. The totals of the partitions, summed in order, turn that
into its place in the stream of all ids, with nothing sorted or gathered. The second pass
cuts every text by itself where the stream crosses a multiple of the sequence length.
Only the last sequence can be short.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brierworks.llm.token_counts import SPLIT_PATTERN
from brierworks.llm.tokens import slices
from brierworks.session import materialize

PIECE_COLUMNS = "doc_tokens bigint, start bigint, length bigint, sequence_id bigint, offset bigint, ids binary"
PART_CHARS = 1_000_000
_BREAK = re.compile(r"(?<=[!-~])[ \n]")
_LONG_BLANKS = re.compile(r"(?<![ \t-\r])[ \t-\r]{10000,}")
# White space at the end of a text is matched without the backtracking that long runs exhaust.
PACKING_PATTERN = SPLIT_PATTERN.replace(r"\s+(?!\S)", r"\s++$|\s+(?!\S)")


def byte_ranks(definition: str) -> dict[bytes, int]:
    """The token ids of a byte-level byte-pair tokenizer (its JSON text) by their bytes.

    Ids must follow the order of the merges, as they do in vocabularies that were built merge
    by merge: then the lowest id among possible merges is the first one to apply.
    """
    model = json.loads(definition)["model"]
    vocabulary = model["vocab"]
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
    merged = [vocabulary["".join(pair)] for pair in pairs]
    joined = set(merged)
    if merged != sorted(merged):
        raise ValueError("the tokenizer's ids do not follow the order of its merges")
    # Such files write printable bytes as themselves and the others as characters from 256 on.
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    written = {chr(b): b for b in printable}
    written |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    return {bytes(written[c] for c in token): number for token, number in vocabulary.items()
            if all(c in written for c in token) and (len(token) == 1 or number in joined)}


def token_ids(encoding: tiktoken.Encoding, text: str | None) -> Iterator[np.ndarray]:
    """The ids of a text, in parts of bounded size; special tokens in it are ordinary text.

    A blank or line break is never joined to a character before it, so a long text may be cut
    there without a change to its ids; so may a long run of blanks, before the last of them.
    """
    start = 0
    while text and start < len(text):
        cut = _BREAK.search(text, start + PART_CHARS)
        stop = cut.start() if cut else len(text)
        for blanks in _LONG_BLANKS.finditer(text, start, stop):
            if blanks.end() < stop and not text[blanks.end()].isspace():
                yield encoding.encode_to_numpy(text[start:blanks.end() - 1], disallowed_special=())
                start = blanks.end() - 1
        yield encoding.encode_to_numpy(text[start:stop], disallowed_special=())
        start = stop


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence_length: int = 2048,
                   end_id: int | None = None) -> DataFrame:
    """The pieces of the packed sequences: every token id of ``docs (doc_id, text)`` once.

    A piece is the part of one document in one sequence: ``start`` counts the document's ids
    before it, ``offset`` the sequence's ids before it, ``length`` its own, and ``ids`` holds
    them as little-endian 32-bit numbers. ``doc_tokens`` is the document's total. Each
    document ends with ``end_id`` if that is given; a null text counts as empty. A document
    without ids has no piece; repeated rows are packed as often as they occur. Sequences are
    numbered from 0.

    ``tokenizer_path`` names the JSON file of a byte-level byte-pair tokenizer, which the
    driver reads and sends to the tasks.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        ranks = spark.sparkContext.broadcast(byte_ranks(file.read()))
    ending = [] if end_id is None else [np.array([end_id], dtype=np.uint32)]

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("packing", pat_str=PACKING_PATTERN, special_tokens={}, mergeable_ranks=ranks.value)
        partition, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [[*token_ids(encoding, t), *ending] for t in part.column("text").to_pylist()]
                sizes = np.array([sum(map(len, ids)) for ids in texts], dtype=np.int64)
                ends = np.cumsum(sizes)
                whole = np.concatenate([np.empty(0, "<u4"), *(ids for parts in texts for ids in parts)]).astype("<u4")
                stored = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(sizes), [None, pa.py_buffer(np.append(0, ends * 4)), pa.py_buffer(whole)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.full(len(sizes), partition), pa.int32()),
                     pa.array(before + ends - sizes), pa.array(sizes), stored.cast(pa.binary())],
                    ["doc_id", "partition", "before", "doc_tokens", "ids"])
                before += int(sizes.sum())

    schema = docs.select("doc_id", F.lit(0).alias("partition"), *[F.lit(0).cast("bigint").alias(c)
                                                                 for c in ("before", "doc_tokens")],
                         F.lit(b"").alias("ids")).schema
    tokens = materialize(docs.select("doc_id", "text").mapInArrow(tokenize, schema), "token-ids")
    # One number a partition, however many documents it holds.
    totals = tokens.groupBy("partition").agg(F.max(F.col("before") + F.col("doc_tokens"))).orderBy("partition").collect()
    first = dict(zip((r[0] for r in totals), accumulate((r[1] for r in totals), initial=0)))
    firsts = spark.sparkContext.broadcast(first)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _cut_at_sequence_ends(batch, firsts.value, sequence_length)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return tokens.where("doc_tokens > 0").mapInArrow(cut, f"doc_id {id_type}, {PIECE_COLUMNS}")


def _cut_at_sequence_ends(batch: pa.RecordBatch, firsts: dict[int, int], length: int) -> pa.RecordBatch:
    partition, before, sizes = (batch.column(c).to_numpy(zero_copy_only=False)
                                for c in ("partition", "before", "doc_tokens"))
    place = before + np.array([firsts[p] for p in partition.tolist()], dtype=np.int64)
    pieces = (place + sizes - 1) // length - place // length + 1
    row = np.repeat(np.arange(len(sizes)), pieces)
    sequence = place[row] // length + np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = np.maximum(place[row], sequence * length)
    size = np.minimum((place + sizes)[row], (sequence + 1) * length) - begin
    # The pieces of a batch cover its ids without a gap, in order.
    held = batch.column("ids").cast(pa.large_binary())
    offsets = np.frombuffer(held.buffers()[1], np.int64)[held.offset:held.offset + len(held) + 1]
    bounds = offsets[0] + np.append(0, np.cumsum(size)) * 4
    ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(bounds), held.buffers()[2]])
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(pa.array(row)), pa.array(sizes[row]), pa.array(begin - place[row]), pa.array(size),
         pa.array(sequence), pa.array(begin - sequence * length), ids.cast(pa.binary())],
        ["doc_id", "doc_tokens", "start", "length", "sequence_id", "offset", "ids"])


def join_sequences(pieces: DataFrame) -> DataFrame:
    """``(sequence_id, ids, boundaries)``: the ids of each sequence in a row, and where in it
    which document (from which of its ids on) begins or goes on."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "start", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(ordered.alias("pieces"))
    joined = F.aggregate("pieces", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return sequences.select("sequence_id", joined.alias("ids"), F.transform(
        "pieces", lambda p: F.struct(p["offset"].alias("offset"), p["doc_id"].alias("doc_id"),
                                     p["start"].alias("start"))).alias("boundaries"))
