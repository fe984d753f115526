"""Benchmark decontamination over a stored positional inverted index.

The index is a table with one row per document: the terms it shares with the test sets
and the positions of each. A document is an index shard of its own, so building and
searching need no shuffle and a passage that many documents share burdens no single
task. Tests are searched in blocks of bounded size: every phrase starts from the
postings of its rarest term in the corpus, and the lists of its other terms, moved by
their offset in the phrase, are intersected with it from rare to frequent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brierworks.llm.counts import cells, frequency_levels
from brierworks.llm.tokens import NON_ALPHANUMERIC, hash_tokens, slices
from brierworks.session import materialize

# A posting in memory is one number: the term above, the position below these bits.
POSITION_BITS = 40
INDEX_COLUMNS = "n_words bigint, terms array<bigint>, ends array<int>, positions array<int>"


class Phrases(NamedTuple):
    """Test phrases: terms and their offsets from rare to frequent, padded with -1."""

    terms: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    names: list[str]
    vocabulary: np.ndarray


def contamination(docs: DataFrame, tests: DataFrame, window: int = 10, near_span: int = 20,
                  block_words: int = 500_000) -> DataFrame:
    """Words of each document that stand inside a test phrase.

    Words are runs of letters, digits and non-ASCII characters with A-Z folded. The
    phrases of a test item (``item_id``, ``text``) are its windows of ``window`` words;
    a shorter item is one phrase; null and wordless items have none. Returns, for each
    row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of
    a phrase), ``n_items`` and ``items_sha256`` (the items that occur, by their id as
    text, null ids left out), ``contaminated`` and ``n_near_items``: items with a phrase
    whose words all stand within ``near_span`` words of its rarest one, in any order.
    Null texts have no words. Rows with null or repeated ids get their own results.
    """
    words = tests.select(F.col("item_id").cast("string").alias("item"), "text")
    index = materialize(build_index(docs, _term_filter(words)), "postings")
    frequency = frequency_levels(index.select("terms", "ends"), _count_terms)
    none = F.array().cast("array<string>")
    found = index.select("*", F.array().cast("array<int>").alias("hits"), none.alias("items"),
                         none.alias("near_items"))
    for block in _blocks(words, window, block_words):
        phrases = docs.sparkSession.sparkContext.broadcast(_phrases(block, window, frequency))
        found = found.mapInArrow(_search(phrases, near_span), found.schema)
    items = F.sort_array(F.array_distinct("items"))
    hit = F.size("hits")
    return found.select("doc_id", "n_words", hit.cast("bigint").alias("n_hit"),
                        F.size(items).cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"),
                        F.size(F.array_distinct("near_items")).cast("bigint").alias("n_near_items"))


def build_index(docs: DataFrame, stored: np.ndarray) -> DataFrame:
    """Postings of each document for the words that the filter ``stored`` lets through:
    its distinct ``terms``, where the list of each ends in ``positions``, and those
    positions, counted in words from 0. ``n_words`` counts all words."""
    wanted = docs.sparkSession.sparkContext.broadcast(stored)
    ids = docs.schema["doc_id"].dataType.simpleString()

    def post(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, bounds = hash_tokens(part.column("text"), NON_ALPHANUMERIC, fold_case=True)
                held = np.flatnonzero(wanted.value[cells(words)])
                row = np.searchsorted(bounds, held, side="right") - 1
                terms = words[held].view(np.int64)
                order = np.lexsort((held, terms, row))
                held, row, terms = held[order], row[order], terms[order]
                last = np.ones(len(held), dtype=bool)
                last[:-1] = (row[1:] != row[:-1]) | (terms[1:] != terms[:-1])
                rows = np.arange(part.num_rows + 1)
                by_row = np.searchsorted(row, rows)
                by_term = np.searchsorted(row[last], rows)
                ends = np.flatnonzero(last) + 1 - by_row[row[last]]
                positions = held - bounds[row]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(bounds), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(by_term, pa.int32()), pa.array(terms[last])),
                     pa.ListArray.from_arrays(pa.array(by_term, pa.int32()), pa.array(ends, pa.int32())),
                     pa.ListArray.from_arrays(pa.array(by_row, pa.int32()), pa.array(positions, pa.int32()))],
                    ["doc_id", "n_words", "terms", "ends", "positions"])

    return docs.select("doc_id", "text").mapInArrow(post, f"doc_id {ids}, {INDEX_COLUMNS}")


def _term_filter(words: DataFrame) -> np.ndarray:
    """Which hash cells hold a test word: a fixed size for any number of tests. A corpus
    word that shares a cell with one is stored too, and never matches."""
    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for part in slices(batch, "text"):
            total[cells(hash_tokens(part.column("text"), NON_ALPHANUMERIC, fold_case=True)[0])] = 1
    return frequency_levels(words.select("text"), count) > 0


def _count_terms(batch: pa.RecordBatch, total: np.ndarray) -> None:
    terms = batch.column("terms").flatten().to_numpy()
    np.add.at(total, cells(terms), 1)


def _blocks(words: DataFrame, window: int, block_words: int) -> Iterator[list[tuple[str, np.ndarray]]]:
    """Test items with the hashes of their words, in blocks of bounded size."""
    block, size = [], 0
    for row in words.toLocalIterator():
        terms, _ = hash_tokens(pa.array([row["text"]], pa.string()), NON_ALPHANUMERIC, fold_case=True)
        if len(terms):
            block.append((row["item"], terms.view(np.int64)))
            size += len(terms)
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def _phrases(block: list[tuple[str, np.ndarray]], window: int, frequency: np.ndarray) -> Phrases:
    vocabulary = np.unique(np.concatenate([terms for _, terms in block]))
    count = frequency[cells(vocabulary)]
    terms, offsets, lengths, items = [], [], [], []
    for item, (_, words) in enumerate(block):
        ids = np.searchsorted(vocabulary, words)
        length = min(window, len(ids))
        for start in range(len(ids) - length + 1):
            phrase = ids[start:start + length]
            order = np.argsort(count[phrase], kind="stable")
            padding = np.full(window - length, -1)
            terms.append(np.concatenate([phrase[order], padding]))
            offsets.append(np.concatenate([order, padding]))
            lengths.append(length)
            items.append(item)
    return Phrases(np.array(terms), np.array(offsets), np.array(lengths), np.array(items),
                   [name for name, _ in block], vocabulary)


def _search(shared: Broadcast, near_span: int):
    """Adds the hits of one block of phrases to the index rows."""
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "positions"):
                yield _search_rows(part, shared.value, near_span)
    return search


def _search_rows(rows: pa.RecordBatch, phrases: Phrases, near_span: int) -> pa.RecordBatch:
    gap = near_span + phrases.terms.shape[1]  # no phrase reaches from one document into the next
    ends = np.cumsum(rows.column("n_words").to_numpy() + gap)
    first = np.concatenate([[gap], ends + gap])
    keys = _posting_keys(rows, phrases.vocabulary, first)
    hits, exact, near = [_flat(rows.column("hits"), first)], [], []
    for phrase, anchor in _anchors(keys, phrases):
        found, start = exact_matches(keys, phrases, phrase, anchor)
        reach = np.arange(phrases.terms.shape[1])
        inside = reach < phrases.lengths[found][:, None]
        hits.append((start[:, None] + reach)[inside])
        exact.append((start, phrases.items[found]))
        found, start = near_matches(keys, phrases, phrase, anchor, near_span)
        near.append((start, phrases.items[found]))
    places = np.unique(np.concatenate(hits))
    row = np.searchsorted(first, places, side="right") - 1
    bounds = np.searchsorted(row, np.arange(rows.num_rows + 1))
    columns = {name: rows.column(name) for name in rows.schema.names}
    columns["hits"] = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(places - first[row], pa.int32()))
    columns["items"] = _with_items(rows.column("items"), exact, first, phrases.names)
    columns["near_items"] = _with_items(rows.column("near_items"), near, first, phrases.names)
    return pa.RecordBatch.from_pydict(columns)


def _posting_keys(rows: pa.RecordBatch, vocabulary: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The rows' inverted lists in one sorted array; documents lie behind each other."""
    ends = rows.column("ends").flatten().to_numpy()
    terms = rows.column("terms").flatten().to_numpy()
    ids = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    ids = np.where(vocabulary[ids] == terms, ids, -1)
    starts = np.concatenate([[0], ends])[:-1]
    counts = rows.column("terms").value_lengths().to_numpy()
    starts[(np.cumsum(counts) - counts)[counts > 0]] = 0  # the first list of a document
    ids = np.repeat(ids, ends - starts)
    places = _flat(rows.column("positions"), first)
    return np.sort((ids[ids >= 0] << POSITION_BITS) | places[ids >= 0])


def _flat(lists: pa.ListArray, first: np.ndarray) -> np.ndarray:
    """Positions in documents as places in the row of all documents."""
    return lists.flatten().to_numpy().astype(np.int64) + np.repeat(first[:-1], lists.value_lengths().to_numpy())


def _anchors(keys: np.ndarray, phrases: Phrases, most: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every phrase with every posting of its rarest term, in parts of bounded size."""
    term = phrases.terms[:, 0]
    low = np.searchsorted(keys, term << POSITION_BITS)
    counts = np.searchsorted(keys, (term + 1) << POSITION_BITS) - low
    ends = np.cumsum(counts)
    start = 0
    while start < len(term):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most)))
        some = counts[start:stop]
        phrase = np.repeat(np.arange(start, start + len(some)), some)
        if len(phrase):
            within = np.arange(len(phrase)) - np.repeat(np.cumsum(some) - some, some)
            yield phrase, keys[low[phrase] + within] & ((1 << POSITION_BITS) - 1)
        start = stop


def exact_matches(keys: np.ndarray, phrases: Phrases, phrase: np.ndarray,
                  anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases and start places that remain when the postings of all terms, moved by
    their offsets, are intersected from rare to frequent."""
    start = anchor - phrases.offsets[phrase, 0]
    for k in range(1, phrases.terms.shape[1]):
        term = phrases.terms[phrase, k]
        wanted = (term << POSITION_BITS) | (start + phrases.offsets[phrase, k])
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        stays = (keys[at] == wanted) | (term < 0)
        phrase, start = phrase[stays], start[stays]
    return phrase, start


def near_matches(keys: np.ndarray, phrases: Phrases, phrase: np.ndarray, anchor: np.ndarray,
                 span: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrases and anchor places with all other terms at most ``span`` words away."""
    for k in range(1, phrases.terms.shape[1]):
        term = phrases.terms[phrase, k]
        at = np.searchsorted(keys, (term << POSITION_BITS) | (anchor - span))
        last = (term << POSITION_BITS) | (anchor + span)
        stays = (keys[np.minimum(at, len(keys) - 1)] <= last) & (at < len(keys)) | (term < 0)
        phrase, anchor = phrase[stays], anchor[stays]
    return phrase, anchor


def _with_items(before: pa.ListArray, found: list[tuple[np.ndarray, np.ndarray]], first: np.ndarray,
                names: list[str]) -> pa.Array:
    lists = before.to_pylist()
    for places, items in found:
        pairs = np.unique(np.stack([np.searchsorted(first, places, side="right") - 1, items]), axis=1)
        for row, item in pairs.T.tolist():
            if names[item] is not None:
                lists[row] = [*lists[row], names[item]]
    return pa.array(lists, pa.list_(pa.string()))
