"""N-gram Jaccard join: documents whose shingle sets overlap, by T-occurrence search.

A document's set holds its distinct word shingles. Two sets of sizes ``m`` and ``n``
reach the wanted similarity only if they share at least ``T`` shingles, so one of the
rarest ``n - T + 1`` shingles of each must be shared (the short inverted lists), and one
more for each list beyond that number. The join runs in these steps:

1. A fixed-size count sketch of all shingles of the corpus orders them by rarity.
   The order only decides how short the lists are; any order gives the same links.
2. Equal sets are joined into one; the rare shingles of each distinct set form the
   inverted lists. Lists of one set end here.
3. The sets on a list, cut into bands of similar size, meet in the group of the
   list's smallest set, each set once per group however many lists it shares.
4. Inside a group, each set searches the others by DivideSkip: its short lists are
   merged with a heap, and the sets found there are probed on the long lists by
   binary search until they reach ``T`` or cannot any more.

A group above ``group_sets`` sets is cut into parts which meet pairwise in tasks of
their own, so no task holds an unbounded group and no pair is left out. Groups return
only the links that connect them (at most one a set), never all pairs.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brierworks.llm.components import connected_components
from brierworks.llm.counts import cells, frequency_levels
from brierworks.llm.runs import key_runs
from brierworks.llm.tokens import BLANKS, hash_tokens, shingle_hashes, slices
from brierworks.session import materialize, release

# Short lists of a set beyond the number that any similar set must share one of.
SPARE_LISTS = 2


def similar_documents(docs: DataFrame, shingle_words: int = 4, percent: int = 85,
                      group_sets: int = 4000) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row per row of ``docs``.

    Words are split at ASCII white space with A-Z folded. Documents link when
    ``100 * shared >= percent * united`` shingles; ``component_id`` is the smallest
    ``doc_id`` reachable over links. A text shorter than a shingle is one shingle; null
    texts and texts without words have an empty set and are linked with nothing. Rows
    with a null or repeated ``doc_id`` take part like any other. Other columns of
    ``docs`` are ignored.
    """
    texts = docs.select(F.col("doc_id"), F.col("text"), F.xxhash64("text").alias("text_key"))
    order = _rarity(texts, shingle_words)
    sets = materialize(_describe_sets(texts, order, shingle_words, percent), "shingle-sets")
    members = _group_members(sets, percent, group_sets)
    links = materialize(_links(texts, sets, members, shingle_words, percent), "set-links")
    release(members)
    components = connected_components(links)
    firsts = sets.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    joined = firsts.join(components, firsts.set_key == components.node, "left").select(
        "set_key", "first_id", F.coalesce("component", "set_key").alias("component"))
    lowest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = joined.join(lowest, "component").select("set_key", "component_id")
    return sets.join(labels, "set_key", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _rarity(texts: DataFrame, shingle_words: int) -> np.ndarray:
    """How often shingles occur in the corpus, by count cell."""
    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for part in slices(batch, "text"):
            words, bounds = hash_tokens(part.column("text"), BLANKS, fold_case=True)
            for start, stop in zip(bounds[:-1], bounds[1:]):
                np.add.at(total, cells(shingle_hashes(words[start:stop], shingle_words)), 1)
    return frequency_levels(texts.select("text"), count)


def _describe_sets(texts: DataFrame, order: np.ndarray, shingle_words: int, percent: int) -> DataFrame:
    """Per document: the size and key of its set and the set's rarest shingles."""
    shared_order = texts.sparkSession.sparkContext.broadcast(order)
    ids = texts.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = shared_order.value
        for batch in batches:
            for part in slices(batch, "text"):
                words, bounds = hash_tokens(part.column("text"), BLANKS, fold_case=True)
                sizes, keys, rare = [], [], []
                for start, stop in zip(bounds[:-1], bounds[1:]):
                    found = shingle_hashes(words[start:stop], shingle_words)
                    short = len(found) - least_overlap(len(found), percent) + 1 + SPARE_LISTS
                    ranked = np.lexsort((found, frequency[cells(found)]))[:short]
                    sizes.append(len(found))
                    keys.append(_set_key(found))
                    rare.append(found[ranked].view(np.int64))
                ends = np.cumsum([0, *map(len, rare)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(sizes, pa.int64()),
                     pa.array(keys, pa.int64()), pa.ListArray.from_arrays(ends, np.concatenate(rare))],
                    ["doc_id", "text_key", "n_shingles", "set_key", "rare"])

    return texts.mapInArrow(describe, f"doc_id {ids}, text_key bigint, n_shingles bigint, "
                                      "set_key bigint, rare array<bigint>")


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of this size shares at least with any similar set."""
    return -(-percent * size // 100)


def _set_key(shingles: np.ndarray) -> int:
    """One 64-bit key for a sorted set: a sum of its members times odd weights."""
    weights = np.arange(1, 2 * len(shingles), 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (shingles ^ (shingles >> np.uint64(29))) * weights
    return int(np.bitwise_xor(mixed.sum(dtype=np.uint64), np.uint64(len(shingles))).view(np.int64))


def _group_members(sets: DataFrame, percent: int, group_sets: int) -> DataFrame:
    """``(hub, low_part, high_part, part, set_key)``: the sets that meet in each group."""
    # As one struct, both readers of the lists need the same columns and share one shuffle.
    distinct = sets.where("n_shingles > 0").groupBy("set_key").agg(F.first(F.struct("n_shingles", "rare")).alias("of"))
    lists = distinct.select("set_key", "of.n_shingles", F.explode("of.rare").alias("shingle"))
    common = lists.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1").select("shingle")
    shared = materialize(lists.join(common, "shingle"), "shared-lists")
    # Sizes of similar sets differ by at most one band; each band also takes the next one.
    band = F.floor(F.log(F.col("n_shingles")) / math.log(100 / (percent - 1)))
    banded = shared.withColumn("band", F.explode(F.array(band, band - 1)))
    hubs = (banded.groupBy("shingle", "band")
            .agg(F.min(F.struct("n_shingles", "set_key")).alias("hub"), F.count("*").alias("sets"))
            .where("sets > 1").select("shingle", "band", "sets", F.col("hub.set_key").alias("hub"),
                                      F.col("hub.n_shingles").alias("hub_size")))
    # A similar pair shares more than SPARE_LISTS lists (or all that it has). If no third
    # set is on any of them, one of the two is the hub of all, so fewer lists than that
    # between a set and a hub mean that they only meet by chance.
    least = F.least(F.lit(SPARE_LISTS + 1), F.ceil(F.col("hub_size") * percent / 100))
    members = (banded.join(hubs, ["shingle", "band"]).groupBy("hub", "hub_size", "set_key", "band")
               .agg(F.count("*").alias("lists"), F.max("sets").alias("sets"))
               .where((F.col("lists") >= least) | (F.col("sets") > 2)).select("hub", "set_key").distinct())
    parts = (members.groupBy("hub").agg(F.count("*").alias("sets")).where("sets > 1")
             .select("hub", F.ceil(F.col("sets") / group_sets).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")
    groups = (members.join(parts, "hub").withColumn("part", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("hub", F.least("part", "other").alias("low_part"),
                    F.greatest("part", "other").alias("high_part"), "set_key"))
    written = materialize(groups, "set-groups")
    release(shared)
    return written


def _links(texts: DataFrame, sets: DataFrame, members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between set keys that connect each group's similar sets."""
    row_key = F.xxhash64("doc_id", "text_key")
    chosen = materialize(sets.select("set_key", row_key.alias("row_key"))
                         .join(members.select("set_key").distinct(), "set_key", "left_semi")
                         .groupBy("set_key").agg(F.min("row_key").alias("row_key")), "chosen-rows")

    def mark(batch: pa.RecordBatch, total: np.ndarray) -> None:
        total[cells(batch.column("row_key").to_numpy())] = 1

    # Most texts are in no group: their cell is not marked and they are skipped unread.
    marked = texts.sparkSession.sparkContext.broadcast(frequency_levels(chosen.select("row_key"), mark) > 0)

    def shingle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(marked.value[cells(batch.column("row_key").to_numpy())]))
            for part in slices(batch, "text"):
                words, bounds = hash_tokens(part.column("text"), BLANKS, fold_case=True)
                found = [pack(shingle_hashes(words[a:b], shingle_words)) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([part.column("row_key"), pa.array(found, pa.binary())],
                                                 ["row_key", "shingles"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_runs(batches, ["hub", "low_part", "high_part"]):
            held = dict(zip(group.column("set_key").to_pylist(), group.column("shingles")))
            keys = np.array(list(held), dtype=np.int64)
            links = connecting_links([unpack(s.as_buffer()) for s in held.values()], percent)
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(keys[a]), pa.array(keys[b])], ["a", "b"])

    full = texts.select(row_key.alias("row_key"), "text").mapInArrow(shingle, "row_key bigint, shingles binary")
    # Keys are joined first, so that the shingles are shuffled only to their row's groups.
    return (full.join(chosen.join(members, "set_key"), "row_key").drop("row_key")
            .repartition("hub", "low_part", "high_part").sortWithinPartitions("hub", "low_part", "high_part")
            .mapInArrow(search, "a bigint, b bigint"))


def pack(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of each hash: enough to compare the sets of one group."""
    return np.ascontiguousarray(shingles.view(np.uint8).reshape(-1, 8)[:, 2:]).tobytes()


def unpack(data: pa.Buffer) -> np.ndarray:
    shingles = np.zeros((len(data) // 6, 8), dtype=np.uint8)
    shingles[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return shingles.view(np.uint64).ravel()


def connecting_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets (sorted arrays) that join the same sets as all of
    their links would: a pair already joined over others is not compared again."""
    ranks = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sets = [sets[i] for i in ranks]
    sizes = np.array([len(s) for s in sets])
    members = np.repeat(np.arange(len(sets)), sizes)
    tokens, ids = np.unique(np.concatenate(sets), return_inverse=True)
    lists = members[np.argsort(ids, kind="stable")]
    lengths = np.bincount(ids, minlength=len(tokens))
    starts = np.cumsum(lengths) - lengths
    own = np.split(ids, np.cumsum(sizes)[:-1])
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for query, terms in enumerate(own):
        size = len(terms)
        needed = -(-percent * 2 * size // (100 + percent))  # with a set of its own size or more
        terms = terms[np.argsort(lengths[terms], kind="stable")]
        short, long = terms[:size - needed + 1], terms[size - needed + 1:]
        short = short[lengths[short] > 1]
        merged = heapq.merge(*(lists[starts[t]:starts[t] + lengths[t]].tolist() for t in short))
        seen = Counter(other for other in merged if other > query)
        seen = {o: c for o, c in seen.items() if size * 100 >= percent * sizes[o] and find(o) != find(query)}
        if not seen:
            continue
        others = np.array(list(seen))
        shared = np.array(list(seen.values()))
        required = -(-percent * (size + sizes[others]) // (100 + percent))
        if len(others) < 32:
            shared = shared + [_probe(own[o], long) for o in others]
        else:
            for done, term in enumerate(long):
                entries = lists[starts[term]:starts[term] + lengths[term]]
                at = np.minimum(np.searchsorted(entries, others), len(entries) - 1)
                shared = shared + (entries[at] == others)
                if done % 16 == 15:
                    able = shared + len(long) - done - 1 >= required
                    others, shared, required = others[able], shared[able], required[able]
        for other in others[shared >= required].tolist():
            if find(other) != find(query):
                root[find(other)] = find(query)
                links.append((ranks[query], ranks[other]))
    return links


def _probe(terms: np.ndarray, wanted: np.ndarray) -> int:
    """How many of the wanted terms a sorted list of terms holds."""
    at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    return int((terms[at] == wanted).sum())
