"""Spelling variants: words that differ by one inserted, deleted or replaced letter.

The index works with grams of variable length. A frequent letter says little, so its
gram takes the next letter too; a rare letter is a gram of its own, and longer grams that
begin with it are pruned from the dictionary. Every word is cut into such grams twice,
from its start and from its end, and where a gram ends depends on its own letters only.
An edit at some place of a word therefore affects one gram of either cut at most: all
grams before it from the left cut, and all behind it from the right cut, also stand in the
edited word. So two words one edit apart share, for the place of the edit, the whole set
of unaffected grams. The lists of words under equal sets are merged by a join, and the one
to three letters between the unaffected grams decide whether two words are really near.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brierworks.llm.tokens import mix, slices
from brierworks.session import materialize, release

LETTER_RUNS = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def letter_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for each longest run of Latin letters in ``text``, with A-Z in lower
    case; a null text has none. Rows that are repeated in ``docs`` count again."""
    lowered = F.translate("text", _UPPER, _LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lowered, F.lit(LETTER_RUNS), F.lit(0))).alias("word"))


def count_words(words: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``(word, n)``: the occurrences of each word that is long and frequent enough."""
    return (words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def spelling_variants(counts: DataFrame, ratio: int = 10, frequent_share: float = 0.01) -> DataFrame:
    """For each word of ``counts (word, n)`` its near words and its usual form.

    Returns ``word``, ``n``, ``n_near`` (words one edit away), ``form`` (the most frequent of
    them, if it is ``ratio`` (above 1) times as frequent as the word; of equally frequent ones the first
    in code-point order), ``form_n``, and ``root``, where following the forms ends (the word
    itself without a form). Counts of a repeated word are added up; rows with a null word or
    count are left out; an empty word is one like any other.

    Letters that make up ``frequent_share`` or more of all letters are frequent. The choice
    changes the cost only, never the result.
    """
    summed = (counts.where("word is not null and n is not null").groupBy("word")
              .agg(F.sum("n").cast("bigint").alias("n")))
    # Smaller ranks are better forms, so the best near word is a minimum.
    words = materialize(summed.orderBy(F.desc("n"), "word").withColumn("rank", F.monotonically_increasing_id()),
                        "ranked-words")
    near = near_pairs(words, frequent_letters(words, frequent_share))
    both = near.select(F.explode(F.array(F.struct(F.col("a").alias("rank"), F.col("b").alias("other")),
                                         F.struct(F.col("b").alias("rank"), F.col("a").alias("other")))).alias("p"))
    best = both.groupBy("p.rank").agg(F.count("*").alias("n_near"), F.min("p.other").alias("best"))
    usual = words.select(F.col("rank").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    found = materialize(
        words.join(best, "rank", "left").join(usual, "best", "left")
        .withColumn("is_form", F.coalesce(F.col("form_n") >= F.col("n") * ratio, F.lit(False)))
        .select("rank", "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
                *[F.when(F.col("is_form"), F.col(c)).alias(c) for c in ("best", "form", "form_n")]), "word-forms")
    release(words)
    return _with_roots(found, ratio)


def frequent_letters(words: DataFrame, share: float) -> list[int]:
    """Code points of the letters with at least this share of all letters (so ``1 / share``
    of them at most)."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''")
    totals = letters.groupBy("letter").agg(F.count("*").alias("n"))
    least = (totals.agg(F.sum("n")).first()[0] or 0) * share
    return sorted(ord(r["letter"]) for r in totals.where(F.col("n") >= least).collect())


def near_pairs(words: DataFrame, frequent: list[int]) -> DataFrame:
    """Distinct pairs ``(a, b)``, ``a < b``, of ranks whose words are one edit apart."""
    lists = materialize(words.select("rank", "word").mapInArrow(
        _unaffected_grams(frequent), "grams bigint, rank bigint, rest string"), "gram-lists")
    left = lists.select("grams", F.col("rank").alias("a"), F.col("rest").alias("rest_a"))
    right = lists.select("grams", F.col("rank").alias("b"), F.col("rest").alias("rest_b"))
    one_edit = (F.abs(F.length("rest_a") - F.length("rest_b")) <= 1) & (F.levenshtein("rest_a", "rest_b", 1) == 1)
    pairs = materialize(left.join(right, "grams").where((F.col("a") < F.col("b")) & one_edit)
                        .select("a", "b").distinct(), "near-words")
    release(lists)
    return pairs


def _unaffected_grams(frequent: list[int]):
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "word"):
                ranks = part.column("rank").to_numpy(zero_copy_only=False)
                sizes = pc.utf8_length(part.column("word")).to_numpy(zero_copy_only=False)
                text = "".join(part.column("word").to_pylist())
                letters = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
                starts = np.cumsum(sizes) - sizes
                for size in np.unique(sizes):
                    rows = np.flatnonzero(sizes == size)
                    row, grams, rest = gram_sets(letters[starts[rows][:, None] + np.arange(size)], frequent)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(grams.view(np.int64)), pa.array(ranks[rows][row]), pa.array(rest)],
                        ["grams", "rank", "rest"])
    return read


def gram_sets(words: np.ndarray, frequent: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For words of one length (a row of code points each): the distinct sets of grams that
    an edit at some place leaves unaffected, as the word's row, a hash of the set, and the
    letters that no gram of the set covers."""
    count, size = words.shape
    joins = np.isin(words, frequent)
    before = _last_cut(joins)                                # [word, place]: end of the grams before it
    behind = size - _last_cut(joins[:, ::-1])[:, ::-1]       # [word, place]: start of the grams behind it
    # An edit inserts a letter before a place, or replaces or deletes the letter there.
    ends = np.concatenate([before, before[:, :-1]], axis=1)
    resumes = np.concatenate([behind, behind[:, 1:]], axis=1)
    sets = np.sort(ends * (size + 1) + resumes, axis=1)
    new = np.ones(sets.shape, dtype=bool)
    new[:, 1:] = sets[:, 1:] != sets[:, :-1]
    row, place = np.nonzero(new)
    end, resume = np.divmod(sets[row, place], size + 1)

    codes = mix(words.astype(np.uint64) + np.uint64(1))
    powers = np.full(size + 1, _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    head = np.zeros((count, size + 1), dtype=np.uint64)
    head[:, 1:] = np.cumsum(codes * powers[:size], axis=1, dtype=np.uint64)
    tail = np.zeros((count, size + 1), dtype=np.uint64)
    tail[:, 1:] = np.cumsum(codes[:, ::-1] * powers[:size], axis=1, dtype=np.uint64)
    behind_size = size - resume
    grams = mix(mix(head[row, end] + end.astype(np.uint64)) + tail[row, behind_size] * _BASE
                + behind_size.astype(np.uint64))
    width = int((resume - end).max(initial=1)) or 1
    rest = np.zeros((len(row), width), dtype=np.uint32)
    for k in range(width):
        held = end + k < resume
        rest[held, k] = words[row[held], end[held] + k]
    return row, grams, rest.view(f"<U{width}")[:, 0]


def _last_cut(joins: np.ndarray) -> np.ndarray:
    """For each word and place: where the last whole gram that ends there or earlier ends."""
    count, size = joins.shape
    cut = np.zeros((count, size + 2), dtype=bool)
    cut[:, 0] = True
    for place in range(size):
        cut[:, place + 1] |= cut[:, place] & ~joins[:, place]
        cut[:, place + 2] |= cut[:, place] & joins[:, place]
    return np.maximum.accumulate(np.where(cut[:, :size + 1], np.arange(size + 1), 0), axis=1)


def _with_roots(found: DataFrame, ratio: int) -> DataFrame:
    """Follow the forms to their end. A chain grows ``ratio``-fold with each step, so its
    length is bounded by a logarithm, and each round doubles the steps taken."""
    links = found.where("best is not null").select("rank", F.col("best").alias("root"))
    largest = found.agg(F.max("n")).first()[0] or 1
    longest = math.log(largest) / math.log(ratio) + 1
    for _ in range(math.ceil(math.log2(longest + 1))):
        further = links.select(F.col("rank").alias("root"), F.col("root").alias("further"))
        links = materialize(links.join(further, "root", "left")
                            .select("rank", F.coalesce("further", "root").alias("root")), "word-roots")
    names = found.select(F.col("rank").alias("root"), F.col("word").alias("root_word"))
    named = links.join(names, "root").select("rank", "root_word")
    return found.join(named, "rank", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
