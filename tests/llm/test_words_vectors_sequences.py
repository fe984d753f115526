"""Spelling variants, packed sequences and hard negatives against plain versions.

All texts, words and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brierworks.llm.hard_negatives import mine_hard_negatives, whole_vectors
from brierworks.llm.packing import join_sequences, pack_documents
from brierworks.llm.queries import packed_pieces
from brierworks.llm.spelling import count_words, letter_runs, spelling_variants

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[start + (len(a) == len(b)):] == b[start + 1:]


def plain_variants(counts: dict[str, int], ratio: int = 10) -> set[tuple]:
    form, near = {}, {}
    for word, n in counts.items():
        others = [o for o in counts if one_edit(word, o)]
        near[word] = len(others)
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best is not None and counts[best] >= ratio * n else None

    def root(word: str) -> str:
        return word if form[word] is None else root(form[word])

    return {(w, form[w], root(w), n, near[w], counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("share", [0.01, 0.2, 2.0])
def test_variants_equal_all_pairs(spark, share):
    rng = random.Random(int(share * 100))
    counts = {"": 3, "é": 40, "x" * 3000: 2, "x" * 3001: 30}
    while len(counts) < 600:
        word = "".join(rng.choice("aaab𝄞é") for _ in range(rng.randint(1, 9)))
        counts[word] = 10 ** rng.randint(0, 6)
    rows = [*counts.items(), (None, 5), ("lost", None)]
    got = spelling_variants(spark.createDataFrame(rows, "word string, n bigint"), frequent_share=share)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == plain_variants(counts)


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Straße straße ÉTÉ été2x"), (2, None), (None, "STRAßE"), (2, "")],
                                 "doc_id int, text string").withColumn("word", F.lit("clash"))
    assert {tuple(r) for r in count_words(letter_runs(docs), 3, 1).collect()} == {
        ("straße", 3), ("ÉtÉ", 1), ("été", 1)}
    assert spelling_variants(count_words(letter_runs(docs.limit(0)))).count() == 0
    repeated = spark.createDataFrame([("forest", 4), ("forest", 6), ("forst", 1)], "word string, n int")
    assert {tuple(r)[:4] for r in spelling_variants(repeated).collect()} == {
        ("forest", None, "forest", 10), ("forst", "forest", "forest", 1)}


def test_packed_ids_are_the_tokenizers(spark):
    rng = random.Random(2)
    bits = ["word", " word", "  ", "\n", "\n\n", "\t", " ", "'s", "don't", "42", "é", " été", " ", "　", "漢字",
            ".", ",", "<|endoftext|>", "\x1c", "𝄞", " - ", "\r\n"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", " ", "x" * 20_000, "long words " * 5000, texts[0], texts[0]]
    texts += [" " * 30_000 + "end", "a" + "\n" * 20_000 + "漢" + " " * 30_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("ids", F.lit("clash"))
    pieces = pack_documents(docs.repartition(5), VOCABULARY, 64, end_id=1)
    plain = Tokenizer.from_file(VOCABULARY)
    plain.encode_special_tokens = True
    held, filled = {}, {}
    for row in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.start)):
        ids = held.setdefault(row.doc_id, [])
        assert row.start == len(ids) and row.length > 0
        ids.extend(np.frombuffer(row.ids, "<u4").tolist())
        assert len(row.ids) == 4 * row.length
        filled.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert held == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    for number, parts in filled.items():
        ends = np.cumsum([size for _, size in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 64 or number == max(filled)
    assert set(filled) == set(range(len(filled)))


def test_sequences_and_their_boundaries(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "five"), (3, None), (2, "five")], "doc_id int, text string")
    pieces = pack_documents(docs.coalesce(1), VOCABULARY, 4)
    sequences = {r.sequence_id: r for r in join_sequences(pieces).collect()}
    plain = Tokenizer.from_file(VOCABULARY)
    ids = [i for text in ("one two three four", "five", "five") for i in plain.encode(text).ids]
    assert np.frombuffer(b"".join(sequences[k].ids for k in sorted(sequences)), "<u4").tolist() == ids
    assert [tuple(b) for b in sequences[0].boundaries] == [(0, 1, 0)]
    assert pack_documents(docs.limit(0), VOCABULARY).count() == 0
    assert pack_documents(docs.where("doc_id = 3"), VOCABULARY).count() == 0


def test_packed_pieces_cover_the_documents(spark, small_dir):
    got = packed_pieces(spark, small_dir)
    assert got.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    wrong = got.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all")).where("n <> all")
    assert wrong.count() == 0
    assert got.select("doc_id").distinct().count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()


def plain_negatives(rows: dict, anchors: set) -> set[tuple]:
    found = set()
    for anchor in anchors & rows.keys():
        label, vector = rows[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, (own, v) in rows.items() if i != anchor)
        for high, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [(i, -low) for low, i, own in ranked if own != label and 30 * -high <= 100 * -low <= 90 * -high][:10]
            found |= {(anchor, positive, k, i, -high, score) for k, (i, score) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("directions, block", [(1, 7), (16, 4096)])
def test_hard_negatives_equal_all_scores(spark, directions, block):
    rng = np.random.default_rng(directions)
    vectors = np.concatenate([rng.normal(size=(200, 6)), rng.normal(size=6) + 0.05 * rng.normal(size=(200, 6)),
                              np.tile(rng.normal(size=6), (30, 1)), np.zeros((3, 6))])
    rows = [(i, int(rng.integers(3)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(500, 1, [0.5, 1.0]), (501, 2, []), rows[7]]
    odd = [(600, None, [1.0] * 6), (601, 1, None), (602, 1, [None] * 6), (603, 1, [float("nan")] * 6),
           (604, 0, [float("-inf")] * 6), (None, 1, [1.0] * 6)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, label int, embedding array<double>")
    frame = frame.withColumn("vector", F.lit("clash")).repartition(3)
    got = mine_hard_negatives(whole_vectors(frame), F.col("vec_id") % 10 == 0, directions=directions, block_anchors=block)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    whole = {i: (label, [*(int(np.floor(256 * x)) for x in v), *[0] * (6 - len(v))]) for i, label, v in rows}
    collected = [tuple(r) for r in got.collect()]
    assert len(collected) == len(set(collected))
    assert set(collected) == plain_negatives(whole, set(range(0, 1000, 10)))


def test_hard_negatives_without_rows(spark):
    frame = spark.createDataFrame([(10, 1, [1.0])], "vec_id bigint, label int, embedding array<float>")
    for rows in (frame, frame.limit(0)):
        assert mine_hard_negatives(whole_vectors(rows), F.col("vec_id") % 10 == 0).count() == 0
