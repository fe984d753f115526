"""Operators on pairs and passages, against brute-force versions over small rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest

from brierworks.llm.components import connected_components
from brierworks.llm.decontaminate import contamination
from brierworks.llm.jaccard_join import connecting_links, similar_documents
from brierworks.llm.line_dedup import remove_repeated_passages

DOCS = "doc_id bigint, text string, extra string"


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text: str, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(nodes, links) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.fixture(scope="module")
def near_copies():
    """Groups of edited copies, exact copies, short, empty and null texts."""
    rng = random.Random(7)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 4, 9, 40, 120]))]
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(words)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9)}"
            texts.append(" ".join(copy))
    texts += [None, "", "  \n", "One", "one", "ONE two", texts[0], texts[0].upper(), "the same " * 3000]
    rng.shuffle(texts)
    return [(i, t, "kept out") for i, t in enumerate(texts)]


@pytest.mark.parametrize("group_sets", [4000, 3])
def test_similar_documents_equal_all_pairs(spark, near_copies, group_sets):
    found = similar_documents(spark.createDataFrame(near_copies, DOCS), group_sets=group_sets).collect()
    sets = {i: shingles(t, 4) for i, t, _ in near_copies}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = components(sets, links)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {
        (i, len(s), expected[i]) for i, s in sets.items()}


def test_similar_documents_of_an_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_connecting_links_join_the_same_sets_as_all_links():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 60).astype(np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(base, 57, replace=False), rng.integers(0, 2**63, 2).astype(np.uint64)]))
            for _ in range(80)]
    every = [(a, b) for a, b in combinations(range(80), 2)
             if 100 * len(np.intersect1d(sets[a], sets[b])) >= 85 * len(np.union1d(sets[a], sets[b]))]
    assert every
    assert components(range(80), connecting_links(sets, 85)) == components(range(80), every)


def test_components_of_chains_stars_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (5, 4), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(31)} | {(i, 100) for i in range(100, 140)}


def test_contamination_equals_window_search(spark):
    rng = random.Random(5)
    words = ["the", "of", "Ärger", "x1", "alpha", "beta", "GAMMA", "delta"] + [f"r{i}" for i in range(30)]
    items = [(i, " ".join(rng.choice(words) for _ in range(n))) for i, n in enumerate([14, 30, 10, 3, 1])]
    items += [(9, None), (10, ""), (None, "no id " * 6), (2, items[1][1])]
    docs = []
    for i in range(60):
        text = [rng.choice(words[:8]) for _ in range(rng.randrange(40))]
        if i % 3 == 0:
            text[5:5] = items[i % 5][1].split()
        docs.append((i, ", ".join(text), "kept out"))
    docs += [(100, None, None), (101, "", None), (None, items[0][1], None), (0, items[1][1] * 2, None)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    expected = []
    for i, text, _ in docs:
        own, hit, names = split(text), set(), set()
        for item, test in items:
            test = split(test)
            size = min(10, len(test))
            for start in range(len(test) - size + 1 if size else 0):
                for at in range(len(own) - size + 1):
                    if own[at:at + size] == test[start:start + size]:
                        hit |= set(range(at, at + size))
                        names |= {str(item)} if item is not None else set()
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        expected.append((i, len(own), len(hit), len(names), digest, bool(hit)))
    tests = spark.createDataFrame(items, "item_id bigint, text string")
    for block_words in (500_000, 20):
        found = contamination(spark.createDataFrame(docs, DOCS), tests, block_words=block_words).drop("n_near_items")
        assert sorted(map(repr, (tuple(r) for r in found.collect()))) == sorted(map(repr, expected))


def test_near_items_in_another_order(spark):
    test = "one two three four five six seven eight nine ten"
    docs = [(1, " ".join(reversed(test.split())), None), (2, test.replace("five", "other"), None)]
    found = contamination(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(1, test)], "item_id int, text string"))
    assert {(r.doc_id, r.n_items, r.n_near_items) for r in found.collect()} == {(1, 0, 1), (2, 0, 0)}


def test_removed_passages_equal_all_common_runs(spark):
    """Every run of lines with enough words that one earlier document holds goes, nothing else."""
    rng = random.Random(2)
    pool = [" ".join(f"l{i}" for _ in range(rng.choice([1, 3, 8, 12, 30]))) for i in range(14)]
    texts = []
    for _ in range(60):
        lines = [rng.choice(pool) for _ in range(rng.randrange(9))]
        if texts and rng.random() < 0.5:
            lines += rng.choice(texts)[rng.randrange(3):]
        texts.append(lines)
    found = {r.doc_id: r for r in remove_repeated_passages(
        spark.createDataFrame([(i, "\n".join(t), None) for i, t in enumerate(texts)], DOCS)).collect()}
    for i, own in enumerate(texts):
        gone = set()
        for start, stop in combinations(range(len(own) + 1), 2):
            run = own[start:stop]
            if sum(len(line.split()) for line in run) >= 25 and any(
                    run == other[k:k + len(run)] for other in texts[:i] for k in range(len(other))):
                gone |= set(range(start, stop))
        assert found[i].n_removed == len(gone)
        assert found[i].text == "\n".join(line for k, line in enumerate(own) if k not in gone)


def test_lines_of_different_documents_are_no_passage(spark):
    lines = [" ".join(f"s{i}{j}" for j in range(10)) for i in range(3)]
    docs = [(i, line, None) for i, line in enumerate(lines)] + [(5, "\n".join(lines), None)]
    found = remove_repeated_passages(spark.createDataFrame(docs, DOCS)).where("doc_id = 5").first()
    assert (found.text, found.n_removed) == ("\n".join(lines), 0)


def test_repeated_passages_leave_the_later_document(spark):
    passage = "\n".join(" ".join(f"p{i}{j}" for j in range(10)) for i in range(4))
    docs = [(1, f"first\n{passage}\nend", "a"), (2, f"second start\n{passage}\n\nsecond end", "b"), (3, passage, "c"),
            (4, "short\nfirst\nend", "d"), (5, None, "e"), (6, "", "f"), (None, f"{passage}\nlast", "g")]
    rows = remove_repeated_passages(spark.createDataFrame(docs, DOCS)).collect()
    assert {(r.extra, r.text, r.n_lines, r.n_removed) for r in rows} == {
        ("a", docs[0][1], 6, 0), ("b", "second start\nsecond end", 6, 4), ("c", "", 4, 4),
        ("d", "short\nfirst\nend", 3, 0), ("e", None, 0, 0), ("f", "", 0, 0), ("g", "last", 5, 4)}


def test_moved_passages_leave_the_later_document(spark):
    lines = [" ".join(f"q{i}{j}" for j in range(30)) for i in range(3)]
    docs = [(1, "\n".join(lines), None), (2, "\n".join([lines[2], lines[0], lines[1]]), None)]
    found = remove_repeated_passages(spark.createDataFrame(docs, DOCS)).where("doc_id = 2").first()
    assert (found.text, found.n_removed) == ("", 3)


def test_swapped_passages_leave_and_reversed_lines_stay(spark):
    p, q, r = ([" ".join(f"{name}{i}{j}" for j in range(10)) for i in range(n)] for name, n in (("p", 5), ("q", 3), ("r", 4)))
    docs = [(1, "\n".join(p + q + r), None), (2, "\n".join(["start", *q, "middle", *p, "end"]), None),
            (3, "\n".join(q + p), None), (4, "\n".join(r[::-1]), None)]
    found = remove_repeated_passages(spark.createDataFrame(docs, DOCS)).collect()
    assert {(x.doc_id, x.text, x.n_removed) for x in found} == {
        (1, docs[0][1], 0), (2, "start\nmiddle\nend", 8), (3, "", 8), (4, docs[3][1], 0)}
