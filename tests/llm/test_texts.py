"""Operators on single texts, against plain versions over small rows.

All texts, labels and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from brierworks.llm.languages import END, build_transitions, count_phrases, learn_automata, predict_languages
from brierworks.llm.licenses import PHRASES, scan_licenses
from brierworks.llm.mixing import mix_documents
from brierworks.llm.quality_rules import Condition, decision, learn_rules, text_statistics
from brierworks.llm.secrets import RULES, Scanner
from brierworks.llm.token_counts import commit_batch, token_totals
from brierworks.llm.toxicity import fit_severity, score_severity

ODD_TEXTS = [None, "", " \n\t", "Ünï ©", "a " * 5000, "x" * 100_000]


def rows_by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_secret_spans_equal_single_regexes():
    scanner = Scanner(RULES)
    rng = random.Random(1)
    bits = ["token", "secret", "api_key", "PassWord", "=", ":", " ", '"', "AKIA", "ABCDEFGH12345678", "0123456789abcdef",
            "deadbeef", "é", "\n", "xyz", "-", ".", "ghp_", "eyJ", "-----BEGIN ", "PRIVATE KEY-----", "xoxb-"]
    for _ in range(4000):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(0, 14)))
        expected = sorted((m.start(), k, m.end()) for k, rule in enumerate(RULES)
                          for m in re.finditer(rule.pattern.replace("{16,}", "+"), text)
                          if len(m[rule.part]) >= rule.least)
        assert scanner.spans(text) == [(RULES[k].kind, a, b) for a, k, b in expected], text


def test_automaton_counts_longest_phrases():
    rng = random.Random(4)
    reference = "".join(rng.choice("abc ") for _ in range(200))
    steps = build_transitions(reference, "abc")
    code = {"?": 0, " ": 1, "a": 3, "b": 4, "c": 5}
    for _ in range(100):
        text = "".join(rng.choice("abc abc ?") for _ in range(rng.randrange(1, 50)))
        at, expected = 0, 0
        while at < len(text):
            start, end = at + (text[at] == "?"), at + 1
            while end < len(text) and text[start:end + 1] in reference:
                end += 1
            at, expected = end, expected + 1
        codes = np.array([[code[c]] for c in text] + [[END]] * 5, dtype=np.int32)
        # A character that the reference lacks begins a phrase; at the start it also ends an empty one.
        assert count_phrases(steps, codes)[0] == expected + (text[0] == "?")


def test_languages_with_thousands_of_letters(spark):
    rng = random.Random(14)
    shared = [chr(0x4E00 + i) for i in range(3000)]
    words = {lang: ["".join(rng.sample(shared, 2)) for _ in range(1500)] for lang in ("xx", "yy")}
    text = lambda lang, n: " ".join(rng.choice(words[lang]) for _ in range(n))
    learned = spark.createDataFrame([(text(x, 200), x) for x in words for _ in range(40)], "text string, lang string")
    docs = [(i, text("xy"[i % 2] * 2, 20)) for i in range(60)]
    found = rows_by_id(predict_languages(spark.createDataFrame(docs, "doc_id long, text string"), learn_automata(learned)))
    assert all(found[i].lang_pred == "xy"[i % 2] * 2 for i in range(60))


def test_languages_of_new_texts_and_odd_rows(spark):
    rng = random.Random(6)
    stems = {"xx": ["kala", "moro", "tiki", "nalu"], "yy": ["stern", "grund", "wald", "brück"]}
    text = lambda lang, n: " ".join("".join(rng.choice(stems[lang]) for _ in range(2)) for _ in range(n))
    learned = spark.createDataFrame([(text(x, 40), x) for x in stems for _ in range(20)] + [("kala", None), (None, "xx")],
                                    "text string, lang string")
    docs = [(i, text("xy"[i % 2] * 2, 5)) for i in range(40)] + [(100 + i, t) for i, t in enumerate([None, "", "12 !"])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clashes"))
    found = rows_by_id(predict_languages(frame, learn_automata(learned)))
    assert all(found[i].lang_pred == "xy"[i % 2] * 2 and 0 <= found[i].score <= 1 for i in range(40))
    assert all(found[i].lang_pred == "und" for i in (100, 101, 102))
    assert {r.lang_pred for r in predict_languages(frame, learn_automata(learned.limit(0))).collect()} == {"und"}


def test_every_language_with_letters_is_learned(spark):
    rng = random.Random(12)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))
    rows = [(text(100), f"long{i}") for i in range(30) for _ in range(4)]
    rows += [("the same text", "copied")] * 500 + [("another one", "copied"), ("12 !", "numbers"), ("ab", "short")]
    automata = learn_automata(spark.createDataFrame(rows, "text string, lang string"), reference_chars=50)
    assert [a.lang for a in automata] == sorted({lang for _, lang in rows} - {"numbers"})


def test_severity_recognises_new_abusive_texts(spark):
    rng = random.Random(8)
    plain = [f"word{i}" for i in range(80)]

    def text(grade: int) -> str:
        return " ".join(rng.sample(plain, 20) + rng.sample(["grumble", "snarl", "hiss", "growl"], 2 * grade))
    graded = [(text(g), g) for g in (0, 0, 0, 1, 2) for _ in range(60)] + [("null grade", None), (None, 0)]
    model = fit_severity(spark.createDataFrame(graded, "text string, grade int"))
    docs = [(i, text(i % 3)) for i in range(60)] + [(100 + i, t) for i, t in enumerate(ODD_TEXTS)]
    found = rows_by_id(score_severity(spark.createDataFrame(docs, "doc_id long, text string"), model))
    assert np.all(np.diff(model.thresholds) > 0)
    assert all(found[i].toxic == (i % 3 > 0) for i in range(60))
    assert np.mean([found[i].severity == i % 3 for i in range(60)]) > 0.9
    assert not any(found[i].toxic for i in range(100, 106))


def test_text_statistics_equal_plain_counts(spark):
    rng = random.Random(9)
    texts = ODD_TEXTS + ["\n".join(" ".join(rng.choice(["a", "b#", "c", "|"]) for _ in range(rng.randrange(9)))
                                   for _ in range(rng.randrange(12))) for _ in range(60)]
    found = rows_by_id(text_statistics(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) for j in range(5) if windows[tuple(words[k:k + 5])] > 1}
        assert tuple(found[i])[1:] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                       len(lines) - len(set(lines)), len(repeated)), text[:80]


def test_rules_find_the_planted_threshold(spark):
    rows = [(i, int(i % 5 > 0), 100, 500, 40 if i % 5 == 0 else i % 7, 0, 0) for i in range(400)]
    known = spark.createDataFrame(rows, "doc_id long, quality int, n_words long, word_chars long, n_symbols long, "
                                        "n_dup_lines long, n_repeat_words long")
    rules = learn_rules(known)
    assert rules and all(isinstance(c, Condition) for rule in rules for c in rule)
    assert known.where(decision(rules)[0] != (F.col("quality") == 1)).count() == 0
    assert learn_rules(known.where("quality = 1")) == [] and learn_rules(known.limit(0)) == []


def test_rules_find_rare_low_quality_in_a_tail(spark):
    rng = random.Random(13)
    rows = [(i, int(i % 100 > 0), 100, rng.randrange(300, 700) if i % 100 else rng.randrange(800, 2000), 0, 0, 0)
            for i in range(4000)]
    known = spark.createDataFrame(rows, "doc_id long, quality int, n_words long, word_chars long, n_symbols long, "
                                        "n_dup_lines long, n_repeat_words long")
    rejected = known.where(~decision(learn_rules(known))[0]).groupBy("quality").count().collect()
    assert [r.quality for r in rejected] == [0] and rejected[0]["count"] >= 36


def test_license_phrases_and_notices(spark):
    texts = ODD_TEXTS + ["CC-BY cc by, accby ccby cc  by", "All rights\nreserved. GNU General Public License!",
                         "x\nLicensed under the Apache License, Version 2.0.\ny", "the license version under apache"]
    found = rows_by_id(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    phrases = {tuple(p.split()): label for p, label in PHRASES.items()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for k in range(len(words)) for p, label in phrases.items() if tuple(words[k:k + len(p)]) == p]
        assert (found[i].n_words, found[i].n_base) == (len(words), len(places))
        assert (found[i].first_word, found[i].last_word) == (
            (min(places)[0], max(places)[0]) if places else (None, None))
        assert found[i].base_labels == ",".join(sorted({label for _, label in places}))
    assert (found[8].labels, found[8].score) == ("apache-2.0", 1.0) and found[9].labels == ""


def test_wrapped_license_notices(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           "of this software and associated documentation files, to deal in the Software")
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are met:")
    texts = [mit, bsd, "x\n\n * " + mit.replace("\n", "\n * "), bsd.replace(" ", "\n"), mit.split("\n")[0],
             "\n".join(["Permission is hereby granted, free of charge,", "other words " * 20, "to any person obtaining a copy"])]
    found = rows_by_id(scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [(found[i].labels, found[i].score) for i in range(6)] == [
        ("mit", 1.0), ("bsd", 1.0), ("mit", 1.0), ("bsd", 1.0), ("", 0.0), ("", 0.0)]


def test_scattered_words_are_no_license(spark):
    texts = ["MIT released a study of the city. Under state law every driver needs a license.",
             "This tool is released under the terms of the MIT license.", "Use it as you like, but keep my name. " * 2]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows_by_id(scan_licenses(frame))
    assert [(found[i].labels, found[i].score) for i in range(3)] == [("", 0.0), ("mit", 1.0), ("", 0.0)]
    own = rows_by_id(scan_licenses(frame, notices=(("house", "Use it as you like but keep my name"),)))
    assert [own[i].labels for i in range(3)] == ["", "", "house"]
    assert {r.labels for r in scan_licenses(frame, notices=()).collect()} == {""}


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(11)
    docs = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.randrange(1, 60)) for i in range(3000)]
    docs += [(5000 + i, "d", 40) for i in range(900)] + [(9000, "e", 0), (None, "a", 3), (1, "a", 5)]
    frame = spark.createDataFrame(docs, "doc_id long, source string, size long")
    found = mix_documents(frame).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, mix_documents(frame.repartition(7)).collect()))
    taken, target = Counter(), {}
    for r in found:
        assert r.taken == r.copies * r.size <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert abs(sum(target.values()) - sum(d[2] for d in docs)) < 1e-6 * sum(d[2] for d in docs)
    assert all(abs(taken[s] - t) <= 0.01 * t for s, t in target.items())
    assert mix_documents(frame.limit(0)).count() == 0


def test_mix_meets_the_targets_of_small_sources(spark):
    rng = random.Random(15)
    docs = [(i, f"s{i % 30:02}", rng.randrange(50, 400)) for i in range(300)]
    found = mix_documents(spark.createDataFrame(docs, "doc_id long, source string, size long"))
    sums = found.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert len(sums) == 30 and all(abs(r.taken - r.target) <= 0.01 * r.target for r in sums)


@pytest.fixture()
def ranks(tmp_path) -> str:
    """A vocabulary of single bytes: every byte is one token."""
    import base64
    path = tmp_path / "bytes.tiktoken"
    path.write_bytes(b"\n".join(base64.b64encode(bytes([b])) + b" %d" % b for b in range(256)))
    return str(path)


def test_token_totals_follow_changes_and_ignore_repeats(spark, tmp_root, ranks):
    schema = "doc_id long, change string, source string, lang string, text string"
    batches = [[(1, "insert", "a", "en", "four"), (2, "insert", "a", None, "seventy"), (3, "insert", "b", "en", None),
                (3, "insert", "b", "en", None), (None, "insert", "a", "en", "no id"), (4, "other", "a", "en", "x")],
               [(1, "revise", "b", "en", "sixsix"), (2, "delete", None, None, None), (9, "delete", None, None, None)], []]
    for number, batch in [(1, batches[0]), (2, batches[1]), (2, batches[1]), (1, batches[0]), (3, batches[2])]:
        commit_batch(spark.createDataFrame(batch, schema), f"{tmp_root}/store", number, "bytes", ranks)
    assert {tuple(r) for r in token_totals(spark, f"{tmp_root}/store").collect()} == {("b", "en", "bytes", 2, 6)}


def test_token_batches_without_rows(spark, tmp_path):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    columns = "doc_id long, change string, source string, lang string, text string"
    none = spark.createDataFrame([], columns)
    one = spark.createDataFrame([(1, "insert", "web", "en", "one two")], columns)
    store, totals = str(tmp_path), []
    # An empty first batch; then a batch that is committed again without its row.
    for number, changes in ((1, none), (2, one), (2, none)):
        commit_batch(changes, store, number, "bpe", ranks)
        totals.append([(r.source, r.documents, r.tokens) for r in token_totals(spark, store).collect()])
    assert totals == [[], [("web", 1, 2)], []]
