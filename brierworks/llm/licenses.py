"""License scan: an exact containment join between text blocks and license notices.

A block is a line and, as notices are wrapped, as many words after it as the longest
notice has. It matches a notice if it contains at least the given share of the notice's
distinct words, all within one and a half times the notice's length. The join compares only
what can match: words are ordered by their frequency in the whole corpus; the first (rarest)
words of both sides must share one; a block needs enough words; and the places of the shared
word must leave room for the rest. Built-in functions do all of it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brierworks.llm.text_columns import let
from brierworks.session import materialize

# Words are runs of letters, digits and non-ASCII characters.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Label of each phrase that names a license by itself.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Stands for each word that no notice has; notices have ASCII words only.
OTHER = "\u00b7"

# Customary notices of public licenses.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution International License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("public-domain", "This is free and unencumbered software released into the public domain"),
)


def scan_licenses(docs: DataFrame, percent: int = 90, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """``doc_id`` and the license findings of every text.

    ``n_words``; ``n_base`` (places of the phrases), ``first_word`` and ``last_word``
    (smallest and largest word number where one starts, or null); ``base_labels`` (of
    the phrases) and ``labels`` (of phrases and notices), distinct, sorted and joined by
    commas; ``score``: 1 with a phrase, else the largest share of a notice that a block
    contains, if it reaches ``percent``, else 0. A-Z count as a-z. Null and empty texts
    have no words. Rows that repeat ``doc_id`` and text get the same result. ``notices``
    lists labels and notices; of these only ASCII letters and digits count. It becomes part
    of the query, so it should stay below some hundred notices.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_key"))
    base = keyed.select("doc_id", "text_key", _phrase_findings(F.col("text")).alias("base")).select(
        "doc_id", "text_key", "base.*")
    found = matching_notices(keyed, percent, notices).select(
        F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"), "notice_labels", "share")
    labels = F.array_sort(F.array_distinct(F.concat(
        "phrase_labels", F.coalesce("notice_labels", F.array().cast("array<string>")))))
    return (base.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")),
                      "left")
            .select("doc_id", "n_words", "n_base", "first_word", "last_word",
                    F.array_join(F.array_sort("phrase_labels"), ",").alias("base_labels"),
                    F.array_join(labels, ",").alias("labels"),
                    F.when(F.col("n_base") > 0, F.lit(1.0)).otherwise(F.coalesce("share", F.lit(0.0))).alias("score")))


def _word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"{WORD}+")).cast("bigint")


def _phrase_findings(text: Column) -> Column:
    """Places of the phrases: a text split at a phrase tells the words before the first
    and after the last place."""
    patterns = {p: f"(?i)(?<!{WORD}){GAP.join(p.split())}(?!{WORD})" for p in PHRASES}
    counts = F.array(*[F.regexp_count(text, F.lit(pattern)) for pattern in patterns.values()])
    words = _word_count(text)

    def places(n: Column) -> Column:
        held = [F.get(n, i) > 0 for i in range(len(patterns))]
        first = [F.when(h, _word_count(F.element_at(F.split(text, p, 2), 1))) for h, p in zip(held, patterns.values())]
        last = [F.when(h, words - _word_count(F.element_at(F.split(text, p), -1)) - len(phrase.split()))
                for h, (phrase, p) in zip(held, patterns.items())]
        labels = F.filter(F.array(*[F.when(h, F.lit(label)) for h, label in zip(held, PHRASES.values())]),
                          lambda label: label.isNotNull())
        return F.struct(words.alias("n_words"),
                        F.aggregate(n, F.lit(0), lambda total, k: total + k).cast("bigint").alias("n_base"),
                        F.least(*first).alias("first_word"), F.greatest(*last).alias("last_word"),
                        labels.alias("phrase_labels"))

    return let(counts, places)


def _notice_words(notice: str) -> list[str]:
    return re.findall("[0-9a-z]+", notice.lower())


def _blocks(text: Column, longest: int) -> Column:
    """Every line with a word, and the words after it that can belong to the same notice."""
    after = f"(?:{GAP}{WORD}+){{0,{longest}}}"
    return F.regexp_extract_all(text, F.lit(f"(?<![^\\n])(?=([^\\n]*?{WORD}[^\\n]*+{after}))"), F.lit(1))


def matching_notices(keyed: DataFrame, percent: int, notices: tuple[tuple[str, str], ...]) -> DataFrame:
    """``(doc_id, text_key, notice_labels, share)`` of the documents with a block that
    contains a notice."""
    spark = keyed.sparkSession
    listed = [(label, _notice_words(notice)) for label, notice in notices if _notice_words(notice)]
    if not listed:
        return keyed.select("doc_id", "text_key", F.array(F.lit("")).alias("notice_labels"),
                            F.lit(0.0).alias("share")).limit(0)
    least = [-(-percent * len(set(words)) // 100) for _, words in listed]
    known = sorted({w for _, words in listed for w in words})
    other = f"(?<!{WORD})(?!(?:{'|'.join(known)})(?!{WORD})){WORD}++"
    # The text with only the notices' words left: short to store, and places still count.
    marked = F.regexp_replace(F.lower("text"), other, OTHER)
    vocabulary = F.array(*[F.lit(w) for w in known])
    blocks = materialize(
        keyed.select("doc_id", "text_key",
                     F.explode(_blocks(marked, max(len(words) for _, words in listed))).alias("block"))
        .select("doc_id", "text_key", F.array_intersect(vocabulary, F.split("block", GAP)).alias("words"), "block")
        .where(F.size("words") >= min(least)), "license-blocks")
    frequency = {r["word"]: r["n"] for r in blocks.select(F.explode("words").alias("word"))
                 .groupBy("word").agg(F.count("*").alias("n")).collect()}
    rank = {w: i for i, w in enumerate(sorted(known, key=lambda w: (frequency.get(w, 0), w)))}
    prefixes = []
    for (label, words), enough in zip(listed, least):
        ordered = sorted({rank[w] for w in words})
        prefixes += [(label, sorted(set(words)), -(-3 * len(words) // 2), enough, word, place)
                     for place, word in enumerate(ordered[:len(ordered) - enough + 1])]
    index = spark.createDataFrame(prefixes, "label string, notice_words array<string>, span int, least int, "
                                            "word int, notice_place int")
    ranks = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])
    ordered = blocks.select("doc_id", "text_key", "block", "words",
                            F.array_sort(F.transform("words", lambda w: ranks[w])).alias("ranks"))
    # A block that holds `least` words of the notice shares one of its rarest words with it.
    room = 1 + F.least(F.size("ranks") - F.col("place") - 1, F.size("notice_words") - F.col("notice_place") - 1)
    return (ordered.select("*", F.posexplode("ranks").alias("place", "word"))
            .join(F.broadcast(index), "word")
            .where((F.size("ranks") >= F.col("least")) & (room >= F.col("least")))
            .where(F.size(F.array_intersect("words", "notice_words")) >= F.col("least"))
            .select("doc_id", "text_key", "label", "least", _most_together().alias("shared"),
                    F.size("notice_words").alias("size"))
            .where("shared >= least").groupBy("doc_id", "text_key")
            .agg(F.collect_set("label").alias("notice_labels"), F.max(F.expr("shared / size")).alias("share")))


def _most_together() -> Column:
    """The most distinct ``notice_words`` within ``span`` consecutive words of ``block``."""
    def most(words: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(words)),
                          lambda i: F.array_contains("notice_words", F.element_at(words, i)))
        return F.array_max(F.transform(
            starts, lambda i: F.size(F.array_intersect(F.slice(words, i, F.col("span")), F.col("notice_words")))))

    return let(F.split("block", GAP), most)
