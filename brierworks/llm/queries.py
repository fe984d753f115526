"""The operators with their production parameters, each applied to a folder of tables.

Every function takes ``(spark, root)``, reads ``<root>/documents.parquet`` (and
``labels`` or ``benchmark`` where it needs them) whole, and returns one row per document
unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brierworks.llm.decontaminate import contamination
from brierworks.llm.jaccard_join import similar_documents
from brierworks.llm.languages import learn_automata, predict_languages
from brierworks.llm.licenses import scan_licenses
from brierworks.llm.line_dedup import remove_repeated_passages
from brierworks.llm.mixing import mix_documents
from brierworks.llm.packing import pack_documents
from brierworks.llm.quality_rules import judge_quality
from brierworks.llm.secrets import find_secrets
from brierworks.llm.text_columns import count_words
from brierworks.llm.toxicity import fit_severity, score_severity
from brierworks.session import materialize, release


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def toxicity_severity(spark: SparkSession, root: str, labelled_rows: int = 20_000) -> DataFrame:
    """Expected severity of each document, learned from at most ``labelled_rows`` labelled ones,
    drawn by hash of the id. Toxic texts of low quality count as the worse of two grades above
    harmless."""
    docs = read_documents(spark, root).select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    grade = F.when(F.col("toxic") == 0, 0).when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1))
    drawn = (labels.select("doc_id", grade.alias("grade")).where("doc_id is not null and grade is not null")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows))
    # The drawn ids are few whatever the corpus, so they go to the texts and not the other way.
    graded = materialize(docs.join(F.broadcast(drawn), "doc_id").select("text", "grade"), "graded-texts")
    model = fit_severity(graded, sample_rows=labelled_rows)
    release(graded)
    return score_severity(docs, model)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document. A quarter of them, by a checksum of the id, is
    held out from learning, so its ``lang`` measures the accuracy."""
    docs = read_documents(spark, root)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    automata = learn_automata(docs.where(~held_out & F.col("doc_id").isNotNull()).select("text", "lang"))
    return predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), automata)


def quality_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document and whether the learned rules keep it."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return judge_quality(read_documents(spark, root).select("doc_id", "text"), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts of assigned credentials, access keys and long hex
    strings, a digest of their places, and the places of all kinds."""
    found = find_secrets(read_documents(spark, root).select("doc_id", "text"))
    common = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(common), 256).alias("base_sha256"), listed("spans").alias("spans"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in each document."""
    return scan_licenses(read_documents(spark, root).select("doc_id", "text"))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the passages that an earlier document already holds."""
    return remove_repeated_passages(read_documents(spark, root).select("doc_id", "text"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Copies of each document in a mix whose sources have weights 5, 2 and 1 in turn."""
    docs = read_documents(spark, root).select("doc_id", "source", count_words(F.col("text")).alias("size"))
    return mix_documents(docs).select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that stand inside ten consecutive words of a test item."""
    return contamination(read_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return similar_documents(read_documents(spark, root))


def packed_pieces(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens stand in training sequences of 2048, with a checksum of
    each piece. ``tokenizer_dir`` (by default from the environment variable ``TOKENIZER_DIR``)
    holds the vocabulary; id 1 ends each document."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(read_documents(spark, root).select("doc_id", "text"), vocabulary, 2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
