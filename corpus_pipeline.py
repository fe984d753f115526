"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the one before
kept, and returns a DataFrame; all but the last return the columns of ``documents``. The
result of a stage is written and read back before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brierworks.llm.decontaminate import contamination
from brierworks.llm.jaccard_join import similar_documents
from brierworks.llm.line_dedup import remove_repeated_passages
from brierworks.llm.mixing import mix_documents
from brierworks.llm.quality_rules import judge_quality
from brierworks.session import materialize


def _identified(docs: DataFrame) -> DataFrame:
    """``text`` under a ``doc_id`` of id and text hash: tells rows with null or repeated
    ids apart."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("doc_id"), "text")


def _matching(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose identity is among the chosen ones."""
    picked = chosen.select("doc_id.doc_id", "doc_id.text_key").toDF("chosen_id", "chosen_key")
    return docs.join(picked, docs.doc_id.eqNullSafe(picked.chosen_id)
                     & (F.xxhash64(docs.text) == picked.chosen_key), "left_semi").select(*docs.columns)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    judged = judge_quality(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text"), labels)
    return _matching(docs, judged.where("kept").select(F.struct("doc_id", "text_key").alias("doc_id")))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; those left without a word go."""
    cleaned = remove_repeated_passages(docs)
    emptied = (F.col("n_removed") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles: the one with
    the smallest id."""
    groups = similar_documents(_identified(docs), shingle_words=5, percent=80)
    firsts = _matching(docs, groups.where("doc_id = component_id"))
    # Rows that repeat both id and text are one document.
    return (firsts.withColumn("text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "text_key"])
            .select(*docs.columns))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item."""
    tests = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _matching(docs, contamination(_identified(docs), tests).where("not contaminated"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: one row per copy of a document that the target weights ask for,
    numbered in ``copy``."""
    mixed = mix_documents(docs).where("copies > 0")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("mixing sources to target weights", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
