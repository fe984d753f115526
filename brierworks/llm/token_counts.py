"""Token counts as delta-maintained rollups by source, language and tokenizer version.

Every batch of document changes is committed as signed entries: an insert adds a
document's tokens, a delete takes them back, a revision takes back the old count and
adds the new one. What a document has contributed so far is known from the entries of
earlier batches, so changes carry no old text. Totals are sums of signed entries. A batch
writes only its own partition and reads only earlier ones: running it again replaces the
partition by the same rows, so a repeated or interrupted commit never counts twice.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brierworks.llm.tokens import slices

# How texts are cut before pair merging; belongs to the vocabulary files.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KEYS = ["source", "lang", "tokenizer"]
ENTRIES = "doc_id {id}, source string, lang string, tokenizer string, documents bigint, tokens bigint, batch bigint"


@lru_cache(maxsize=4)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """All columns of ``docs`` but ``text``, and ``tokens``: the length of the text under
    the byte-pair vocabulary in ``ranks_path`` (a file of ranks that the driver reads;
    its content goes to the tasks). Null and empty texts have 0 tokens."""
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in docs.columns if c not in ("text", "tokens")]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in batches:
            for part in slices(batch, "text"):
                counts = [len(encoding.encode_ordinary(t)) if t else 0 for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(counts, pa.int64())],
                                                 [*kept, "tokens"])

    schema = docs.select(*kept, F.lit(0).cast("bigint").alias("tokens")).schema
    return docs.select(*kept, "text").mapInArrow(count, schema)


def commit_batch(changes: DataFrame, store: str, batch: int, tokenizer: str, ranks_path: str) -> None:
    """Commit ``changes (doc_id, change, source, lang, text)`` as batch number ``batch``.

    ``change`` is ``insert``, ``revise`` or ``delete``; inserting a known document revises
    it, deleting an unknown one does nothing. Of several changes to one document in a
    batch a delete wins, else the one with the most tokens, then the largest source and
    language. Rows with a null ``doc_id`` or another ``change`` are left out. An empty
    batch leaves the totals as they are. Batches are numbered in the order of commits.
    """
    spark = changes.sparkSession
    changes = changes.where("doc_id is not null and change in ('insert', 'revise', 'delete')")
    deleted = F.col("change") == "delete"
    counted = count_tokens(changes.select("doc_id", deleted.alias("deleted"), "source", "lang",
                                          F.when(~deleted, F.col("text")).alias("text")), ranks_path)
    latest = (counted.groupBy("doc_id").agg(F.max(F.struct("deleted", "tokens", "source", "lang")).alias("last"))
              .select("doc_id", "last.*"))
    added = latest.where("not deleted").select(
        "doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), F.lit(1).cast("bigint").alias("documents"),
        "tokens")
    entries = added
    before = read_entries(spark, store, changes.schema["doc_id"].dataType.simpleString())
    if before is not None:
        standing = (before.where((F.col("batch") < batch) & (F.col("tokenizer") == tokenizer))
                    .join(latest.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id", *KEYS)
                    .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                    .where("documents <> 0 or tokens <> 0"))
        entries = added.unionByName(standing.withColumns({c: -F.col(c) for c in ("documents", "tokens")}))
    # Each batch has its own folder, which is replaced even by a batch without entries.
    entries.write.mode("overwrite").parquet(f"{store}/entries/batch={int(batch)}")
    written = read_entries(spark, store, changes.schema["doc_id"].dataType.simpleString())
    (written.where(F.col("batch") == batch).groupBy(*KEYS)
     .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
     .write.mode("overwrite").parquet(f"{store}/deltas/batch={int(batch)}"))


def read_entries(spark: SparkSession, store: str, id_type: str) -> DataFrame | None:
    """The signed entries of all batches, or None before the first commit."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/entries")
    if not path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(path):
        return None
    return spark.read.schema(ENTRIES.format(id=id_type)).parquet(f"{store}/entries")


def token_totals(spark: SparkSession, store: str) -> DataFrame:
    """``documents`` and ``tokens`` by source, language and tokenizer version: the sum of
    all committed deltas, without groups that have come to nothing."""
    schema = "source string, lang string, tokenizer string, documents bigint, tokens bigint, batch bigint"
    return (spark.read.schema(schema).parquet(f"{store}/deltas").groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 or tokens <> 0"))
