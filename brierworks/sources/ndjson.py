"""Newline-delimited JSON: staging exports and landing-file validation.

Exports write one record per line as gzip text, spread over many files (gzip does
not split, so many files keep a later bulk load parallel). Landing files are
validated per file: a file loads whole or not at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brierworks.functions.payload import is_single_json_object, parse_payload
from brierworks.sources.raw_store import append_raw, read_store, stamp_batch

WHITESPACE = r"^\s+|\s+$"


def single_line_json(text: Column) -> Column:
    """The record's text on one line, otherwise unchanged.

    Valid JSON cannot hold a raw line break inside a string, so any line break in
    valid JSON text is white space between tokens and becomes a space. Text that
    is not valid JSON is written as it is.
    """
    breaks = text.rlike("[\\r\\n]")
    return F.when(breaks & parse_payload(text).isNotNull(),
                  F.regexp_replace(text, "[\\r\\n]+", " ")).otherwise(text)


def write_ndjson(df: DataFrame, path: str, column: str = "raw_json") -> None:
    """Write one JSON record per line, gzip-compressed, one file per partition. Rows
    without a record give no line."""
    lines = df.where(F.col(column).isNotNull()).select(single_line_json(F.col(column)).alias("value"))
    lines.write.mode("overwrite").option("compression", "gzip").text(path)


def read_ndjson(spark: SparkSession, path: str) -> DataFrame:
    """Each staged JSON record as ``raw_json``, its text as written. A line that is not
    exactly one JSON object, or repeats a key inside an object, fails the read."""
    line = F.col("value")
    refused = F.raise_error(F.concat(F.lit("not exactly one JSON object: "), F.substring(line, 1, 200)))
    return spark.read.text(path).select(
        F.when(is_single_json_object(line), line).otherwise(refused.cast("string")).alias("raw_json"))


def load_ndjson(spark: SparkSession, folder: str, raw_path: str, batch_id: str,
                load_time: dt.datetime) -> DataFrame:
    """Append all staged files of ``folder`` to the raw log at ``raw_path`` as one batch;
    the whole log read back.

    All or nothing: a malformed line anywhere ends the load with an error and leaves the
    log as it was. Loading under the same ``batch_id`` again replaces that batch.
    """
    append_raw(stamp_batch(read_ndjson(spark, folder), batch_id, load_time, "raw_json"), raw_path)
    return read_store(spark, raw_path)


def read_ndjson_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of an NDJSON folder as ``record`` text (blank lines dropped)."""
    return (spark.read.text(path).where(F.trim(F.col("value")) != "")
            .select(F.col("value").alias("record")))


def strip_ws(text: Column) -> Column:
    return F.regexp_replace(text, WHITESPACE, "")


def line_status(line: Column) -> tuple[Column, Column]:
    """(is_blank, is_bad) of one landing line.

    Blank: only white space. Bad: not blank and, trimmed, not exactly one JSON
    object, or an object inside repeats a key (the parser rejects repeated keys).
    """
    trimmed = strip_ws(line)
    blank = trimmed == ""
    bad = ~blank & ~is_single_json_object(trimmed)
    return blank, bad


def pipeline_of(file_name: Column) -> Column:
    """Folder after ``stage/`` in a landing file name (``events`` or ``markets``)."""
    return F.regexp_extract(file_name, r"(?:^|/)stage/([^/]+)/", 1)


def validate_landing_files(lines: DataFrame) -> DataFrame:
    """One row per landing file: counts of lines, blanks, records and bad lines."""
    blank, bad = line_status(F.col("line"))
    agg = lines.groupBy("file_name").agg(
        F.max("modified_at").alias("modified_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank_lines"),
        F.count_if(bad).alias("bad_lines"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"))
    return agg.select(
        "file_name", pipeline_of(F.col("file_name")).alias("pipeline"), "modified_at",
        F.col("lines").cast("bigint"), F.col("blank_lines").cast("bigint"),
        (F.col("lines") - F.col("blank_lines")).cast("bigint").alias("records"),
        F.col("bad_lines").cast("bigint"), F.col("first_bad_line").cast("bigint"),
        F.when(F.col("bad_lines") > 0, "rejected").otherwise("accepted").alias("status"))
