"""Saved extract pages: flatten record arrays into one row per record.

A page body is a JSON object holding its records under the key named by the
page's endpoint (``{"markets": [...], "cursor": "..."}``). Error bodies, bodies
without that key, non-array values and empty arrays give no rows; the cursor is
not needed once pages are saved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brierworks.functions.payload import is_single_json_value, parse_payload

ENDPOINTS = ("events", "markets")


def record_array(body, endpoint, endpoints=ENDPOINTS):
    """The array of record VARIANTs under the endpoint's key (NULL if none)."""
    v = parse_payload(body)
    expr = None
    for name in endpoints:
        arr = F.try_variant_get(v, f"$['{name}']", "array<variant>")
        expr = F.when(endpoint == name, arr) if expr is None else expr.when(endpoint == name, arr)
    return expr


def record_texts(body, endpoint, endpoints=ENDPOINTS):
    """The same array with each element's JSON text as written in the page
    (numbers keep their form, e.g. ``14843.0``)."""
    schema = "struct<" + ", ".join(f"`{name}`: array<string>" for name in endpoints) + ">"
    parsed = F.from_json(body, schema)
    expr = None
    for name in endpoints:
        arr = parsed[name]
        expr = F.when(endpoint == name, arr) if expr is None else expr.when(endpoint == name, arr)
    return expr


def _records(body, endpoint, endpoints=ENDPOINTS):
    """The page's record array as written texts and as parsed values; the values are
    NULL exactly when the page has no record array."""
    texts = record_texts(body, endpoint, endpoints)
    unparsed = F.when(parse_payload(body).isNull() & is_single_json_value(body),
                      F.transform(texts, lambda t: F.lit(None).cast("variant")))
    return texts, F.coalesce(record_array(body, endpoint, endpoints), unparsed)


def unnest_pages(pages: DataFrame, endpoints=ENDPOINTS, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record: page_id, extract_id, endpoint, page_no, fetched_at, the page's
    columns named in ``keep``, position, record.

    Which records exist follows the parsed page (a VARIANT array); the record text
    is the element as written when it is an object or array, so numbers keep their
    form, and the element re-serialized otherwise. A page in which some object repeats
    a key has no VARIANT: its records follow the written elements.
    """
    texts, values = _records(F.col("body"), F.col("endpoint"), endpoints)
    zipped = F.arrays_zip(values.alias("v"), texts.alias("t"))
    exploded = pages.select("page_id", "extract_id", "endpoint", "page_no", "fetched_at", *keep,
                            F.posexplode(zipped).alias("position", "_e"))
    written = F.col("_e.t")
    as_written = written.startswith("{") | written.startswith("[")
    record = F.when(as_written, written).otherwise(
        F.coalesce(F.to_json(F.col("_e.v")), written, F.lit("null")))
    return exploded.select("page_id", "extract_id", "endpoint", "page_no", "fetched_at", *keep,
                           F.col("position").cast("int"), record.alias("record"))


def audit_runs(pages: DataFrame) -> DataFrame:
    """Per extract run and endpoint: failed, missing and usable pages, and whether the
    run is complete.

    A page is usable if it holds a record array, empty or not. A page number up to the
    greatest one is missing if none of its pages is usable, so a failed page that was
    fetched again does not count. The run has reached its end if a usable page with the
    greatest number carries no further cursor. An endpoint without pages has a row of
    zeros. Pages without an extract id form one run.
    """
    _, values = _records(F.col("body"), F.col("endpoint"))
    last = F.coalesce(F.get_json_object("body", "$.cursor"), F.lit("")) == ""
    read = pages.select("extract_id", "endpoint", "page_no", last.alias("last"),
                        F.when(values.isNotNull(), F.size(values)).alias("records"))
    by_number = read.groupBy("extract_id", "endpoint", "page_no").agg(
        F.count("*").alias("pages"), F.count("records").alias("usable"), F.sum("records").alias("records"),
        (F.count_if(F.col("last") & F.col("records").isNotNull()) > 0).alias("last"))
    own = F.col("endpoint") == F.col("run_endpoint")
    number = F.when(own, F.col("page_no"))
    runs = (by_number.withColumn("run_endpoint", F.explode(F.array(*[F.lit(e) for e in ENDPOINTS])))
            .groupBy("extract_id", "run_endpoint").agg(
                F.sum(F.when(own, F.col("pages")).otherwise(0)).alias("pages"),
                F.sum(F.when(own, F.col("pages") - F.col("usable")).otherwise(0)).alias("failed_pages"),
                (F.greatest(F.coalesce(F.max(number) + 1, F.lit(0)), F.lit(0))
                 - F.count_if((number >= 0) & (F.col("usable") > 0))).cast("bigint").alias("missing_pages"),
                F.coalesce(F.sum(F.when(own, F.col("records"))), F.lit(0)).alias("records"),
                F.coalesce(F.max_by("last", number), F.lit(False)).alias("reached_end")))
    return runs.select("extract_id", F.col("run_endpoint").alias("endpoint"), "pages", "failed_pages",
                       "missing_pages", "records", "reached_end",
                       (F.col("reached_end") & (F.col("missing_pages") == 0)).alias("complete"))
