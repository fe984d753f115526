"""Loading: page unnesting, replay-safe batches, the ledger, NDJSON staging and
landing-file validation."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from brierworks.operators import ledger as ledger_ops
from brierworks.plans import ingest
from brierworks.sources import ndjson, pages, raw_store, tables

PAGES_SCHEMA = tables.PAGES_SCHEMA
T = dt.datetime(2026, 3, 1, 6, 0)


def _pages(spark, rows):
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def _page(page_id, endpoint, body, fetched=T, page_no=0):
    text = body if isinstance(body, str) else json.dumps(body)
    return (page_id, "x1", endpoint, None, fetched, page_no, text)


def test_unnest_pages_edge_bodies(spark):
    df = _pages(spark, [
        _page(1, "markets", {"markets": [{"ticker": "A"}, {"ticker": "B"}], "cursor": "c"}),
        _page(2, "markets", {"markets": [], "cursor": ""}),
        _page(3, "markets", {"error": "rate limited"}),
        _page(4, "markets", {"markets": {"ticker": "not an array"}}),
        _page(5, "events", {"events": [{"event_ticker": "E"}, {"event_ticker": "E"}]}),
        _page(6, "events", "<html>bad gateway</html>"),
        _page(7, "events", {"markets": [{"ticker": "wrong key"}]}),
    ])
    got = [(r["page_id"], r["position"], json.loads(r["record"]))
           for r in pages.unnest_pages(df).orderBy("page_id", "position").collect()]
    assert got == [(1, 0, {"ticker": "A"}), (1, 1, {"ticker": "B"}),
                   (5, 0, {"event_ticker": "E"}), (5, 1, {"event_ticker": "E"})]


def test_repeated_key_or_trailing_text_in_pages(spark):
    repeated = '{"markets": [{"ticker": "A", "ticker": "B"}, {"ticker": "C", "price": 1.0}, null]}'
    df = _pages(spark, [_page(1, "markets", repeated), _page(2, "markets", '{"markets": [{"ticker": "D"}]} more')])
    got = [(r["page_id"], r["position"], r["record"])
           for r in pages.unnest_pages(df).orderBy("page_id", "position").collect()]
    assert got == [(1, 0, '{"ticker":"A","ticker":"B"}'), (1, 1, '{"ticker":"C","price":1.0}'), (1, 2, "null")]


def _ledger(spark, rows):
    return spark.createDataFrame(rows, tables.LEDGER_SCHEMA)


def test_incremental_markets_bound_and_replay(spark, tmp_root):
    body = {"markets": [
        {"ticker": "OLD", "close_time": "2026-01-01T00:00:00Z"},
        {"ticker": "NEW", "close_time": "2026-02-15T00:00:00Z"},
        {"ticker": "NEW", "close_time": "2026-02-15T00:00:00Z"},
        {"ticker": "BAD", "close_time": ""},
    ]}
    pg = _pages(spark, [_page(1, "markets", body)])
    led = _ledger(spark, [("markets", dt.datetime(2026, 2, 1), None, None, "SUCCESS")])
    path = os.path.join(tmp_root, "raw_markets.parquet")
    first = ingest.load_increment(spark, pg, led, "markets", path, "B1", T)
    assert first.rows == 2
    again = ingest.load_increment(spark, pg, led, "markets", path, "B1", T)
    assert again.rows == 2
    stored = raw_store.read_store(spark, path)
    assert stored.count() == 2
    assert {json.loads(r["raw_json"])["ticker"] for r in stored.collect()} == {"NEW"}
    row = first.ledger.where("pipeline = 'markets'").first()
    assert (row["last_processed_ts"], row["records_processed"], row["status"]) == (T, 2, "SUCCESS")


def test_incremental_without_mark_keeps_all_and_empty_leaves_ledger(spark, tmp_root):
    pg = _pages(spark, [_page(1, "events", {"events": [{"event_ticker": "E"}]},
                              fetched=dt.datetime(2026, 1, 1))])
    no_row = _ledger(spark, [])
    res = ingest.load_increment(spark, pg, no_row, "events",
                                os.path.join(tmp_root, "a.parquet"), "B", T)
    assert res.rows == 1
    late = _ledger(spark, [("events", dt.datetime(2026, 2, 1), None, 5, "SUCCESS")])
    res = ingest.load_increment(spark, pg, late, "events",
                                os.path.join(tmp_root, "b.parquet"), "B", T)
    assert res.rows == 0
    assert res.ledger.collect() == late.collect()


def test_ledger_rollup(spark):
    raw_e = spark.createDataFrame([(dt.datetime(2026, 1, 2), "b", "{}"),
                                   (dt.datetime(2026, 1, 3), "b", "{}")], tables.RAW_SCHEMA)
    raw_m = spark.createDataFrame([], tables.RAW_SCHEMA)
    led = _ledger(spark, [("markets", dt.datetime(2026, 1, 1), None, None, "SUCCESS"),
                          ("other", dt.datetime(2026, 1, 1), None, 3, "FAILED")])
    got = {r["pipeline"]: tuple(r)[1:] for r in
           ledger_ops.ledger_rollup(raw_e, raw_m, led).collect()}
    assert got == {
        "events": (dt.datetime(2026, 1, 3), dt.datetime(2026, 1, 3), 2, "SUCCESS"),
        "markets": (dt.datetime(2026, 1, 1), None, None, "SUCCESS"),
        "other": (dt.datetime(2026, 1, 1), None, 3, "FAILED"),
    }


def test_ndjson_round_trip_keeps_multiset(spark, small_dir, tmp_root):
    out = os.path.join(tmp_root, "stage")
    back = ingest.write_ndjson_stage(spark, small_dir, out=out)
    raw = tables.read_raw_markets(spark, small_dir)
    parsed = sorted(json.dumps(json.loads(r["record"]), sort_keys=True) for r in back.collect())
    want = sorted(json.dumps(json.loads(r["raw_json"]), sort_keys=True) for r in raw.collect())
    assert parsed == want
    ndjson.write_ndjson(raw.repartition(3), out)
    files = [f for f in os.listdir(out) if f.endswith(".gz")]
    assert len(files) == 3  # one for each partition
    assert all(os.path.getsize(os.path.join(out, f)) > 20 for f in files)


def test_landing_validation_rules(spark):
    # Lines made up for the test: blank, padded, truncated, array, repeated key.
    rows = [
        ("stage/markets/a.ndjson", T, 1, '{"ticker": "A"}'),
        ("stage/markets/a.ndjson", T, 2, "   "),
        ("stage/markets/a.ndjson", T, 3, ' {"ticker": "A"}\r'),
        ("stage/markets/b.ndjson", T, 1, '{"ticker": "B"'),
        ("stage/markets/b.ndjson", T, 2, "[1, 2]"),
        ("stage/events/c.ndjson", T, 1, '{"a": 1, "a": 2}'),
        ("stage/events/d.ndjson", T, 1, '{"o": {"k": 1, "k": 2}}'),
        ("stage/events/e.ndjson", T, 1, '{"x": 1} {"y": 2}'),
    ]
    lines = spark.createDataFrame(rows, tables.LANDING_SCHEMA)
    got = {r["file_name"]: (r["pipeline"], r["lines"], r["blank_lines"], r["records"],
                            r["bad_lines"], r["first_bad_line"], r["status"])
           for r in ndjson.validate_landing_files(lines).collect()}
    assert got == {
        "stage/markets/a.ndjson": ("markets", 3, 1, 2, 0, None, "accepted"),
        "stage/markets/b.ndjson": ("markets", 2, 0, 2, 2, 1, "rejected"),
        "stage/events/c.ndjson": ("events", 1, 0, 1, 1, 1, "rejected"),
        "stage/events/d.ndjson": ("events", 1, 0, 1, 1, 1, "rejected"),
        "stage/events/e.ndjson": ("events", 1, 0, 1, 1, 1, "rejected"),
    }


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_unnest_row_count_law(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    df = ingest.unnest_response_pages(spark, folder)
    per_page = {r[0]: r[1] for r in df.groupBy("page_id").count().collect()}
    pages_df = tables.read_pages(spark, folder)
    for r in pages_df.collect():
        try:
            body = json.loads(r["body"])
        except ValueError:
            body = {}
        arr = body.get(r["endpoint"]) if isinstance(body, dict) else None
        expected = len(arr) if isinstance(arr, list) else 0
        assert per_page.get(r["page_id"], 0) == expected
        if expected:
            got = {x["position"]: json.loads(x["record"])
                   for x in df.where(F.col("page_id") == r["page_id"]).collect()}
            assert [got[i] for i in range(expected)] == arr
    assert df.where(F.col("record").isNull()).count() == 0


def test_single_object_check_rejects_trailing_content(spark):
    from brierworks.functions.payload import is_single_json_object
    cases = {'{"x": 1}': True, '{"x": {"y": [1, 2]}}': True, '{"x": 1} {"y": 2}': False,
             '{"x": 1} abc': False, '{"x":1}]': False, '{"x":1},{"y":2}': False,
             '{"x":1}}': False, '{"x":1},0]': False, '[{"x": 1}]': False, '"s"': False,
             '{"a": 1, "a": 2}': False, "": False}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r[0]: r[1] for r in df.select("t", is_single_json_object(F.col("t"))).collect()}
    assert got == cases


def test_read_ndjson_fails_on_malformed_line(spark, tmp_root):
    import pytest as _pytest
    good = os.path.join(tmp_root, "good")
    os.makedirs(good)
    with open(os.path.join(good, "a.ndjson"), "w") as fh:
        fh.write('{"ticker": "A", "n": 1}\n{"ticker": "B"}\n')
    got = sorted(json.loads(r["raw_json"])["ticker"] for r in ndjson.read_ndjson(spark, good).collect())
    assert got == ["A", "B"]
    bad = os.path.join(tmp_root, "bad")
    os.makedirs(bad)
    # A truncated record, made up for the test.
    with open(os.path.join(bad, "b.ndjson"), "w") as fh:
        fh.write('{"ticker": "A"}\n{"ticker": \n')
    with _pytest.raises(Exception):
        ndjson.read_ndjson(spark, bad).collect()


def test_staged_files_load_as_one_batch_or_not_at_all(spark, tmp_root):
    raw = os.path.join(tmp_root, "raw_markets.parquet")
    # Records made up for the test: repeats, nested keys and a line break between tokens.
    records = ['{"ticker": "A", "x": {"y": [1.50]}}', '{"ticker": "A", "x": {"y": [1.50]}}', '{"ticker":\n"B"}', None]
    good = os.path.join(tmp_root, "stage")
    ndjson.write_ndjson(spark.createDataFrame([(r,) for r in records], "raw_json string"), good)

    def load(folder, batch):
        rows = ndjson.load_ndjson(spark, folder, raw, batch, dt.datetime(2026, 4, 1, 2)).collect()
        assert {r["ingested_at"] for r in rows} == {dt.datetime(2026, 4, 1, 2)}
        return sorted((r["batch_id"], json.dumps(json.loads(r["raw_json"]))) for r in rows)

    want = sorted(("one", json.dumps(json.loads(r))) for r in records if r)
    assert load(good, "one") == want
    assert load(good, "one") == want
    both = load(good, "two")
    assert both == want + [("two", r) for _, r in want]
    for i, line in enumerate(['{"ticker": ', '{"a": {"b": 1, "b": 2}}', '{"a": 1} {"a": 2}', "[]", ""]):
        bad = os.path.join(tmp_root, f"bad{i}")
        os.makedirs(bad)
        with open(os.path.join(bad, "a.ndjson"), "w") as fh:
            fh.write('{"ticker": "C"}\n' + line + "\n")
        with pytest.raises(Exception, match="not exactly one JSON object"):
            ndjson.load_ndjson(spark, bad, raw, "one", dt.datetime(2026, 4, 1, 2))
    assert sorted((r["batch_id"], json.dumps(json.loads(r["raw_json"])))
                  for r in raw_store.read_store(spark, raw).collect()) == both


def test_run_audit_finds_gaps_and_open_ends(spark):
    # Pages made up for the test: (extract, endpoint, page number, body).
    more, last, failed = '{"markets": [{}, {}], "cursor": "c"}', '{"markets": [], "cursor": ""}', '{"error": 1}'
    rows = [("whole", "markets", 0, more), ("whole", "markets", 1, failed), ("whole", "markets", 1, last),
            ("gap", "markets", 0, more), ("gap", "markets", 2, last),
            ("open", "markets", 0, more), ("open", "markets", 1, failed),
            (None, "events", 0, '{"events": [{"a": 1, "a": 2}]}'), (None, "events", 0, None)]
    saved = spark.createDataFrame(rows, "extract_id string, endpoint string, page_no int, body string")
    got = {(r[0], r[1]): tuple(r[2:]) for r in pages.audit_runs(saved).collect()}
    none = (0, 0, 0, 0, False, False)
    assert got == {("whole", "markets"): (3, 1, 0, 2, True, True), ("whole", "events"): none,
                   ("gap", "markets"): (2, 0, 1, 2, True, False), ("gap", "events"): none,
                   ("open", "markets"): (2, 1, 1, 2, False, False), ("open", "events"): none,
                   (None, "events"): (2, 1, 0, 1, True, True), (None, "markets"): none}


def test_status_filter_is_optional(spark, tmp_root):
    body = {"markets": [{"ticker": "A", "status": "closed", "close_time": "2026-02-15T00:00:00Z"},
                        {"ticker": "B", "status": "settled", "close_time": "2026-02-15T00:00:00Z"}]}
    pg = _pages(spark, [_page(1, "markets", body)])
    led = _ledger(spark, [])
    only_closed = ingest.load_increment(spark, pg, led, "markets",
                                        os.path.join(tmp_root, "c.parquet"), "B", T, ("closed",))
    everything = ingest.load_increment(spark, pg, led, "markets",
                                       os.path.join(tmp_root, "d.parquet"), "B", T)
    assert (only_closed.rows, everything.rows) == (1, 2)


def _line_is_bad(line: str) -> bool:
    text = line.strip(" \t\r\n\x0b\x0c")
    if not text:
        return False
    repeated = []

    def hook(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            repeated.append(True)
        return dict(pairs)

    try:
        value = json.loads(text, object_pairs_hook=hook)
    except ValueError:
        return True
    return bool(repeated) or not isinstance(value, dict)


def test_landing_validation_matches_strict_parser(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    lines = tables.read_landing_lines(spark, folder)
    want = {}
    for r in lines.collect():
        f = want.setdefault(r["file_name"], {"lines": 0, "blank": 0, "bad": 0, "first": None})
        f["lines"] += 1
        if not r["line"].strip(" \t\r\n\x0b\x0c"):
            f["blank"] += 1
        elif _line_is_bad(r["line"]):
            f["bad"] += 1
            f["first"] = r["line_no"] if f["first"] is None else min(f["first"], r["line_no"])
    got = {r["file_name"]: r for r in ingest.validate_landing_files(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert any(w["bad"] for w in want.values())
    for name, w in want.items():
        g = got[name]
        assert (g["lines"], g["blank_lines"], g["records"], g["bad_lines"], g["first_bad_line"]) == (
            w["lines"], w["blank"], w["lines"] - w["blank"], w["bad"], w["first"]), name
        assert g["status"] == ("rejected" if w["bad"] else "accepted")


def _close_time(value):
    if not isinstance(value, str) or not value:
        return None
    try:
        parsed = dt.datetime.fromisoformat(value)
    except ValueError:
        return None
    return parsed.replace(tzinfo=None)


def test_incremental_markets_match_brute_force(spark, data_dir, tmp_root):
    folder = os.path.join(data_dir, "sf0.1")
    pages_df = tables.read_pages(spark, folder)
    ledger = tables.read_ledger(spark, folder)
    mark = ledger.where("pipeline = 'markets'").first()["last_processed_ts"]
    want = []
    for r in pages_df.where("endpoint = 'markets'").collect():
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        records = body.get("markets") if isinstance(body, dict) else None
        if not isinstance(records, list):
            continue
        for rec in records:
            close = _close_time(rec.get("close_time")) if isinstance(rec, dict) else None
            if mark is None or (close is not None and close >= mark):
                want.append(rec)
    got = ingest.incremental_load_markets(spark, folder, out=tmp_root).collect()
    assert len(got) == len(want)
    def canon(value):
        return json.dumps(value, sort_keys=True)

    assert sorted(canon(json.loads(r["raw_json"])) for r in got) == sorted(canon(v) for v in want)
    assert len({(r["batch_id"], r["ingested_at"]) for r in got}) == 1
