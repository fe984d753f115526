"""Reference SQL (DuckDB dialect) for queries whose results are exactly defined.

Each statement reads the stored tables as views named after them (``raw_markets``,
``raw_events``, ...) and restates a query independently of Spark: JSON typing with
DuckDB's JSON functions, "newest row" with ``QUALIFY``, and rounded means with
integer arithmetic on micro-units. The test suite runs both and compares them.

Rounded mean of an integer sum ``S`` in units of ``1/k`` over ``n`` rows, half away
from zero: ``sign(S) * ((2*|S|*10^4 + n*k) // (2*n*k)) / 10^4``.
"""

from __future__ import annotations

from brierworks.functions.categories import DEFAULT_CATEGORY, TICKER_RULES
from brierworks.functions.payload import EVENT_FIELDS, MARKET_FIELDS, Field
from brierworks.functions.scoring import BUCKET_EDGES, BUCKET_LABELS, RESOLVED_STATUSES
from brierworks.operators.quality import EVENT_CATEGORIES, MARKET_RESULTS, MARKET_STATUSES


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _field_expr(f: Field) -> str:
    path = _q("$." + f.key)
    kind = f"json_type(j, {path})"
    text = f"json_extract_string(j, {path})"
    if f.dtype == "string":
        return text
    if f.dtype == "boolean":
        return f"CASE WHEN {kind} = 'BOOLEAN' THEN {text} = 'true' END"
    if f.dtype == "timestamp_ntz":
        return (f"CASE WHEN {kind} = 'VARCHAR' THEN TRY_CAST(regexp_replace({text}, "
                f"'(Z|[+-][0-9][0-9]:?[0-9][0-9])$', '') AS TIMESTAMP) END")
    dec = f.dtype.upper()
    return (f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') "
            f"THEN TRY_CAST(trim({text}) AS {dec}) END")


def _field_sql(f: Field) -> str:
    return f"{_field_expr(f)} AS {f.column}"


def _typed(table: str, fields: tuple[Field, ...]) -> str:
    cols = ",\n    ".join(_field_sql(f) for f in fields)
    return (f"SELECT\n    {cols},\n    ingested_at, batch_id, raw_json\n"
            f"FROM (SELECT *, CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' "
            f"THEN raw_json END AS j FROM {table}) src")


def _newest(typed: str, key: str) -> str:
    return (f"SELECT * FROM ({typed}) t QUALIFY row_number() OVER (PARTITION BY {key} "
            f"ORDER BY ingested_at DESC, batch_id DESC, raw_json DESC) = 1")


def _rule_case(col: str) -> str:
    whens = []
    for category, tokens in TICKER_RULES:
        cond = " OR ".join(f"contains({col}, {_q(t)})" for t in tokens)
        whens.append(f"WHEN {cond} THEN {_q(category)}")
    return f"CASE {' '.join(whens)} ELSE {_q(DEFAULT_CATEGORY)} END"


def _in_list(values) -> str:
    return ", ".join(_q(v) for v in values)


def _round_mean(sum_expr: str, n_expr: str, k: int) -> str:
    return (f"CAST(sign({sum_expr}) * ((2 * abs({sum_expr}) * 10000 + ({n_expr}) * {k}) "
            f"// (2 * ({n_expr}) * {k})) AS DOUBLE) / 10000")


def _bucket(col: str) -> str:
    whens = " ".join(f"WHEN {col} < {edge} THEN {_q(label)}"
                     for edge, label in zip(BUCKET_EDGES, BUCKET_LABELS))
    return f"CASE {whens} ELSE {_q(BUCKET_LABELS[-1])} END"


MARKET_COLUMNS = ", ".join(f.column for f in MARKET_FIELDS) + ", ingested_at, batch_id"
EVENT_COLUMNS = ", ".join(f.column for f in EVENT_FIELDS) + ", ingested_at, batch_id"

TYPED_MARKETS = _typed("raw_markets", MARKET_FIELDS)
TYPED_EVENTS = _typed("raw_events", EVENT_FIELDS)
STAGED_MARKETS = _newest(TYPED_MARKETS, "market_ticker")
STAGED_EVENTS = _newest(TYPED_EVENTS, "event_ticker")

# Staged markets with their resolved category (event's, else the ticker rule).
CATEGORIZED = f"""
SELECT m.*, m.category AS own_category, e.category AS event_category,
       e.event_ticker IS NOT NULL AS event_known,
       {_rule_case('m.event_ticker')} AS rule_category,
       coalesce(e.category, {_rule_case('m.event_ticker')}) AS resolved_category
FROM ({STAGED_MARKETS}) m
LEFT JOIN ({STAGED_EVENTS}) e ON m.event_ticker = e.event_ticker
"""

# Scored markets with exact integer units: p_u = p * 10^6, b_u = brier * 10^12.
SCORED_UNITS = f"""
SELECT market_ticker, event_ticker, series_ticker, title, resolved_category AS category,
       CAST(last_price * 10000 AS HUGEINT) AS p_u,
       CASE result WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS y,
       close_time, volume, status, own_category, event_category, event_known, market_type
FROM ({CATEGORIZED}) c
WHERE status IN ({_in_list(RESOLVED_STATUSES)}) AND result IN ('yes', 'no')
  AND last_price IS NOT NULL
"""

SCORED = f"""
SELECT *, (p_u - y * 1000000) * (p_u - y * 1000000) AS b_u,
       y * 1000000 - p_u AS d_u
FROM ({SCORED_UNITS}) s
"""

TYPE_MARKETS_SQL = f"SELECT {MARKET_COLUMNS} FROM ({TYPED_MARKETS}) t"
TYPE_EVENTS_SQL = f"SELECT {EVENT_COLUMNS} FROM ({TYPED_EVENTS}) t"
STAGE_MARKETS_SQL = f"SELECT {MARKET_COLUMNS} FROM ({STAGED_MARKETS}) t"
STAGE_EVENTS_SQL = f"SELECT {EVENT_COLUMNS} FROM ({STAGED_EVENTS}) t"

SCORE_MARKETS_SQL = f"""
SELECT market_ticker, event_ticker, series_ticker, title, category,
       CAST(p_u AS DOUBLE) / 1000000 AS predicted_prob, CAST(y AS INTEGER) AS actual_outcome,
       CAST(b_u AS DOUBLE) / 1000000000000 AS brier_score, close_time, volume
FROM ({SCORED}) s
"""

CLASSIFY_EVENT_TICKERS_SQL = f"""
SELECT event_ticker, {_rule_case('event_ticker')} AS rule_category, count(*) AS markets
FROM ({STAGED_MARKETS}) m GROUP BY event_ticker
"""

MARKET_DETAILS_SQL = f"""
SELECT market_ticker, event_ticker, title, category,
       {_bucket('CAST(p_u AS DECIMAL(38,0)) / 1000000')} AS probability_bucket,
       CAST(p_u AS DOUBLE) / 1000000 AS predicted_prob, CAST(y AS DOUBLE) AS actual_outcome,
       CAST(b_u AS DOUBLE) / 1000000000000 AS brier_score, close_time, volume,
       CAST(close_time AS DATE) AS close_date, CAST(year(close_time) AS INTEGER) AS close_year,
       CAST(month(close_time) AS INTEGER) AS close_month,
       CAST(day(close_time) AS INTEGER) AS close_day
FROM ({SCORED}) s
"""


def _calibration_select(count_name: str, with_error: bool = True) -> str:
    cols = [f"count(*) AS {count_name}",
            _round_mean("sum(p_u)", "count(*)", 10 ** 6) + " AS avg_predicted_prob",
            _round_mean("sum(y)", "count(*)", 1) + " AS avg_actual_outcome",
            _round_mean("sum(b_u)", "count(*)", 10 ** 12) + " AS avg_brier_score"]
    if with_error:
        cols.append(_round_mean("sum(d_u)", "count(*)", 10 ** 6) + " AS calibration_error")
    return ", ".join(cols)


CALIBRATION_SUMMARY_SQL = f"""
SELECT category, count(*) AS total_markets,
       {_round_mean("sum(p_u)", "count(*)", 10 ** 6)} AS avg_predicted_prob,
       {_round_mean("sum(y)", "count(*)", 1)} AS avg_actual_outcome,
       {_round_mean("sum(b_u)", "count(*)", 10 ** 12)} AS avg_brier_score,
       round(stddev_samp(CAST(b_u AS DOUBLE) / 1000000000000), 4) AS stddev_brier_score,
       min(close_time) AS earliest_market, max(close_time) AS latest_market,
       CAST(sum(volume) AS DECIMAL(30,0)) AS total_volume
FROM ({SCORED}) s GROUP BY category
ORDER BY total_markets DESC, category
"""

CALIBRATION_BUCKETS_SQL = f"""
SELECT category, {_bucket('CAST(p_u AS DECIMAL(38,0)) / 1000000')} AS probability_bucket,
       {_calibration_select('num_markets')}
FROM ({SCORED}) s GROUP BY ALL ORDER BY category, probability_bucket
"""

OVERALL_RELIABILITY_CURVE_SQL = f"""
SELECT {_bucket('CAST(p_u AS DECIMAL(38,0)) / 1000000')} AS probability_bucket,
       {_calibration_select('num_markets')}
FROM ({SCORED}) s GROUP BY ALL
"""

CALIBRATION_BY_SERIES_SQL = f"""
SELECT series_ticker, {_calibration_select('total_markets')},
       CAST(sum(volume) AS DECIMAL(30,0)) AS total_volume
FROM ({SCORED}) s GROUP BY series_ticker
"""

CALIBRATION_BY_CLOSE_MONTH_SQL = f"""
SELECT category, strftime(close_time, '%Y-%m') AS close_month, {_calibration_select('markets')}
FROM ({SCORED}) s GROUP BY ALL
"""

CALIBRATION_BY_EVENT_SQL = f"""
SELECT event_ticker, max(category) AS category, count(*) AS markets,
       CAST(sum(y) AS BIGINT) AS yes_markets,
       CAST(sum(p_u) AS DOUBLE) / 1000000 AS sum_predicted_prob,
       {_round_mean("sum(b_u)", "count(*)", 10 ** 12)} AS avg_brier_score
FROM ({SCORED}) s GROUP BY event_ticker
"""

CATEGORY_RESOLUTION_AUDIT_SQL = f"""
SELECT category, count(*) AS scored_markets,
       count(*) FILTER (WHERE event_category IS NOT NULL) AS from_event,
       count(*) FILTER (WHERE NOT event_known) AS from_rule_no_event,
       count(*) FILTER (WHERE event_known AND event_category IS NULL) AS from_rule_null_category,
       count(*) FILTER (WHERE own_category IS NOT NULL AND own_category <> ''
                          AND own_category <> category) AS own_category_differs
FROM ({SCORED}) s GROUP BY category
"""

ORPHAN_MARKETS_SQL = f"""
SELECT market_ticker, event_ticker, status, rule_category
FROM ({CATEGORIZED}) c WHERE event_ticker IS NOT NULL AND NOT event_known
"""

EVENTS_WITHOUT_MARKETS_SQL = f"""
SELECT event_ticker, series_ticker, category, ingested_at FROM ({STAGED_EVENTS}) e
WHERE event_ticker IS NOT NULL
  AND event_ticker NOT IN (SELECT event_ticker FROM ({STAGED_MARKETS}) m
                           WHERE event_ticker IS NOT NULL)
"""

STATUS_COUNTS_BY_CATEGORY_SQL = f"""
SELECT resolved_category AS category,
       count(*) FILTER (WHERE status = 'open') AS open,
       count(*) FILTER (WHERE status = 'closed') AS closed,
       count(*) FILTER (WHERE status = 'determined') AS determined,
       count(*) FILTER (WHERE status = 'settled') AS settled,
       count(*) FILTER (WHERE status = 'finalized') AS finalized,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN
                        ('open', 'closed', 'determined', 'settled', 'finalized')) AS other,
       count(*) AS total
FROM ({CATEGORIZED}) c GROUP BY resolved_category
"""

TOP_EVENTS_BY_MARKET_COUNT_SQL = f"""
WITH counts AS (
  SELECT event_ticker, count(*) AS markets,
         count(*) FILTER (WHERE status IN ({_in_list(RESOLVED_STATUSES)})) AS resolved_markets
  FROM ({STAGED_MARKETS}) m WHERE event_ticker IS NOT NULL GROUP BY event_ticker)
SELECT CAST(row_number() OVER (ORDER BY markets DESC, event_ticker) AS INTEGER) AS event_rank,
       event_ticker, markets, resolved_markets,
       event_ticker IN (SELECT event_ticker FROM ({STAGED_EVENTS}) e
                        WHERE event_ticker IS NOT NULL) AS known_event
FROM counts ORDER BY markets DESC, event_ticker LIMIT 20
"""

TOP_MARKETS_BY_VOLUME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY volume DESC, market_ticker) AS INTEGER) AS volume_rank,
       market_ticker, event_ticker, status, volume, resolved_category AS category
FROM ({CATEGORIZED}) c WHERE market_ticker IS NOT NULL AND volume IS NOT NULL
ORDER BY volume DESC, market_ticker LIMIT 100
"""

ACCEPTED_VALUE_VIOLATIONS_SQL = f"""
SELECT 5 AS check_id, 'category' AS column_name, category AS value, count(*) AS rows
FROM ({STAGED_EVENTS}) e
WHERE category IS NOT NULL AND category NOT IN ({_in_list(EVENT_CATEGORIES)}) GROUP BY category
UNION ALL
SELECT 12, 'status', status, count(*) FROM ({STAGED_MARKETS}) m
WHERE status IS NOT NULL AND status NOT IN ({_in_list(MARKET_STATUSES)}) GROUP BY status
UNION ALL
SELECT 13, 'result', result, count(*) FROM ({STAGED_MARKETS}) m
WHERE result IS NOT NULL AND result NOT IN ({_in_list(MARKET_RESULTS)}) GROUP BY result
"""

NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'events' AS table_name, event_ticker AS key_value, {_q(c)} AS column_name "
     f"FROM ({STAGED_EVENTS}) e WHERE {c} IS NULL"
     for c in ("event_ticker", "series_ticker", "category", "title")]
    + [f"SELECT 'markets', market_ticker, {_q(c)} FROM ({STAGED_MARKETS}) m WHERE {c} IS NULL"
       for c in ("market_ticker", "event_ticker", "status", "close_time")])

PRICE_RANGE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT market_ticker, {_q(c)} AS field, {c} AS value FROM ({STAGED_MARKETS}) m "
    f"WHERE {c} < 0 OR {c} > 100"
    for c in ("yes_bid", "yes_ask", "no_bid", "no_ask", "last_price", "previous_price"))

SETTLEMENT_VALUE_MISMATCHES_SQL = f"""
SELECT market_ticker, status, result, settlement_value FROM ({STAGED_MARKETS}) m
WHERE (result = 'yes' AND (settlement_value IS NULL OR settlement_value <> 100))
   OR (result = 'no' AND (settlement_value IS NULL OR settlement_value <> 0))
   OR (status IN ('settled', 'finalized') AND (result IS NULL OR result = ''))
"""

BID_ASK_CONSISTENCY_VIOLATIONS_SQL = f"""
SELECT market_ticker, 'yes_bid_no_ask' AS rule, yes_bid, yes_ask, no_bid, no_ask
FROM ({STAGED_MARKETS}) m WHERE yes_bid + no_ask <> 100
UNION ALL
SELECT market_ticker, 'yes_ask_no_bid', yes_bid, yes_ask, no_bid, no_ask
FROM ({STAGED_MARKETS}) m WHERE yes_ask + no_bid <> 100
UNION ALL
SELECT market_ticker, 'crossed', yes_bid, yes_ask, no_bid, no_ask
FROM ({STAGED_MARKETS}) m WHERE yes_bid > yes_ask
"""

RAW_UNION = """
SELECT 'events' AS pipeline, ingested_at, batch_id, raw_json,
       CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT'
            THEN json_extract_string(raw_json, '$.event_ticker') END AS key_value
FROM raw_events
UNION ALL
SELECT 'markets', ingested_at, batch_id, raw_json,
       CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT'
            THEN json_extract_string(raw_json, '$.ticker') END
FROM raw_markets
"""

EXACT_DUPLICATE_SNAPSHOTS_SQL = f"""
SELECT pipeline, ingested_at, batch_id, raw_json, any_value(key_value) AS key_value,
       count(*) AS copies
FROM ({RAW_UNION}) r GROUP BY pipeline, ingested_at, batch_id, raw_json HAVING count(*) >= 2
"""

DUPLICATE_KEYS_WITHIN_BATCH_SQL = f"""
SELECT pipeline, batch_id, key_value, count(*) AS rows, count(DISTINCT raw_json) AS payloads,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM ({RAW_UNION}) r WHERE key_value IS NOT NULL
GROUP BY pipeline, batch_id, key_value HAVING count(*) >= 2
"""

BATCH_LOAD_SUMMARY_SQL = f"""
SELECT pipeline, batch_id, count(*) AS rows, count(DISTINCT key_value) AS distinct_keys,
       count(*) FILTER (WHERE key_value IS NULL) AS null_key_rows,
       count(*) - count(DISTINCT (ingested_at, raw_json)) AS duplicate_rows,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM ({RAW_UNION}) r GROUP BY pipeline, batch_id
"""

SNAPSHOT_TIE_GROUPS_SQL = f"""
WITH keyed AS (SELECT * FROM ({RAW_UNION}) r WHERE key_value IS NOT NULL),
newest AS (SELECT pipeline, key_value, max(ingested_at) AS ingested_at FROM keyed
           GROUP BY pipeline, key_value)
SELECT k.pipeline, k.key_value, k.ingested_at, count(*) AS rows,
       count(DISTINCT k.raw_json) AS payloads
FROM keyed k JOIN newest n USING (pipeline, key_value, ingested_at)
GROUP BY k.pipeline, k.key_value, k.ingested_at HAVING count(DISTINCT k.raw_json) > 1
"""

COUNTED_MARKETS = f"""
SELECT * FROM ({TYPED_MARKETS}) t WHERE market_ticker IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY market_ticker, ingested_at
                           ORDER BY batch_id DESC, raw_json DESC) = 1
"""

MARKET_PRICE_HISTORY_SQL = f"""
SELECT market_ticker, ingested_at, batch_id, status, last_price, volume,
       lag(last_price) OVER w AS previous_price,
       CAST(last_price - lag(last_price) OVER w AS DECIMAL(10,4)) AS price_change
FROM ({COUNTED_MARKETS}) c WINDOW w AS (PARTITION BY market_ticker ORDER BY ingested_at)
"""

MARKET_STATUS_TRANSITIONS_SQL = f"""
WITH pairs AS (
  SELECT market_ticker, lag(status) OVER w AS from_status, status AS to_status,
         lag(ingested_at) OVER w IS NOT NULL AS has_prev
  FROM ({COUNTED_MARKETS}) c WINDOW w AS (PARTITION BY market_ticker ORDER BY ingested_at))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT market_ticker) AS markets
FROM pairs WHERE has_prev AND from_status IS DISTINCT FROM to_status GROUP BY ALL
"""

EVENT_CATEGORY_CHANGES_SQL = f"""
WITH counted AS (
  SELECT * FROM ({TYPED_EVENTS}) t WHERE event_ticker IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_ticker, ingested_at
                             ORDER BY batch_id DESC, raw_json DESC) = 1),
pairs AS (
  SELECT event_ticker, ingested_at AS changed_at, lag(category) OVER w AS from_category,
         category AS to_category, lag(ingested_at) OVER w IS NOT NULL AS has_prev
  FROM counted WINDOW w AS (PARTITION BY event_ticker ORDER BY ingested_at))
SELECT event_ticker, changed_at, from_category, to_category FROM pairs
WHERE has_prev AND from_category IS DISTINCT FROM to_category
"""

SETTLEMENT_LATENCY_SQL = f"""
WITH first_resolved AS (
  SELECT market_ticker, min(ingested_at) AS first_resolved_at FROM ({TYPED_MARKETS}) t
  WHERE market_ticker IS NOT NULL AND status IN ({_in_list(RESOLVED_STATUSES)})
  GROUP BY market_ticker)
SELECT m.market_ticker, m.close_time, f.first_resolved_at,
       CAST(epoch_us(f.first_resolved_at) - epoch_us(m.close_time) AS DOUBLE) / 3600000000
         AS latency_hours
FROM ({STAGED_MARKETS}) m JOIN first_resolved f USING (market_ticker)
WHERE m.close_time IS NOT NULL
"""

SETTLEMENT_LATENCY_BY_CATEGORY_SQL = f"""
SELECT c.resolved_category AS category, count(*) AS markets,
       quantile_cont(l.latency_hours, 0.5) AS median_hours, quantile_cont(l.latency_hours, 0.9) AS p90_hours
FROM ({SETTLEMENT_LATENCY_SQL}) l JOIN ({CATEGORIZED}) c USING (market_ticker)
GROUP BY c.resolved_category
"""

CALIBRATION_DRIFT_ALERTS_SQL = f"""
WITH monthly AS (
  SELECT category, close_month, markets, CAST(calibration_error AS DECIMAL(10,4)) AS error,
         CAST(close_month || '-01' AS DATE) AS month
  FROM ({CALIBRATION_BY_CLOSE_MONTH_SQL}) m WHERE close_month IS NOT NULL)
SELECT a.category, a.close_month, a.markets, b.markets AS previous_markets,
       CAST(a.error AS DOUBLE) AS calibration_error, CAST(b.error AS DOUBLE) AS previous_error,
       CAST(a.error - b.error AS DOUBLE) AS change
FROM monthly a JOIN monthly b ON a.category = b.category AND b.month = a.month - INTERVAL 1 MONTH
WHERE abs(a.error - b.error) > 0.05
"""

EXTRACT_RUN_AUDIT_SQL = """
WITH runs AS (
  SELECT extract_id, endpoint
  FROM (SELECT DISTINCT extract_id FROM response_pages) r, (VALUES ('events'), ('markets')) e (endpoint)),
read AS (
  SELECT extract_id, endpoint, page_no,
         CASE WHEN json_valid(body) AND json_type(body, '$.' || endpoint) = 'ARRAY'
              THEN CAST(json_array_length(body, '$.' || endpoint) AS BIGINT) END AS records,
         CASE WHEN json_valid(body) THEN coalesce(json_extract_string(body, '$.cursor'), '') = '' END AS last
  FROM response_pages),
counted AS (
  SELECT r.extract_id, r.endpoint, count(p.endpoint) AS pages,
         count(p.endpoint) - count(p.records) AS failed_pages,
         greatest(coalesce(max(p.page_no) + 1, 0), 0)
           - count(DISTINCT CASE WHEN p.records IS NOT NULL AND p.page_no >= 0 THEN p.page_no END) AS missing_pages,
         CAST(coalesce(sum(p.records), 0) AS BIGINT) AS records, max(p.page_no) AS top
  FROM runs r LEFT JOIN read p ON r.extract_id IS NOT DISTINCT FROM p.extract_id AND r.endpoint = p.endpoint
  GROUP BY r.extract_id, r.endpoint)
SELECT c.extract_id, c.endpoint, pages, failed_pages, missing_pages, records, reached_end,
       reached_end AND missing_pages = 0 AS complete
FROM (SELECT *, EXISTS (SELECT 1 FROM read p WHERE p.extract_id IS NOT DISTINCT FROM counted.extract_id
                        AND p.endpoint = counted.endpoint AND p.page_no = counted.top
                        AND p.records IS NOT NULL AND p.last) AS reached_end FROM counted) c
"""

CALIBRATION_BY_MARKET_TYPE_SQL = f"""
SELECT market_type, {_calibration_select('markets')},
       CAST(sum(volume) AS DECIMAL(30,0)) AS total_volume
FROM ({SCORED}) s GROUP BY market_type
"""

_P = "CAST(p_u AS DOUBLE) / 1000000"
_B = "CAST(b_u AS DOUBLE) / 1000000000000"

BRIER_SKILL_SCORE_BY_CATEGORY_SQL = f"""
WITH g AS (SELECT category, count(*) AS n, CAST(sum(b_u) AS DOUBLE) / 1000000000000 / count(*) AS mb,
                  CAST(sum(y) AS DOUBLE) / count(*) AS br
           FROM ({SCORED}) s GROUP BY category)
SELECT category, n AS markets, mb AS mean_brier, br AS base_rate, br * (1 - br) AS reference_brier,
       CASE WHEN br * (1 - br) <> 0 THEN 1 - mb / (br * (1 - br)) END AS skill_score
FROM g
"""

BRIER_CONFIDENCE_INTERVALS_SQL = f"""
WITH g AS (SELECT category, count(*) AS n, CAST(sum(b_u) AS DOUBLE) / 1000000000000 / count(*) AS mb,
                  stddev_samp({_B}) AS sd
           FROM ({SCORED}) s GROUP BY category)
SELECT category, n AS markets, mb AS mean_brier, sd AS sd_brier,
       mb - 1.96 * sd / sqrt(n) AS ci_low, mb + 1.96 * sd / sqrt(n) AS ci_high
FROM g
"""

LOG_LOSS_BY_CATEGORY_SQL = f"""
WITH q AS (SELECT category, y, {_P} AS p, least(greatest({_P}, 0.01), 0.99) AS q
           FROM ({SCORED}) s)
SELECT category, count(*) AS markets, avg(-(y * ln(q) + (1 - y) * ln(1 - q))) AS log_loss,
       count(*) FILTER (WHERE q <> p) AS clipped_markets
FROM q GROUP BY category
"""

VOLUME_WEIGHTED_CALIBRATION_SQL = f"""
SELECT category, count(*) AS weighted_markets, CAST(sum(volume) AS DECIMAL(30,0)) AS total_volume,
       sum(CAST(volume AS DOUBLE) * {_P}) / sum(CAST(volume AS DOUBLE)) AS vw_predicted_prob,
       sum(CAST(volume AS DOUBLE) * y) / sum(CAST(volume AS DOUBLE)) AS vw_actual_outcome,
       sum(CAST(volume AS DOUBLE) * {_B}) / sum(CAST(volume AS DOUBLE)) AS vw_brier
FROM ({SCORED}) s WHERE volume IS NOT NULL AND volume > 0 GROUP BY category
"""

_BUCKETS = f"""
SELECT category, {_bucket('CAST(p_u AS DECIMAL(38,0)) / 1000000')} AS bucket, count(*) AS nb,
       CAST(sum(p_u) AS DOUBLE) / 1000000 / count(*) AS pb, CAST(sum(y) AS DOUBLE) / count(*) AS yb,
       sum(y) AS sy, sum(b_u) AS sb
FROM ({SCORED}) s GROUP BY ALL
"""

EXPECTED_CALIBRATION_ERROR_BY_CATEGORY_SQL = f"""
WITH b AS ({_BUCKETS}), n AS (SELECT category, sum(nb) AS total FROM b GROUP BY category)
SELECT b.category, n.total AS markets, CAST(count(*) AS INTEGER) AS buckets,
       sum(nb * abs(yb - pb)) / n.total AS ece, max(abs(yb - pb)) AS mce
FROM b JOIN n USING (category) GROUP BY b.category, n.total
"""

BRIER_DECOMPOSITION_BY_CATEGORY_SQL = f"""
WITH b AS ({_BUCKETS}),
c AS (SELECT category, sum(nb) AS total, CAST(sum(sy) AS DOUBLE) / sum(nb) AS yr,
             CAST(sum(sb) AS DOUBLE) / 1000000000000 / sum(nb) AS mb FROM b GROUP BY category),
d AS (SELECT b.category, c.total, c.yr, c.mb, sum(nb * (pb - yb) * (pb - yb)) / c.total AS rel,
             sum(nb * (yb - c.yr) * (yb - c.yr)) / c.total AS res
      FROM b JOIN c USING (category) GROUP BY b.category, c.total, c.yr, c.mb)
SELECT category, total AS markets, rel AS reliability, res AS resolution,
       yr * (1 - yr) AS uncertainty, mb AS mean_brier, mb - (rel - res + yr * (1 - yr)) AS residual
FROM d
"""

CATEGORY_ACCURACY_RANKING_SQL = f"""
WITH g AS (SELECT category, count(*) AS n, sum(b_u) AS sb FROM ({SCORED}) s GROUP BY category)
SELECT category, n AS markets, CAST(sb AS DOUBLE) / 1000000000000 / n AS mean_brier,
       CAST(rank() OVER (ORDER BY CAST(sb AS DECIMAL(38,0)) / n) AS INTEGER) AS accuracy_rank
FROM g
"""

DAILY_CLOSING_MARKET_COUNTS_SQL = f"""
WITH m AS (
  SELECT CAST(close_time AS DATE) AS close_date, resolved_category AS category,
         status IN ({_in_list(RESOLVED_STATUSES)}) AND result IN ('yes', 'no')
           AND last_price IS NOT NULL AS scored,
         (CAST(last_price * 10000 AS HUGEINT) - CASE WHEN result = 'yes' THEN 1000000 ELSE 0 END)
           * (CAST(last_price * 10000 AS HUGEINT) - CASE WHEN result = 'yes' THEN 1000000 ELSE 0 END)
           AS b_u
  FROM ({CATEGORIZED}) c WHERE close_time IS NOT NULL)
SELECT close_date, category, count(*) AS closing_markets, count(*) FILTER (WHERE scored) AS scored_markets,
       CAST(sum(b_u) FILTER (WHERE scored) AS DOUBLE) / 1000000000000
         / nullif(count(*) FILTER (WHERE scored), 0) AS avg_brier
FROM m GROUP BY close_date, category
"""

ROLLING_30D_BRIER_SQL = f"""
WITH d AS (SELECT category, CAST(close_time AS DATE) AS close_date, count(*) AS n, sum(b_u) AS sb
           FROM ({SCORED}) s WHERE close_time IS NOT NULL GROUP BY ALL),
w AS (SELECT category, close_date,
             sum(n) OVER win AS wn, sum(sb) OVER win AS wb
      FROM d WINDOW win AS (PARTITION BY category ORDER BY close_date
                            RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW))
SELECT category, close_date, CAST(wn AS BIGINT) AS window_markets,
       CAST(wb AS DOUBLE) / 1000000000000 / wn AS rolling_avg_brier
FROM w
"""

MARKET_LIFETIME_STATS_SQL = f"""
WITH h AS (SELECT resolved_category AS category,
                  CAST(epoch_us(close_time) - epoch_us(open_time) AS DOUBLE) / 3600000000 AS hours
           FROM ({CATEGORIZED}) c WHERE open_time IS NOT NULL AND close_time IS NOT NULL)
SELECT category, count(*) AS markets, avg(hours) AS avg_hours, max(hours) AS max_hours,
       count(*) FILTER (WHERE hours < 0) AS negative_markets
FROM h GROUP BY category
"""

BID_ASK_SPREAD_BY_CATEGORY_SQL = f"""
SELECT resolved_category AS category, count(*) AS markets,
       CAST(sum(yes_ask - yes_bid) AS DOUBLE) / count(*) AS avg_spread,
       CAST(max(yes_ask - yes_bid) AS DECIMAL(10,4)) AS max_spread,
       count(*) FILTER (WHERE yes_ask - yes_bid <= 1) AS tight_markets
FROM ({CATEGORIZED}) c
WHERE status = 'open' AND yes_bid IS NOT NULL AND yes_ask IS NOT NULL
  AND yes_bid >= 0 AND yes_bid <= yes_ask AND yes_ask <= 100
GROUP BY resolved_category
"""

EXCLUSIVE_EVENT_OVERROUND_SQL = f"""
SELECT m.event_ticker, count(*) AS open_markets, CAST(sum(m.last_price) AS DOUBLE) / 100 AS price_sum,
       CAST(sum(m.last_price) AS DOUBLE) / 100 - 1 AS overround
FROM ({STAGED_MARKETS}) m
WHERE m.status = 'open' AND m.last_price IS NOT NULL
  AND m.event_ticker IN (SELECT event_ticker FROM ({STAGED_EVENTS}) e WHERE mutually_exclusive)
GROUP BY m.event_ticker
"""

EXCLUSIVE_EVENT_MULTIPLE_YES_SQL = f"""
SELECT event_ticker, count(*) AS scored_markets, count(*) FILTER (WHERE y = 1) AS yes_markets
FROM ({SCORED}) s
WHERE event_ticker IN (SELECT event_ticker FROM ({STAGED_EVENTS}) e WHERE mutually_exclusive)
GROUP BY event_ticker HAVING count(*) FILTER (WHERE y = 1) >= 2
"""

LATE_EVENT_ARRIVALS_SQL = f"""
WITH mf AS (SELECT market_ticker, min(ingested_at) AS market_first_seen FROM ({TYPED_MARKETS}) t
            GROUP BY market_ticker),
ef AS (SELECT event_ticker, min(ingested_at) AS event_first_seen FROM ({TYPED_EVENTS}) t
       WHERE event_ticker IS NOT NULL GROUP BY event_ticker)
SELECT m.market_ticker, m.event_ticker, mf.market_first_seen, ef.event_first_seen,
       CAST(epoch_us(ef.event_first_seen) - epoch_us(mf.market_first_seen) AS DOUBLE) / 3600000000
         AS lag_hours
FROM ({STAGED_MARKETS}) m
JOIN mf ON m.market_ticker IS NOT DISTINCT FROM mf.market_ticker
JOIN ef ON m.event_ticker = ef.event_ticker
WHERE m.event_ticker IS NOT NULL AND ef.event_first_seen > mf.market_first_seen
"""

LARGEST_PRICE_MOVES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY abs(price_change) DESC, market_ticker, ingested_at)
            AS INTEGER) AS move_rank,
       market_ticker, ingested_at, previous_price, last_price, price_change
FROM ({MARKET_PRICE_HISTORY_SQL}) h WHERE price_change IS NOT NULL
ORDER BY abs(price_change) DESC, market_ticker, ingested_at LIMIT 50
"""

_STAGE_CASE = ("CASE status WHEN 'open' THEN 0 WHEN 'active' THEN 0 WHEN 'initialized' THEN 0 "
               "WHEN 'closed' THEN 1 WHEN 'determined' THEN 2 WHEN 'settled' THEN 3 "
               "WHEN 'finalized' THEN 4 END")

STALE_SNAPSHOT_REPLAYS_SQL = f"""
WITH s AS (
  SELECT market_ticker, ingested_at, batch_id, status, {_STAGE_CASE} AS stage,
         max({_STAGE_CASE}) OVER (PARTITION BY market_ticker ORDER BY ingested_at
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior,
         lead(ingested_at) OVER (PARTITION BY market_ticker ORDER BY ingested_at) IS NULL
           AS is_current
  FROM ({COUNTED_MARKETS}) c)
SELECT market_ticker, ingested_at, batch_id, status,
       CASE prior WHEN 1 THEN 'closed' WHEN 2 THEN 'determined' WHEN 3 THEN 'settled'
                  WHEN 4 THEN 'finalized' END AS prior_status, is_current
FROM s WHERE stage IS NOT NULL AND stage < prior
"""

MARKET_HISTORY_SCD2_SQL = f"""
WITH c AS (
  SELECT *, CASE WHEN lag(ingested_at) OVER w IS NULL
                   OR event_ticker IS DISTINCT FROM lag(event_ticker) OVER w
                   OR status IS DISTINCT FROM lag(status) OVER w
                   OR result IS DISTINCT FROM lag(result) OVER w
                   OR last_price IS DISTINCT FROM lag(last_price) OVER w
                   OR close_time IS DISTINCT FROM lag(close_time) OVER w THEN 1 ELSE 0 END AS new_run
  FROM ({COUNTED_MARKETS}) t WINDOW w AS (PARTITION BY market_ticker ORDER BY ingested_at)),
v AS (SELECT *, sum(new_run) OVER (PARTITION BY market_ticker ORDER BY ingested_at) AS version
      FROM c),
r AS (SELECT market_ticker, CAST(version AS INTEGER) AS version, event_ticker, status, result,
             last_price, close_time, ingested_at AS valid_from FROM v WHERE new_run = 1)
SELECT *, lead(valid_from) OVER (PARTITION BY market_ticker ORDER BY version) AS valid_to,
       lead(valid_from) OVER (PARTITION BY market_ticker ORDER BY version) IS NULL AS is_current
FROM r
"""

HORIZON_CALIBRATION_SQL = f"""
WITH t AS (SELECT s.*, h.hours FROM ({SCORED}) s,
           (VALUES (1), (24), (168)) h(hours) WHERE close_time IS NOT NULL),
m AS (SELECT t.market_ticker, t.hours, t.category, t.y,
             arg_max(c.last_price, c.ingested_at) AS lp
      FROM t JOIN ({COUNTED_MARKETS}) c
        ON c.market_ticker = t.market_ticker AND c.last_price IS NOT NULL
       AND c.ingested_at <= t.close_time - to_hours(t.hours)
      GROUP BY t.market_ticker, t.hours, t.category, t.y)
SELECT category, CAST(hours AS INTEGER) AS horizon_hours, count(*) AS markets,
       CAST(sum(CAST(lp * 10000 AS HUGEINT)) AS DOUBLE) / 1000000 / count(*) AS avg_forecast,
       CAST(sum((CAST(lp * 10000 AS HUGEINT) - y * 1000000) * (CAST(lp * 10000 AS HUGEINT) - y * 1000000))
            AS DOUBLE) / 1000000000000 / count(*) AS avg_brier
FROM m GROUP BY category, hours
"""

_DIFFERS = " OR ".join(f"a.{f.column} IS DISTINCT FROM b.{f.column}" for f in MARKET_FIELDS)

MARKETS_CHANGED_SINCE_SQL = f"""
WITH a AS ({STAGED_MARKETS}),
b AS (SELECT * FROM ({TYPED_MARKETS}) t WHERE ingested_at <= TIMESTAMP '2026-03-01 00:00:00'
      QUALIFY row_number() OVER (PARTITION BY market_ticker
                                 ORDER BY ingested_at DESC, batch_id DESC, raw_json DESC) = 1)
SELECT a.market_ticker, CASE WHEN b.market_ticker IS NULL THEN 'insert' ELSE 'update' END
         AS change_type, a.ingested_at, a.status, a.last_price, a.result
FROM a LEFT JOIN b ON a.market_ticker = b.market_ticker
WHERE a.market_ticker IS NOT NULL AND a.ingested_at > TIMESTAMP '2026-03-01 00:00:00'
  AND (b.market_ticker IS NULL OR {_DIFFERS})
"""

STREAMING_SNAPSHOT_COUNTS_HOURLY_SQL = """
WITH t AS (SELECT date_trunc('hour', ingested_at) AS h,
                  CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT'
                       THEN json_extract_string(raw_json, '$.ticker') END AS ticker
           FROM raw_markets)
SELECT h AS window_start, h + INTERVAL 1 HOUR AS window_end, count(*) AS snapshots,
       count(DISTINCT ticker) AS markets
FROM t GROUP BY h
"""

STREAMING_LATEST_MARKET_STATE_SQL = f"""
SELECT market_ticker, status, last_price, result, close_time, ingested_at, batch_id
FROM ({STAGED_MARKETS}) m
"""

STREAMING_NEW_RESOLUTIONS_SQL = f"""
SELECT market_ticker, ingested_at AS resolved_at, result, last_price
FROM ({TYPED_MARKETS}) t
WHERE market_ticker IS NOT NULL AND status IN ({_in_list(RESOLVED_STATUSES)})
  AND result IN ('yes', 'no')
QUALIFY row_number() OVER (PARTITION BY market_ticker ORDER BY ingested_at, batch_id, raw_json) = 1
"""

COLUMN_NULL_RATES_STAGED_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'events' AS table_name, {_q(c)} AS column_name, count(*) AS rows, "
     f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
     f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) AS null_fraction "
     f"FROM ({STAGED_EVENTS}) e"
     for c in [f.column for f in EVENT_FIELDS] + ["ingested_at", "batch_id"]]
    + [f"SELECT 'markets', {_q(c)}, count(*), count(*) FILTER (WHERE {c} IS NULL), "
       f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / count(*) FROM ({STAGED_MARKETS}) m"
       for c in [f.column for f in MARKET_FIELDS] + ["ingested_at", "batch_id"]])

INGEST_LEDGER_ROLLUP_SQL = """
WITH raw AS (
  SELECT 'events' AS pipeline, max(ingested_at) AS ts, count(*) AS n FROM raw_events
  UNION ALL SELECT 'markets', max(ingested_at), count(*) FROM raw_markets),
derived AS (SELECT * FROM raw WHERE n > 0)
SELECT coalesce(d.pipeline, l.pipeline) AS pipeline,
       CASE WHEN d.pipeline IS NOT NULL THEN d.ts ELSE l.last_processed_ts END AS last_processed_ts,
       CASE WHEN d.pipeline IS NOT NULL THEN d.ts ELSE l.last_successful_run END AS last_successful_run,
       CASE WHEN d.pipeline IS NOT NULL THEN d.n ELSE l.records_processed END AS records_processed,
       CASE WHEN d.pipeline IS NOT NULL THEN 'SUCCESS' ELSE l.status END AS status
FROM derived d FULL OUTER JOIN ingest_ledger l ON d.pipeline = l.pipeline
"""

WRITE_NDJSON_STAGE_SQL = """
SELECT CASE WHEN regexp_matches(raw_json, '[\\r\\n]') AND json_valid(raw_json)
            THEN regexp_replace(raw_json, '[\\r\\n]+', ' ', 'g') ELSE raw_json END AS record
FROM raw_markets
"""

REFRESH_MARTS_SQL = f"""
SELECT 'market_details' AS table_name, count(*) AS row_count FROM ({SCORED}) s
UNION ALL SELECT 'calibration_summary', count(DISTINCT category) FROM ({SCORED}) s
UNION ALL SELECT 'calibration_buckets', count(*) FROM (
  SELECT DISTINCT category, {_bucket('CAST(p_u AS DECIMAL(38,0)) / 1000000')} FROM ({SCORED}) s) b
"""

_CHECKS_SQL = [
    ("events", "event_ticker", "unique", "error",
     f"(SELECT count(*) FROM (SELECT event_ticker FROM ({STAGED_EVENTS}) e WHERE event_ticker IS NOT NULL "
     f"GROUP BY event_ticker HAVING count(*) > 1))"),
    ("events", "event_ticker", "not_null", "error",
     f"(SELECT count(*) FROM ({STAGED_EVENTS}) e WHERE event_ticker IS NULL)"),
    ("events", "series_ticker", "not_null", "error",
     f"(SELECT count(*) FROM ({STAGED_EVENTS}) e WHERE series_ticker IS NULL)"),
    ("events", "category", "not_null", "error",
     f"(SELECT count(*) FROM ({STAGED_EVENTS}) e WHERE category IS NULL)"),
    ("events", "category", "accepted_values", "warn",
     f"(SELECT count(DISTINCT category) FROM ({STAGED_EVENTS}) e "
     f"WHERE category NOT IN ({_in_list(EVENT_CATEGORIES)}))"),
    ("events", "title", "not_null", "error",
     f"(SELECT count(*) FROM ({STAGED_EVENTS}) e WHERE title IS NULL)"),
    ("markets", "market_ticker", "unique", "error",
     f"(SELECT count(*) FROM (SELECT market_ticker FROM ({STAGED_MARKETS}) m "
     f"WHERE market_ticker IS NOT NULL GROUP BY market_ticker HAVING count(*) > 1))"),
    ("markets", "market_ticker", "not_null", "error",
     f"(SELECT count(*) FROM ({STAGED_MARKETS}) m WHERE market_ticker IS NULL)"),
    ("markets", "event_ticker", "not_null", "error",
     f"(SELECT count(*) FROM ({STAGED_MARKETS}) m WHERE event_ticker IS NULL)"),
    ("markets", "event_ticker", "relationships", "warn",
     f"(SELECT count(*) FROM ({STAGED_MARKETS}) m WHERE event_ticker IS NOT NULL AND event_ticker "
     f"NOT IN (SELECT event_ticker FROM ({STAGED_EVENTS}) e WHERE event_ticker IS NOT NULL))"),
    ("markets", "status", "not_null", "error",
     f"(SELECT count(*) FROM ({STAGED_MARKETS}) m WHERE status IS NULL)"),
    ("markets", "status", "accepted_values", "error",
     f"(SELECT count(DISTINCT status) FROM ({STAGED_MARKETS}) m "
     f"WHERE status NOT IN ({_in_list(MARKET_STATUSES)}))"),
    ("markets", "result", "accepted_values", "warn",
     f"(SELECT count(DISTINCT result) FROM ({STAGED_MARKETS}) m "
     f"WHERE result NOT IN ({_in_list(MARKET_RESULTS)}))"),
    ("markets", "close_time", "not_null", "error",
     f"(SELECT count(*) FROM ({STAGED_MARKETS}) m WHERE close_time IS NULL)"),
]

QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT {i} AS check_id, {_q(t)} AS table_name, {_q(c)} AS column_name, {_q(k)} AS check_name, "
    f"{_q(sev)} AS severity, {sub} AS failures, "
    f"CASE WHEN {sub} = 0 THEN 'pass' ELSE {_q(sev)} END AS status"
    for i, (t, c, k, sev, sub) in enumerate(_CHECKS_SQL, start=1))

def _failures(pipeline: str, table: str, key: str, fields) -> list[str]:
    out = []
    for f in fields:
        if f.dtype == "string":
            continue
        path = _q("$." + f.key)
        out.append(
            f"SELECT {_q(pipeline)} AS pipeline, batch_id, ingested_at, "
            f"json_extract_string(j, {_q('$.' + key)}) AS key_value, {_q(f.column)} AS field, "
            f"CAST(json_extract(j, {path}) AS VARCHAR) AS raw_value "
            f"FROM (SELECT *, CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' "
            f"THEN raw_json END AS j FROM {table}) src "
            f"WHERE json_type(j, {path}) IS NOT NULL AND json_type(j, {path}) <> 'NULL' "
            f"AND ({_field_expr(f)}) IS NULL")
    return out


TYPE_CONVERSION_FAILURES_SQL = "\nUNION ALL\n".join(
    _failures("events", "raw_events", "event_ticker", EVENT_FIELDS)
    + _failures("markets", "raw_markets", "ticker", MARKET_FIELDS))

PAYLOAD_KEY_INVENTORY_SQL = f"""
WITH r AS (SELECT 'events' AS pipeline, raw_json FROM raw_events
           UNION ALL SELECT 'markets', raw_json FROM raw_markets),
o AS (SELECT * FROM r WHERE json_valid(raw_json) AND json_type(raw_json) = 'OBJECT'),
k AS (SELECT pipeline, raw_json, unnest(json_keys(raw_json)) AS key_name FROM o)
SELECT pipeline, key_name, count(*) AS rows_present,
       count(*) FILTER (WHERE json_type(raw_json, '$."' || key_name || '"') = 'NULL') AS rows_null,
       CASE WHEN pipeline = 'markets' THEN key_name IN ({_in_list(f.key for f in MARKET_FIELDS)})
            ELSE key_name IN ({_in_list(f.key for f in EVENT_FIELDS)}) END AS known
FROM k GROUP BY pipeline, key_name
"""

CALIBRATION_BY_STRIKE_PERIOD_SQL = f"""
SELECT e.strike_period, {_calibration_select('markets')}
FROM ({SCORED}) s LEFT JOIN ({STAGED_EVENTS}) e ON s.event_ticker = e.event_ticker
GROUP BY e.strike_period
"""

RESULT_FLIPS_SQL = f"""
WITH c AS (SELECT * FROM ({COUNTED_MARKETS}) t WHERE result IN ('yes', 'no')),
p AS (SELECT market_ticker, ingested_at AS changed_at,
             lag(result) OVER (PARTITION BY market_ticker ORDER BY ingested_at) AS from_result,
             result AS to_result, status FROM c)
SELECT * FROM p WHERE from_result IS NOT NULL AND from_result <> to_result
"""

# Query name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "type_markets": TYPE_MARKETS_SQL,
    "type_events": TYPE_EVENTS_SQL,
    "stage_markets": STAGE_MARKETS_SQL,
    "stage_events": STAGE_EVENTS_SQL,
    "score_markets": SCORE_MARKETS_SQL,
    "classify_event_tickers": CLASSIFY_EVENT_TICKERS_SQL,
    "market_details": MARKET_DETAILS_SQL,
    "calibration_summary": CALIBRATION_SUMMARY_SQL,
    "calibration_buckets": CALIBRATION_BUCKETS_SQL,
    "overall_reliability_curve": OVERALL_RELIABILITY_CURVE_SQL,
    "calibration_by_series": CALIBRATION_BY_SERIES_SQL,
    "calibration_by_close_month": CALIBRATION_BY_CLOSE_MONTH_SQL,
    "calibration_by_event": CALIBRATION_BY_EVENT_SQL,
    "category_resolution_audit": CATEGORY_RESOLUTION_AUDIT_SQL,
    "orphan_markets": ORPHAN_MARKETS_SQL,
    "events_without_markets": EVENTS_WITHOUT_MARKETS_SQL,
    "status_counts_by_category": STATUS_COUNTS_BY_CATEGORY_SQL,
    "top_events_by_market_count": TOP_EVENTS_BY_MARKET_COUNT_SQL,
    "top_markets_by_volume": TOP_MARKETS_BY_VOLUME_SQL,
    "accepted_value_violations": ACCEPTED_VALUE_VIOLATIONS_SQL,
    "not_null_violations": NOT_NULL_VIOLATIONS_SQL,
    "price_range_violations": PRICE_RANGE_VIOLATIONS_SQL,
    "settlement_value_mismatches": SETTLEMENT_VALUE_MISMATCHES_SQL,
    "bid_ask_consistency_violations": BID_ASK_CONSISTENCY_VIOLATIONS_SQL,
    "exact_duplicate_snapshots": EXACT_DUPLICATE_SNAPSHOTS_SQL,
    "duplicate_keys_within_batch": DUPLICATE_KEYS_WITHIN_BATCH_SQL,
    "batch_load_summary": BATCH_LOAD_SUMMARY_SQL,
    "snapshot_tie_groups": SNAPSHOT_TIE_GROUPS_SQL,
    "market_price_history": MARKET_PRICE_HISTORY_SQL,
    "market_status_transitions": MARKET_STATUS_TRANSITIONS_SQL,
    "event_category_changes": EVENT_CATEGORY_CHANGES_SQL,
    "settlement_latency": SETTLEMENT_LATENCY_SQL,
    "settlement_latency_by_category": SETTLEMENT_LATENCY_BY_CATEGORY_SQL,
    "calibration_drift_alerts": CALIBRATION_DRIFT_ALERTS_SQL,
    "extract_run_audit": EXTRACT_RUN_AUDIT_SQL,
    "calibration_by_market_type": CALIBRATION_BY_MARKET_TYPE_SQL,
    "brier_skill_score_by_category": BRIER_SKILL_SCORE_BY_CATEGORY_SQL,
    "brier_confidence_intervals": BRIER_CONFIDENCE_INTERVALS_SQL,
    "log_loss_by_category": LOG_LOSS_BY_CATEGORY_SQL,
    "volume_weighted_calibration": VOLUME_WEIGHTED_CALIBRATION_SQL,
    "expected_calibration_error_by_category": EXPECTED_CALIBRATION_ERROR_BY_CATEGORY_SQL,
    "brier_decomposition_by_category": BRIER_DECOMPOSITION_BY_CATEGORY_SQL,
    "category_accuracy_ranking": CATEGORY_ACCURACY_RANKING_SQL,
    "daily_closing_market_counts": DAILY_CLOSING_MARKET_COUNTS_SQL,
    "rolling_30d_brier": ROLLING_30D_BRIER_SQL,
    "market_lifetime_stats": MARKET_LIFETIME_STATS_SQL,
    "bid_ask_spread_by_category": BID_ASK_SPREAD_BY_CATEGORY_SQL,
    "exclusive_event_overround": EXCLUSIVE_EVENT_OVERROUND_SQL,
    "exclusive_event_multiple_yes": EXCLUSIVE_EVENT_MULTIPLE_YES_SQL,
    "late_event_arrivals": LATE_EVENT_ARRIVALS_SQL,
    "largest_price_moves": LARGEST_PRICE_MOVES_SQL,
    "stale_snapshot_replays": STALE_SNAPSHOT_REPLAYS_SQL,
    "market_history_scd2": MARKET_HISTORY_SCD2_SQL,
    "horizon_calibration": HORIZON_CALIBRATION_SQL,
    "markets_changed_since": MARKETS_CHANGED_SINCE_SQL,
    "streaming_snapshot_counts_hourly": STREAMING_SNAPSHOT_COUNTS_HOURLY_SQL,
    "streaming_latest_market_state": STREAMING_LATEST_MARKET_STATE_SQL,
    "streaming_calibration_summary": CALIBRATION_SUMMARY_SQL,
    "streaming_new_resolutions": STREAMING_NEW_RESOLUTIONS_SQL,
    "market_current_state_upsert": STAGE_MARKETS_SQL,
    "column_null_rates_staged": COLUMN_NULL_RATES_STAGED_SQL,
    "ingest_ledger_rollup": INGEST_LEDGER_ROLLUP_SQL,
    "write_ndjson_stage": WRITE_NDJSON_STAGE_SQL,
    "refresh_marts": REFRESH_MARTS_SQL,
    "quality_report": QUALITY_REPORT_SQL,
    "type_conversion_failures": TYPE_CONVERSION_FAILURES_SQL,
    "payload_key_inventory": PAYLOAD_KEY_INVENTORY_SQL,
    "calibration_by_strike_period": CALIBRATION_BY_STRIKE_PERIOD_SQL,
    "result_flips": RESULT_FLIPS_SQL,
}
