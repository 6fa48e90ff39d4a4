"""Reference SQL (DuckDB dialect) stating what the named queries return, over views named after
the input tables. The tests run each statement next to its Spark job and compare the rows.

Shared pieces: the event log (first delivery per event, keys required, event time parsed from
ISO-8601 text) and the current state (newest event per transaction).
"""

from __future__ import annotations

# Order of deliveries of one event: batch day, arrival time, then the payload (NULLs last), so that
# copies that arrived together but differ are still resolved the same way every time.
_PAYLOAD = ["transaction_id", "event_type", "event_timestamp", "merchant_id", "customer_id", "amount", "currency",
            "payment_method", "status", "bank_reference_number", "routing_details"]
_DELIVERY_ORDER = "dt, ingested_at, " + ", ".join(f"{c} NULLS LAST" for c in _PAYLOAD)

# Event time text accepted as ISO-8601 with an explicit zone.
_ISO = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$'"
_EVENT_TIME = f"CASE WHEN regexp_matches(event_timestamp, {_ISO}) THEN TRY_CAST(event_timestamp AS TIMESTAMPTZ) END"

EVENT_LOG_CTE = f"""
log AS (
  SELECT event_id, transaction_id, event_type, {_EVENT_TIME} AS event_timestamp, ingested_at,
         merchant_id, customer_id, amount, currency, payment_method, status,
         bank_reference_number, routing_details, dt
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {_DELIVERY_ORDER}) AS rn
        FROM payment_events WHERE event_id IS NOT NULL AND transaction_id IS NOT NULL)
  WHERE rn = 1
)"""


def _state_cte(name: str, where: str = "TRUE") -> str:
    return f"""
{name} AS (
  SELECT transaction_id, merchant_id, customer_id, amount, currency, payment_method, status,
         event_type AS last_event_type, event_timestamp AS last_updated_at,
         bank_reference_number, routing_details
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
                                      ORDER BY dt DESC, event_timestamp DESC NULLS LAST, event_id DESC) AS rn
        FROM log WHERE {where})
  WHERE rn = 1
)"""


STATE_CTE = _state_cte("state")
T_JAN_15 = "TIMESTAMPTZ '2026-01-15 23:59:59.999999+00'"
T_JAN_20 = "TIMESTAMPTZ '2026-01-20 23:59:59.999999+00'"


def _settlement(source: str) -> str:
    return f"""
SELECT merchant_id, completed_amount, corrected_amount,
       CAST(completed_amount - corrected_amount AS DECIMAL(18,2)) AS net_payout
FROM (SELECT merchant_id,
             CAST(COALESCE(SUM(CASE WHEN status = 'COMPLETED' THEN CAST(amount AS DECIMAL(18,2)) END), 0) AS DECIMAL(18,2)) AS completed_amount,
             CAST(COALESCE(SUM(CASE WHEN status IN ('REFUNDED', 'CHARGEBACK') THEN CAST(amount AS DECIMAL(18,2)) END), 0) AS DECIMAL(18,2)) AS corrected_amount
      FROM {source} GROUP BY merchant_id)
ORDER BY net_payout DESC, merchant_id"""


CURRENT_STATE_SQL = f"WITH {EVENT_LOG_CTE}, {STATE_CTE} SELECT * FROM state"
SETTLEMENT_REPORT_SQL = f"WITH {EVENT_LOG_CTE}, {STATE_CTE} {_settlement('state')}"
STATE_AS_OF_SQL = f"WITH {EVENT_LOG_CTE}, {_state_cte('state', f'ingested_at <= {T_JAN_20}')} SELECT * FROM state"
SETTLEMENT_REPORT_AS_OF_SQL = f"WITH {EVENT_LOG_CTE}, {_state_cte('state', f'ingested_at <= {T_JAN_20}')} {_settlement('state')}"
EVENT_LOG_SQL = f"WITH {EVENT_LOG_CTE} SELECT * FROM log"

LATEST_PER_KEY_SQL = f"""WITH {EVENT_LOG_CTE}
SELECT dt, transaction_id, event_id, event_type, event_timestamp AS event_time, merchant_id, amount
FROM (SELECT *, row_number() OVER (PARTITION BY dt, transaction_id ORDER BY event_timestamp DESC NULLS LAST, event_id DESC) AS rn FROM log)
WHERE rn = 1"""

PROJECT_FACT_SQL = f"""WITH {EVENT_LOG_CTE}
SELECT event_id, transaction_id, merchant_id, customer_id, amount, currency, payment_method, status,
       event_type AS last_event_type, event_timestamp AS last_updated_at, bank_reference_number, routing_details
FROM log"""

PARSE_TIMESTAMPS_SQL = f"SELECT event_id, event_timestamp, {_EVENT_TIME} AS event_time, dt FROM payment_events"

READ_DAILY_EVENTS_SQL = "SELECT * FROM payment_events WHERE dt BETWEEN '2026-01-19' AND '2026-01-22'"

QUARANTINE_EVENTS_SQL = f"""
SELECT event_id, transaction_id, event_timestamp, ingested_at, dt, reason FROM (
  SELECT *, CASE WHEN event_id IS NULL THEN 'null_event_id'
                 WHEN transaction_id IS NULL THEN 'null_transaction_id'
                 WHEN ({_EVENT_TIME}) IS NULL THEN 'bad_event_timestamp'
                 WHEN amount IS NULL THEN 'null_amount' END AS reason
  FROM payment_events)
WHERE reason IS NOT NULL"""

EVENTS_BY_DAY_AND_METHOD_SQL = "SELECT dt, payment_method, COUNT(*) AS events FROM payment_events GROUP BY dt, payment_method"

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}"
    for t in ["payment_events", "manual_corrections", "taxi_trips", "film_permits", "app_logs", "commit_batches"]
)

LARGE_BANK_TRANSFERS_SQL = """
SELECT event_id, transaction_id, event_type, merchant_id, customer_id, amount, payment_method, dt
FROM payment_events
WHERE (payment_method LIKE 'BANK_TRANSFER%' AND amount >= 10000)
   OR (event_type IN ('REFUNDED', 'CHARGEBACK') AND customer_id IS NULL)"""

REDELIVERY_REPORT_SQL = """
SELECT event_id, COUNT(*) AS deliveries, COUNT(DISTINCT dt) AS distinct_days, MIN(dt) AS first_dt, MAX(dt) AS last_dt,
       COUNT(DISTINCT (transaction_id, event_type, event_timestamp, merchant_id, customer_id, amount, currency,
                       payment_method, status, bank_reference_number, routing_details)) = 1 AS same_payload
FROM payment_events WHERE event_id IS NOT NULL
GROUP BY event_id HAVING COUNT(*) > 1"""

CORRECTION_AUDIT_SQL = f"""WITH {EVENT_LOG_CTE}, {_state_cte('before', f'ingested_at <= {T_JAN_15}')}, {_state_cte('after')}
SELECT b.transaction_id, b.status AS status_before, a.status AS status_after, b.amount AS amount_before,
       a.amount AS amount_after, b.last_updated_at AS updated_before, a.last_updated_at AS updated_after
FROM before b JOIN after a USING (transaction_id)
WHERE b.status IS DISTINCT FROM a.status OR b.amount IS DISTINCT FROM a.amount
   OR b.last_updated_at IS DISTINCT FROM a.last_updated_at"""

_LATEST_CORRECTION_CTE = """
fix AS (
  SELECT transaction_id, status AS new_status, corrected_at FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY corrected_at DESC, correction_id DESC) AS rn
    FROM manual_corrections WHERE transaction_id IS NOT NULL)
  WHERE rn = 1
), corrected AS (
  SELECT s.transaction_id, merchant_id, customer_id, amount, currency, payment_method,
         COALESCE(f.new_status, s.status) AS status, last_event_type,
         CASE WHEN f.corrected_at IS NOT NULL THEN f.corrected_at ELSE s.last_updated_at END AS last_updated_at,
         bank_reference_number, routing_details
  FROM state s LEFT JOIN fix f USING (transaction_id)
)"""

APPLY_MANUAL_CORRECTIONS_SQL = f"WITH {EVENT_LOG_CTE}, {STATE_CTE}, {_LATEST_CORRECTION_CTE} SELECT * FROM corrected"
SETTLEMENT_AFTER_CORRECTIONS_SQL = f"WITH {EVENT_LOG_CTE}, {STATE_CTE}, {_LATEST_CORRECTION_CTE} {_settlement('corrected')}"

LOOKUP_AUDIT_TRAIL_SQL = f"""WITH {EVENT_LOG_CTE}, {STATE_CTE}, {_LATEST_CORRECTION_CTE}
SELECT l.transaction_id, l.event_id, l.dt, l.event_type, l.event_timestamp AS event_time, l.amount, s.status AS status_before,
       f.new_status AS status_after, s.last_updated_at AS updated_before, f.corrected_at AS updated_after
FROM log l JOIN fix f USING (transaction_id) JOIN state s USING (transaction_id)"""

TRANSACTION_LOOKUP_SQL = f"""WITH {EVENT_LOG_CTE}, {STATE_CTE}
SELECT transaction_id, status, amount, last_updated_at FROM state
WHERE transaction_id IN (SELECT transaction_id FROM manual_corrections)"""

FIRST_CORRECTED_TRANSACTIONS_SQL = f"""WITH {EVENT_LOG_CTE}, {STATE_CTE}
SELECT CAST(row_number() OVER (ORDER BY transaction_id) AS INTEGER) AS position, transaction_id, merchant_id, amount, status, last_updated_at
FROM state WHERE status IN ('REFUNDED', 'CHARGEBACK')
ORDER BY transaction_id LIMIT 10"""

TOP_MERCHANTS_BY_PAYOUT_SQL = f"""WITH {EVENT_LOG_CTE}, {STATE_CTE}, report AS ({_settlement('state')})
SELECT CAST(row_number() OVER (ORDER BY net_payout DESC, merchant_id) AS INTEGER) AS rank, merchant_id, net_payout
FROM report ORDER BY net_payout DESC, merchant_id LIMIT 10"""

TRANSACTION_TIMELINE_SQL = f"""WITH {EVENT_LOG_CTE}
SELECT transaction_id, CAST(seq AS INTEGER) AS seq, event_id, event_type, event_time, dt, merchant_id, amount, seq = n AS is_current
FROM (SELECT *, event_timestamp AS event_time,
             row_number() OVER (PARTITION BY transaction_id ORDER BY dt, event_timestamp NULLS FIRST, event_id) AS seq,
             COUNT(*) OVER (PARTITION BY transaction_id) AS n
      FROM log)"""

MERGE_INSERT_ONLY_SQL = """
SELECT * FROM payment_events WHERE event_id IS NOT NULL AND dt < '2026-01-16'
UNION ALL
SELECT * FROM payment_events s WHERE s.event_id IS NOT NULL AND s.dt = '2026-01-16'
  AND s.event_id NOT IN (SELECT event_id FROM payment_events WHERE event_id IS NOT NULL AND dt < '2026-01-16')"""

MERGE_UPSERT_SQL = f"""WITH {EVENT_LOG_CTE}, {_state_cte('state', "dt <= '2026-01-16'")} SELECT * FROM state"""

ARRIVAL_PROFILE_SQL = f"""WITH {EVENT_LOG_CTE},
delivered AS (
  SELECT dt, COUNT(*) AS raw_rows, COUNT(*) FILTER (WHERE event_id IS NULL OR transaction_id IS NULL) AS null_key_rows,
         COUNT(event_id) AS with_id
  FROM payment_events GROUP BY dt),
firsts AS (
  SELECT dt, COUNT(*) AS n FROM (
    SELECT dt, row_number() OVER (PARTITION BY event_id ORDER BY {_DELIVERY_ORDER}) AS rn FROM payment_events WHERE event_id IS NOT NULL)
  WHERE rn = 1 GROUP BY dt),
first_completed AS (
  SELECT transaction_id, MIN((dt, event_timestamp, event_id)) AS pos FROM log WHERE event_type = 'COMPLETED' GROUP BY transaction_id),
kinds AS (
  SELECT l.dt,
         CASE WHEN l.event_type IN ('REFUNDED', 'CHARGEBACK')
                   OR (l.event_type = 'FAILED' AND c.pos IS NOT NULL AND (l.dt, l.event_timestamp, l.event_id) > c.pos) THEN 'correction'
              WHEN l.event_timestamp IS NULL THEN 'unknown_time'
              WHEN CAST(l.event_timestamp AT TIME ZONE 'UTC' AS DATE) < CAST(l.dt AS DATE) THEN 'late'
              ELSE 'same_day' END AS kind
  FROM log l LEFT JOIN first_completed c USING (transaction_id)),
mix AS (
  SELECT dt, COUNT(*) FILTER (WHERE kind = 'same_day') AS same_day, COUNT(*) FILTER (WHERE kind = 'late') AS late,
         COUNT(*) FILTER (WHERE kind = 'correction') AS corrections, COUNT(*) FILTER (WHERE kind = 'unknown_time') AS unknown_time
  FROM kinds GROUP BY dt)
SELECT d.dt, d.raw_rows, d.null_key_rows, d.with_id - COALESCE(f.n, 0) AS redelivered_rows,
       COALESCE(m.same_day, 0) AS same_day, COALESCE(m.late, 0) AS late, COALESCE(m.corrections, 0) AS corrections,
       COALESCE(m.unknown_time, 0) AS unknown_time
FROM delivered d LEFT JOIN firsts f USING (dt) LEFT JOIN mix m USING (dt)"""

# Trips.
_TRIP6 = "vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, total_amount"
_RATIO = "CASE WHEN trip_distance <> 0 THEN CAST(fare_amount / trip_distance AS FLOAT) END"
_FARE_KEPT = """
fare_stats AS (SELECT AVG(fare_amount) AS m, STDDEV_POP(fare_amount) AS s FROM taxi_trips),
fare_kept AS (SELECT t.* FROM taxi_trips t, fare_stats
              WHERE fare_stats.s > 0 AND ABS(t.fare_amount - fare_stats.m) / fare_stats.s < 3 AND t.fare_amount > 0)"""

FARE_PER_DISTANCE_SQL = f"""SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, fare_amount, trip_distance,
       {_RATIO} AS fare_per_distance_unit FROM taxi_trips"""
SHORT_TRIP_CLEANUP_SQL = f"""SELECT * FROM ({FARE_PER_DISTANCE_SQL})
WHERE NOT COALESCE(fare_per_distance_unit > 4.0 OR trip_distance > 2.0, FALSE) AND fare_per_distance_unit IS NOT NULL"""
DELETE_WHERE_SQL = """SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, pulocationid, total_amount, airport_fee
FROM taxi_trips WHERE NOT COALESCE(total_amount < 0 OR airport_fee > 1, FALSE)"""
UPDATE_WHERE_SQL = """SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance,
       CASE WHEN fare_amount < 0 THEN 0.0 ELSE fare_amount END AS fare_amount,
       CASE WHEN fare_amount < 0 THEN total_amount - fare_amount ELSE total_amount END AS total_amount
FROM taxi_trips"""
TRIPS_PER_HOUR_SQL = """SELECT date_trunc('hour', tpep_pickup_datetime AT TIME ZONE 'UTC') AS pickup_hour,
       CAST(tpep_pickup_datetime AT TIME ZONE 'UTC' AS DATE) AS pickup_day, COUNT(*) AS trips
FROM taxi_trips GROUP BY 1, 2"""
COLUMN_MOMENTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS n, AVG({c}) AS mean, STDDEV_POP({c}) AS stddev_pop FROM taxi_trips"
    for c in ["fare_amount", "tip_amount", "trip_distance", "total_amount"]
)
FARE_ZSCORE_FILTER_SQL = f"""WITH {_FARE_KEPT}
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, fare_amount, tip_amount, total_amount, payment_type FROM fare_kept"""
TIP_SIGMA_BAND_SQL = f"""WITH {_FARE_KEPT}, tip_stats AS (SELECT STDDEV_POP(tip_amount) AS s FROM fare_kept)
SELECT tip_amount FROM fare_kept, tip_stats WHERE tip_amount > 0 AND tip_amount < 3 * tip_stats.s"""
LONG_DISTANCE_VIEW_SQL = """SELECT row_number() OVER (ORDER BY total_amount, trip_distance, tpep_pickup_datetime, tpep_dropoff_datetime, vendorid) AS position,
       trip_distance AS distance, total_amount AS total, vendorid AS vendor, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff
FROM taxi_trips WHERE trip_distance > 35"""
NEGATIVE_AMOUNTS_VIEW_SQL = """SELECT row_number() OVER (ORDER BY total_amount, trip_distance, tpep_pickup_datetime, tpep_dropoff_datetime, vendorid) AS position,
       total_amount AS total, trip_distance AS distance, vendorid AS vendor, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff
FROM taxi_trips WHERE total_amount < 0"""
_PICKUP_IN = "tpep_pickup_datetime >= TIMESTAMPTZ '{lo}+00' AND tpep_pickup_datetime < TIMESTAMPTZ '{hi}+00'"
UNION_MONTHLY_TRIPS_SQL = f"SELECT {_TRIP6} FROM taxi_trips WHERE " + _PICKUP_IN.format(lo="2026-01-01 00:00:00", hi="2026-04-01 00:00:00")
READ_VERSION_SQL = f"SELECT {_TRIP6} FROM taxi_trips WHERE " + _PICKUP_IN.format(lo="2026-01-01 00:00:00", hi="2026-03-01 00:00:00")
READ_AS_OF_TIME_SQL = UNION_MONTHLY_TRIPS_SQL
ROLLBACK_SQL = READ_VERSION_SQL
TRIPS_PARTITIONED_BY_DAY_SQL = """SELECT CAST(tpep_pickup_datetime AT TIME ZONE 'UTC' AS DATE) AS pickup_day, vendorid, tpep_pickup_datetime,
       tpep_dropoff_datetime, trip_distance, total_amount
FROM taxi_trips WHERE """ + _PICKUP_IN.format(lo="2026-02-10 00:00:00", hi="2026-02-12 00:00:00")
EVOLVE_PARTITIONING_SQL = """SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, total_amount
FROM taxi_trips WHERE """ + _PICKUP_IN.format(lo="2026-02-28 00:00:00", hi="2026-03-02 00:00:00")
COMPACT_FILES_SQL = f"SELECT {_TRIP6} FROM taxi_trips"

def _histogram(values_sql: str, label_col: str, label: str, bins: int) -> str:
    return f"""
SELECT '{label}' AS {label_col}, CAST(b.bin AS INTEGER) AS bin, r.lo + b.bin * (r.hi - r.lo) / {bins} AS lower,
       r.lo + (b.bin + 1) * (r.hi - r.lo) / {bins} AS upper, COALESCE(c.n, 0) AS trips
FROM (SELECT range AS bin FROM range({bins})) b
CROSS JOIN (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS lo,
                   CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS hi FROM ({values_sql}) WHERE x IS NOT NULL) r
LEFT JOIN (SELECT LEAST(CAST(floor((v.x - r2.lo) / ((r2.hi - r2.lo) / {bins})) AS INTEGER), {bins - 1}) AS bin, COUNT(*) AS n
           FROM ({values_sql}) v,
                (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS lo,
                        CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS hi FROM ({values_sql}) WHERE x IS NOT NULL) r2
           WHERE v.x IS NOT NULL GROUP BY 1) c ON c.bin = b.bin"""


_FARE_KEPT_SQL = """SELECT t.* FROM taxi_trips t, (SELECT AVG(fare_amount) AS m, STDDEV_POP(fare_amount) AS s FROM taxi_trips) st
WHERE st.s > 0 AND ABS(t.fare_amount - st.m) / st.s < 3 AND t.fare_amount > 0"""
_BAND_SQL = f"""SELECT k.* FROM ({_FARE_KEPT_SQL}) k, (SELECT STDDEV_POP(tip_amount) AS s FROM ({_FARE_KEPT_SQL})) ts
WHERE k.tip_amount > 0 AND k.tip_amount < 3 * ts.s"""
FARE_HISTOGRAM_SQL = (
    _histogram("SELECT fare_amount AS x FROM taxi_trips", "stage", "raw", 10)
    + " UNION ALL "
    + _histogram(f"SELECT fare_amount AS x FROM ({_FARE_KEPT_SQL})", "stage", "filtered", 10)
)
TIP_HISTOGRAMS_SQL = (
    _histogram(f"SELECT tip_amount AS x FROM ({_FARE_KEPT_SQL})", "series", "all_tips", 22)
    + " UNION ALL "
    + _histogram(f"SELECT tip_amount AS x FROM ({_BAND_SQL})", "series", "band", 50)
)
_TRIP_COLUMNS = [
    ("vendorid", "bigint"), ("tpep_pickup_datetime", "timestamp"), ("tpep_dropoff_datetime", "timestamp"),
    ("passenger_count", "double"), ("trip_distance", "double"), ("ratecodeid", "double"), ("store_and_fwd_flag", "string"),
    ("pulocationid", "bigint"), ("dolocationid", "bigint"), ("payment_type", "bigint"), ("fare_amount", "double"),
    ("extra", "double"), ("mta_tax", "double"), ("tip_amount", "double"), ("tolls_amount", "double"),
    ("improvement_surcharge", "double"), ("total_amount", "double"), ("congestion_surcharge", "double"), ("airport_fee", "double"),
]
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type, COUNT({c}) AS non_null, COUNT(*) AS rows FROM taxi_trips"
    for i, (c, t) in enumerate(_TRIP_COLUMNS)
)
EVOLVE_COLUMNS_SQL = """SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, ratecodeid, store_and_fwd_flag,
       pulocationid, dolocationid, payment_type, fare_amount AS fare, trip_distance AS distance, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee
FROM taxi_trips"""

# Logs.
FORMAT_EPOCH_MILLIS_SQL = """SELECT event_time, level, CAST(floor(epoch_us(event_time) / 1000) AS BIGINT) AS epoch_ms,
       strftime(make_timestamp(CAST(floor(epoch_us(event_time) / 1000000) AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S') || ' UTC' AS formatted
FROM app_logs"""
ERROR_STACK_SUMMARY_SQL = """SELECT level, event_time, CAST(len(call_stack) AS INTEGER) AS depth,
       CASE WHEN len(call_stack) > 0 THEN call_stack[1] END AS top_frame,
       CASE WHEN len(call_stack) > 0 THEN call_stack[len(call_stack)] END AS bottom_frame
FROM app_logs WHERE level IN ('ERROR', 'WARN')"""
LOG_COUNTS_BY_HOUR_LEVEL_SQL = """SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC') AS event_hour, level, COUNT(*) AS lines
FROM app_logs GROUP BY 1, 2"""
LOGS_PARTITIONED_WRITE_SQL = """SELECT level, event_time, message, call_stack FROM app_logs
WHERE level = 'ERROR' AND event_time >= TIMESTAMPTZ '2026-01-10 00:00:00+00' AND event_time < TIMESTAMPTZ '2026-01-11 00:00:00+00'"""
INSERT_VALUES_SQL = """SELECT level, event_time, message, call_stack FROM app_logs
UNION ALL SELECT 'ERROR', TIMESTAMPTZ '2026-01-31 10:00:00+00', 'literal failure', ['frame-a', 'frame-b']
UNION ALL SELECT 'INFO', TIMESTAMPTZ '2026-01-31 10:05:00+00', 'literal start', NULL
UNION ALL SELECT 'WARN', TIMESTAMPTZ '2026-01-31 10:10:00+00', 'literal slow', []::VARCHAR[]"""

# Permits.
WRITE_AUDIT_PUBLISH_SQL = """WITH staged AS (SELECT * FROM film_permits WHERE borough IS DISTINCT FROM 'Manhattan'),
observed AS (SELECT DISTINCT borough AS b FROM staged),
expected(b) AS (VALUES ('Brooklyn'), ('Queens'), ('Bronx'), ('Staten Island')),
audit AS (SELECT NOT EXISTS (SELECT b FROM observed WHERE b IS NULL OR b NOT IN (SELECT b FROM expected))
                 AND NOT EXISTS (SELECT b FROM expected WHERE b NOT IN (SELECT b FROM observed WHERE b IS NOT NULL)) AS passed)
SELECT passed AS audit_passed, (SELECT COUNT(*) FROM film_permits) AS rows_before, (SELECT COUNT(*) FROM staged) AS rows_staged,
       CASE WHEN passed THEN (SELECT COUNT(*) FROM staged) ELSE (SELECT COUNT(*) FROM film_permits) END AS rows_after
FROM audit"""
PERMITS_BY_BOROUGH_SQL = "SELECT borough, COUNT(*) AS permits FROM film_permits GROUP BY borough"
DISTINCT_BOROUGHS_SQL = "SELECT DISTINCT borough FROM film_permits"
AUDIT_VALUE_SET_SQL = """WITH expected(value) AS (VALUES ('Manhattan'), ('Brooklyn'), ('Queens'), ('Bronx'), ('Staten Island')),
observed AS (SELECT DISTINCT borough AS value FROM film_permits)
SELECT value, 'missing' AS issue FROM expected WHERE value NOT IN (SELECT value FROM observed WHERE value IS NOT NULL)
UNION ALL
SELECT value, 'unexpected' FROM observed WHERE value IS NULL OR value NOT IN (SELECT value FROM expected)"""
SCAN_TABLE_SQL = "SELECT eventid, startdatetime, subcategoryname FROM film_permits WHERE borough = 'Brooklyn' AND category = 'Television'"
SAVE_AS_TABLE_SQL = "SELECT borough, eventid, category, startdatetime, parkingheld FROM film_permits"
DISCARD_CHANGES_SQL = "SELECT borough, eventid, category, startdatetime FROM film_permits"
STAGE_CHANGES_SQL = "SELECT 'removed' AS change, borough, eventid, category, startdatetime FROM film_permits WHERE borough = 'Manhattan'"

QUALITY_CHECKS_SQL = f"""WITH {EVENT_LOG_CTE}, {STATE_CTE},
raw_stats AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE event_id IS NULL) AS ne, COUNT(*) FILTER (WHERE transaction_id IS NULL) AS nt,
                     COUNT(DISTINCT CASE WHEN transaction_id IS NOT NULL THEN event_id END) AS loadable FROM payment_events),
rep AS (SELECT COUNT(*) AS n FROM (SELECT event_id FROM payment_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING COUNT(*) > 1)),
log_rep AS (SELECT COUNT(*) AS n FROM (SELECT event_id FROM log GROUP BY event_id HAVING COUNT(*) > 1)),
state_rep AS (SELECT COUNT(*) AS n FROM (SELECT transaction_id FROM state GROUP BY transaction_id HAVING COUNT(*) > 1))
SELECT 'raw_rows' AS check_name, n AS observed, n > 0 AS passed FROM raw_stats
UNION ALL SELECT 'null_event_id', ne, ne = 0 FROM raw_stats
UNION ALL SELECT 'null_transaction_id', nt, nt = 0 FROM raw_stats
UNION ALL SELECT 'repeated_event_ids', n, n = 0 FROM rep
UNION ALL SELECT 'log_rows', (SELECT COUNT(*) FROM log), (SELECT COUNT(*) FROM log) = loadable FROM raw_stats
UNION ALL SELECT 'log_duplicate_keys', n, n = 0 FROM log_rep
UNION ALL SELECT 'state_rows', (SELECT COUNT(*) FROM state), (SELECT COUNT(*) FROM state) = (SELECT COUNT(DISTINCT transaction_id) FROM log)
UNION ALL SELECT 'state_duplicate_keys', n, n = 0 FROM state_rep"""

# Commit batches.
VALIDATE_SCHEMA_SQL = " UNION ALL ".join(
    f"SELECT load_seq, '{c}' AS column_name, COUNT(*) AS null_rows FROM commit_batches WHERE {c} IS NULL GROUP BY load_seq"
    for c in ["id", "name", "state", "additions", "deletes"]
)
CREATE_TABLE_SQL = """SELECT id, name, state, additions, deletes FROM commit_batches
WHERE id IS NOT NULL AND name IS NOT NULL AND state IS NOT NULL AND additions IS NOT NULL AND deletes IS NOT NULL"""
APPEND_ROWS_SQL = """SELECT load_seq, COUNT(*) * CASE WHEN load_seq = 2 THEN 2 ELSE 1 END AS stored_rows
FROM commit_batches WHERE load_seq IN (1, 2) GROUP BY load_seq"""
_ACCEPTED = """
accepted AS (
  SELECT DISTINCT load_seq, id, name, state, additions, deletes FROM commit_batches
  WHERE id IS NOT NULL AND name IS NOT NULL AND state IS NOT NULL AND additions IS NOT NULL AND deletes IS NOT NULL),
acted AS (
  SELECT *, CASE WHEN p IS NULL THEN 'inserted'
                 WHEN p = (name, state, additions, deletes) THEN 'unchanged' ELSE 'updated' END AS action
  FROM (SELECT *, lag((name, state, additions, deletes)) OVER (PARTITION BY id ORDER BY load_seq) AS p FROM accepted))"""
UPSERT_CHANGED_SQL = f"""WITH {_ACCEPTED}
SELECT id, name, state, additions, deletes, last_changed_seq FROM (
  SELECT *, MAX(CASE WHEN action <> 'unchanged' THEN load_seq END) OVER (PARTITION BY id) AS last_changed_seq,
         MAX(load_seq) OVER (PARTITION BY id) AS latest
  FROM acted)
WHERE load_seq = latest"""
UPSERT_ACTIONS_SQL = f"""WITH {_ACCEPTED},
rejected AS (
  SELECT load_seq, COUNT(*) FILTER (WHERE id IS NULL OR name IS NULL OR state IS NULL OR additions IS NULL OR deletes IS NULL) AS rejected
  FROM commit_batches GROUP BY load_seq),
counts AS (
  SELECT load_seq, COUNT(*) FILTER (WHERE action = 'inserted') AS inserted, COUNT(*) FILTER (WHERE action = 'updated') AS updated,
         COUNT(*) FILTER (WHERE action = 'unchanged') AS unchanged
  FROM acted GROUP BY load_seq)
SELECT r.load_seq, COALESCE(inserted, 0) AS inserted, COALESCE(updated, 0) AS updated, COALESCE(unchanged, 0) AS unchanged, rejected
FROM rejected r LEFT JOIN counts USING (load_seq)"""


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every query whose result SQL can state."""
    return {
        "settlement_report": SETTLEMENT_REPORT_SQL,
        "quality_checks": QUALITY_CHECKS_SQL,
        "fare_histogram": FARE_HISTOGRAM_SQL,
        "tip_histograms": TIP_HISTOGRAMS_SQL,
        "column_profile": COLUMN_PROFILE_SQL,
        "evolve_columns": EVOLVE_COLUMNS_SQL,
        "write_audit_publish": WRITE_AUDIT_PUBLISH_SQL,
        "stream_settlement": SETTLEMENT_REPORT_SQL,
        "daily_load": CURRENT_STATE_SQL,
        "backfill": CURRENT_STATE_SQL,
        "stream_ingest": CURRENT_STATE_SQL,
        "restart_recovery": CURRENT_STATE_SQL,
        "bronze_event_log": EVENT_LOG_SQL,
        "schema_evolution_log": EVENT_LOG_SQL,
        "state_as_of": STATE_AS_OF_SQL,
        "settlement_report_as_of": SETTLEMENT_REPORT_AS_OF_SQL,
        "latest_per_key": LATEST_PER_KEY_SQL,
        "project_fact": PROJECT_FACT_SQL,
        "parse_timestamps": PARSE_TIMESTAMPS_SQL,
        "read_daily_events": READ_DAILY_EVENTS_SQL,
        "conform_schema": "SELECT * FROM payment_events",
        "quarantine_events": QUARANTINE_EVENTS_SQL,
        "events_by_day_and_method": EVENTS_BY_DAY_AND_METHOD_SQL,
        "table_row_counts": TABLE_ROW_COUNTS_SQL,
        "large_bank_transfers": LARGE_BANK_TRANSFERS_SQL,
        "redelivery_report": REDELIVERY_REPORT_SQL,
        "correction_audit": CORRECTION_AUDIT_SQL,
        "apply_manual_corrections": APPLY_MANUAL_CORRECTIONS_SQL,
        "settlement_after_corrections": SETTLEMENT_AFTER_CORRECTIONS_SQL,
        "transaction_lookup": TRANSACTION_LOOKUP_SQL,
        "first_corrected_transactions": FIRST_CORRECTED_TRANSACTIONS_SQL,
        "top_merchants_by_payout": TOP_MERCHANTS_BY_PAYOUT_SQL,
        "lookup_audit_trail": LOOKUP_AUDIT_TRAIL_SQL,
        "transaction_timeline": TRANSACTION_TIMELINE_SQL,
        "merge_insert_only": MERGE_INSERT_ONLY_SQL,
        "merge_upsert": MERGE_UPSERT_SQL,
        "arrival_profile": ARRIVAL_PROFILE_SQL,
        "stream_arrival_profile": ARRIVAL_PROFILE_SQL,
        "fare_per_distance": FARE_PER_DISTANCE_SQL,
        "short_trip_cleanup": SHORT_TRIP_CLEANUP_SQL,
        "delete_where": DELETE_WHERE_SQL,
        "update_where": UPDATE_WHERE_SQL,
        "trips_per_hour": TRIPS_PER_HOUR_SQL,
        "column_moments": COLUMN_MOMENTS_SQL,
        "fare_zscore_filter": FARE_ZSCORE_FILTER_SQL,
        "tip_sigma_band": TIP_SIGMA_BAND_SQL,
        "long_distance_view": LONG_DISTANCE_VIEW_SQL,
        "negative_amounts_view": NEGATIVE_AMOUNTS_VIEW_SQL,
        "union_monthly_trips": UNION_MONTHLY_TRIPS_SQL,
        "read_version": READ_VERSION_SQL,
        "read_as_of_time": READ_AS_OF_TIME_SQL,
        "rollback": ROLLBACK_SQL,
        "trips_partitioned_by_day": TRIPS_PARTITIONED_BY_DAY_SQL,
        "evolve_partitioning": EVOLVE_PARTITIONING_SQL,
        "compact_files": COMPACT_FILES_SQL,
        "format_epoch_millis": FORMAT_EPOCH_MILLIS_SQL,
        "error_stack_summary": ERROR_STACK_SUMMARY_SQL,
        "log_counts_by_hour_level": LOG_COUNTS_BY_HOUR_LEVEL_SQL,
        "stream_log_counts": LOG_COUNTS_BY_HOUR_LEVEL_SQL,
        "logs_partitioned_write": LOGS_PARTITIONED_WRITE_SQL,
        "insert_values": INSERT_VALUES_SQL,
        "permits_by_borough": PERMITS_BY_BOROUGH_SQL,
        "distinct_boroughs": DISTINCT_BOROUGHS_SQL,
        "audit_value_set": AUDIT_VALUE_SET_SQL,
        "scan_table": SCAN_TABLE_SQL,
        "save_as_table": SAVE_AS_TABLE_SQL,
        "discard_changes": DISCARD_CHANGES_SQL,
        "stage_changes": STAGE_CHANGES_SQL,
        "validate_schema": VALIDATE_SCHEMA_SQL,
        "append_rows": APPEND_ROWS_SQL,
        "create_table": CREATE_TABLE_SQL,
        "upsert_changed": UPSERT_CHANGED_SQL,
        "upsert_actions": UPSERT_ACTIONS_SQL,
    }
