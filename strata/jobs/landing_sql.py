"""Reference SQL (DuckDB dialect) stating what the landing jobs return.

Each constant is an independent, plain-SQL statement of one job's result over the landing tables,
registered as views under their own names.  Tests run both and compare the rows.
"""

from __future__ import annotations

# Reason of the first failed rule.
REASON = "CASE WHEN amount < 0 THEN 'Negative amount' WHEN txn_id IS NULL THEN 'Missing txn_id' END"
GOOD = "(NOT coalesce(amount < 0, false) AND txn_id IS NOT NULL)"
LANDING_DATE = "CAST(timezone('UTC', landed_at) AS DATE)"
C6 = "txn_id, user_id, amount, location, merchant_id, timestamp"


def event_time(col: str = "timestamp") -> str:
    """UTC instant of an RFC 3339 date-time text, NULL otherwise."""
    pat = r"^(\d{4})-(\d{2})-(\d{2})[Tt](\d{2}):(\d{2}):(\d{2})(\.\d+)?([Zz]|([+-])(\d{2}):(\d{2}))$"
    zone = r"([+-])(\d{2}):(\d{2})$"

    def g(i: int) -> str:
        return f"regexp_extract({col}, '{pat}', {i})"

    def z(i: int) -> str:
        return f"regexp_extract({col}, '{zone}', {i})"

    valid = (f"(regexp_full_match({col}, '{pat}') AND try_cast(substr({col}, 1, 10) AS DATE) IS NOT NULL "
             f"AND CAST({g(4)} AS INT) <= 23 AND CAST({g(5)} AS INT) <= 59 AND CAST({g(6)} AS INT) <= 59 "
             f"AND coalesce(try_cast({z(2)} AS INT), 0) <= 23 AND coalesce(try_cast({z(3)} AS INT), 0) <= 59)")
    frac = f"CASE WHEN {g(7)} = '' THEN 0 ELSE CAST(rpad(substr({g(7)}, 2, 6), 6, '0') AS BIGINT) END"
    sign = f"CASE WHEN {z(1)} = '-' THEN -1 ELSE 1 END"
    off = (f"(coalesce(try_cast({z(2)} AS BIGINT), 0) * 3600000000 "
           f"+ coalesce(try_cast({z(3)} AS BIGINT), 0) * 60000000)")
    micros = (f"(CAST(try_cast(substr({col}, 1, 10) AS DATE) - DATE '1970-01-01' AS BIGINT) * 86400000000 "
              f"+ CAST({g(4)} AS BIGINT) * 3600000000 + CAST({g(5)} AS BIGINT) * 60000000 "
              f"+ CAST({g(6)} AS BIGINT) * 1000000 + {frac} - {sign} * {off})")
    return f"(CASE WHEN {valid} THEN timezone('UTC', make_timestamp({micros})) END)"


LATEST_ORDER = ("landed_at DESC NULLS LAST, file_id DESC NULLS LAST, timestamp DESC NULLS LAST, "
                "amount DESC NULLS LAST, user_id DESC NULLS LAST, merchant_id DESC NULLS LAST, "
                "location DESC NULLS LAST")

SILVER_CTE = f"""silver AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY {LATEST_ORDER}) AS rn
    FROM txn_landing WHERE {GOOD}) WHERE rn = 1 AND amount > 0),
dated AS (SELECT *, CAST(timezone('UTC', {event_time()}) AS DATE) AS event_date FROM silver)"""

RULE_NEGATIVE_AMOUNT = f"SELECT {C6}, 'Negative amount' AS error_reason FROM txn_landing WHERE amount < 0"
RULE_MISSING_KEY = f"SELECT {C6}, 'Missing txn_id' AS error_reason FROM txn_landing WHERE txn_id IS NULL"
RULES_FIRST_FAILURE = f"SELECT {C6}, {REASON} AS error_reason FROM txn_landing"
RULES_VALID_ROWS = f"SELECT {C6} FROM txn_landing WHERE ({REASON}) IS NULL"
RULES_INVALID_ROWS = f"SELECT {C6}, {REASON} AS error_reason FROM txn_landing WHERE ({REASON}) IS NOT NULL"
COUNT_READ = "SELECT CAST(count(*) AS BIGINT) AS records_read FROM txn_landing"
COUNT_GOOD_BAD = f"""SELECT CAST(count(*) AS BIGINT) AS records_read,
  CAST(count(*) FILTER (WHERE ({REASON}) IS NULL) AS BIGINT) AS records_good,
  CAST(count(*) FILTER (WHERE ({REASON}) IS NOT NULL) AS BIGINT) AS records_bad FROM txn_landing"""
STATUS_PER_FILE = f"""SELECT file_id, records_read, records_good, records_bad,
  CASE WHEN records_good = 0 THEN 'FAILED' WHEN records_bad > 0 THEN 'PARTIAL' ELSE 'SUCCESS' END AS status
FROM (SELECT file_id, CAST(count(*) AS BIGINT) AS records_read,
        CAST(count(*) FILTER (WHERE ({REASON}) IS NULL) AS BIGINT) AS records_good,
        CAST(count(*) FILTER (WHERE ({REASON}) IS NOT NULL) AS BIGINT) AS records_bad
      FROM txn_landing GROUP BY file_id)"""
POSITIVE_AMOUNT_ROWS = f"SELECT {C6} FROM txn_landing WHERE amount > 0"
STAMPED_INGESTION_DATE = f"SELECT {C6}, DATE '2026-04-30' AS ingestion_date FROM txn_landing"
STAMPED_RUN_ID = f"SELECT {C6}, 'run-00000000-0000-0000-0000-000000000001' AS metadata_run_id FROM txn_landing"
LATEST_VERSION_PER_KEY = f"""SELECT {C6}, file_id, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY {LATEST_ORDER}) AS rn FROM txn_landing) WHERE rn = 1"""
DAILY_MERCHANT_TOTALS = f"""WITH {SILVER_CTE}
SELECT event_date, merchant_id, CAST(count(*) AS BIGINT) AS txn_count, sum(amount) AS amount_sum,
       max(amount) AS max_amount FROM dated GROUP BY event_date, merchant_id"""
DAILY_USER_TOTALS = f"""WITH {SILVER_CTE}
SELECT event_date, user_id, CAST(count(*) AS BIGINT) AS txn_count, sum(amount) AS amount_sum,
       CAST(count(DISTINCT merchant_id) AS BIGINT) AS merchants FROM dated GROUP BY event_date, user_id"""
DAILY_LOCATION_TOTALS = f"""WITH {SILVER_CTE}
SELECT event_date, location, CAST(count(*) AS BIGINT) AS txn_count, sum(amount) AS amount_sum
FROM dated GROUP BY event_date, location"""
ROLLUP_TOTALS = f"""WITH {SILVER_CTE}
SELECT CAST(CASE grouping(event_date, merchant_id) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INT) AS level,
       event_date, merchant_id, CAST(count(*) AS BIGINT) AS txn_count, sum(amount) AS amount_sum
FROM dated GROUP BY ROLLUP (event_date, merchant_id)"""
TOP_MERCHANTS_BY_COUNT = f"""WITH {SILVER_CTE},
c AS (SELECT merchant_id, CAST(count(*) AS BIGINT) AS txn_count FROM silver WHERE merchant_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY txn_count DESC, merchant_id) AS INT) AS rank, merchant_id, txn_count,
       txn_count / (SELECT sum(txn_count) FROM c) AS share
FROM c ORDER BY txn_count DESC, merchant_id LIMIT 10"""
MERCHANT_KEY_SKEW = """WITH c AS (SELECT merchant_id, CAST(count(*) AS BIGINT) AS rows FROM txn_landing GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, merchant_id NULLS LAST) AS INT) AS rank, merchant_id, rows,
       rows / (SELECT count(*) FROM txn_landing) AS share
FROM c ORDER BY rows DESC, merchant_id NULLS LAST LIMIT 5"""
NULL_PROFILE_PER_FILE = """SELECT file_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE txn_id IS NULL) AS BIGINT) AS null_txn_id,
  CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_user_id,
  CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_amount,
  CAST(count(*) FILTER (WHERE location IS NULL) AS BIGINT) AS null_location,
  CAST(count(*) FILTER (WHERE merchant_id IS NULL) AS BIGINT) AS null_merchant_id,
  CAST(count(*) FILTER (WHERE timestamp IS NULL) AS BIGINT) AS null_timestamp
FROM txn_landing GROUP BY file_id"""
DUPLICATE_KEYS = f"""SELECT txn_id, CAST(count(*) AS BIGINT) AS versions,
  CAST(count(DISTINCT ({C6})) AS BIGINT) AS distinct_rows,
  CAST(count(DISTINCT file_id) AS BIGINT) AS files, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM txn_landing WHERE {GOOD} GROUP BY txn_id HAVING count(*) >= 2"""
LATE_ARRIVALS = f"""WITH t AS (SELECT {LANDING_DATE} AS landing_date,
  epoch_us(landed_at) - epoch_us({event_time()}) AS d, {event_time()} AS ev FROM txn_landing)
SELECT landing_date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE ev IS NULL) AS BIGINT) AS unparsed,
  CAST(count(*) FILTER (WHERE d > 3600000000) AS BIGINT) AS late_1h,
  CAST(count(*) FILTER (WHERE d > 86400000000) AS BIGINT) AS late_1d,
  CAST(count(*) FILTER (WHERE d < 0) AS BIGINT) AS early,
  max(d) / 1e6 AS max_delay_sec
FROM t GROUP BY landing_date"""
REJECTS_BY_REASON = f"""WITH t AS (SELECT {LANDING_DATE} AS landing_date, {REASON} AS error_reason FROM txn_landing),
d AS (SELECT landing_date, count(*) AS n FROM t GROUP BY 1)
SELECT t.landing_date, error_reason, CAST(count(*) AS BIGINT) AS rejects, CAST(any_value(d.n) AS BIGINT) AS rows_read,
       count(*) / any_value(d.n) AS reject_share
FROM t JOIN d USING (landing_date) WHERE error_reason IS NOT NULL GROUP BY t.landing_date, error_reason"""
PARSED_EVENT_TIMES = f"""SELECT timestamp, {event_time()} AS event_time
FROM (SELECT DISTINCT timestamp FROM txn_landing WHERE timestamp IS NOT NULL)"""
DISTINCT_USERS_PER_DAY = f"""SELECT {LANDING_DATE} AS landing_date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT user_id) AS BIGINT) AS users_estimate FROM txn_landing GROUP BY 1"""

SILVER_WITH_LINEAGE = f"""SELECT {C6}, file_id, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY {LATEST_ORDER}) AS rn
  FROM txn_landing WHERE {GOOD}) WHERE rn = 1 AND amount > 0"""

# A file's multiset of rows as a sorted list of row texts; NULL, NaN and -0.0 each keep their own text.
FILE_COPIES = """WITH r AS (SELECT file_id, concat_ws('|', coalesce(CAST(txn_id AS VARCHAR), '~'),
    coalesce(CAST(user_id AS VARCHAR), '~'), coalesce(CAST(amount AS VARCHAR), '~'),
    coalesce('"' || location || '"', '~'), coalesce(CAST(merchant_id AS VARCHAR), '~'),
    coalesce('"' || timestamp || '"', '~')) AS row_text FROM txn_landing),
f AS (SELECT r.file_id, list(row_text ORDER BY row_text) AS rows_list, CAST(count(*) AS BIGINT) AS rows,
             any_value(ff.landed_at) AS landed_at
      FROM r JOIN feed_files ff USING (file_id) GROUP BY r.file_id),
g AS (SELECT *, first_value(file_id) OVER (PARTITION BY rows_list ORDER BY landed_at, file_id) AS original_file_id FROM f)
SELECT file_id, original_file_id, rows FROM g WHERE file_id <> original_file_id"""

# Silver as of the end of every landing day, computed from scratch per day and compared day to day.
SNAPSHOT_CHANGES = f"""WITH good AS (SELECT *, {LANDING_DATE} AS day FROM txn_landing WHERE {GOOD}),
days AS (SELECT DISTINCT {LANDING_DATE} AS day FROM txn_landing),
snap AS (SELECT * FROM (
  SELECT d.day AS snap_day, g.*, row_number() OVER (PARTITION BY d.day, g.txn_id ORDER BY {LATEST_ORDER}) AS rn
  FROM days d JOIN good g ON g.day <= d.day) WHERE rn = 1 AND amount > 0),
ordered AS (SELECT day, lag(day) OVER (ORDER BY day) AS prev_day FROM days)
SELECT o.day AS snapshot_date,
  CAST((SELECT count(*) FROM snap s WHERE s.snap_day = o.day) AS BIGINT) AS silver_rows,
  CAST((SELECT count(*) FROM snap c WHERE c.snap_day = o.day AND NOT EXISTS (
        SELECT 1 FROM snap p WHERE p.snap_day = o.prev_day AND p.txn_id = c.txn_id)) AS BIGINT) AS inserted,
  CAST((SELECT count(*) FROM snap c JOIN snap p ON p.txn_id = c.txn_id AND p.snap_day = o.prev_day
        WHERE c.snap_day = o.day AND NOT (c.user_id IS NOT DISTINCT FROM p.user_id
          AND (c.amount = p.amount OR (isnan(c.amount) AND isnan(p.amount)))
          AND c.location IS NOT DISTINCT FROM p.location AND c.merchant_id IS NOT DISTINCT FROM p.merchant_id
          AND c.timestamp IS NOT DISTINCT FROM p.timestamp)) AS BIGINT) AS updated,
  CAST((SELECT count(*) FROM snap p WHERE p.snap_day = o.prev_day AND NOT EXISTS (
        SELECT 1 FROM snap c WHERE c.snap_day = o.day AND c.txn_id = p.txn_id)) AS BIGINT) AS deleted
FROM ordered o"""

IDENTITY_CONFLICTS = f"""SELECT txn_id, CAST(count(*) AS BIGINT) AS versions,
  CAST(count(DISTINCT coalesce(CAST(user_id AS VARCHAR), '<null>')) AS BIGINT) AS distinct_user_id,
  CAST(count(DISTINCT coalesce(CAST(merchant_id AS VARCHAR), '<null>')) AS BIGINT) AS distinct_merchant_id
FROM txn_landing WHERE {GOOD} GROUP BY txn_id
HAVING count(DISTINCT coalesce(CAST(user_id AS VARCHAR), '<null>')) > 1
    OR count(DISTINCT coalesce(CAST(merchant_id AS VARCHAR), '<null>')) > 1"""

# Incremental silver merged one UTC calendar month at a time: each month's state recomputed from scratch
# (newest version per key, non-positive ones kept as tombstones) and compared with the previous month's.
UPSERT_AUDIT = f"""WITH good AS (SELECT *, date_trunc('month', {LANDING_DATE}) AS m FROM txn_landing WHERE {GOOD}),
months AS (SELECT m, max(landed_at) AS last_landed_at FROM good GROUP BY m),
ordered AS (SELECT m, last_landed_at, CAST(row_number() OVER (ORDER BY m) AS BIGINT) AS version,
                   lag(m) OVER (ORDER BY m) AS prev_m FROM months),
snap AS (SELECT * FROM (
  SELECT mo.m AS snap_m, g.*, row_number() OVER (PARTITION BY mo.m, g.txn_id ORDER BY {LATEST_ORDER}) AS rn
  FROM months mo JOIN good g ON g.m <= mo.m) WHERE rn = 1)
SELECT o.version, o.last_landed_at,
  CAST((SELECT count(*) FROM snap c LEFT JOIN snap p ON p.snap_m = o.prev_m AND p.txn_id = c.txn_id
        WHERE c.snap_m = o.m AND coalesce(c.amount > 0, false) AND NOT coalesce(p.amount > 0, false)) AS BIGINT) AS inserted,
  CAST((SELECT count(*) FROM snap c JOIN snap p ON p.snap_m = o.prev_m AND p.txn_id = c.txn_id
        WHERE c.snap_m = o.m AND coalesce(c.amount > 0, false) AND coalesce(p.amount > 0, false)
          AND NOT (c.user_id IS NOT DISTINCT FROM p.user_id
                   AND (c.amount = p.amount OR (isnan(c.amount) AND isnan(p.amount)))
                   AND c.location IS NOT DISTINCT FROM p.location AND c.merchant_id IS NOT DISTINCT FROM p.merchant_id
                   AND c.timestamp IS NOT DISTINCT FROM p.timestamp)) AS BIGINT) AS updated,
  CAST((SELECT count(*) FROM snap p JOIN snap c ON c.snap_m = o.m AND c.txn_id = p.txn_id
        WHERE p.snap_m = o.prev_m AND coalesce(p.amount > 0, false) AND NOT coalesce(c.amount > 0, false)) AS BIGINT) AS deleted
FROM ordered o"""

ROWS_BEYOND_WATERMARK = f"""WITH t AS (SELECT landed_at, {event_time()} AS event FROM txn_landing),
w AS (SELECT *, max(event) OVER (ORDER BY landed_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM t)
SELECT {LANDING_DATE} AS landing_date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE event IS NULL) AS BIGINT) AS no_event_time,
  CAST(count(*) FILTER (WHERE event <= newest - INTERVAL 24 HOUR) AS BIGINT) AS dropped FROM w GROUP BY 1"""

# A period ends at the first later landing time whose newest version differs or is not published.
PUBLISHED_PERIODS = f"""WITH best AS (SELECT *, coalesce(amount > 0, false) AS live, ({C6}) AS version FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id, landed_at ORDER BY {LATEST_ORDER}) AS rn
  FROM txn_landing WHERE {GOOD}) WHERE rn = 1),
seen AS (SELECT *, lag(live) OVER k AS was_live, lag(version) OVER k AS earlier FROM best
         WINDOW k AS (PARTITION BY txn_id ORDER BY landed_at))
SELECT {C6}, landed_at AS valid_from,
  (SELECT min(b.landed_at) FROM best b WHERE b.txn_id = s.txn_id AND b.landed_at > s.landed_at
     AND (NOT b.live OR b.version IS DISTINCT FROM s.version)) AS valid_to
FROM seen s WHERE live AND NOT (coalesce(was_live, false) AND earlier IS NOT DISTINCT FROM version)"""

# Silver as of each landing day, and the event dates whose (key, amount) pairs differ from the day before.
RESTATED_DAYS = f"""WITH good AS (SELECT txn_id, user_id, amount, location, merchant_id, timestamp, file_id, landed_at, {LANDING_DATE} AS day,
  CAST(timezone('UTC', {event_time()}) AS DATE) AS event_date FROM txn_landing WHERE {GOOD}),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS prev_day FROM (SELECT DISTINCT {LANDING_DATE} AS day FROM txn_landing)),
snap AS (SELECT snap_day, txn_id, event_date, amount FROM (
  SELECT d.day AS snap_day, g.*, row_number() OVER (PARTITION BY d.day, g.txn_id ORDER BY {LATEST_ORDER}) AS rn
  FROM days d JOIN good g ON g.day <= d.day) WHERE rn = 1 AND amount > 0),
now AS (SELECT d.day, s.txn_id, s.event_date, s.amount FROM days d JOIN snap s ON s.snap_day = d.day),
was AS (SELECT d.day, s.txn_id, s.event_date, s.amount FROM days d JOIN snap s ON s.snap_day = d.prev_day),
differing AS (SELECT DISTINCT day, event_date FROM ((SELECT * FROM now EXCEPT SELECT * FROM was) UNION ALL (SELECT * FROM was EXCEPT SELECT * FROM now))),
totals_now AS (SELECT day, event_date, count(*) AS n, sum(amount) AS total FROM now GROUP BY 1, 2),
totals_was AS (SELECT day, event_date, count(*) AS n, sum(amount) AS total FROM was GROUP BY 1, 2)
SELECT d.day AS landing_date, d.event_date, CAST(w.n AS BIGINT) AS count_before, CAST(coalesce(n.n, 0) AS BIGINT) AS count_after,
  w.total AS sum_before, coalesce(n.total, 0.0) AS sum_after
FROM differing d JOIN totals_was w ON w.day = d.day AND w.event_date IS NOT DISTINCT FROM d.event_date
LEFT JOIN totals_now n ON n.day = d.day AND n.event_date IS NOT DISTINCT FROM d.event_date"""
RECORD_FATES = f"""WITH good AS (SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY {LATEST_ORDER}) AS rn FROM txn_landing WHERE {GOOD}),
  fates AS (SELECT file_id, 'rejected' AS fate FROM txn_landing WHERE NOT {GOOD} UNION ALL
    SELECT file_id, CASE WHEN rn > 1 THEN 'superseded' WHEN amount > 0 THEN 'published' ELSE 'withheld' END FROM good)
SELECT file_id, count(*) AS records_read, count(*) FILTER (WHERE fate = 'rejected') AS rejected,
  count(*) FILTER (WHERE fate = 'superseded') AS superseded, count(*) FILTER (WHERE fate = 'withheld') AS withheld,
  count(*) FILTER (WHERE fate = 'published') AS published FROM fates GROUP BY file_id"""
ACTIVITY_BEFORE = f"""WITH {SILVER_CTE},
  timed AS (SELECT *, {event_time()} AS event_time, epoch_us({event_time()}) AS us FROM silver WHERE user_id IS NOT NULL AND {event_time()} IS NOT NULL)
SELECT txn_id, user_id, event_time, count(*) OVER day AS txns_before, coalesce(sum(amount) OVER day, 0) AS amount_before,
  (us - max(us) OVER earlier) / 1e6 AS sec_since_last,
  CASE WHEN merchant_id IS NOT NULL THEN us = min(us) OVER (PARTITION BY user_id, merchant_id) END AS new_merchant
FROM timed WINDOW day AS (PARTITION BY user_id ORDER BY us RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING),
  earlier AS (PARTITION BY user_id ORDER BY us RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
RETAINED_ROWS = f"""WITH good AS (SELECT {C6}, file_id, landed_at, landed_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AS recent FROM txn_landing WHERE {GOOD})
SELECT {C6}, file_id, landed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id, recent ORDER BY {LATEST_ORDER}) AS rn FROM good) WHERE recent OR rn = 1"""
