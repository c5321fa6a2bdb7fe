"""Reference SQL for the batch reports, written for DuckDB over the same tables.

Each constant is a standalone query over views named like the tables
(``topup_log``, ``province_lines``, ``offset_hash``, ``counter_dump``,
``outcome_rows``).  The SQL states what a report returns in plain relational
terms, independently of the Spark code, and the test suite compares the two.
DuckDB keeps the first of repeated JSON keys where Spark keeps the last, so
these queries agree with the operators only on logs without repeated keys.
"""

from __future__ import annotations

_FACTS_CTE = r"""
decoded AS (
    SELECT topic, "partition", "offset", "timestamp", value,
           coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_object
    FROM topup_log
),
fields AS (
    SELECT *,
           CASE WHEN is_object THEN json_extract_string(value, '$.serviceName') END AS service_name,
           CASE WHEN is_object THEN json_extract_string(value, '$.bussinessRst') END AS result_code,
           CASE WHEN is_object THEN json_extract_string(value, '$.chargefee') END AS charge_fee,
           CASE WHEN is_object THEN json_extract_string(value, '$.provinceCode') END AS province_code,
           CASE WHEN is_object THEN json_extract_string(value, '$.requestId') END AS request_id,
           CASE WHEN is_object THEN json_extract_string(value, '$.receiveNotifyTime') END AS notify_time,
           CASE WHEN is_object THEN json_extract_string(value, '$.phoneno') END AS phone,
           CASE WHEN is_object THEN json_extract_string(value, '$.payPhoneNo') END AS pay_phone,
           CASE WHEN is_object THEN json_extract_string(value, '$.channelCode') END AS channel_code,
           CASE WHEN is_object THEN json_extract_string(value, '$.gateway_id') END AS gateway_id
    FROM decoded
),
measured AS (
    SELECT *,
           CASE WHEN regexp_matches(request_id, '^[0-9]{17}')
                THEN epoch_ms(try_strptime(substr(request_id, 1, 17), '%Y%m%d%H%M%S%g')) END AS request_ms,
           CASE WHEN regexp_matches(notify_time, '^[0-9]{17}$')
                THEN epoch_ms(try_strptime(notify_time, '%Y%m%d%H%M%S%g')) END AS notify_ms,
           CASE WHEN regexp_matches(charge_fee, '^-?[0-9]+(\.[0-9]+)?$')
                THEN try_cast(charge_fee AS DECIMAL(18, 2)) END AS fee_value,
           coalesce(result_code = '0000', false) AS is_success,
           lower(service_name) = 'rechargenotifyreq' AS is_recharge
    FROM fields
),
classified AS (
    SELECT *,
           CASE WHEN NOT is_object THEN 'malformed_json'
                WHEN service_name IS NULL THEN 'missing_service'
                WHEN NOT is_recharge THEN NULL
                WHEN result_code IS NULL THEN 'missing_result'
                WHEN request_ms IS NULL THEN 'bad_request_id'
                WHEN is_success AND notify_ms IS NULL THEN 'bad_notify_time'
                WHEN is_success AND fee_value IS NULL THEN 'bad_fee' END AS reject_reason
    FROM measured
),
facts AS (
    SELECT topic, "partition", "offset", "timestamp", request_id, request_ms,
           substr(request_id, 1, 8) AS day, substr(request_id, 9, 2) AS hour, substr(request_id, 11, 2) AS minute,
           province_code, CAST(is_success AS INTEGER) AS success,
           CAST(CASE WHEN is_success THEN fee_value ELSE 0 END AS DECIMAL(18, 2)) AS fee,
           CAST(CASE WHEN is_success THEN notify_ms - request_ms ELSE 0 END AS BIGINT) AS latency_ms,
           phone, pay_phone, channel_code, gateway_id, result_code, notify_time
    FROM classified
    WHERE reject_reason IS NULL AND is_recharge
),
dim AS (
    SELECT province_code, arg_max(province, line_no) AS province
    FROM (
        SELECT line_no, string_split(line, ' ') AS pieces FROM province_lines
    ) s, LATERAL (SELECT pieces[1] AS province_code, pieces[2] AS province)
    WHERE len(pieces) >= 2
    GROUP BY province_code
),
status AS (
    SELECT f.*, coalesce(d.province, 'UNKNOWN') AS province_name, d.province AS looked_up
    FROM facts f LEFT JOIN dim d ON f.province_code = d.province_code AND d.province_code <> ''
),
daily AS (
    SELECT day, count(*) AS total, CAST(sum(success) AS BIGINT) AS success,
           CAST(trunc(sum(fee)) AS BIGINT) AS money, CAST(sum(latency_ms) AS BIGINT) AS time_ms
    FROM facts GROUP BY day
),
minutes AS (
    SELECT day, hour, minute, count(*) AS order_count FROM facts GROUP BY day, hour, minute
)
"""


def _with_facts(body: str) -> str:
    return "WITH " + _FACTS_CTE.strip() + "\n" + body.strip()


DECODED_FIELDS = _with_facts(
    """
SELECT topic, "partition", "offset", is_object, service_name, result_code, charge_fee, province_code,
       request_id, notify_time
FROM fields
"""
)

RECHARGE_NOTIFICATIONS = _with_facts(
    """
SELECT topic, "partition", "offset", service_name, result_code, charge_fee, province_code, request_id, notify_time
FROM fields WHERE is_object AND lower(service_name) = 'rechargenotifyreq'
"""
)

REJECTED_MESSAGES = _with_facts(
    """
SELECT topic, "partition", "offset", reject_reason, value FROM classified WHERE reject_reason IS NOT NULL
"""
)

FACT_TABLE = _with_facts(
    """
SELECT topic, "partition", "offset", request_id, request_ms, day, hour, minute, province_code, success, fee, latency_ms
FROM facts
"""
)

FACT_OUTCOMES = _with_facts(
    """SELECT topic, "partition", "offset", request_id, success, fee, latency_ms FROM facts"""
)

FACT_TIME_BUCKETS = _with_facts("""SELECT request_id, day, hour, minute FROM facts""")

NOTIFICATION_LATENCY = _with_facts(
    """
SELECT topic, "partition", "offset", request_id, request_ms, notify_ms, notify_ms - request_ms AS elapsed_ms
FROM measured
WHERE is_object AND is_recharge AND request_ms IS NOT NULL AND notify_ms IS NOT NULL
"""
)

FACT_TRACE = _with_facts("""SELECT result_code, fee, province_code, request_id, notify_time FROM facts""")

TOP_LEVEL_KEY_COUNTS = _with_facts(
    """
SELECT CAST(n AS INTEGER) AS field_count, n >= 21 AS is_complete, count(*) AS messages
FROM (SELECT len(list_distinct(json_keys(value))) AS n FROM decoded WHERE is_object)
GROUP BY n
"""
)

REGION_DIMENSION = _with_facts("""SELECT province_code, province FROM dim""")

REGION_CONFLICTS = _with_facts(
    """
WITH parsed AS (
    SELECT pieces[1] AS province_code, line_no, pieces[2] AS province
    FROM (SELECT line_no, string_split(line, ' ') AS pieces FROM province_lines) WHERE len(pieces) >= 2
)
SELECT province_code, line_no, province,
       line_no = max(line_no) OVER (PARTITION BY province_code) AS is_current
FROM parsed
QUALIFY count(*) OVER (PARTITION BY province_code) >= 2
"""
).replace("\nWITH parsed AS (", ",\nparsed AS (", 1)

FACT_REGIONS = _with_facts("""SELECT request_id, province_code, looked_up AS province FROM status""")

REGION_OUTCOME_ROWS = _with_facts(
    """
SELECT request_id, province_name AS province, success, 1 - success AS failed,
       CASE WHEN success = 1 THEN '1.0' ELSE '0.0' END AS legacy_flag
FROM status
"""
)

REGION_FAILURES = _with_facts(
    """
SELECT province_name AS province, count(*) AS total, CAST(sum(1 - success) AS BIGINT) AS failed
FROM status GROUP BY province_name
"""
)

DAILY_TOTALS = _with_facts("""SELECT day, total, success, money, time_ms FROM daily""")

MINUTE_ORDERS = _with_facts("""SELECT day, hour, minute, order_count FROM minutes""")

DAILY_COUNTER_ROWS = _with_facts(
    """
SELECT 'A-' || day AS key, field, value FROM daily
UNPIVOT (value FOR field IN (total, success, money, time_ms AS "time"))
"""
)

MINUTE_COUNTER_ROWS = _with_facts(
    """SELECT 'A-' || day || hour || minute AS key, 'Order_Num_per_Min' AS field, order_count AS value FROM minutes"""
)

OFFSET_LEDGER = """
SELECT 'topup-monitor' AS group_id, topic, "partition", max("offset") + 1 AS until_offset
FROM topup_log GROUP BY topic, "partition"
"""

SAVED_POSITIONS = """
SELECT group_id, regexp_extract(field, '^(.*)-([0-9]+)$', 1) AS topic,
       CAST(regexp_extract(field, '^(.*)-([0-9]+)$', 2) AS INTEGER) AS "partition",
       CAST(value AS BIGINT) AS next_offset
FROM offset_hash
WHERE regexp_matches(field, '^(.*)-([0-9]+)$') AND regexp_matches(value, '^[0-9]+$')
"""

RESUMED_ROWS = """
WITH saved AS (
    SELECT regexp_extract(field, '^(.*)-([0-9]+)$', 1) AS topic,
           CAST(regexp_extract(field, '^(.*)-([0-9]+)$', 2) AS INTEGER) AS "partition",
           max(CAST(value AS BIGINT)) AS next_offset
    FROM offset_hash
    WHERE group_id = 'topup-monitor' AND regexp_matches(field, '^(.*)-([0-9]+)$') AND regexp_matches(value, '^[0-9]+$')
    GROUP BY ALL
)
SELECT l.topic, l."partition", l."offset", l.value
FROM topup_log l LEFT JOIN saved s ON l.topic = s.topic AND l."partition" = s."partition"
WHERE l.topic IN ('topup-notify', 'topup-resend') AND (s.next_offset IS NULL OR l."offset" >= s.next_offset)
"""

PARTITION_COVERAGE = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS distinct_offsets,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) - count(DISTINCT "offset") AS repeated_rows,
       epoch_ms(min("timestamp")) AS first_arrival_ms, epoch_ms(max("timestamp")) AS last_arrival_ms
FROM topup_log GROUP BY topic, "partition"
"""

LEGACY_REGION_FAILURES = """
SELECT province, count(*) AS total, count(*) FILTER (WHERE failed = '0.0') AS failed,
       count(*) FILTER (WHERE failed = '1.0') AS successes
FROM outcome_rows GROUP BY province
"""

STORED_DAILY_COUNTERS = """
SELECT substr(key, 3, 8) AS day,
       max(CASE WHEN field = 'total' THEN CAST(value AS BIGINT) END) AS total,
       max(CASE WHEN field = 'success' THEN CAST(value AS BIGINT) END) AS success,
       max(CASE WHEN field = 'money' THEN CAST(value AS BIGINT) END) AS money,
       max(CASE WHEN field = 'time' THEN CAST(value AS BIGINT) END) AS time_ms
FROM counter_dump
WHERE regexp_matches(key, '^A-[0-9]{8}$') AND field IN ('total', 'success', 'money', 'time')
  AND regexp_matches(value, '^-?[0-9]+$')
GROUP BY 1
"""

UNKNOWN_REGION_CODES = _with_facts(
    """
SELECT province_code, count(*) AS facts, CAST(sum(1 - success) AS BIGINT) AS failed
FROM status WHERE looked_up IS NULL GROUP BY province_code
"""
)

REGION_DAILY_OUTCOMES = _with_facts(
    """
SELECT day, province_name AS province, count(*) AS total, CAST(sum(success) AS BIGINT) AS success,
       CAST(sum(1 - success) AS BIGINT) AS failed, CAST(sum(fee) AS DECIMAL(20, 2)) AS money
FROM status GROUP BY day, province_name
"""
)

REGION_REVENUE = _with_facts(
    """
SELECT province, money, success,
       CASE WHEN sum(money) OVER () = 0 THEN 0.0 ELSE CAST(money AS DOUBLE) / CAST(sum(money) OVER () AS DOUBLE) END AS share,
       CAST(rank() OVER (ORDER BY money DESC) AS INTEGER) AS rank
FROM (SELECT province_name AS province, CAST(sum(fee) AS DECIMAL(20, 2)) AS money, CAST(sum(success) AS BIGINT) AS success
      FROM status GROUP BY province_name)
"""
)

REGION_FAILURE_RANK = _with_facts(
    """
SELECT day, province, failed, rank FROM (
    SELECT day, province_name AS province, CAST(sum(1 - success) AS BIGINT) AS failed,
           CAST(rank() OVER (PARTITION BY day ORDER BY sum(1 - success) DESC) AS INTEGER) AS rank
    FROM status GROUP BY day, province_name HAVING sum(1 - success) > 0
) WHERE rank <= 3
"""
)

HOURLY_ORDERS = _with_facts(
    """
SELECT day, hour, count(*) AS orders, CAST(sum(success) AS BIGINT) AS success, CAST(sum(fee) AS DECIMAL(20, 2)) AS money
FROM facts GROUP BY day, hour
"""
)

DAILY_SUCCESS_RATE = _with_facts(
    """
SELECT day, count(*) AS total, CAST(sum(success) AS BIGINT) AS success, sum(success) / count(*) AS success_rate,
       CASE WHEN sum(success) > 0 THEN sum(latency_ms) / sum(success) END AS avg_latency_ms,
       CASE WHEN sum(success) > 0 THEN CAST(sum(fee) AS DOUBLE) / sum(success) END AS avg_fee
FROM facts GROUP BY day
"""
)

HOUR_OF_DAY_PROFILE = _with_facts(
    """
SELECT hour, count(*) AS orders, sum(success) / count(*) AS success_rate,
       count(*) / (SELECT count(DISTINCT day) FROM facts) AS avg_orders_per_day
FROM facts GROUP BY hour
"""
)

FEE_DISTRIBUTION = _with_facts(
    """
SELECT fee, count(*) AS successes, count(*) / sum(count(*)) OVER () AS share,
       CAST(fee * count(*) AS DECIMAL(20, 2)) AS money
FROM facts WHERE success = 1 GROUP BY fee
"""
)

MINUTE_DAILY_CONSISTENCY = _with_facts(
    """
SELECT d.day, d.total AS daily_total, CAST(coalesce(m.s, 0) AS BIGINT) AS minute_sum, coalesce(m.n, 0) AS minutes,
       d.total = coalesce(m.s, 0) AS consistent
FROM daily d LEFT JOIN (SELECT day, sum(order_count) AS s, count(*) AS n FROM minutes GROUP BY day) m ON d.day = m.day
"""
)

PEAK_MINUTES = _with_facts(
    """
SELECT day, hour, minute, order_count, rank FROM (
    SELECT *, CAST(rank() OVER (ORDER BY order_count DESC) AS INTEGER) AS rank FROM minutes
) WHERE rank <= 10
"""
)

_DENSE = """
dense AS (
    SELECT CAST(epoch_ms(t) AS BIGINT) AS minute_ms, strftime(t, '%Y%m%d') AS day, strftime(t, '%H') AS hour,
           strftime(t, '%M') AS minute, coalesce(m.order_count, 0) AS order_count
    FROM (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 1 MINUTE)) AS t
          FROM (SELECT strptime(day || hour || minute, '%Y%m%d%H%M') AS ts FROM minutes)) g
    LEFT JOIN minutes m ON strftime(g.t, '%Y%m%d%H%M') = m.day || m.hour || m.minute
)
"""

DENSE_MINUTES = _with_facts("," + _DENSE + "SELECT minute_ms, day, hour, minute, order_count FROM dense").replace(
    "\n,\ndense", ",\ndense", 1
)

ROLLING_ORDER_RATE = _with_facts(
    "," + _DENSE + """
SELECT minute_ms, order_count,
       CAST(sum(order_count) OVER w AS BIGINT) AS orders_5min, sum(order_count) OVER w / count(*) OVER w AS rate_per_min
FROM dense WINDOW w AS (ORDER BY minute_ms ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""
).replace("\n,\ndense", ",\ndense", 1)

MINUTE_SPIKES = _with_facts(
    "," + _DENSE + """
SELECT minute_ms, order_count, baseline_mean, baseline_std FROM (
    SELECT minute_ms, order_count, count(*) OVER w AS n, avg(order_count) OVER w AS baseline_mean,
           stddev_pop(order_count) OVER w AS baseline_std
    FROM dense WINDOW w AS (ORDER BY minute_ms ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
) WHERE n = 60 AND order_count >= 10 AND order_count > baseline_mean + 5 * baseline_std
"""
).replace("\n,\ndense", ",\ndense", 1)

DAY_OVER_DAY = _with_facts(
    """
SELECT d.day, d.total, p.total AS prev_total, d.total - p.total AS change, (d.total - p.total) / p.total AS change_ratio
FROM daily d LEFT JOIN daily p ON strptime(p.day, '%Y%m%d') + INTERVAL 1 DAY = strptime(d.day, '%Y%m%d')
"""
)

CUMULATIVE_MONEY = _with_facts(
    """
SELECT day, money, CAST(sum(total) OVER w AS BIGINT) AS cum_total, CAST(sum(money) OVER w AS BIGINT) AS cum_money
FROM daily WINDOW w AS (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
)

COUNTER_RECONCILIATION = _with_facts(
    """,
stored AS (""" + STORED_DAILY_COUNTERS + """)
SELECT s.day, f.field, f.stored, f.computed, f.computed - f.stored AS diff
FROM stored s JOIN daily d ON s.day = d.day,
LATERAL (VALUES ('total', s.total, d.total), ('success', s.success, d.success), ('money', s.money, d.money),
                ('time', s.time_ms, d.time_ms)) f(field, stored, computed)
"""
).replace("\n,\nstored", ",\nstored", 1)

SERVICE_MIX = _with_facts(
    """
SELECT service_name, count(*) AS messages, coalesce(lower(service_name) = 'rechargenotifyreq', false) AS is_recharge
FROM fields WHERE is_object GROUP BY service_name
"""
)

KEY_INVENTORY = _with_facts(
    """
SELECT key_name, count(*) AS messages, count(*) / (SELECT count(*) FROM decoded WHERE is_object) AS share,
       key_name IN ('bussinessRst', 'channelCode', 'chargefee', 'clientIp', 'gateway_id', 'interFacRst', 'logOutTime',
                    'orderId', 'payPhoneNo', 'phoneno', 'provinceCode', 'rateoperateid', 'receiveNotifyTime',
                    'requestId', 'retMsg', 'serverIp', 'serverPort', 'serviceName', 'shouldfee', 'srcChannel',
                    'sysId') AS expected
FROM (SELECT unnest(list_distinct(json_keys(value))) AS key_name FROM decoded WHERE is_object)
GROUP BY key_name
"""
)

REJECT_REASON_COUNTS = _with_facts(
    """
SELECT strftime(CAST("timestamp" AS TIMESTAMP), '%Y%m%d') AS arrival_day, reject_reason, count(*) AS rows
FROM classified WHERE reject_reason IS NOT NULL GROUP BY ALL
"""
)

LATE_ARRIVALS = _with_facts(
    """
SELECT day, count(*) AS facts, count(*) FILTER (WHERE epoch_ms("timestamp") - request_ms > 600000) AS late_facts,
       count(*) FILTER (WHERE epoch_ms("timestamp") - request_ms > 600000) / count(*) AS late_share,
       max(epoch_ms("timestamp") - request_ms) AS max_delay_ms
FROM facts GROUP BY day
"""
)

NEGATIVE_LATENCY = _with_facts(
    """
SELECT day, count(*) AS facts, min(latency_ms) AS min_latency_ms, CAST(sum(latency_ms) AS BIGINT) AS sum_latency_ms
FROM facts WHERE success = 1 AND latency_ms < 0 GROUP BY day
"""
)

LATENCY_PERCENTILES = _with_facts(
    """
SELECT day, n AS successes,
       max(latency_ms) FILTER (WHERE r = (n * 500 + 999) // 1000) AS p50_ms,
       max(latency_ms) FILTER (WHERE r = (n * 900 + 999) // 1000) AS p90_ms,
       max(latency_ms) FILTER (WHERE r = (n * 990 + 999) // 1000) AS p99_ms,
       max(latency_ms) AS max_ms
FROM (SELECT day, latency_ms, row_number() OVER (PARTITION BY day ORDER BY latency_ms) AS r,
             count(*) OVER (PARTITION BY day) AS n
      FROM facts WHERE success = 1)
GROUP BY day, n
"""
)

DUPLICATE_NOTIFICATIONS = _with_facts(
    """
SELECT request_id, count(*) AS copies, count(DISTINCT (topic, "partition", "offset")) AS distinct_positions,
       epoch_ms(min("timestamp")) AS first_arrival_ms, epoch_ms(max("timestamp")) AS last_arrival_ms,
       min(success) = max(success) AS same_outcome
FROM facts GROUP BY request_id HAVING count(*) >= 2
"""
)

DEDUP_DAILY_TOTALS = _with_facts(
    """
SELECT day, count(*) AS total, CAST(sum(success) AS BIGINT) AS success, CAST(trunc(sum(fee)) AS BIGINT) AS money,
       CAST(sum(latency_ms) AS BIGINT) AS time_ms
FROM (SELECT * FROM facts QUALIFY row_number() OVER (PARTITION BY request_id
      ORDER BY "timestamp", topic, "partition", "offset") = 1)
GROUP BY day
"""
)

DISTINCT_PHONES_DAILY = _with_facts(
    """
SELECT day, count(DISTINCT phone) AS phones, count(DISTINCT phone) FILTER (WHERE success = 1) AS phones_ok
FROM facts GROUP BY day
"""
)

PHONE_PROFILE = _with_facts(
    """
SELECT phone, count(*) AS orders, CAST(sum(success) AS BIGINT) AS successes, CAST(sum(fee) AS DECIMAL(20, 2)) AS money,
       min(request_ms) AS first_request_ms, max(request_ms) AS last_request_ms, count(DISTINCT day) AS days_active
FROM facts WHERE phone IS NOT NULL GROUP BY phone
"""
)

TOP_PHONES = _with_facts(
    """
SELECT phone, money, orders, rank FROM (
    SELECT phone, CAST(sum(fee) AS DECIMAL(20, 2)) AS money, count(*) AS orders,
           CAST(rank() OVER (ORDER BY sum(fee) DESC) AS INTEGER) AS rank
    FROM facts WHERE phone IS NOT NULL GROUP BY phone
) WHERE rank <= 10
"""
)

RETRY_AFTER_FAILURE = _with_facts(
    """
SELECT day, count(*) AS failures, count(*) FILTER (WHERE retried) AS retried,
       count(*) FILTER (WHERE retried) / count(*) AS retry_share
FROM (
    SELECT f.day, EXISTS (SELECT 1 FROM facts s WHERE s.phone = f.phone AND s.success = 1
                          AND s.request_ms > f.request_ms AND s.request_ms <= f.request_ms + 600000) AS retried
    FROM facts f WHERE f.success = 0 AND f.phone IS NOT NULL
) GROUP BY day
"""
)

RECHARGE_SESSIONS = _with_facts(
    """
SELECT phone, min(request_ms) AS session_start_ms, max(request_ms) AS session_end_ms, count(*) AS orders,
       CAST(sum(success) AS BIGINT) AS successes, CAST(sum(fee) AS DECIMAL(20, 2)) AS money
FROM (
    SELECT *, sum(CASE WHEN prev IS NULL OR request_ms - prev > 1800000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY phone ORDER BY request_ms, starts DESC ROWS UNBOUNDED PRECEDING) AS session_no
    FROM (SELECT *, lag(request_ms) OVER (PARTITION BY phone ORDER BY request_ms) AS prev, 0 AS starts
          FROM facts WHERE phone IS NOT NULL)
) GROUP BY phone, session_no
"""
)

CHANNEL_GATEWAY_OUTCOMES = _with_facts(
    """
SELECT channel_code, gateway_id, count(*) AS orders, CAST(sum(success) AS BIGINT) AS success,
       sum(success) / count(*) AS success_rate, CAST(sum(fee) AS DECIMAL(20, 2)) AS money
FROM facts GROUP BY channel_code, gateway_id
"""
)

FAILURE_RATE_ANOMALY = _with_facts(
    """
SELECT day, province, rate, mean_rate, (rate - mean_rate) / sd AS z FROM (
    SELECT day, province_name AS province, sum(1 - success) / count(*) AS rate,
           avg(sum(1 - success) / count(*)) OVER (PARTITION BY province_name) AS mean_rate,
           stddev_pop(sum(1 - success) / count(*)) OVER (PARTITION BY province_name) AS sd
    FROM status GROUP BY day, province_name HAVING count(*) >= 20
) WHERE sd > 0 AND abs((rate - mean_rate) / sd) > 3
"""
)

MERGED_OFFSET_HASH = """
WITH reached AS (
    SELECT 'topup-monitor' AS group_id, topic || '-' || CAST("partition" AS VARCHAR) AS field, max("offset") + 1 AS r
    FROM topup_log GROUP BY topic, "partition"
)
SELECT coalesce(h.group_id, r.group_id) AS group_id, coalesce(h.field, r.field) AS field,
       CASE WHEN r.r IS NULL THEN h.value
            WHEN h.value IS NULL OR NOT regexp_matches(h.value, '^[0-9]+$') THEN CAST(r.r AS VARCHAR)
            ELSE CAST(greatest(CAST(h.value AS HUGEINT), r.r) AS VARCHAR) END AS value
FROM offset_hash h FULL OUTER JOIN reached r ON h.group_id = r.group_id AND h.field = r.field
"""

MERGED_COUNTER_STORE = _with_facts(
    """,
run AS (
    SELECT 'A-' || day AS key, field, value FROM daily
    UNPIVOT (value FOR field IN (total, success, money, time_ms AS "time"))
    UNION ALL
    SELECT 'A-' || day || hour || minute, 'Order_Num_per_Min', order_count FROM minutes
)
SELECT coalesce(s.key, r.key) AS key, coalesce(s.field, r.field) AS field,
       CASE WHEN coalesce(s.key, r.key) LIKE 'A-%' AND (s.value IS NULL OR regexp_matches(s.value, '^-?[0-9]+$'))
            THEN CAST(coalesce(CAST(s.value AS HUGEINT), 0) + coalesce(r.value, 0) AS VARCHAR)
            ELSE s.value END AS value
FROM counter_dump s FULL OUTER JOIN run r ON s.key = r.key AND s.field = r.field
"""
).replace("\n,\nrun", ",\nrun", 1)

UPSERTED_FACT_TABLE = _with_facts(
    """
SELECT DISTINCT topic, "partition", "offset", request_id, request_ms, day, hour, minute, province_code, success, fee,
       latency_ms
FROM facts
"""
)

OUTCOME_TABLE_AFTER_APPEND = _with_facts(
    """
SELECT province, failed, count(*) AS rows FROM (
    SELECT province, failed FROM outcome_rows
    UNION ALL
    SELECT province_name, CASE WHEN success = 1 THEN '1.0' ELSE '0.0' END FROM status
) GROUP BY province, failed
"""
)

BACKFILL_OUTPUTS = _with_facts(
    """
SELECT 'facts' AS output, count(*) AS rows FROM facts
UNION ALL SELECT 'rejects', count(*) FROM classified WHERE reject_reason IS NOT NULL
UNION ALL SELECT 'daily', count(*) FROM daily
UNION ALL SELECT 'minute', count(*) FROM minutes
UNION ALL SELECT 'province', count(*) FROM status
"""
)

SUBSCRIBED_MESSAGES = """
SELECT topic, "partition", "offset", epoch_ms("timestamp") AS arrival_ms, value
FROM topup_log WHERE topic IN ('topup-notify', 'topup-resend')
"""

FAN_OUT_SINK_SIZES = _with_facts(
    """
SELECT 'daily_counters' AS sink, 4 * count(*) AS records FROM daily
UNION ALL SELECT 'minute_counters', count(*) FROM minutes
UNION ALL SELECT 'province_rows', count(*) FROM status
UNION ALL SELECT 'rejects', count(*) FROM classified WHERE reject_reason IS NOT NULL
UNION ALL SELECT 'ledger', count(*) FROM (SELECT DISTINCT topic, "partition" FROM topup_log)
"""
)

RESULT_CODE_MIX = _with_facts(
    """
SELECT result_code, count(*) AS facts, max(success) = 1 AS is_success, count(*) / sum(count(*)) OVER () AS share,
       CASE WHEN max(success) = 0 THEN count(*) / sum(CASE WHEN max(success) = 0 THEN count(*) END) OVER () END
           AS failure_share
FROM facts GROUP BY result_code
"""
)

REGION_MINUTE_ORDERS = _with_facts(
    """
SELECT day, hour, minute, province_name AS province, count(*) AS order_count, CAST(sum(1 - success) AS BIGINT) AS failed
FROM status GROUP BY day, hour, minute, province_name
"""
)

SESSION_GAP_PROFILE = _with_facts(
    """,
gaps AS (
    SELECT request_ms - lag(request_ms) OVER (PARTITION BY phone ORDER BY request_ms) AS g
    FROM (SELECT DISTINCT phone, request_ms FROM facts WHERE phone IS NOT NULL)
),
classes AS (
    SELECT CASE WHEN g <= 1000 THEN 'up to 1 s' WHEN g <= 10000 THEN 'up to 10 s' WHEN g <= 60000 THEN 'up to 1 min'
                WHEN g <= 600000 THEN 'up to 10 min' WHEN g <= 1800000 THEN 'up to 30 min'
                WHEN g <= 3600000 THEN 'up to 1 h' WHEN g <= 21600000 THEN 'up to 6 h'
                WHEN g <= 86400000 THEN 'up to 1 day' WHEN g <= 604800000 THEN 'up to 7 days' ELSE 'over 7 days' END AS gap_class,
           CASE WHEN g <= 1000 THEN 1000 WHEN g <= 10000 THEN 10000 WHEN g <= 60000 THEN 60000 WHEN g <= 600000 THEN 600000
                WHEN g <= 1800000 THEN 1800000 WHEN g <= 3600000 THEN 3600000 WHEN g <= 21600000 THEN 21600000
                WHEN g <= 86400000 THEN 86400000 WHEN g <= 604800000 THEN 604800000 END AS upper_ms
    FROM gaps WHERE g IS NOT NULL
)
SELECT gap_class, CAST(upper_ms AS BIGINT) AS upper_ms, count(*) AS gaps, count(*) / sum(count(*)) OVER () AS share,
       sum(count(*)) OVER (ORDER BY coalesce(upper_ms, 4611686018427387904)) / sum(count(*)) OVER () AS cum_share
FROM classes GROUP BY gap_class, upper_ms
"""
).replace("\n,\ngaps AS", ",\ngaps AS", 1)
