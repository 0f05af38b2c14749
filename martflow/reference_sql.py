"""Reference SQL (DuckDB dialect) for checking the Spark queries.

Each constant states what one query returns, written as plain single-node
SQL over views named after the stored tables (``app_log``, ``db_changes``,
``rule_changes``, ``base_dic``, ``search_lexicon``). Ordered windows here
are the straightforward definitions that the distributed Spark plans must
match. The session time zone must be UTC.
"""

# Shared definitions -------------------------------------------------------

_ARRIVAL = "arrived_at, topic_partition, topic_offset"

_LOGS = """
logs AS (
  SELECT topic_partition, topic_offset, arrived_at, value,
    CASE WHEN value IS NULL THEN 'null'
         WHEN NOT json_valid(value) THEN 'not_json'
         WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
         WHEN coalesce(json_type(value, '$.common'), '') <> 'OBJECT'
           OR coalesce(json_type(value, '$.ts'), '') NOT IN ('BIGINT', 'UBIGINT')
           OR try_cast(value->>'$.ts' AS BIGINT) IS NULL THEN 'missing_field'
         ELSE 'valid' END AS status
  FROM app_log),
valid AS (
  SELECT topic_partition, topic_offset, arrived_at, value,
    value->>'$.common.mid' AS mid, value->>'$.common.is_new' AS is_new_raw,
    CAST(value->>'$.ts' AS BIGINT) AS ts,
    coalesce(json_type(value, '$.start'), 'NULL') <> 'NULL' AS is_start,
    json_type(value, '$.page') = 'OBJECT' AS has_page,
    json_type(value, '$.err') = 'OBJECT' AS has_err
  FROM logs WHERE status = 'valid'),
anchors AS (
  SELECT mid,
    CASE WHEN first(is_new_raw ORDER BY ts, arrived_at, topic_partition, topic_offset) = '1'
         THEN CAST(epoch_ms(min(ts)) AS DATE)
         ELSE CAST(epoch_ms(min(ts)) AS DATE) - 1 END AS anchor
  FROM valid WHERE mid IS NOT NULL GROUP BY mid),
fixed AS (
  SELECT v.*, CAST(epoch_ms(v.ts) AS DATE) AS day,
    CASE WHEN v.is_new_raw = '1' AND CAST(epoch_ms(v.ts) AS DATE) <> a.anchor THEN '0'
         ELSE v.is_new_raw END AS is_new
  FROM valid v LEFT JOIN anchors a USING (mid)),
pages AS (
  SELECT *, value->>'$.page.page_id' AS page_id, value->>'$.page.last_page_id' AS last_page_id,
    value->>'$.common.uid' AS uid
  FROM fixed WHERE NOT is_start AND has_page),
pages_wm AS (
  SELECT *, max(ts) OVER (ORDER BY arrived_at, topic_partition, topic_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS watermark_ms,
    CAST(floor(ts / 5000) * 5000 AS BIGINT) AS ws
  FROM pages),
pages_late AS (
  SELECT *, coalesce(ws + 5000 <= watermark_ms, false) AS late FROM pages_wm)
"""

_FEED = """
feed AS (
  SELECT topic_partition, topic_offset, arrived_at,
    value->>'$.database' AS database, value->>'$.table' AS table_name, value->>'$.type' AS type,
    CASE WHEN json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT') THEN try_cast(value->>'$.ts' AS BIGINT) END AS ts,
    CASE WHEN json_type(value, '$.data') = 'OBJECT' THEN json_extract(value, '$.data') END AS data,
    CASE WHEN json_type(value, '$.old') = 'OBJECT' THEN json_extract(value, '$.old') END AS old
  FROM db_changes
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'),
live AS (
  SELECT *, type AS raw_type, regexp_replace(type, '^bootstrap-', '') AS op
  FROM feed
  WHERE database = 'shop_oltp' AND table_name IS NOT NULL
    AND regexp_replace(type, '^bootstrap-', '') IN ('insert', 'update')
    AND data IS NOT NULL AND len(json_keys(data)) > 0)
"""

_ORDER_DETAIL = """
lines AS (
  SELECT topic_partition, topic_offset, arrived_at, data->>'id' AS id, data->>'order_id' AS order_id,
    data->>'sku_id' AS sku_id, data->>'sku_name' AS sku_name, data->>'create_time' AS create_time,
    data->>'source_id' AS source_id, data->>'source_type' AS source_type,
    try_cast(data->>'sku_num' AS INTEGER) AS sku_num,
    try_cast(data->>'order_price' AS DECIMAL(16,2)) AS order_price,
    try_cast(data->>'split_total_amount' AS DECIMAL(16,2)) AS split_total_amount,
    try_cast(data->>'split_activity_amount' AS DECIMAL(16,2)) AS split_activity_amount,
    try_cast(data->>'split_coupon_amount' AS DECIMAL(16,2)) AS split_coupon_amount, ts
  FROM live WHERE table_name = 'order_detail' AND raw_type = 'insert'),
orders AS (
  SELECT data->>'id' AS o_id, data->>'user_id' AS o_user_id, data->>'province_id' AS o_province_id,
    ts AS o_ts, arrived_at AS o_arr, topic_partition AS o_p, topic_offset AS o_o
  FROM live WHERE table_name = 'order_info' AND raw_type = 'insert'),
one_line AS (
  SELECT * FROM lines l JOIN orders o ON l.order_id = o.o_id AND abs(l.ts - o.o_ts) <= 5
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, arrived_at, topic_partition, topic_offset,
                                                   o_ts DESC, o_arr DESC, o_p DESC, o_o DESC) = 1),
named_line AS (
  SELECT l.*, d.dic_name AS source_type_name FROM one_line l JOIN base_dic d ON l.source_type = d.dic_code),
acts AS (
  SELECT data->>'order_detail_id' AS a_line, data->>'activity_id' AS activity_id,
    data->>'activity_rule_id' AS activity_rule_id, ts AS a_ts, arrived_at AS a_arr,
    topic_partition AS a_p, topic_offset AS a_o
  FROM live WHERE table_name = 'order_detail_activity' AND raw_type = 'insert'),
act AS (
  SELECT l.id, a.activity_id, a.activity_rule_id FROM named_line l JOIN acts a
    ON a.a_line = l.id AND abs(l.ts - a.a_ts) <= 5
  QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY a_ts DESC, a_arr DESC, a_p DESC, a_o DESC) = 1),
coups AS (
  SELECT data->>'order_detail_id' AS c_line, data->>'coupon_id' AS coupon_id, ts AS c_ts,
    arrived_at AS c_arr, topic_partition AS c_p, topic_offset AS c_o
  FROM live WHERE table_name = 'order_detail_coupon' AND raw_type = 'insert'),
coup AS (
  SELECT l.id, c.coupon_id FROM named_line l JOIN coups c ON c.c_line = l.id AND abs(l.ts - c.c_ts) <= 5
  QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY c_ts DESC, c_arr DESC, c_p DESC, c_o DESC) = 1),
order_detail AS (
  SELECT l.id, l.order_id, l.o_user_id AS user_id, l.sku_id, l.sku_name, l.o_province_id AS province_id,
    act.activity_id, act.activity_rule_id, coup.coupon_id,
    strftime(try_strptime(l.create_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS date_id, l.create_time,
    l.source_id, l.source_type, l.source_type_name, l.sku_num,
    CAST(l.sku_num * l.order_price AS DECIMAL(16,2)) AS split_original_amount,
    l.split_activity_amount, l.split_coupon_amount, l.split_total_amount, l.ts,
    l.arrived_at, l.topic_partition, l.topic_offset
  FROM named_line l LEFT JOIN act USING (id) LEFT JOIN coup USING (id))
"""

_CATALOGUE = """
cat_rows AS (
  SELECT table_name, data->>'id' AS id, ts, data FROM live
  WHERE table_name IN ('sku_info', 'spu_info', 'base_trademark', 'base_category1', 'base_category2',
                       'base_category3', 'base_province') AND ts IS NOT NULL AND data->>'id' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY table_name, data->>'id', ts
                             ORDER BY arrived_at DESC, topic_partition DESC, topic_offset DESC) = 1),
cat AS (
  SELECT table_name, id, ts AS valid_from,
    lead(ts) OVER (PARTITION BY table_name, id ORDER BY ts) AS valid_to, data
  FROM cat_rows)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"


# Queries ------------------------------------------------------------------

DROP_MALFORMED_JSON = _with(_LOGS) + "SELECT topic_partition, topic_offset, status FROM logs"

FIX_NEW_VISITOR = _with(_LOGS) + "SELECT topic_partition, topic_offset, mid, ts, is_new_raw, is_new FROM fixed"

APP_LOG_SPLIT_STARTS_PAGES = _with(_LOGS) + """
SELECT 'start' AS output, count(*) FILTER (WHERE is_start) AS rows FROM fixed
UNION ALL SELECT 'page', count(*) FROM pages
UNION ALL SELECT 'error', count(*) FILTER (WHERE NOT is_start AND has_err) FROM fixed
UNION ALL SELECT 'rejected', (SELECT count(*) FROM logs WHERE status <> 'valid')
"""

SESSION_START = _with(_LOGS) + """
SELECT topic_partition, topic_offset, mid, coalesce(last_page_id, '') = '' AS is_session_start FROM pages
"""

FIRST_OF_DAY = _with(_LOGS) + """
SELECT topic_partition, topic_offset, mid, day,
  CASE WHEN mid IS NOT NULL AND row_number() OVER (PARTITION BY mid, day
       ORDER BY ts, arrived_at, topic_partition, topic_offset) = 1 THEN 1 ELSE 0 END AS first_of_day
FROM pages
"""

EVENT_TIME_WATERMARK = _with(_LOGS) + """
SELECT topic_partition, topic_offset, epoch_ms(ts) AS event_time, epoch_ms(watermark_ms) AS watermark
FROM pages_wm
"""

DROP_LATE_ROWS = _with(_LOGS) + """
SELECT topic_partition, topic_offset, epoch_ms(ws) AS window_start, late FROM pages_late
"""

TUMBLE_KEYED = _with(_LOGS) + """
SELECT strftime(epoch_ms(ws), '%Y-%m-%d %H:%M:%S') AS stt, strftime(epoch_ms(ws + 5000), '%Y-%m-%d %H:%M:%S') AS edt,
  page_id, count(*) AS pv_ct
FROM pages_late WHERE NOT late GROUP BY ws, page_id
"""

TUMBLE_GLOBAL = _with(_LOGS) + """
, starts AS (
  SELECT *, CAST(floor(ts / 5000) * 5000 AS BIGINT) AS ws,
    max(ts) OVER (ORDER BY arrived_at, topic_partition, topic_offset
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm
  FROM fixed WHERE is_start)
SELECT strftime(epoch_ms(ws), '%Y-%m-%d %H:%M:%S') AS stt, strftime(epoch_ms(ws + 5000), '%Y-%m-%d %H:%M:%S') AS edt,
  count(*) AS start_ct
FROM starts WHERE NOT coalesce(ws + 5000 <= wm, false) GROUP BY ws
"""

TRAFFIC_WINDOW = _with(_LOGS) + """
, flagged AS (
  SELECT *, CASE WHEN mid IS NOT NULL AND row_number() OVER (PARTITION BY mid, day
            ORDER BY ts, arrived_at, topic_partition, topic_offset) = 1 THEN 1 ELSE 0 END AS fod
  FROM pages_late)
SELECT strftime(epoch_ms(ws), '%Y-%m-%d %H:%M:%S') AS stt, strftime(epoch_ms(ws + 5000), '%Y-%m-%d %H:%M:%S') AS edt,
  value->>'$.common.vc' AS vc, value->>'$.common.ch' AS ch, value->>'$.common.ar' AS ar, is_new,
  sum(fod) AS uv_ct, sum(CASE WHEN coalesce(last_page_id, '') = '' THEN 1 ELSE 0 END) AS sv_ct,
  count(*) AS pv_ct, sum(coalesce(try_cast(value->>'$.page.during_time' AS BIGINT), 0)) AS dur_sum
FROM flagged WHERE NOT late GROUP BY ALL
"""

FILTER_PAGES = _with(_LOGS) + """
SELECT topic_partition, topic_offset, mid, page_id, ts FROM pages WHERE page_id IN ('home', 'good_detail')
"""

PAGE_VISITORS_WINDOW = _with(_LOGS) + """
, visits AS (
  SELECT *, CASE WHEN mid IS NOT NULL AND row_number() OVER (PARTITION BY mid, page_id, day
            ORDER BY ts, arrived_at, topic_partition, topic_offset) = 1 THEN 1 ELSE 0 END AS first_visit
  FROM pages_late WHERE page_id IN ('home', 'good_detail'))
SELECT strftime(epoch_ms(ws), '%Y-%m-%d %H:%M:%S') AS stt, strftime(epoch_ms(ws + 5000), '%Y-%m-%d %H:%M:%S') AS edt,
  count(*) FILTER (WHERE page_id = 'home') AS home_uv_ct,
  count(*) FILTER (WHERE page_id = 'good_detail') AS good_detail_uv_ct
FROM visits WHERE first_visit = 1 AND NOT late GROUP BY ws
"""

_LOGINS = """
logins AS (
  SELECT * FROM pages_late WHERE uid IS NOT NULL AND (last_page_id IS NULL OR last_page_id = 'login')),
login_days AS (
  SELECT uid, day, lag(day) OVER (PARTITION BY uid ORDER BY day) AS prev_day
  FROM (SELECT DISTINCT uid, day FROM logins)),
login_flags AS (
  SELECT l.*, CASE WHEN row_number() OVER (PARTITION BY l.uid, l.day
                   ORDER BY ts, arrived_at, topic_partition, topic_offset) = 1 THEN 1 ELSE 0 END AS fod,
    coalesce(CAST(l.day - d.prev_day >= 8 AS INTEGER), 0) AS gap_back
  FROM logins l JOIN login_days d USING (uid, day))
"""

FILTER_LOGINS = _with(_LOGS, _LOGINS) + "SELECT topic_partition, topic_offset, uid, last_page_id, ts FROM logins"

RETURNING_USER = _with(_LOGS, _LOGINS) + """
SELECT topic_partition, topic_offset, uid, day, fod AS first_of_day,
  CASE WHEN fod = 1 THEN gap_back ELSE 0 END AS is_back FROM login_flags
"""

LOGIN_WINDOW = _with(_LOGS, _LOGINS) + """
SELECT strftime(epoch_ms(ws), '%Y-%m-%d %H:%M:%S') AS stt, strftime(epoch_ms(ws + 5000), '%Y-%m-%d %H:%M:%S') AS edt,
  sum(gap_back) AS back_ct, count(*) AS uu_ct
FROM login_flags WHERE fod = 1 AND NOT late GROUP BY ws
"""

FILTER_SEARCHES = _with(_LOGS) + """
SELECT topic_partition, topic_offset, value->>'$.page.item' AS keyword, ts FROM pages
WHERE last_page_id IN ('search', 'home') AND value->>'$.page.item_type' = 'keyword'
  AND value->>'$.page.item' IS NOT NULL
"""

READ_CHANGE_FEED_KEYS = _with(_FEED) + """
SELECT topic_partition, topic_offset, database, table_name, type, ts FROM feed
"""

CLEAN_CHANGES_KEYS = _with(_FEED) + """
SELECT topic_partition, topic_offset, table_name, op AS type, ts FROM live
"""

STATUS_TRANSITION = _with(_FEED) + """
SELECT topic_partition, topic_offset, data->>'id' AS order_id, old->>'order_status' AS old_status,
  data->>'order_status' AS new_status, ts
FROM live WHERE table_name = 'order_info' AND op = 'update'
  AND old->>'order_status' IS NOT NULL AND data->>'order_status' IN ('1003', '1005', '1006')
"""

COLUMN_CHANGED = _with(_FEED) + """
SELECT topic_partition, topic_offset, data->>'id' AS id, data->>'order_id' AS order_id,
  data->>'callback_time' AS callback_time, old->>'callback_time' IS NULL AS old_was_null, ts
FROM live WHERE table_name = 'payment_info' AND op = 'update' AND list_contains(json_keys(old), 'callback_time')
"""

LOOKUP_INNER_JOIN = _with(_FEED) + """
SELECT topic_partition, topic_offset, data->>'id' AS id, data->>'refund_reason_type' AS refund_reason_type,
  d.dic_name AS reason_name
FROM live JOIN base_dic d ON data->>'refund_reason_type' = d.dic_code
WHERE table_name = 'order_refund_info' AND raw_type = 'insert'
"""

LOOKUP_LEFT_JOIN = _with(_FEED) + """
SELECT topic_partition, topic_offset, data->>'id' AS id, data->>'source_type' AS source_type,
  d.dic_name AS source_type_name
FROM live LEFT JOIN base_dic d ON data->>'source_type' = d.dic_code
WHERE table_name = 'cart_info' AND raw_type = 'insert'
"""

STREAM_INNER_JOIN = _with(_FEED) + """
SELECT l.topic_partition, l.topic_offset, o.topic_partition AS order_partition, o.topic_offset AS order_offset,
  l.data->>'id' AS detail_id, l.data->>'order_id' AS order_id, o.data->>'user_id' AS user_id,
  o.data->>'province_id' AS province_id
FROM live l JOIN live o ON l.data->>'order_id' = o.data->>'id' AND abs(l.ts - o.ts) <= 5
WHERE l.table_name = 'order_detail' AND l.raw_type = 'insert' AND o.table_name = 'order_info' AND o.raw_type = 'insert'
"""

STREAM_LEFT_JOIN = _with(_FEED) + """
, l AS (SELECT * FROM live WHERE table_name = 'order_detail' AND raw_type = 'insert'),
  a AS (SELECT * FROM live WHERE table_name = 'order_detail_activity' AND raw_type = 'insert')
SELECT l.topic_partition, l.topic_offset, l.data->>'id' AS detail_id, a.data->>'activity_id' AS activity_id,
  a.data->>'activity_rule_id' AS activity_rule_id
FROM l LEFT JOIN a ON a.data->>'order_detail_id' = l.data->>'id' AND abs(l.ts - a.ts) <= 5
"""

CART_ADD = _with(_FEED) + """
, carts AS (
  SELECT *, try_cast(data->>'sku_num' AS INTEGER) AS n_new, try_cast(old->>'sku_num' AS INTEGER) AS n_old
  FROM feed WHERE database = 'shop_oltp' AND table_name = 'cart_info' AND type IN ('insert', 'update')),
added AS (
  SELECT *, CASE WHEN type = 'insert' THEN n_new
                 WHEN list_contains(coalesce(json_keys(old), []), 'sku_num') AND n_new > n_old THEN n_new - n_old END AS sku_num
  FROM carts)
SELECT topic_partition, topic_offset, data->>'id' AS id, data->>'user_id' AS user_id, data->>'sku_id' AS sku_id,
  data->>'source_id' AS source_id, data->>'source_type' AS source_type_code, d.dic_name AS source_type_name,
  sku_num, ts
FROM added LEFT JOIN base_dic d ON data->>'source_type' = d.dic_code WHERE sku_num IS NOT NULL
"""

ORDER_DETAIL = _with(_FEED, _ORDER_DETAIL) + """
SELECT * EXCLUDE (arrived_at, topic_partition, topic_offset) FROM order_detail
"""

ORDER_MEASURES = _with(_FEED, _ORDER_DETAIL) + """
SELECT id, order_id, sku_id, province_id, split_original_amount AS original_amount,
  coalesce(split_activity_amount, 0) AS activity_amount, coalesce(split_coupon_amount, 0) AS coupon_amount,
  split_total_amount AS order_amount, ts * 1000 AS ts_ms
FROM order_detail
"""

WINDOW_EXACT_DISTINCT = _with(_FEED, _ORDER_DETAIL) + """
SELECT strftime(epoch_ms(CAST(floor(ts / 5) * 5000 AS BIGINT)), '%Y-%m-%d %H:%M:%S') AS stt,
  strftime(epoch_ms(CAST(floor(ts / 5) * 5000 AS BIGINT) + 5000), '%Y-%m-%d %H:%M:%S') AS edt,
  province_id, count(DISTINCT order_id) AS order_count
FROM order_detail GROUP BY ALL
"""

_SKU_WINDOWS = """
details_wm AS (
  SELECT *, CAST(floor(ts / 5) * 5000 AS BIGINT) AS ws,
    max(ts * 1000) OVER (ORDER BY arrived_at, topic_partition, topic_offset
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm
  FROM order_detail),
kept AS (SELECT * FROM details_wm WHERE NOT coalesce(ws + 5000 <= wm, false)),
sku_agg AS (
  SELECT ws, sku_id, sum(split_original_amount) AS original_amount,
    sum(coalesce(split_activity_amount, 0)) AS activity_amount,
    sum(coalesce(split_coupon_amount, 0)) AS coupon_amount, sum(split_total_amount) AS order_amount
  FROM kept GROUP BY ws, sku_id),
sku_full AS (
  SELECT a.*, sku.data->>'sku_name' AS sku_name, sku.data->>'spu_id' AS spu_id, sku.data->>'tm_id' AS tm_id,
    sku.data->>'category3_id' AS category3_id
  FROM sku_agg a LEFT JOIN cat sku ON sku.table_name = 'sku_info' AND sku.id = a.sku_id
    AND sku.valid_from <= (a.ws + 5000) / 1000 AND (sku.valid_to IS NULL OR (a.ws + 5000) / 1000 < sku.valid_to)),
sku_named AS (
  SELECT s.*, spu.data->>'spu_name' AS spu_name, tm.data->>'tm_name' AS trademark_name,
    c3.data->>'name' AS category3_name, c3.data->>'category2_id' AS category2_id
  FROM sku_full s
  LEFT JOIN cat spu ON spu.table_name = 'spu_info' AND spu.id = s.spu_id
    AND spu.valid_from <= (s.ws + 5000) / 1000 AND (spu.valid_to IS NULL OR (s.ws + 5000) / 1000 < spu.valid_to)
  LEFT JOIN cat tm ON tm.table_name = 'base_trademark' AND tm.id = s.tm_id
    AND tm.valid_from <= (s.ws + 5000) / 1000 AND (tm.valid_to IS NULL OR (s.ws + 5000) / 1000 < tm.valid_to)
  LEFT JOIN cat c3 ON c3.table_name = 'base_category3' AND c3.id = s.category3_id
    AND c3.valid_from <= (s.ws + 5000) / 1000 AND (c3.valid_to IS NULL OR (s.ws + 5000) / 1000 < c3.valid_to)),
sku_c2 AS (
  SELECT s.*, c2.data->>'name' AS category2_name, c2.data->>'category1_id' AS category1_id
  FROM sku_named s LEFT JOIN cat c2 ON c2.table_name = 'base_category2' AND c2.id = s.category2_id
    AND c2.valid_from <= (s.ws + 5000) / 1000 AND (c2.valid_to IS NULL OR (s.ws + 5000) / 1000 < c2.valid_to)),
sku_windows AS (
  SELECT strftime(epoch_ms(s.ws), '%Y-%m-%d %H:%M:%S') AS stt,
    strftime(epoch_ms(s.ws + 5000), '%Y-%m-%d %H:%M:%S') AS edt,
    s.tm_id AS trademark_id, s.trademark_name, s.category1_id, c1.data->>'name' AS category1_name,
    s.category2_id, s.category2_name, s.category3_id, s.category3_name, s.sku_id, s.sku_name, s.spu_id,
    s.spu_name, s.original_amount, s.activity_amount, s.coupon_amount, s.order_amount
  FROM sku_c2 s LEFT JOIN cat c1 ON c1.table_name = 'base_category1' AND c1.id = s.category1_id
    AND c1.valid_from <= (s.ws + 5000) / 1000 AND (c1.valid_to IS NULL OR (s.ws + 5000) / 1000 < c1.valid_to))
"""

SKU_ORDER_WINDOW = _with(_FEED, _ORDER_DETAIL, _CATALOGUE, _SKU_WINDOWS) + "SELECT * FROM sku_windows"

GMV_BY_TRADEMARK_20261111 = _with(_FEED, _ORDER_DETAIL, _CATALOGUE, _SKU_WINDOWS) + """
SELECT trademark_name, sum(order_amount) AS amount FROM sku_windows
WHERE CAST(substr(stt, 1, 10) AS DATE) = DATE '2026-11-11' GROUP BY trademark_name
"""

PROVINCE_ORDER_WINDOW = _with(_FEED, _ORDER_DETAIL, _CATALOGUE) + """
, details_wm AS (
  SELECT *, CAST(floor(ts / 5) * 5000 AS BIGINT) AS ws,
    max(ts * 1000) OVER (ORDER BY arrived_at, topic_partition, topic_offset
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm
  FROM order_detail),
agg AS (
  SELECT ws, province_id, count(DISTINCT order_id) AS order_count, sum(split_total_amount) AS order_amount
  FROM details_wm WHERE NOT coalesce(ws + 5000 <= wm, false) GROUP BY ws, province_id)
SELECT strftime(epoch_ms(ws), '%Y-%m-%d %H:%M:%S') AS stt, strftime(epoch_ms(ws + 5000), '%Y-%m-%d %H:%M:%S') AS edt,
  a.province_id, p.data->>'name' AS province_name, a.order_count, a.order_amount
FROM agg a LEFT JOIN cat p ON p.table_name = 'base_province' AND p.id = a.province_id
  AND p.valid_from <= (a.ws + 5000) / 1000 AND (p.valid_to IS NULL OR (a.ws + 5000) / 1000 < p.valid_to)
"""

ENRICH_DIMENSION = _with(_FEED, _CATALOGUE) + """
SELECT l.topic_partition, l.topic_offset, l.data->>'id' AS order_id, l.data->>'province_id' AS province_id,
  p.data->>'name' AS province_name
FROM live l LEFT JOIN cat p ON p.table_name = 'base_province' AND p.id = l.data->>'province_id'
  AND p.valid_from <= l.ts AND (p.valid_to IS NULL OR l.ts < p.valid_to)
WHERE l.table_name = 'order_info' AND l.raw_type = 'insert'
"""

_RULES = """
rule_events AS (
  SELECT event_pos, event_time, value->>'$.op' AS op,
    CASE WHEN value->>'$.op' = 'd' THEN json_extract(value, '$.before') ELSE json_extract(value, '$.after') END AS r
  FROM rule_changes WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
rule_rows AS (
  SELECT DISTINCT event_pos, event_time, op, r->>'source_table' AS source_table, r->>'source_type' AS source_type,
    r->>'sink_table' AS sink_table, r->>'sink_type' AS sink_type, r->>'sink_columns' AS sink_columns,
    r->>'sink_pk' AS sink_pk, r->>'sink_extend' AS sink_extend
  FROM rule_events),
rule_spans AS (
  SELECT *, event_time AS valid_from,
    lead(event_time) OVER (PARTITION BY source_table, source_type, sink_table ORDER BY event_time, event_pos) AS valid_to
  FROM rule_rows)
"""

CURRENT_RULES = _with(_RULES) + """
SELECT source_table, source_type, sink_table, sink_type, sink_columns, sink_pk, sink_extend
FROM rule_spans WHERE valid_to IS NULL AND op <> 'd'
"""

ROUTE_FACTS_KEYS = _with(_FEED, _RULES) + """
SELECT c.topic_partition, c.topic_offset, r.sink_table, c.ts
FROM live c JOIN rule_spans r ON r.op <> 'd' AND r.sink_type = 'dwd' AND r.source_table = c.table_name
  AND r.source_type = c.op AND r.valid_from <= c.arrived_at AND (r.valid_to IS NULL OR c.arrived_at < r.valid_to)
WHERE r.sink_extend IS NULL
   OR ((r.sink_extend::JSON->>'$.data.coupon_status') IS NOT DISTINCT FROM (c.data->>'coupon_status')
       AND (r.sink_extend::JSON->>'$.old.coupon_status') IS NOT DISTINCT FROM (c.old->>'coupon_status'))
"""

ROUTE_DIMENSIONS_KEYS = _with(_FEED, _RULES) + """
SELECT c.topic_partition, c.topic_offset, r.sink_table, c.ts
FROM live c JOIN rule_spans r ON r.op <> 'd' AND r.sink_type = 'dim' AND r.source_type = 'ALL'
  AND r.source_table = c.table_name AND r.valid_from <= c.arrived_at
  AND (r.valid_to IS NULL OR c.arrived_at < r.valid_to)
"""

REGISTER_WINDOW = _with(_FEED) + """
, signups AS (
  SELECT *, CASE WHEN regexp_full_match(data->>'create_time', '-?[0-9]+') THEN try_cast(data->>'create_time' AS BIGINT)
                 ELSE epoch_ms(try_strptime(data->>'create_time', '%Y-%m-%d %H:%M:%S')) END AS event_ms
  FROM live WHERE table_name = 'user_info' AND raw_type = 'insert'),
marked AS (
  SELECT *, CAST(floor(event_ms / 5000) * 5000 AS BIGINT) AS ws,
    max(event_ms) OVER (ORDER BY arrived_at, topic_partition, topic_offset
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm
  FROM signups WHERE event_ms IS NOT NULL)
SELECT strftime(epoch_ms(ws), '%Y-%m-%d %H:%M:%S') AS stt, strftime(epoch_ms(ws + 5000), '%Y-%m-%d %H:%M:%S') AS edt,
  count(*) AS register_ct
FROM marked WHERE NOT coalesce(ws + 5000 <= wm, false) GROUP BY ws
"""

DELTA_VERSIONS = _with(_FEED) + """
, v AS (
  SELECT data->>'id' AS cart_id,
    CAST(try_cast(data->>'cart_price' AS DECIMAL(16,2)) * try_cast(data->>'sku_num' AS DECIMAL(20,2)) AS DECIMAL(38,2)) AS amount,
    row_number() OVER (PARTITION BY data->>'id' ORDER BY ts, arrived_at, topic_partition, topic_offset) AS version
  FROM live WHERE table_name = 'cart_info' AND op IN ('insert', 'update'))
SELECT cart_id, CAST(version AS INTEGER) AS version,
  CAST(coalesce(amount, 0) - coalesce(lag(amount) OVER (PARTITION BY cart_id ORDER BY version), 0) AS DECIMAL(38,2)) AS delta
FROM v
"""

_PAYS = """
pays AS (
  SELECT data->>'id' AS p_id, data->>'order_id' AS p_order, data->>'payment_type' AS payment_type_code,
    data->>'callback_time' AS callback_time, ts AS p_ts, arrived_at, topic_partition, topic_offset
  FROM live WHERE table_name = 'payment_info' AND raw_type = 'insert'
  QUALIFY row_number() OVER (PARTITION BY data->>'id', data->>'order_id', data->>'payment_type',
                                          data->>'callback_time', ts
                             ORDER BY arrived_at, topic_partition, topic_offset) = 1),
pay_detail AS (
  SELECT d.id AS order_detail_id, d.order_id, d.user_id, d.sku_id, d.sku_name, d.province_id, d.activity_id,
    d.activity_rule_id, d.coupon_id, p.payment_type_code, b.dic_name AS payment_type_name, p.callback_time,
    d.source_id, d.source_type AS source_type_code, d.source_type_name, d.sku_num, d.split_original_amount,
    d.split_activity_amount, d.split_coupon_amount, d.split_total_amount AS split_payment_amount, p.p_ts AS ts,
    p.arrived_at, p.topic_partition, p.topic_offset
  FROM order_detail d JOIN pays p ON d.order_id = p.p_order AND abs(p.p_ts - d.ts) <= 1820
  JOIN base_dic b ON p.payment_type_code = b.dic_code),
pay_flags AS (
  SELECT *, CAST(epoch_ms(ts * 1000) AS DATE) AS day,
    CASE WHEN user_id IS NOT NULL AND row_number() OVER (PARTITION BY user_id
         ORDER BY ts, arrived_at, topic_partition, topic_offset, order_detail_id) = 1 THEN 1 ELSE 0 END AS first_ever
  FROM pay_detail)
"""

EXTRACT_ENTITY = _with(_FEED, _ORDER_DETAIL) + """
SELECT topic_partition, topic_offset, id, order_id, sku_id, sku_name, create_time, source_id, source_type,
  sku_num, order_price, split_total_amount, split_activity_amount, split_coupon_amount, ts
FROM lines
"""

CANCEL_DETAIL = _with(_FEED, _ORDER_DETAIL) + """
, cancels AS (
  SELECT DISTINCT data->>'id' AS x_order, data->>'user_id' AS x_user_id, data->>'province_id' AS x_province_id,
    data->>'operate_time' AS cancel_time, ts AS x_ts
  FROM live WHERE table_name = 'order_info' AND raw_type = 'update'
    AND old->>'order_status' IS NOT NULL AND data->>'order_status' = '1003')
SELECT d.id, d.order_id, c.x_user_id AS user_id, d.sku_id, d.sku_name, c.x_province_id AS province_id,
  d.activity_id, d.activity_rule_id, d.coupon_id,
  strftime(try_strptime(c.cancel_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS date_id, c.cancel_time, d.source_id,
  d.source_type AS source_type_code, d.source_type_name, d.sku_num, d.split_original_amount,
  d.split_activity_amount, d.split_coupon_amount, d.split_total_amount, c.x_ts AS ts
FROM order_detail d JOIN cancels c ON d.order_id = c.x_order AND abs(c.x_ts - d.ts) <= 1810
"""

PAY_DETAIL = _with(_FEED, _ORDER_DETAIL, _PAYS) + """
SELECT * EXCLUDE (arrived_at, topic_partition, topic_offset) FROM pay_detail
"""

FIRST_EVER = _with(_FEED, _ORDER_DETAIL, _PAYS) + """
SELECT order_detail_id, user_id, ts, first_ever FROM pay_flags
"""

PAYING_USERS_WINDOW = _with(_FEED, _ORDER_DETAIL, _PAYS) + """
, flagged AS (
  SELECT *, CASE WHEN user_id IS NOT NULL AND row_number() OVER (PARTITION BY user_id, day
            ORDER BY ts, arrived_at, topic_partition, topic_offset, order_detail_id) = 1 THEN 1 ELSE 0 END AS fod,
    CAST(floor(ts / 5) * 5000 AS BIGINT) AS ws,
    max(ts * 1000) OVER (ORDER BY arrived_at, topic_partition, topic_offset, order_detail_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm
  FROM pay_flags)
SELECT strftime(epoch_ms(ws), '%Y-%m-%d %H:%M:%S') AS stt, strftime(epoch_ms(ws + 5000), '%Y-%m-%d %H:%M:%S') AS edt,
  count(*) AS payment_suc_unique_user_count, sum(first_ever) AS payment_suc_new_user_count
FROM flagged WHERE fod = 1 AND NOT coalesce(ws + 5000 <= wm, false) GROUP BY ws
"""

CART_USERS_WINDOW = _with(_FEED) + """
, carts AS (
  SELECT *, try_cast(data->>'sku_num' AS INTEGER) AS n_new, try_cast(old->>'sku_num' AS INTEGER) AS n_old
  FROM feed WHERE database = 'shop_oltp' AND table_name = 'cart_info' AND type IN ('insert', 'update')),
adds AS (
  SELECT *, data->>'user_id' AS user_id, CAST(epoch_ms(ts * 1000) AS DATE) AS day
  FROM carts
  WHERE CASE WHEN type = 'insert' THEN n_new
             WHEN list_contains(coalesce(json_keys(old), []), 'sku_num') AND n_new > n_old THEN n_new - n_old END
        IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN user_id IS NOT NULL AND row_number() OVER (PARTITION BY user_id, day
            ORDER BY ts, arrived_at, topic_partition, topic_offset) = 1 THEN 1 ELSE 0 END AS fod,
    CAST(floor(ts / 5) * 5000 AS BIGINT) AS ws,
    max(ts * 1000) OVER (ORDER BY arrived_at, topic_partition, topic_offset
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm
  FROM adds)
SELECT strftime(epoch_ms(ws), '%Y-%m-%d %H:%M:%S') AS stt, strftime(epoch_ms(ws + 5000), '%Y-%m-%d %H:%M:%S') AS edt,
  count(*) AS cart_add_uu_ct
FROM flagged WHERE fod = 1 AND NOT coalesce(ws + 5000 <= wm, false) GROUP BY ws
"""

ORDER_REFUND = _with(_FEED) + """
, refunds AS (
  SELECT DISTINCT data->>'id' AS id, data->>'user_id' AS user_id, data->>'order_id' AS order_id,
    data->>'sku_id' AS sku_id, data->>'create_time' AS create_time, data->>'refund_type' AS refund_type_code,
    data->>'refund_reason_type' AS refund_reason_type_code, data->>'refund_reason_txt' AS refund_reason_txt,
    try_cast(data->>'refund_num' AS INTEGER) AS refund_num,
    try_cast(data->>'refund_amount' AS DECIMAL(16,2)) AS refund_amount, ts
  FROM live WHERE table_name = 'order_refund_info' AND raw_type = 'insert'),
ups AS (
  SELECT DISTINCT data->>'id' AS u_order, data->>'province_id' AS province_id, ts AS u_ts
  FROM live WHERE table_name = 'order_info' AND raw_type = 'update'
    AND old->>'order_status' IS NOT NULL AND data->>'order_status' = '1005')
SELECT r.id, r.user_id, r.order_id, r.sku_id, u.province_id,
  strftime(try_strptime(r.create_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS date_id, r.create_time,
  r.refund_type_code, t.dic_name AS refund_type_name, r.refund_reason_type_code,
  rr.dic_name AS refund_reason_type_name, r.refund_reason_txt, r.refund_num, r.refund_amount, r.ts
FROM refunds r JOIN ups u ON r.order_id = u.u_order AND abs(r.ts - u.u_ts) <= 5
JOIN base_dic t ON r.refund_type_code = t.dic_code
JOIN base_dic rr ON r.refund_reason_type_code = rr.dic_code
"""

REFUND_PAYMENT = _with(_FEED) + """
, p AS (
  SELECT DISTINCT raw_type, ts, CAST(data AS VARCHAR) AS img, data->>'id' AS id, data->>'order_id' AS order_id,
    data->>'sku_id' AS sku_id, data->>'payment_type' AS payment_type_code, data->>'callback_time' AS callback_time,
    try_cast(data->>'total_amount' AS DECIMAL(16,2)) AS refund_amount
  FROM live WHERE table_name = 'refund_payment'),
r AS (
  SELECT DISTINCT raw_type, ts, CAST(data AS VARCHAR) AS img, data->>'order_id' AS r_order,
    data->>'sku_id' AS r_sku, data->>'user_id' AS r_user_id, try_cast(data->>'refund_num' AS INTEGER) AS refund_num
  FROM live WHERE table_name = 'order_refund_info'),
o AS (
  SELECT DISTINCT ts, CAST(data AS VARCHAR) AS img, CAST(old AS VARCHAR) AS oimg, data->>'id' AS x_order,
    data->>'province_id' AS province_id
  FROM live WHERE table_name = 'order_info' AND raw_type = 'update'
    AND old->>'order_status' IS NOT NULL AND data->>'order_status' = '1006')
SELECT p.id, r.r_user_id AS user_id, p.order_id, p.sku_id, o.province_id, p.payment_type_code,
  b.dic_name AS payment_type_name, strftime(try_strptime(p.callback_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d') AS date_id,
  p.callback_time, r.refund_num, p.refund_amount, p.ts
FROM p JOIN base_dic b ON p.payment_type_code = b.dic_code
JOIN r ON p.order_id = r.r_order AND p.sku_id = r.r_sku
JOIN o ON p.order_id = o.x_order
"""

READ_RULE_CHANGES = """
SELECT event_pos, value->>'$.op' AS op,
  (CASE WHEN value->>'$.op' = 'd' THEN json_extract(value, '$.before') ELSE json_extract(value, '$.after') END)->>'source_table' AS source_table,
  (CASE WHEN value->>'$.op' = 'd' THEN json_extract(value, '$.before') ELSE json_extract(value, '$.after') END)->>'source_type' AS source_type,
  (CASE WHEN value->>'$.op' = 'd' THEN json_extract(value, '$.before') ELSE json_extract(value, '$.after') END)->>'sink_table' AS sink_table,
  (CASE WHEN value->>'$.op' = 'd' THEN json_extract(value, '$.before') ELSE json_extract(value, '$.after') END)->>'sink_type' AS sink_type,
  (CASE WHEN value->>'$.op' = 'd' THEN json_extract(value, '$.before') ELSE json_extract(value, '$.after') END)->>'sink_columns' AS sink_columns,
  (CASE WHEN value->>'$.op' = 'd' THEN json_extract(value, '$.before') ELSE json_extract(value, '$.after') END)->>'sink_pk' AS sink_pk,
  (CASE WHEN value->>'$.op' = 'd' THEN json_extract(value, '$.before') ELSE json_extract(value, '$.after') END)->>'sink_extend' AS sink_extend,
  CAST(value->>'$.ts_ms' AS BIGINT) AS ts_ms
FROM rule_changes WHERE json_valid(value) AND json_type(value) = 'OBJECT'
"""

READ_RAW_TOPIC = """
SELECT topic_partition, topic_offset, arrived_at, value FROM app_log WHERE value IS NOT NULL
"""

READ_JDBC_SNAPSHOT = "SELECT dic_code, dic_name, parent_code FROM base_dic"

ENRICH_PRODUCT = _with(_FEED, _CATALOGUE) + """
, cur AS (SELECT table_name, id, data FROM cat WHERE valid_to IS NULL),
sku AS (SELECT id AS sku_id, data->>'sku_name' AS sku_name, data->>'spu_id' AS spu_id, data->>'tm_id' AS tm_id,
               data->>'category3_id' AS category3_id FROM cur WHERE table_name = 'sku_info'),
c3 AS (SELECT id, data->>'name' AS category3_name, data->>'category2_id' AS category2_id FROM cur WHERE table_name = 'base_category3'),
c2 AS (SELECT id, data->>'name' AS category2_name, data->>'category1_id' AS category1_id FROM cur WHERE table_name = 'base_category2')
SELECT s.sku_id, s.sku_name, s.spu_id, spu.data->>'spu_name' AS spu_name, s.tm_id, tm.data->>'tm_name' AS tm_name,
  s.category3_id, c3.category3_name, c3.category2_id, c2.category2_name, c2.category1_id,
  c1.data->>'name' AS category1_name
FROM sku s
LEFT JOIN cur spu ON spu.table_name = 'spu_info' AND spu.id = s.spu_id
LEFT JOIN cur tm ON tm.table_name = 'base_trademark' AND tm.id = s.tm_id
LEFT JOIN c3 ON c3.id = s.category3_id
LEFT JOIN c2 ON c2.id = c3.category2_id
LEFT JOIN cur c1 ON c1.table_name = 'base_category1' AND c1.id = c2.category1_id
"""

def _at_edt(alias: str, table: str, key: str) -> str:
    return (f"LEFT JOIN cat {alias} ON {alias}.table_name = '{table}' AND {alias}.id = {key} "
            f"AND {alias}.valid_from <= (b.ws + 5000) / 1000 "
            f"AND ({alias}.valid_to IS NULL OR (b.ws + 5000) / 1000 < {alias}.valid_to)")


REFUND_WINDOW = _with(_FEED, _CATALOGUE) + """
, refunds AS (
  SELECT data->>'id' AS id, data->>'user_id' AS user_id, data->>'order_id' AS order_id, data->>'sku_id' AS sku_id,
    data->>'refund_type' AS refund_type_code, data->>'refund_reason_type' AS refund_reason_type_code, ts,
    arrived_at, topic_partition, topic_offset
  FROM live WHERE table_name = 'order_refund_info' AND raw_type = 'insert'
  QUALIFY row_number() OVER (PARTITION BY data->>'id', data->>'user_id', data->>'order_id', data->>'sku_id',
      data->>'create_time', data->>'refund_type', data->>'refund_reason_type', data->>'refund_reason_txt',
      try_cast(data->>'refund_num' AS INTEGER), try_cast(data->>'refund_amount' AS DECIMAL(16,2)), ts
    ORDER BY arrived_at, topic_partition, topic_offset) = 1),
ups AS (
  SELECT DISTINCT data->>'id' AS u_order, ts AS u_ts FROM live
  WHERE table_name = 'order_info' AND raw_type = 'update'
    AND old->>'order_status' IS NOT NULL AND data->>'order_status' = '1005'),
facts AS (
  SELECT r.* FROM refunds r
  WHERE EXISTS (SELECT 1 FROM ups u WHERE r.order_id = u.u_order AND abs(r.ts - u.u_ts) <= 5)
    AND r.refund_type_code IN (SELECT dic_code FROM base_dic)
    AND r.refund_reason_type_code IN (SELECT dic_code FROM base_dic)),
fact_rows AS (
  SELECT f.* FROM facts f JOIN ups u ON f.order_id = u.u_order AND abs(f.ts - u.u_ts) <= 5),
marked AS (
  SELECT *, CAST(floor(ts / 5) * 5000 AS BIGINT) AS ws,
    max(ts * 1000) OVER (ORDER BY arrived_at, topic_partition, topic_offset
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm
  FROM fact_rows),
b AS (SELECT DISTINCT ws, user_id, sku_id, order_id FROM marked WHERE NOT coalesce(ws + 5000 <= wm, false)),
attrs AS (
  SELECT b.ws, b.user_id, b.order_id, sku.data->>'tm_id' AS trademark_id, sku.data->>'category3_id' AS category3_id,
    c3.data->>'category2_id' AS category2_id, c2.data->>'category1_id' AS category1_id
  FROM b """ + _at_edt("sku", "sku_info", "b.sku_id") + """
  """ + _at_edt("c3", "base_category3", "sku.data->>'category3_id'") + """
  """ + _at_edt("c2", "base_category2", "c3.data->>'category2_id'") + """),
agg AS (
  SELECT ws, user_id, trademark_id, category3_id, category2_id, category1_id, count(DISTINCT order_id) AS refund_count
  FROM attrs GROUP BY ALL)
SELECT strftime(epoch_ms(b.ws), '%Y-%m-%d %H:%M:%S') AS stt, strftime(epoch_ms(b.ws + 5000), '%Y-%m-%d %H:%M:%S') AS edt,
  b.trademark_id, tm.data->>'tm_name' AS trademark_name, b.category1_id, c1.data->>'name' AS category1_name,
  b.category2_id, c2.data->>'name' AS category2_name, b.category3_id, c3.data->>'name' AS category3_name,
  b.user_id, b.refund_count
FROM agg b """ + _at_edt("tm", "base_trademark", "b.trademark_id") + """
""" + _at_edt("c1", "base_category1", "b.category1_id") + """
""" + _at_edt("c2", "base_category2", "b.category2_id") + """
""" + _at_edt("c3", "base_category3", "b.category3_id") + """
"""

# The named checks: query name -> SQL whose rows the query must return (on the listed columns).
CHECKS = {
    "drop_malformed_json": DROP_MALFORMED_JSON,
    "fix_new_visitor": FIX_NEW_VISITOR,
    "session_start": SESSION_START,
    "first_of_day": FIRST_OF_DAY,
    "event_time_watermark": EVENT_TIME_WATERMARK,
    "drop_late_rows": DROP_LATE_ROWS,
    "tumble_keyed": TUMBLE_KEYED,
    "tumble_global": TUMBLE_GLOBAL,
    "traffic_window": TRAFFIC_WINDOW,
    "filter_pages": FILTER_PAGES,
    "page_visitors_window": PAGE_VISITORS_WINDOW,
    "filter_logins": FILTER_LOGINS,
    "returning_user": RETURNING_USER,
    "login_window": LOGIN_WINDOW,
    "filter_searches": FILTER_SEARCHES,
    "status_transition": STATUS_TRANSITION,
    "column_changed": COLUMN_CHANGED,
    "lookup_inner_join": LOOKUP_INNER_JOIN,
    "lookup_left_join": LOOKUP_LEFT_JOIN,
    "stream_inner_join": STREAM_INNER_JOIN,
    "stream_left_join": STREAM_LEFT_JOIN,
    "cart_add": CART_ADD,
    "order_detail": ORDER_DETAIL,
    "order_measures": ORDER_MEASURES,
    "window_exact_distinct": WINDOW_EXACT_DISTINCT,
    "sku_order_window": SKU_ORDER_WINDOW,
    "province_order_window": PROVINCE_ORDER_WINDOW,
    "enrich_dimension": ENRICH_DIMENSION,
    "current_rules": CURRENT_RULES,
    "register_window": REGISTER_WINDOW,
    "delta_versions": DELTA_VERSIONS,
    "extract_entity": EXTRACT_ENTITY,
    "cancel_detail": CANCEL_DETAIL,
    "pay_detail": PAY_DETAIL,
    "first_ever": FIRST_EVER,
    "paying_users_window": PAYING_USERS_WINDOW,
    "cart_users_window": CART_USERS_WINDOW,
    "order_refund": ORDER_REFUND,
    "refund_payment": REFUND_PAYMENT,
    "read_rule_changes": READ_RULE_CHANGES,
    "read_raw_topic": READ_RAW_TOPIC,
    "read_jdbc_snapshot": READ_JDBC_SNAPSHOT,
    "enrich_product": ENRICH_PRODUCT,
    "refund_window": REFUND_WINDOW,
}

# Checks that cover only some columns of a query, by query name.
PARTIAL_CHECKS = {
    "read_change_feed": READ_CHANGE_FEED_KEYS,
    "clean_changes": CLEAN_CHANGES_KEYS,
    "route_facts": ROUTE_FACTS_KEYS,
    "route_dimensions": ROUTE_DIMENSIONS_KEYS,
}
