"""SQL (DuckDB dialect) stating the results of the row history jobs and of device retention."""

from changeflow.plans.changes_sql import FLAT_CTE

ORDERS_WITH_PACKAGE_AS_SOLD_SQL = "WITH " + FLAT_CTE + """
, once AS (
  SELECT * FROM ided WHERE NOT no_source AND db = 'shop' AND snap_image IS NOT NULL
    AND (tbl = 'package_info' OR (tbl = 'package_order' AND op = 'c' AND NOT snap))
  QUALIFY row_number() OVER (PARTITION BY tbl, file, pos, "row", snap_id ORDER BY seq) = 1
), orders AS (
  SELECT *, CAST(after ->> '$.package_id' AS BIGINT) AS package_id FROM once WHERE tbl = 'package_order'
), ranked AS (
  SELECT o.seq, o.snap_id AS order_id, o.package_id, o.after ->> '$.pay_amount' AS pay_amount, p.snap_op,
         p.snap_image ->> '$.name' AS package_name, p.snap_image ->> '$.cost' AS cost, p.commit_ms AS version_ms
  FROM orders o LEFT JOIN once p ON p.tbl = 'package_info' AND p.snap_id = o.package_id
    AND (p.file_seq, p.pos, p."row", p.seq) < (o.file_seq, o.pos, o."row", o.seq)
  QUALIFY row_number() OVER (PARTITION BY o.seq ORDER BY p.file_seq DESC NULLS LAST, p.pos DESC, p."row" DESC, p.seq DESC) = 1
)
SELECT seq, order_id, package_id, pay_amount, CASE WHEN snap_op <> 'DELETE' THEN package_name END AS package_name,
       CASE WHEN snap_op <> 'DELETE' THEN cost END AS cost, CASE WHEN snap_op <> 'DELETE' THEN version_ms END AS version_ms
FROM ranked
"""

ORDER_STATUS_DURATIONS_SQL = "WITH " + FLAT_CTE + """
, once AS (
  SELECT *, op_id AS id, by_op = 'DELETE' AS gone, CASE WHEN by_op <> 'DELETE' THEN CAST(op_image ->> '$.status' AS INT) END AS status
  FROM ided WHERE db = 'shop' AND tbl = 'package_order' AND op IS DISTINCT FROM 't' AND op_image IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY op_id, file, pos, "row" ORDER BY seq) = 1
), turns AS (
  SELECT * FROM once WINDOW log AS (PARTITION BY id ORDER BY file_seq, pos, "row", seq)
  QUALIFY row_number() OVER log = 1 OR gone <> lag(gone) OVER log OR status IS DISTINCT FROM lag(status) OVER log
), stays AS (
  SELECT *, lead(true) OVER log AS ended, lead(commit_ms) OVER log - commit_ms AS ms FROM turns
  WINDOW log AS (PARTITION BY id ORDER BY file_seq, pos, "row", seq)
)
SELECT status, count_if(ended) AS ended, count_if(ended IS NULL) AS open, avg(ms) AS avg_ms,
       quantile_disc(ms, 0.5) AS p50_ms, quantile_disc(ms, 0.95) AS p95_ms, max(ms) AS max_ms
FROM stays WHERE NOT gone AND NOT snap GROUP BY status
"""

LOST_CHANGES_SQL = "WITH " + FLAT_CTE + """
, once AS (
  SELECT *, CASE WHEN op = 'd' THEN before ELSE after END AS image, coalesce(op = 'd', false) AS gone,
         CAST(image ->> '$.id' AS BIGINT) AS id
  FROM ided WHERE NOT no_source AND op IS DISTINCT FROM 't' AND image IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY db, tbl, id, file, pos, "row" ORDER BY seq) = 1
), pairs AS (
  SELECT *, lag(seq) OVER log AS prev_seq, lag(gone) OVER log AS was_gone, lag(after) OVER log AS left_as FROM once
  WINDOW log AS (PARTITION BY db, tbl, id ORDER BY file_seq, pos, "row", seq)
), judged AS (
  SELECT *, CASE WHEN was_gone AND op IS DISTINCT FROM 'c' THEN 'create' WHEN NOT was_gone AND op = 'c' THEN 'delete'
    WHEN NOT was_gone AND len(list_filter(json_keys(before), lambda k:
           k <> 'update_time' AND list_contains(json_keys(left_as), k)
           AND CAST(before -> k AS VARCHAR) <> CAST(left_as -> k AS VARCHAR)
           AND NOT coalesce(TRY_CAST(CAST(before -> k AS VARCHAR) AS DOUBLE) = TRY_CAST(CAST(left_as -> k AS VARCHAR) AS DOUBLE), false)
         )) > 0 THEN 'update' END AS lost
  FROM pairs WHERE NOT snap AND op IS DISTINCT FROM 'r'
)
SELECT seq, db, tbl, id, lost, prev_seq FROM judged WHERE lost IS NOT NULL
"""

DEVICE_RETENTION_SQL = r"""
WITH fields AS (
  SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM device_lines
), days AS (
  SELECT DISTINCT lower(f[1]) AS device, CAST(TRY_STRPTIME(f[3], '%Y-%m-%d') AS DATE) AS day
  FROM fields WHERE len(f) >= 3 AND regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), dated AS (
  SELECT *, min(day) OVER (PARTITION BY device) AS first_day FROM days WHERE day IS NOT NULL
)
SELECT first_day, day, count(*) AS devices,
       count(*) / max(count(*)) FILTER (day = first_day) OVER (PARTITION BY first_day) AS share
FROM dated GROUP BY first_day, day
"""
