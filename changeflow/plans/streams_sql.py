"""SQL (DuckDB dialect) stating the final results of the streaming jobs."""

from changeflow.plans.changes_sql import FLAT_CTE
from changeflow.plans.feeds_sql import DEVICES_CTE, EVENTS_CTE

STREAM_CHANGE_COUNTS_HOURLY_SQL = """
WITH o AS (
  SELECT DISTINCT seq, source.db AS db, source."table" AS tbl, source.ts_ms AS t, op
  FROM change_envelopes WHERE source IS NOT NULL
), m AS (
  SELECT *, t - t % 3600000 AS w,
         max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000 AS wm FROM o
)
SELECT db, tbl, make_timestamp(w * 1000), make_timestamp((w + 3600000) * 1000), count(*),
       count(*) FILTER (WHERE op = 'd')
FROM m WHERE wm IS NULL OR wm < w + 3600000 GROUP BY db, tbl, w
"""

STREAM_EVENT_TYPE_HOURLY_SQL = "WITH " + EVENTS_CTE + """
, m AS (SELECT *, start_ms - ((start_ms % 3600000) + 3600000) % 3600000 AS w,
               max(start_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000 AS wm
        FROM v)
SELECT type, make_timestamp(w * 1000), make_timestamp((w + 3600000) * 1000), count(*), sum(duration)
FROM m WHERE wm IS NULL OR wm < w + 3600000 GROUP BY type, w
"""

STREAM_HEARTBEAT_LAG_SQL = """
WITH h AS (
  SELECT DISTINCT seq, source.ts_ms AS t, ts_ms - source.ts_ms AS lag FROM change_envelopes
  WHERE source.db = 'ops' AND source."table" = 'heartbeat'
)
SELECT make_timestamp((t - t % 3600000) * 1000), count(*), max(lag), avg(lag) FROM h GROUP BY t - t % 3600000
"""

STREAM_DEVICE_MODEL_COUNTS_SQL = "WITH " + DEVICES_CTE + """
SELECT send_date, model_name, count(*) FROM p GROUP BY ALL
"""

STREAM_DEDUPE_ENVELOPES_SQL = "SELECT DISTINCT * FROM change_envelopes"

ORDER_TOTALS_BY_PACKAGE_SQL = "WITH " + FLAT_CTE + r"""
, latest AS (
  SELECT *, snap_image ->> '$.pay_amount' AS paid FROM ided
  WHERE db = 'shop' AND tbl = 'package_order' AND json_type(snap_image) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY snap_id ORDER BY file_seq DESC, pos DESC, "row" DESC, seq DESC) = 1
)
SELECT CAST(snap_image ->> '$.package_id' AS BIGINT) AS package_id, CAST(snap_image ->> '$.status' AS INT) AS status,
       count(*) AS orders,
       CAST(sum(CASE WHEN regexp_full_match(paid, '[0-9]+(\.[0-9]{1,2})?') THEN CAST(paid AS DECIMAL(38,2)) ELSE 0 END) AS DECIMAL(38,2)) AS amount
FROM latest WHERE snap_op <> 'DELETE' GROUP BY 1, 2
"""

STREAM_DEVICE_QUARANTINE_SQL = r"""
WITH split AS (
  SELECT *, regexp_replace(value, ',+$', '') AS kept FROM device_lines
)
SELECT line_id, file_name, line_no, value,
       CASE WHEN kept = '' AND value <> '' THEN 0 ELSE len(string_split(kept, ',')) END AS fields, 'too_few_fields' AS reason
FROM split WHERE len(string_split(kept, ',')) < 3
"""
