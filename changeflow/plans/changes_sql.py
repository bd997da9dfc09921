"""SQL (DuckDB dialect) stating the results of the change-log jobs, over views named like the tables.

Each constant states what one job returns, written plainly with window functions and
joins; tests run it in DuckDB and compare the Spark job's rows with it.
"""

# Flat changes: tombstones out, both labels, log coordinates, images and ids.
FLAT_CTE = r"""
env AS (
  SELECT e.seq, e.op, e.before, e.after, e.ts_ms, e.source IS NULL AS no_source,
         e.source.db AS db, e.source."table" AS tbl, e.source.file AS file,
         coalesce(e.source.snapshot IN ('true', 'last'), false) AS snap,
         TRY_CAST(NULLIF(regexp_extract(e.source.file, '\.([0-9]+)$', 1), '') AS BIGINT) AS file_seq,
         e.source.pos AS pos, e.source."row" AS "row", e.source.ts_ms AS commit_ms,
         CASE WHEN e.op IN ('c', 'r') THEN 'INSERT' WHEN e.op IN ('d', 't') THEN 'DELETE'
              ELSE 'UPDATE' END AS by_op
  FROM change_envelopes e
  WHERE NOT (e.op IS NULL AND e.before IS NULL AND e.after IS NULL)
), flat AS (
  SELECT *, CASE WHEN snap THEN 'SNAPSHOT' ELSE by_op END AS snap_op,
         CASE WHEN by_op = 'DELETE' THEN before ELSE after END AS op_image,
         CASE WHEN snap THEN after WHEN by_op = 'DELETE' THEN before ELSE after END AS snap_image
  FROM env
), ided AS (
  SELECT *,
         CASE WHEN json_type(op_image, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(op_image ->> '$.id' AS BIGINT) END AS op_id,
         CASE WHEN json_type(snap_image, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(snap_image ->> '$.id' AS BIGINT) END AS snap_id
  FROM flat
)
"""

FLATTEN_ALL_TABLES_SQL = "WITH " + FLAT_CTE + """
SELECT DISTINCT seq, db, tbl, snap_op AS _op, file_seq AS _file_seq, pos AS _pos, "row" AS _row,
       commit_ms, snap_id AS id, snap_image AS image
FROM ided WHERE NOT no_source AND snap_image IS NOT NULL
"""

RESUME_FROM_OFFSET_SQL = "WITH " + FLAT_CTE + """
SELECT DISTINCT seq, db, tbl, by_op AS _op, file_seq AS _file_seq, pos AS _pos, "row" AS _row, op_image AS image
FROM ided
WHERE NOT no_source AND NOT snap AND op_image IS NOT NULL
  AND (file_seq > 150 OR (file_seq = 150 AND pos >= 0))
"""

LATEST_CHANGE_PER_KEY_SQL = "WITH " + FLAT_CTE + """
SELECT db, tbl, op_id AS id, by_op AS _op, file_seq AS _file_seq, pos AS _pos, "row" AS _row,
       seq AS _sec, op_image AS image
FROM ided WHERE NOT no_source AND NOT snap AND op_image IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY db, tbl, op_id
                           ORDER BY file_seq DESC, pos DESC, "row" DESC, seq DESC) = 1
"""

POINT_IN_TIME_STATE_SQL = "WITH " + FLAT_CTE + """
, latest AS (
  SELECT * FROM ided
  WHERE NOT no_source AND db = 'shop' AND tbl = 'package_info' AND snap_image IS NOT NULL
    AND commit_ms <= 1709726400000
  QUALIFY row_number() OVER (PARTITION BY snap_id ORDER BY file_seq DESC, pos DESC, "row" DESC, seq DESC) = 1
)
SELECT snap_id AS id, snap_image AS image, commit_ms AS changed_ms FROM latest WHERE snap_op <> 'DELETE'
"""

DELTA_COMPACTION_SQL = "WITH " + FLAT_CTE + """
SELECT CAST(to_timestamp(commit_ms / 1000) AS DATE) AS day, db, tbl, op_id AS id, by_op AS _op,
       file_seq AS _file_seq, pos AS _pos, "row" AS _row, seq AS _sec, op_image AS image
FROM ided WHERE NOT no_source AND NOT snap AND op_image IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY db, tbl, op_id, CAST(to_timestamp(commit_ms / 1000) AS DATE)
                           ORDER BY file_seq DESC, pos DESC, "row" DESC, seq DESC) = 1
"""

QUARANTINE_SQL = r"""
WITH t AS (
  SELECT seq, source, op, before, after,
         CASE WHEN coalesce(source.snapshot IN ('true', 'last'), false) THEN after
              WHEN op IN ('d', 't') THEN before ELSE after END AS image
  FROM change_envelopes
), r AS (
  SELECT seq, CASE
      WHEN op IS NULL AND before IS NULL AND after IS NULL THEN 'tombstone'
      WHEN source IS NULL THEN 'no_source'
      WHEN image IS NULL THEN 'no_image'
      WHEN NOT json_valid(image) OR json_type(image) <> 'OBJECT' THEN 'bad_json'
      WHEN list_has_any(json_keys(image), ['_op', '_pos', '_sec']) THEN 'reserved_field'
      WHEN coalesce(json_type(image, '$.id') NOT IN ('UBIGINT', 'BIGINT'), true) THEN 'no_key'
    END AS reason,
    CASE WHEN source IS NOT NULL THEN source.db || '.' || source."table" END AS table_name
  FROM t
)
SELECT DISTINCT seq, reason, table_name FROM r WHERE reason IS NOT NULL
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT 'same_seq' AS kind, seq, count(*) AS copies, CAST(NULL AS BIGINT) AS spread_ms
FROM change_envelopes GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'resent', min(seq), count(*), max(ts_ms) - min(ts_ms)
FROM (SELECT DISTINCT seq, ts_ms, op, before, after, source.db AS d, source."table" AS t,
             source.file AS f, source.pos AS p, source."row" AS r
      FROM change_envelopes WHERE source IS NOT NULL)
GROUP BY op, before, after, d, t, f, p, r HAVING count(*) > 1
"""

CHANGE_VOLUME_SQL = """
SELECT db, tbl, op, make_timestamp((commit_ms - commit_ms % 3600000) * 1000) AS hour_start,
       count(*) AS n, sum(bytes) AS images_bytes
FROM (SELECT DISTINCT seq, source.db AS db, source."table" AS tbl, op, source.ts_ms AS commit_ms,
             coalesce(strlen(before), 0) + coalesce(strlen(after), 0) AS bytes
      FROM change_envelopes WHERE source IS NOT NULL)
GROUP BY ALL
"""

CAPTURE_LAG_STATS_SQL = """
WITH l AS (
  SELECT DISTINCT seq, source.db AS db, source."table" AS tbl, ts_ms - source.ts_ms AS lag
  FROM change_envelopes WHERE source IS NOT NULL AND ts_ms IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY db, tbl ORDER BY lag) AS rk,
         count(*) OVER (PARTITION BY db, tbl) AS n FROM l
)
SELECT db, tbl, n, min(lag), min(lag) FILTER (WHERE rk = (n * 50 + 99) // 100),
       min(lag) FILTER (WHERE rk = (n * 95 + 99) // 100), max(lag)
FROM r GROUP BY db, tbl, n
"""

ORDERED_CTE = r"""
o AS (
  SELECT DISTINCT seq, source.db AS db, source."table" AS tbl, op, before, after,
         TRY_CAST(NULLIF(regexp_extract(source.file, '\.([0-9]+)$', 1), '') AS BIGINT) AS file_seq,
         source.pos AS pos, source."row" AS "row", source.ts_ms AS commit_ms
  FROM change_envelopes
  WHERE source IS NOT NULL AND NOT coalesce(source.snapshot IN ('true', 'last'), false)
)
"""

OUT_OF_ORDER_SQL = "WITH " + ORDERED_CTE + """
, m AS (
  SELECT *, max((file_seq, pos, "row")) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mp,
         max(commit_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mt
  FROM o
)
SELECT seq, db, tbl, file_seq, pos, "row", mt - commit_ms AS behind_ms FROM m WHERE mp > (file_seq, pos, "row")
"""

_KEY = """coalesce(CASE WHEN json_type(after, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(after ->> '$.id' AS BIGINT) END,
                CASE WHEN json_type(before, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(before ->> '$.id' AS BIGINT) END)"""

HOT_KEYS_SQL = "WITH " + ORDERED_CTE + f"""
, k AS (SELECT db, tbl, {_KEY} AS id FROM o),
c AS (SELECT db, tbl, id, count(*) AS n FROM k WHERE id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY db, tbl ORDER BY n DESC, id) AS rk,
             sum(n) OVER (PARTITION BY db, tbl) AS total FROM c)
SELECT db, tbl, rk, id, n, n / total FROM r WHERE rk <= 20
"""

DELETED_KEYS_SQL = "WITH " + ORDERED_CTE + """
, d AS (
  SELECT db, tbl, CASE WHEN json_type(before, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(before ->> '$.id' AS BIGINT) END AS id,
         file_seq, pos, "row", seq, commit_ms
  FROM o WHERE op = 'd' AND before IS NOT NULL
), dk AS (
  SELECT db, tbl, id, count(DISTINCT (file_seq, pos, "row")) AS deletions,
         arg_max(commit_ms, (file_seq, pos, "row", seq)) AS last_delete_ms,
         max((file_seq, pos, "row", seq)) AS last_del
  FROM d GROUP BY ALL
), c AS (
  SELECT db, tbl, CASE WHEN json_type(after, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(after ->> '$.id' AS BIGINT) END AS id,
         max((file_seq, pos, "row", seq)) AS last_create
  FROM o WHERE op IN ('c', 'r') GROUP BY ALL
)
SELECT dk.db, dk.tbl, dk.id, deletions, last_delete_ms, coalesce(c.last_create > dk.last_del, false)
FROM dk LEFT JOIN c ON dk.db = c.db AND dk.tbl = c.tbl AND dk.id IS NOT DISTINCT FROM c.id
"""

LOG_FILE_COVERAGE_SQL = r"""
SELECT file, TRY_CAST(NULLIF(regexp_extract(file, '\.([0-9]+)$', 1), '') AS BIGINT), count(*), min(pos), max(pos),
       min(commit_ms), max(commit_ms), count(DISTINCT (db, tbl)), count(*) FILTER (WHERE snap)
FROM (SELECT DISTINCT seq, source.file AS file, source.db AS db, source."table" AS tbl, source.pos AS pos,
             source.ts_ms AS commit_ms, coalesce(source.snapshot IN ('true', 'last'), false) AS snap
      FROM change_envelopes WHERE source IS NOT NULL)
GROUP BY file
"""

RESUME_OFFSETS_SQL = r"""
WITH s AS (
  SELECT DISTINCT seq, source.db AS db, source."table" AS tbl, source.file AS file,
         TRY_CAST(NULLIF(regexp_extract(source.file, '\.([0-9]+)$', 1), '') AS BIGINT) AS fs,
         source.pos AS pos, source."row" AS "row"
  FROM change_envelopes WHERE source IS NOT NULL
)
SELECT db, tbl, arg_max(file, (fs, pos, "row", seq)), arg_max(pos, (fs, pos, "row", seq)),
       arg_max("row", (fs, pos, "row", seq)), arg_max(seq, (fs, pos, "row", seq)), count(*)
FROM s GROUP BY db, tbl
"""

ORDER_STATUS_TRANSITIONS_SQL = """
WITH u AS (
  SELECT DISTINCT ON (source.file, source.pos, source."row")
         TRY_CAST(before ->> '$.status' AS INTEGER) AS f, TRY_CAST(after ->> '$.status' AS INTEGER) AS t,
         CAST(after ->> '$.id' AS BIGINT) AS id
  FROM change_envelopes
  WHERE source IS NOT NULL AND source.db = 'shop' AND source."table" = 'package_order' AND op = 'u'
    AND before IS NOT NULL AND after IS NOT NULL
)
SELECT f, t, count(*), count(DISTINCT id) FROM u GROUP BY ALL
"""

PACKAGE_ORDER_DAILY_COUNTS_SQL = r"""
WITH c AS (
  SELECT DISTINCT ON (source.file, source.pos, source."row")
         CAST(to_timestamp(source.ts_ms / 1000) AS DATE) AS day,
         TRY_CAST(after ->> '$.package_id' AS BIGINT) AS package_id, after ->> '$.pay_amount' AS amt
  FROM change_envelopes
  WHERE source IS NOT NULL AND source.db = 'shop' AND source."table" = 'package_order' AND op = 'c'
    AND after IS NOT NULL
)
SELECT day, package_id, count(*),
       CAST(sum(CASE WHEN regexp_full_match(amt, '[0-9]+(\.[0-9]{0,2})?') THEN CAST(amt AS DECIMAL(18, 2)) END) AS DECIMAL(18, 2)),
       count(*) FILTER (WHERE amt IS NULL OR NOT regexp_full_match(amt, '[0-9]+(\.[0-9]{0,2})?'))
FROM c GROUP BY ALL
"""

SNAPSHOT_END_OFFSET_SQL = """
SELECT DISTINCT source.db, source."table", source.file, source.pos FROM change_envelopes
WHERE source.snapshot = 'last'
"""
