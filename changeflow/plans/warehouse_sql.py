"""SQL (DuckDB dialect) stating the row accounts of the nightly warehouse load, for tables whose key is ``id``."""

from changeflow.plans.changes_sql import FLAT_CTE

NIGHTLY_LOAD_SQL = "WITH " + FLAT_CTE + """
, changes AS (
  SELECT i.*, i.snap_image -> '$.id' AS key FROM ided i JOIN capture_tables c ON c.captured AND c.db = i.db AND c.tbl = i.tbl
  WHERE json_type(snap_image) = 'OBJECT' AND json_type(snap_image, '$.id') <> 'NULL'
), days AS (
  SELECT CAST(unnest(generate_series(DATE '2024-03-02', DATE '2024-03-09', INTERVAL 1 DAY)) AS DATE) AS day
), snapshots AS (
  SELECT day, db, tbl, CAST(key AS VARCHAR) AS key, snap_op <> 'DELETE' AS there, commit_ms >= epoch_ms(day::TIMESTAMP) AS today
  FROM days JOIN changes ON commit_ms < epoch_ms((day + 1)::TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY day, db, tbl, key ORDER BY file_seq DESC, pos DESC, "row" DESC, seq DESC) = 1
), pairs AS (
  SELECT d.*, coalesce(p.there, false) AS was FROM snapshots d
  LEFT JOIN snapshots p ON p.day = d.day - 1 AND p.db = d.db AND p.tbl = d.tbl AND p.key = d.key
)
SELECT c.db, c.tbl, days.day, count_if(was) AS rows_before, count_if(there AND NOT was) AS inserted,
       count_if(there AND was AND today) AS updated, count_if(was AND NOT there) AS deleted, count_if(there) AS rows_after
FROM capture_tables c CROSS JOIN days LEFT JOIN pairs ON pairs.day = days.day AND pairs.db = c.db AND pairs.tbl = c.tbl
WHERE c.captured AND days.day > DATE '2024-03-02' GROUP BY 1, 2, 3
"""
