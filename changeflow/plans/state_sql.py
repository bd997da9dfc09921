"""SQL (DuckDB dialect) stating the results of the keyed-state, snapshot and capture jobs."""

from changeflow.plans.changes_sql import FLAT_CTE

# Columns the capture registry declares for the two shop tables, in order.
PACKAGE_COLUMNS = [
    ("id", "BIGINT"), ("code", "STRING"), ("name", "STRING"), ("channel", "STRING"), ("cost", "STRING"),
    ("description", "STRING"), ("month_num", "INT"), ("group_num", "INT"), ("reserve_order_show", "INT"),
    ("reserve_change_show", "INT"), ("reserve_alipay_show", "INT"), ("day_num", "INT"),
    ("package_title", "STRING"), ("storage_attribution", "INT"), ("auto_renew_price", "STRING"),
    ("create_time", "BIGINT"), ("update_time", "BIGINT"), ("platform", "INT"), ("auto_renew_type", "INT"),
    ("project_code", "STRING"), ("promo_tag", "STRING"),
]
ORDER_COLUMNS = [
    ("id", "BIGINT"), ("user_id", "BIGINT"), ("package_id", "BIGINT"), ("pay_amount", "STRING"),
    ("status", "INT"), ("pay_channel", "STRING"), ("create_time", "BIGINT"), ("update_time", "BIGINT"),
]
_DUCK = {"BIGINT": "BIGINT", "INT": "INTEGER"}


def _typed(image: str, columns) -> str:
    out = []
    for name, typ in columns:
        if typ == "STRING":
            out.append(f"{image} ->> '$.{name}' AS {name}")
        else:
            out.append(f"CASE WHEN json_type({image}, '$.{name}') IN ('UBIGINT', 'BIGINT') "
                       f"THEN TRY_CAST({image} ->> '$.{name}' AS {_DUCK[typ]}) END AS {name}")
    return ", ".join(out)


def _misfit(image: str, columns) -> str:
    checks = []
    for name, typ in columns:
        if typ != "STRING":
            checks.append(f"({image} ->> '$.{name}' IS NOT NULL AND (coalesce(json_type({image}, '$.{name}') "
                          f"NOT IN ('UBIGINT', 'BIGINT'), true) OR TRY_CAST({image} ->> '$.{name}' AS {_DUCK[typ]}) IS NULL))")
    return " OR ".join(checks)


_LATEST_PACKAGE = "WITH " + FLAT_CTE + """
, latest AS (
  SELECT * FROM ided WHERE NOT no_source AND db = 'shop' AND tbl = '{tbl}' AND snap_image IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snap_id ORDER BY file_seq DESC, pos DESC, "row" DESC, seq DESC) = 1
)
"""

TYPED_PACKAGE_STATE_SQL = _LATEST_PACKAGE.format(tbl="package_info") + \
    f"SELECT {_typed('snap_image', PACKAGE_COLUMNS)} FROM latest WHERE snap_op <> 'DELETE'"

INITIAL_SNAPSHOT_TABLE_SQL = "WITH " + FLAT_CTE + f"""
SELECT {_typed('after', PACKAGE_COLUMNS)} FROM ided
WHERE NOT no_source AND db = 'shop' AND tbl = 'package_info' AND snap AND after IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snap_id ORDER BY seq DESC) = 1
"""

PACKAGE_ORDERS_ENRICHED_SQL = "WITH " + FLAT_CTE + """
, cur AS (
  SELECT tbl, snap_id AS id, snap_image AS image, snap_op FROM ided
  WHERE NOT no_source AND db = 'shop' AND tbl IN ('package_info', 'package_order') AND snap_image IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tbl, snap_id ORDER BY file_seq DESC, pos DESC, "row" DESC, seq DESC) = 1
), o AS (SELECT * FROM cur WHERE tbl = 'package_order' AND snap_op <> 'DELETE'),
   p AS (SELECT * FROM cur WHERE tbl = 'package_info' AND snap_op <> 'DELETE')
SELECT o.id, TRY_CAST(o.image ->> '$.user_id' AS BIGINT), TRY_CAST(o.image ->> '$.package_id' AS BIGINT),
       TRY_CAST(o.image ->> '$.status' AS INTEGER), o.image ->> '$.pay_amount', p.image ->> '$.name',
       p.image ->> '$.channel'
FROM o LEFT JOIN p ON TRY_CAST(o.image ->> '$.package_id' AS BIGINT) = p.id
"""

TYPED_ORDER_CHANGES_SQL = "WITH " + FLAT_CTE + f"""
, t AS (
  SELECT DISTINCT seq, CASE WHEN snap THEN 'INSERT' ELSE by_op END AS _op, file_seq, pos, "row", snap_image AS image
  FROM ided WHERE NOT no_source AND db = 'shop' AND tbl = 'package_order'
)
SELECT seq, _op, file_seq, pos, "row", {_typed('image', ORDER_COLUMNS)} FROM t
WHERE image IS NOT NULL AND NOT ({_misfit('image', ORDER_COLUMNS)})
"""

KEY_HISTORY_SQL = "WITH " + FLAT_CTE + """
, c AS (
  SELECT * FROM ided WHERE NOT no_source AND db = 'shop' AND tbl = 'package_info' AND op_image IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY file_seq, pos, "row", op_id ORDER BY seq) = 1
), r AS (
  SELECT *, row_number() OVER (PARTITION BY op_id ORDER BY file_seq, pos, "row") AS version,
         lead(commit_ms) OVER (PARTITION BY op_id ORDER BY file_seq, pos, "row") AS valid_to,
         lead(by_op) OVER (PARTITION BY op_id ORDER BY file_seq, pos, "row") = 'DELETE' AS next_del
  FROM c
)
SELECT op_id, version, commit_ms, valid_to, coalesce(next_del, false), op_image FROM r WHERE by_op <> 'DELETE'
"""

DEDUPE_ENVELOPES_SQL = """
SELECT DISTINCT * FROM change_envelopes WHERE source IS NULL
UNION ALL
SELECT * FROM change_envelopes WHERE source IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY op, before, after, source.db, source."table", source.file, source.pos,
                                        source."row" ORDER BY seq) = 1
"""

_SNAP_VALUES = ["code", "name", "channel", "cost", "description", "month_num", "reserve_order_show",
                "reserve_change_show", "reserve_alipay_show", "package_title", "storage_attribution",
                "auto_renew_price", "create_time", "update_time", "platform", "auto_renew_type", "project_code"]


def _diff_list(a: str, b: str, cols, a_conv=None) -> str:
    a_conv = a_conv or {}
    parts = [f"CASE WHEN {a_conv.get(c, f'{a}.{c}')} IS DISTINCT FROM {b}.{c} THEN '{c}' END" for c in sorted(cols)]
    return f"list_filter([{', '.join(parts)}], lambda x: x IS NOT NULL)"


SNAPSHOT_PARTITION_DIFF_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM package_snapshot WHERE id IS NOT NULL),
o AS (SELECT id, count(*) AS n, any_value(d) AS r FROM d WHERE dt = '2024-03-01' GROUP BY id),
n AS (SELECT id, count(*) AS n, any_value(d) AS r FROM d WHERE dt = '2024-03-02' GROUP BY id),
j AS (SELECT coalesce(o.id, n.id) AS id, o.n AS on_, n.n AS nn, o.r AS orow, n.r AS nrow FROM o FULL JOIN n ON o.id = n.id),
c AS (SELECT id, CASE WHEN on_ IS NULL THEN 'added' WHEN nn IS NULL THEN 'removed'
                      WHEN on_ > 1 OR nn > 1 THEN 'ambiguous'
                      WHEN len({_diff_list('orow', 'nrow', _SNAP_VALUES)}) > 0 THEN 'changed' END AS change,
             {_diff_list('orow', 'nrow', _SNAP_VALUES)} AS cols FROM j)
SELECT id, change, CASE WHEN change = 'changed' THEN cols ELSE CAST([] AS VARCHAR[]) END FROM c
WHERE change IS NOT NULL
"""

SNAPSHOT_KEY_QUALITY_SQL = """
SELECT dt, count(*), count(*) FILTER (WHERE id IS NULL), count(DISTINCT id),
       (SELECT count(*) FROM (SELECT id FROM package_snapshot s2 WHERE s2.dt = s.dt AND id IS NOT NULL
                              GROUP BY id HAVING count(*) > 1)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM package_snapshot s3 WHERE s3.dt = s.dt)),
       count(*) FILTER (WHERE regexp_full_match(name, '[\\s\\p{Z}\\x{85}\\x0B]*'))
FROM package_snapshot s GROUP BY dt
"""

SNAPSHOT_VS_LOG_SQL = "WITH " + FLAT_CTE + f"""
, r AS (
  SELECT snap_id AS id, {_typed('after', [(c, t) for c, t in PACKAGE_COLUMNS if c != 'id'])} FROM ided
  WHERE NOT no_source AND db = 'shop' AND tbl = 'package_info' AND snap AND after IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snap_id ORDER BY seq DESC) = 1
), l AS (SELECT * FROM package_snapshot WHERE dt = '2024-03-02' AND id IS NOT NULL),
j AS (
  SELECT coalesce(l.id, r.id) AS id, l.id IS NOT NULL AS in_s, r.id IS NOT NULL AS in_g,
         {_diff_list('l', 'r', _SNAP_VALUES, {'create_time': 'epoch_ms(l.create_time)', 'update_time': 'epoch_ms(l.update_time)'})} AS d
  FROM l FULL JOIN r ON l.id = r.id
), g AS (
  SELECT id, count(*) FILTER (WHERE in_s) AS copies, bool_or(in_s) AS s, bool_or(in_g) AS lg,
         list_sort(list_distinct(flatten(list(d)))) AS cols FROM j GROUP BY id
), st AS (
  SELECT *, CASE WHEN NOT lg THEN 'missing_in_log' WHEN NOT s THEN 'missing_in_snapshot'
                 WHEN len(cols) > 0 THEN 'differs' END AS status FROM g
)
SELECT id, status, copies, CASE WHEN status = 'differs' THEN cols ELSE CAST([] AS VARCHAR[]) END FROM st
WHERE status IS NOT NULL
"""

RETRACT_REPORT_SQL = """
WITH e AS (
  SELECT DISTINCT seq, op, before, after, coalesce(source.snapshot IN ('true', 'last'), false) AS snap
  FROM change_envelopes
  WHERE source.db = 'shop' AND source."table" = 'package_info'
    AND NOT (op IS NULL AND before IS NULL AND after IS NULL)
), l AS (
  SELECT seq, CASE
      WHEN snap OR op IN ('c', 'r') THEN CASE WHEN after IS NOT NULL THEN [{'op': 'INSERT', 'img': after}] ELSE [] END
      WHEN op = 'd' THEN CASE WHEN before IS NOT NULL THEN [{'op': 'DELETE', 'img': before}] ELSE [] END
      WHEN op = 't' THEN []
      WHEN after IS NULL THEN []
      WHEN before IS NOT NULL THEN [{'op': 'DELETE', 'img': before}, {'op': 'INSERT', 'img': after}]
      ELSE [{'op': 'INSERT', 'img': after}] END AS entries
  FROM e
), x AS (SELECT seq, unnest(entries) AS en, generate_subscripts(entries, 1) - 1 AS idx FROM l)
SELECT seq, idx, en.op,
       CASE WHEN json_type(en.img, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(en.img ->> '$.id' AS BIGINT) END AS id,
       en.img ->> '$.code' AS code, en.img ->> '$.name' AS name,
       en.op || chr(7) || coalesce(CAST(CASE WHEN json_type(en.img, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(en.img ->> '$.id' AS BIGINT) END AS VARCHAR), 'null')
             || chr(7) || coalesce(en.img ->> '$.code', 'null') || chr(7) || coalesce(en.img ->> '$.name', 'null')
FROM x
"""

SCHEMA_DRIFT_SQL = """
WITH e AS (
  SELECT DISTINCT seq, source.db AS db, source."table" AS tbl, source.ts_ms AS commit_ms, before, after
  FROM change_envelopes WHERE source IS NOT NULL
), k AS (
  SELECT db, tbl, commit_ms, before, after,
         unnest(list_distinct(list_concat(coalesce(json_keys(before), []), coalesce(json_keys(after), [])))) AS field
  FROM e
)
SELECT db, tbl, CAST(make_timestamp(commit_ms * 1000) AS DATE) AS day, field, count(*),
       count(*) FILTER (WHERE coalesce(json_type(before, '$."' || field || '"') = 'NULL', true)
                          AND coalesce(json_type(after, '$."' || field || '"') = 'NULL', true)),
       min(commit_ms)
FROM k GROUP BY ALL
"""

CHANGE_RATE_ANOMALIES_SQL = """
WITH o AS (
  SELECT DISTINCT seq, source.db AS db, source."table" AS tbl, source.ts_ms - source.ts_ms % 3600000 AS h
  FROM change_envelopes WHERE source IS NOT NULL AND NOT coalesce(source.snapshot IN ('true', 'last'), false)
), c AS (SELECT db, tbl, h, count(*) AS n FROM o GROUP BY ALL),
hrs AS (SELECT unnest(generate_series((SELECT min(h) FROM c), (SELECT max(h) FROM c), 3600000)) AS h),
t AS (SELECT DISTINCT db, tbl FROM c),
g AS (SELECT t.db, t.tbl, hrs.h, coalesce(c.n, 0) AS n FROM t, hrs
      LEFT JOIN c ON c.db = t.db AND c.tbl = t.tbl AND c.h = hrs.h),
s AS (SELECT *, avg(n) OVER (PARTITION BY db, tbl) AS mean, stddev_pop(n) OVER (PARTITION BY db, tbl) AS sd FROM g)
SELECT db, tbl, make_timestamp(h * 1000), n, mean, sd, (n - mean) / sd FROM s
WHERE sd > 0 AND abs(n - mean) > 3 * sd
"""

SNAPSHOT_ROWS_PER_DAY_SQL = "SELECT dt, count(*) AS n FROM package_snapshot GROUP BY dt"
