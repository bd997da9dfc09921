"""SQL (DuckDB dialect) stating what the snapshot merge returns.

Tables are registered as views under their own names.  The statement is the merge spelled
out with a ranking window and a full outer join; tests compare the Spark job with it.
"""

# Latest non-snapshot change per package id, by log file number, position, row, delivery.
PACKAGE_LATEST_CHANGES_SQL = """
WITH env AS (
  SELECT e.*,
         CASE WHEN e.source.snapshot IN ('true', 'last') THEN 'SNAPSHOT'
              WHEN e.op IN ('c', 'r') THEN 'INSERT'
              WHEN e.op IN ('d', 't') THEN 'DELETE'
              ELSE 'UPDATE' END AS _op
  FROM change_envelopes e
  WHERE e.source.db = 'shop' AND e.source."table" = 'package_info'
    AND NOT (e.op IS NULL AND e.before IS NULL AND e.after IS NULL)
), img AS (
  SELECT seq, _op,
         CASE WHEN _op = 'DELETE' THEN before ELSE after END AS image,
         TRY_CAST(NULLIF(regexp_extract(source.file, '\\.([0-9]+)$', 1), '') AS BIGINT) AS _file_seq,
         source.pos AS _pos, source."row" AS _row
  FROM env WHERE _op <> 'SNAPSHOT'
), keyed AS (
  SELECT *, CASE WHEN json_type(image, '$.id') IN ('UBIGINT', 'BIGINT')
                 THEN CAST(image ->> '$.id' AS BIGINT) END AS id
  FROM img WHERE image IS NOT NULL
)
SELECT * FROM keyed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order}) = 1
"""

_FIELDS = """
  CAST(d.image ->> '$.id' AS BIGINT) AS id, d.image ->> '$.code' AS code,
  d.image ->> '$.name' AS name, d.image ->> '$.channel' AS channel,
  d.image ->> '$.cost' AS cost, d.image ->> '$.description' AS description,
  TRY_CAST(d.image ->> '$.month_num' AS INTEGER) AS month_num,
  TRY_CAST(d.image ->> '$.reserve_order_show' AS INTEGER) AS reserve_order_show,
  TRY_CAST(d.image ->> '$.reserve_change_show' AS INTEGER) AS reserve_change_show,
  TRY_CAST(d.image ->> '$.reserve_alipay_show' AS INTEGER) AS reserve_alipay_show,
  d.image ->> '$.package_title' AS package_title,
  TRY_CAST(d.image ->> '$.storage_attribution' AS INTEGER) AS storage_attribution,
  d.image ->> '$.auto_renew_price' AS auto_renew_price,
  make_timestamp(TRY_CAST(d.image ->> '$.create_time' AS BIGINT) * 1000) AS create_time,
  make_timestamp(TRY_CAST(d.image ->> '$.update_time' AS BIGINT) * 1000) AS update_time,
  TRY_CAST(d.image ->> '$.platform' AS INTEGER) AS platform,
  TRY_CAST(d.image ->> '$.auto_renew_type' AS INTEGER) AS auto_renew_type,
  d.image ->> '$.project_code' AS project_code
"""

_SNAP_FIELDS = """s.id, s.code, s.name, s.channel, s.cost, s.description, s.month_num,
  s.reserve_order_show, s.reserve_change_show, s.reserve_alipay_show, s.package_title,
  s.storage_attribution, s.auto_renew_price, s.create_time, s.update_time, s.platform,
  s.auto_renew_type, s.project_code"""

_MERGE = """
WITH latest AS ({latest}),
snap AS (SELECT * FROM package_snapshot WHERE dt = '{prev_dt}'),
j AS (SELECT s.*, d._op AS d_op, d.image FROM snap s FULL OUTER JOIN latest d ON s.id = d.id)
SELECT {snap_fields}, '{dt}' AS dt FROM j AS s WHERE d_op IS NULL
UNION ALL
SELECT {fields}, '{dt}' AS dt FROM j AS d WHERE d.d_op IN ('INSERT', 'UPDATE')
"""

LOG_ORDER_SQL = "_file_seq DESC, _pos DESC, _row DESC, seq DESC"
POSITION_ORDER_SQL = "_pos DESC, seq DESC"


def snapshot_merge_sql(prev_dt: str = "2024-03-02", dt: str = "2024-03-03",
                       order: str = LOG_ORDER_SQL) -> str:
    latest = PACKAGE_LATEST_CHANGES_SQL.format(order=order)
    return _MERGE.format(latest=latest, prev_dt=prev_dt, dt=dt, fields=_FIELDS,
                         snap_fields=_SNAP_FIELDS)


DAILY_SNAPSHOT_MERGE_SQL = snapshot_merge_sql()
POSITION_ORDER_MERGE_SQL = snapshot_merge_sql(order=POSITION_ORDER_SQL)


# One day of the backfill chain: the table ``prev`` (the day before) merged with the
# package changes committed inside UTC day {day}.
BACKFILL_DAY_SQL = """
WITH latest AS (
  SELECT * FROM ({latest}) WHERE commit_day = DATE '{day}'
), j AS (SELECT s.*, d._op AS d_op, d.image FROM prev s FULL OUTER JOIN latest d ON s.id = d.id)
SELECT {snap_fields}, '{day}' AS dt FROM j AS s WHERE d_op IS NULL
UNION ALL
SELECT {fields}, '{day}' AS dt FROM j AS d WHERE d.d_op IN ('INSERT', 'UPDATE')
"""


def backfill_day_sql(day: str) -> str:
    latest = PACKAGE_LATEST_CHANGES_SQL.replace(
        "source.pos AS _pos, source.\"row\" AS _row",
        "source.pos AS _pos, source.\"row\" AS _row, CAST(make_timestamp(source.ts_ms * 1000) AS DATE) AS commit_day"
    ).replace("PARTITION BY id ORDER BY", "PARTITION BY id, commit_day ORDER BY").format(order=LOG_ORDER_SQL)
    return BACKFILL_DAY_SQL.format(latest=latest, day=day, fields=_FIELDS, snap_fields=_SNAP_FIELDS)
