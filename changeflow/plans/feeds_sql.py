"""SQL (DuckDB dialect) stating the results of the device, event and word feed jobs.

Splitting is spelled out: trailing separators are stripped first, an empty line is one
empty field and a line of separators none, then the rest is split on the literal.
"""


def _split(col: str, sep: str) -> str:
    pat = "\\" + sep if sep in ".+*?" else sep
    return (f"(CASE WHEN {col} = '' THEN [''] "
            f"WHEN regexp_replace({col}, '{pat}+$', '') = '' THEN CAST([] AS VARCHAR[]) "
            f"ELSE string_split(regexp_replace({col}, '{pat}+$', ''), '{sep}') END)")


DEVICES_CTE = f"""
d AS (SELECT line_id, file_name, line_no, value, {_split('value', ',')} AS f FROM device_lines),
p AS (SELECT line_id, f[1] AS mac, f[2] AS model_name, f[3] AS send_date FROM d WHERE len(f) >= 3)
"""

DEVICE_LINES_PARSE_SQL = "WITH " + DEVICES_CTE + "SELECT line_id, mac, model_name, send_date FROM p"

DEVICE_LINE_QUARANTINE_SQL = "WITH " + DEVICES_CTE + """
, r AS (
  SELECT line_id, file_name, line_no, CASE
    WHEN len(f) < 3 THEN 'too_few_fields'
    WHEN len(f) > 3 THEN 'extra_fields'
    WHEN NOT regexp_full_match(f[1], '[0-9A-Fa-f]{12}') THEN 'bad_mac'
    WHEN f[2] = '' OR f[2] = 'NULL' THEN 'bad_model'
    WHEN NOT regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(f[3], '%Y-%m-%d') IS NULL
      THEN 'bad_date' END AS reason
  FROM d
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

DEVICE_DAILY_MODEL_COUNTS_SQL = "WITH " + DEVICES_CTE + """
SELECT 'model' AS label, model_name AS key, count(*) AS n FROM p WHERE send_date = '2024-03-05' GROUP BY model_name
UNION ALL SELECT 'total', NULL, count(*) FROM p
"""

DEVICE_RUNNING_COUNT_SQL = "WITH " + DEVICES_CTE + """
SELECT line_id, model_name, count(*) OVER (PARTITION BY model_name ORDER BY line_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM p WHERE send_date = '2024-03-05'
"""

DEVICE_DAILY_ACTIVE_SQL = "WITH " + DEVICES_CTE + """
SELECT send_date, count(*), count(DISTINCT lower(mac)), count(DISTINCT model_name) FROM p GROUP BY send_date
"""

DEVICE_FIRST_LAST_SEEN_SQL = "WITH " + DEVICES_CTE + """
, v AS (SELECT *, CAST(try_strptime(send_date, '%Y-%m-%d') AS DATE) AS day FROM p
        WHERE regexp_full_match(send_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT lower(mac), min(day), max(day), count(*),
       count(DISTINCT CASE WHEN model_name NOT IN ('NULL', '') THEN model_name END)
FROM v WHERE day IS NOT NULL GROUP BY lower(mac)
"""

DEVICE_DUPLICATE_REPORTS_SQL = """
SELECT value, count(*), min(line_id), count(DISTINCT file_name) FROM device_lines
WHERE value <> '' GROUP BY value HAVING count(*) > 1
"""

DEVICE_MODEL_CONFLICTS_SQL = "WITH " + DEVICES_CTE + """
SELECT lower(mac), list_sort(list(DISTINCT model_name)), count(*) FROM p
WHERE model_name NOT IN ('NULL', '') GROUP BY lower(mac) HAVING count(DISTINCT model_name) >= 2
"""

EVENTS_CTE = f"""
e0 AS (SELECT seq, arrival_ts, value FROM event_lines
       WHERE NOT regexp_full_match(value, '[\\s\\p{{Z}}\\x{{85}}\\x0B]*')),
e1 AS (SELECT *, {_split('value', ',')} AS f FROM e0),
ev AS (SELECT seq, arrival_ts, f[1] AS id, f[2] AS type,
              CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS duration,
              CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS start_ms
       FROM e1 WHERE len(f) >= 4),
v AS (SELECT *, start_ms - ((start_ms % 5000) + 5000) % 5000 AS ws FROM ev
      WHERE duration IS NOT NULL AND start_ms IS NOT NULL)
"""

EVENT_LINES_PARSE_SQL = "WITH " + EVENTS_CTE + "SELECT seq, arrival_ts, id, type, duration, start_ms FROM v"

EVENT_LONGEST_PER_TYPE_SQL = "WITH " + EVENTS_CTE + """
SELECT type, arg_max(id, (duration, -seq)), max(duration), arg_max(start_ms, (duration, -seq)),
       arg_max(seq, (duration, -seq)) FROM v GROUP BY type
"""

EVENT_TUMBLING_LONGEST_SQL = "WITH " + EVENTS_CTE + """
SELECT type, make_timestamp(ws * 1000), make_timestamp((ws + 5000) * 1000), arg_max(id, (duration, -seq)),
       max(duration), arg_max(start_ms, (duration, -seq)), arg_max(seq, (duration, -seq))
FROM v GROUP BY type, ws
"""

LATE_CTE = """
, w AS (SELECT *, max(start_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3000 AS wm
        FROM v)
"""

EVENT_LATE_ROWS_SQL = "WITH " + EVENTS_CTE + LATE_CTE + """
SELECT seq, id, type, start_ms, make_timestamp(ws * 1000), wm FROM w WHERE wm >= ws + 5000
"""

EVENT_WINDOW_LONGEST_REPORT_SQL = "WITH " + EVENTS_CTE + LATE_CTE + """
, b AS (SELECT type, ws, arg_max(id, (duration, -seq)) AS id, max(duration) AS duration,
               arg_max(start_ms, (duration, -seq)) AS start_ms
        FROM w WHERE wm IS NULL OR wm < ws + 5000 GROUP BY type, ws)
SELECT type, make_timestamp(ws * 1000), make_timestamp((ws + 5000) * 1000), id, duration, start_ms,
       'Event{id=''' || id || ''', type=''' || type || ''', duration=' || duration || ', start=' || start_ms || '}'
FROM b
"""

EVENT_DISORDER_REPORT_SQL = "WITH " + EVENTS_CTE + """
, m AS (SELECT *, max(start_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM v)
SELECT type, count(*), count(*) FILTER (WHERE mb > start_ms),
       coalesce(max(mb - start_ms) FILTER (WHERE mb > start_ms), 0),
       count(*) FILTER (WHERE mb > start_ms AND mb - start_ms > 3000)
FROM m GROUP BY type
"""

EVENT_DUPLICATE_LINES_SQL = """
SELECT value, count(*), min(seq), max(seq), (epoch_us(max(arrival_ts)) - epoch_us(min(arrival_ts))) // 1000
FROM event_lines WHERE NOT regexp_full_match(value, '[\\s\\p{Z}\\x{85}\\x0B]*')
GROUP BY value HAVING count(*) > 1
"""

EVENT_TYPE_DAILY_STATS_SQL = "WITH " + EVENTS_CTE + """
SELECT type, CAST(make_timestamp(start_ms * 1000) AS DATE), count(*), count(DISTINCT id), min(duration),
       max(duration), sum(duration)
FROM v GROUP BY ALL
"""

WORDS_CTE = f"""
t AS (SELECT seq, arrival_ts, {_split('value', ' ')} AS toks FROM text_lines),
w AS (SELECT seq, arrival_ts, unnest(toks) AS word, generate_subscripts(toks, 1) - 1 AS idx FROM t)
"""

WORD_COUNT_SQL = "WITH " + WORDS_CTE + "SELECT word, count(*) FROM w GROUP BY word"

WORD_RUNNING_COUNT_SQL = "WITH " + WORDS_CTE + """
SELECT seq, idx, word, count(*) OVER (PARTITION BY word ORDER BY seq, idx
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) FROM w
"""

WORD_TOP_K_SQL = "WITH " + WORDS_CTE + """
, c AS (SELECT word, count(*) AS n FROM w WHERE word <> '' GROUP BY word)
SELECT row_number() OVER (ORDER BY n DESC, word) AS rk, word, n FROM c ORDER BY rk LIMIT 100
"""

WORD_WINDOW_COUNTS_SQL = "WITH " + WORDS_CTE + """
, x AS (SELECT epoch_us(arrival_ts) - epoch_us(arrival_ts) % 10000000 AS us FROM w)
SELECT make_timestamp(us), make_timestamp(us + 10000000), count(*) FROM x GROUP BY us
"""

WORD_COUNTS_DAILY_SQL = "WITH " + WORDS_CTE + """
SELECT CAST(arrival_ts AS DATE), word, count(*) FROM w WHERE word <> '' GROUP BY ALL
"""
