"""DuckDB SQL that states what some jobs return, over views named as the tables.

Each constant is an independent statement of one job's answer, used by the
tests to check the Spark job.  Jobs built on the lenient JSON rules have no
entry: DuckDB's JSON reader keeps the first of repeated keys and folds some
letters' case differently, so it cannot state those answers.
"""

from __future__ import annotations

CURRENT_HOTSPOT_TOTALS_SQL = """
WITH parsed AS (
  SELECT "partition", "offset", decode(key) AS k,
         regexp_extract(decode(value), '^\\((-?\\d+),(-?\\d+),(-?\\d+)\\)$', 1) AS a,
         regexp_extract(decode(value), '^\\((-?\\d+),(-?\\d+),(-?\\d+)\\)$', 2) AS b,
         regexp_extract(decode(value), '^\\((-?\\d+),(-?\\d+),(-?\\d+)\\)$', 3) AS n
  FROM hotspot_updates
), ok AS (
  SELECT "partition", "offset", k AS cell, CAST(n AS BIGINT) AS n FROM parsed
  WHERE n <> '' AND k = a || ',' || b
), latest AS (
  SELECT "partition", cell, arg_max(n, "offset") AS n FROM ok GROUP BY "partition", cell
)
SELECT cell, CAST(sum(n) AS BIGINT) AS event_count, CAST(count(*) AS INTEGER) AS partitions
FROM latest GROUP BY cell
"""

MERGE_RANKING_UPDATES_SQL = """
WITH parsed AS (
  SELECT "partition", "offset", decode(key) AS k,
         regexp_extract(decode(value), '^\\(([^,]*),(-?\\d+),(.*),(-?\\d+)\\)$', ['d', 'r', 'c', 'n']) AS m
  FROM ranking_updates
), ok AS (
  SELECT "partition", "offset", m.d AS day, CAST(m.r AS INTEGER) AS rank, m.c AS city, CAST(m.n AS BIGINT) AS n
  FROM parsed WHERE m.r <> '' AND m.d = k
)
SELECT day, rank, arg_max(city, ("partition", "offset")) AS city,
       arg_max(n, ("partition", "offset")) AS event_count
FROM ok GROUP BY day, rank
"""

RANKING_UPDATE_CONFLICTS_SQL = """
WITH parsed AS (
  SELECT decode(key) AS k,
         regexp_extract(decode(value), '^\\(([^,]*),(-?\\d+),(.*),(-?\\d+)\\)$', ['d', 'r', 'c', 'n']) AS m
  FROM ranking_updates
), ok AS (
  SELECT m.d AS day, CAST(m.r AS INTEGER) AS rank, m.c AS city, CAST(m.n AS BIGINT) AS n
  FROM parsed WHERE m.r <> '' AND m.d = k
)
SELECT day, rank, count(DISTINCT (city, n)) AS versions FROM ok GROUP BY day, rank
HAVING count(DISTINCT (city, n)) > 1
"""

PARTITION_HOURLY_VOLUME_SQL = """
SELECT "partition", date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour, count(*) AS records,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS bytes,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM event_records GROUP BY ALL
"""

DEDUPE_REPLAYED_RECORDS_SQL = """
SELECT "partition", "offset" FROM (
  SELECT "partition", "offset", value,
         row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn
  FROM event_records WHERE value IS NOT NULL)
WHERE rn = 1
UNION ALL
SELECT "partition", "offset" FROM event_records WHERE value IS NULL
"""

HOTSPOT_UPDATE_ANOMALIES_SQL = """
WITH parsed AS (
  SELECT "partition", "offset", decode(key) AS k,
         regexp_extract(decode(value), '^\\((-?\\d+),(-?\\d+),(-?\\d+)\\)$', ['a', 'b', 'n']) AS m
  FROM hotspot_updates
), ok AS (
  SELECT "partition", "offset", k AS cell, CAST(m.n AS BIGINT) AS n FROM parsed
  WHERE m.n <> '' AND k = m.a || ',' || m.b
), series AS (
  SELECT *, coalesce(lag(n) OVER (PARTITION BY "partition", cell ORDER BY "offset"), 0) AS prev FROM ok
)
SELECT "partition", "offset", cell,
       CASE WHEN n = prev THEN 'repeat' WHEN n < prev THEN 'regress' ELSE 'gap' END AS kind,
       n AS event_count, prev AS previous_count
FROM series WHERE n <> prev + 1
"""

VERIFY_RECORD_KEYS_SQL = """
SELECT "partition", "offset",
       CASE WHEN key IS NULL THEN 'null_key' ELSE 'mismatch' END AS problem
FROM event_records
WHERE key IS NULL OR value IS NULL
   OR decode(key) <> '{"hash": "' || coalesce(nullif(ltrim(md5(decode(value)), '0'), ''), '0') || '"}'
"""

LOAD_KEYED_EVENTS_SQL = """
WITH v AS (
  SELECT file, line_no, CASE WHEN suffix(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS value
  FROM event_lines
)
SELECT file, line_no, '{"hash": "' || coalesce(nullif(ltrim(md5(value), '0'), ''), '0') || '"}' AS key, value
FROM v
"""

ORACLE_SQL = {
    "hotspot_update_anomalies": HOTSPOT_UPDATE_ANOMALIES_SQL,
    "verify_record_keys": VERIFY_RECORD_KEYS_SQL,
    "load_keyed_events": LOAD_KEYED_EVENTS_SQL,
    "current_hotspot_totals": CURRENT_HOTSPOT_TOTALS_SQL,
    "merge_ranking_updates": MERGE_RANKING_UPDATES_SQL,
    "ranking_update_conflicts": RANKING_UPDATE_CONFLICTS_SQL,
    "partition_hourly_volume": PARTITION_HOURLY_VOLUME_SQL,
    "dedupe_replayed_records": DEDUPE_REPLAYED_RECORDS_SQL,
}
