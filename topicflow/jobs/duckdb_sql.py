"""DuckDB reference queries for selected jobs. Tests compare each job's output with the query result."""

from topicflow.reports.duckdb_sql import EVENTS, RELEASE

CHECKED_ADDRESS_LINES = f"""WITH {RELEASE}
SELECT line_no, status, lo, hi, f[3] AS country, f[4] AS province, f[5] AS city
FROM checked WHERE status NOT IN ('too_few_fields', 'bad_number')
UNION ALL BY NAME
SELECT line_no, status FROM checked WHERE status IN ('too_few_fields', 'bad_number')
"""

MOVED_EVENTS = f"""{EVENTS}, {RELEASE}
SELECT record_id, ip, e.country AS old_country, e.province AS old_province, e.city AS old_city,
       coalesce(a.country, 'unknown') AS new_country, coalesce(a.province, 'unknown') AS new_province,
       coalesce(a.city, 'unknown') AS new_city
FROM events e LEFT JOIN accepted a ON ip_number BETWEEN lo AND hi
WHERE (old_country, old_province, old_city) != (new_country, new_province, new_city)
"""

FIRST_UPLOADS = """
SELECT min(record_id) AS record_id, first(clt ORDER BY record_id) AS clt,
       first(server_time ORDER BY record_id) AS server_time,
       count(DISTINCT record_id) AS n_uploads, count(*) AS n_rows
FROM (SELECT *, IF(clt != '' AND eid > 0 AND et > 0, [clt, lt::VARCHAR, eid::VARCHAR, et::VARCHAR],
                   [record_id::VARCHAR]) AS event
      FROM track_events)
GROUP BY event
"""

DEVICE_STATES = f"""{EVENTS}
SELECT clt, min(time_ms) AS first_ms, max(time_ms) AS last_ms, count(*) AS n_events,
       last(uid ORDER BY time_ms, record_id) FILTER (uid NOT IN ('', '0')) AS uid,
       last(av ORDER BY time_ms, record_id) FILTER (av != '') AS av,
       last(country ORDER BY in_range, time_ms, record_id) AS country,
       last(province ORDER BY in_range, time_ms, record_id) AS province,
       last(city ORDER BY in_range, time_ms, record_id) AS city
FROM device_events GROUP BY clt
"""

DEDUPLICATED_RECORDS = """
SELECT topic, partition_no, msg_offset, msg_key, payload FROM topic_records r
WHERE payload != '' AND NOT EXISTS (
    SELECT 1 FROM topic_records e
    WHERE e.topic = r.topic AND e.partition_no = r.partition_no AND e.payload = r.payload
      AND e.msg_offset < r.msg_offset
      AND abs(epoch_us(e.logged_at) - epoch_us(r.logged_at)) <= 600000000)
"""
