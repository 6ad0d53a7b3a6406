"""Reference implementations of the reports in DuckDB SQL over the stored tables.

These queries favor clarity over scalability and freely use self-joins and windows over entire keys.
The tests compare the Spark reports against their results.
"""

_OFFSET_MS = 8 * 3_600_000


def _parse_bigint(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def _local_time(epoch: str) -> str:
    local_ms = f"({epoch}::HUGEINT * IF(length({epoch}::VARCHAR) = 10, 1000, 1) + {_OFFSET_MS})"
    return f"CASE WHEN {local_ms} BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms({local_ms}::BIGINT) END"


_ADDRESS_NUMBER = r"""
CASE WHEN regexp_full_match(ip, '[+-]?[0-9]+(\.[+-]?[0-9]+)*\.*') THEN list_reduce(
    list_transform(string_split(rtrim(ip, '.'), '.'), lambda piece: try_cast(piece AS BIGINT)),
    lambda n, piece: try_cast(try_cast(n::HUGEINT * 256 AS BIGINT)::HUGEINT + piece AS BIGINT)) END"""

# ``located`` enriches every row with its region, ``events`` deduplicates the rows and adds the event time,
# and ``device_events`` keeps the events that have a device ID and a timestamp.
EVENTS = f"""
WITH numbered AS (SELECT *, {_ADDRESS_NUMBER} AS ip_number FROM track_events),
places AS (
    SELECT ip_number, country, province, city
    FROM (SELECT DISTINCT ip_number FROM numbered) JOIN ip_ranges ON ip_number BETWEEN lo AND hi),
located AS (
    SELECT numbered.*, places.country IS NOT NULL AS in_range, coalesce(places.country, 'unknown') AS country,
           coalesce(places.province, 'unknown') AS province, coalesce(places.city, 'unknown') AS city,
           CASE WHEN server_time > 0 THEN {_local_time("server_time")} END AS local_time
    FROM numbered LEFT JOIN places USING (ip_number)),
events AS (SELECT DISTINCT *, epoch_ms(local_time) - {_OFFSET_MS} AS time_ms, local_time::DATE AS day FROM located),
device_events AS (SELECT * FROM events WHERE clt != '' AND time_ms IS NOT NULL)
"""

EVENT_REGIONS = f"{EVENTS} SELECT record_id, ip AS cip, ip_number, country, province, city FROM located"

EVENT_CALENDAR_PARTS = f"""
WITH epochs AS (
    SELECT record_id, 'server_time' AS source_column, server_time AS given FROM track_events
    UNION ALL SELECT record_id, 'et', et FROM track_events)
SELECT record_id, source_column, IF(t IS NULL, NULL, given) AS epoch,
       year(t) AS year, month(t) AS month, day(t) AS day, hour(t) AS hour, minute(t) AS minute
FROM (SELECT *, {_local_time("given")} AS t FROM epochs)
"""

SHARED_SERIALS = f"""{EVENTS},
pieces AS (SELECT record_id, clt, trim(unnest(string_split(imeis, ',')), ' ') AS imei FROM events WHERE clt != '')
SELECT clt, imei, count(DISTINCT record_id) AS n_events, count(*) OVER (PARTITION BY imei) AS n_devices
FROM pieces WHERE replace(imei, '0', '') != '' GROUP BY clt, imei
"""

PAGE_TRAILS = f"""{EVENTS}
SELECT clt, day, count(*) AS n_events,
       coalesce(string_agg(pg, ',' ORDER BY time_ms, record_id), '') AS pages,
       coalesce(string_agg(blk, ',' ORDER BY time_ms, record_id), '') AS blocks
FROM device_events GROUP BY clt, day
"""

SESSIONS = f"""{EVENTS},
paused AS (
    SELECT *,
           coalesce(time_ms - lag(time_ms) OVER (PARTITION BY clt ORDER BY time_ms, record_id) > 1800000, true) AS opens
    FROM device_events),
visits AS (SELECT *, sum(opens::INT) OVER (PARTITION BY clt ORDER BY time_ms, record_id)::INT AS session_no FROM paused)
SELECT clt, session_no, min(time_ms) AS start_ms, max(time_ms) AS end_ms, count(*) AS n_events,
       count(DISTINCT nullif(pg, '')) AS n_pages,
       first(pg ORDER BY time_ms, record_id) FILTER (pg != '') AS entry_page,
       last(pg ORDER BY time_ms, record_id) FILTER (pg != '') AS exit_page
FROM visits GROUP BY clt, session_no
"""

PURCHASE_FUNNEL = f"""{EVENTS},
steps AS (
    SELECT clt, itemid, act, day, time_ms, row_number() OVER (ORDER BY time_ms, record_id) AS place
    FROM device_events WHERE itemid != '')
SELECT seen.day, count(DISTINCT seen.clt) AS n_exposed, count(DISTINCT click.clt) AS n_clicked,
       count(DISTINCT pay.clt) AS n_paid
FROM (FROM steps WHERE act = 'expose') seen
LEFT JOIN (FROM steps WHERE act = 'click') click ON click.clt = seen.clt AND click.itemid = seen.itemid
     AND click.place > seen.place AND click.time_ms <= seen.time_ms + 3600000
LEFT JOIN (FROM steps WHERE act = 'pay') pay ON pay.clt = seen.clt AND pay.itemid = seen.itemid
     AND pay.place > click.place AND pay.time_ms <= seen.time_ms + 3600000
GROUP BY seen.day
"""

SLOT_CLICK_RATES = f"""{EVENTS},
slots AS (
    SELECT pg, blk, pos, count(*) FILTER (act = 'expose') AS n_exposes, count(*) FILTER (act = 'click') AS n_clicks,
           count(DISTINCT clt) FILTER (act = 'click' AND clt != '') AS n_clickers
    FROM events WHERE act IN ('expose', 'click') AND pg != '' AND blk != '' AND pos != '' GROUP BY pg, blk, pos)
SELECT *, n_clicks / nullif(n_exposes, 0) AS click_rate,
       n_clicks / nullif(sum(n_clicks) OVER (PARTITION BY pg), 0) AS page_click_share
FROM slots
"""

TOP_ITEMS = f"""{EVENTS},
items AS (
    SELECT country, province, itemid, count(DISTINCT clt) AS n_devices, count(*) AS n_clicks
    FROM events WHERE act = 'click' AND clt != '' AND itemid != '' GROUP BY country, province, itemid)
SELECT country, province,
       row_number() OVER (PARTITION BY country, province
                          ORDER BY n_devices DESC, n_clicks DESC, itemid)::INT AS item_rank,
       itemid, n_devices, n_clicks
FROM items QUALIFY item_rank <= 10
"""

DAILY_ACTIVITY = f"""{EVENTS}
SELECT day, CASE WHEN grouping(city) = 0 THEN 'city' WHEN grouping(province) = 0 THEN 'province'
                 WHEN grouping(country) = 0 THEN 'country' ELSE 'all' END AS level,
       country, province, city, count(*) AS n_events, count(DISTINCT clt) AS n_devices,
       count(DISTINCT uid) FILTER (uid NOT IN ('', '0')) AS n_accounts
FROM device_events GROUP BY day, ROLLUP (country, province, city)
"""

RETENTION = f"""{EVENTS},
active AS (SELECT DISTINCT clt, day, min(day) OVER (PARTITION BY clt) AS cohort_day FROM device_events),
cohorts AS (SELECT cohort_day, count(DISTINCT clt) AS n_cohort FROM active GROUP BY cohort_day),
offsets AS (SELECT *, unnest(range((SELECT max(day) FROM active) - cohort_day + 1))::INT AS day_offset FROM cohorts)
SELECT offsets.cohort_day, day_offset, n_cohort, count(clt) AS n_active, count(clt) / n_cohort AS retention
FROM offsets LEFT JOIN active ON active.cohort_day = offsets.cohort_day AND day = offsets.cohort_day + day_offset
GROUP BY offsets.cohort_day, day_offset, n_cohort
"""

UNKNOWN_BLOCKS = f"""{EVENTS},
causes AS (
    SELECT *, CASE WHEN ip IS NULL OR ip = '' THEN 'missing' WHEN ip_number IS NULL THEN 'unreadable'
                   WHEN ip_number < 0 OR ip_number > 4294967295 THEN 'out_of_space' ELSE 'uncovered' END AS cause
    FROM events WHERE NOT in_range)
SELECT cause,
       IF(cause = 'uncovered',
          printf('%d.%d.%d.0/24', ip_number // 16777216, ip_number // 65536 % 256, ip_number // 256 % 256),
          '') AS block,
       count(*) AS n_events, count(DISTINCT ip) AS n_addresses, count(DISTINCT nullif(clt, '')) AS n_devices
FROM causes GROUP BY cause, block
"""

COMPACT_RANGES = """
WITH marked AS (
    SELECT *, coalesce(lag(hi) OVER (PARTITION BY country, province, city ORDER BY lo) + 1 != lo, true) AS opens
    FROM ip_ranges),
runs AS (SELECT *, sum(opens::INT) OVER (ORDER BY lo) AS run FROM marked)
SELECT min(lo) AS lo, max(hi) AS hi, country, province, city, count(*) AS n_ranges
FROM runs GROUP BY run, country, province, city
"""

# ``checked`` holds every line of the next IP range release with its validation status; ``accepted`` the valid ranges.
RELEASE = f"""
parsed AS (
    SELECT line_no, f, {_parse_bigint("f[1]")} AS lo, {_parse_bigint("f[2]")} AS hi
    FROM (SELECT line_no, string_split(line, ',') AS f FROM ip_lines)),
judged AS (
    SELECT *, CASE WHEN len(f) < 5 THEN 'too_few_fields'
                   WHEN lo IS NULL OR hi IS NULL OR least(lo, hi) < 0 OR greatest(lo, hi) > 4294967295 THEN 'bad_number'
                   WHEN lo > hi THEN 'reversed' END AS fault
    FROM parsed),
sound AS (SELECT line_no, lo, hi, unnest(generate_series(lo >> 20, hi >> 20)) AS area FROM judged WHERE fault IS NULL),
clashes AS (
    SELECT a.line_no FROM sound a JOIN sound b ON a.area = b.area AND a.lo <= b.hi AND b.lo <= a.hi
    GROUP BY a.line_no HAVING min(b.line_no) < a.line_no),
checked AS (
    SELECT *, coalesce(fault, IF(line_no IN (FROM clashes), 'overlap', 'ok')) AS status FROM judged),
accepted AS (SELECT lo, hi, f[3] AS country, f[4] AS province, f[5] AS city FROM checked WHERE status = 'ok')
"""

RELEASE_DIFFERENCES = f"""WITH {RELEASE},
cuts AS (SELECT DISTINCT unnest([lo, hi + 1]) AS lo FROM (FROM ip_ranges UNION ALL FROM accepted)),
pieces AS (SELECT lo, lead(lo) OVER (ORDER BY lo) - 1 AS hi FROM cuts),
named AS (
    SELECT pieces.*, IF(pieces.lo <= o.hi, [o.country, o.province, o.city], NULL) AS earlier,
           IF(pieces.lo <= n.hi, [n.country, n.province, n.city], NULL) AS later
    FROM pieces ASOF LEFT JOIN ip_ranges o ON pieces.lo >= o.lo ASOF LEFT JOIN accepted n ON pieces.lo >= n.lo),
runs AS (
    SELECT *, row_number() OVER (ORDER BY lo) - row_number() OVER (PARTITION BY earlier, later ORDER BY lo) AS run
    FROM named)
SELECT min(lo) AS lo, max(hi) AS hi,
       CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'removed' ELSE 'moved' END AS change,
       earlier[1] AS old_country, earlier[2] AS old_province, earlier[3] AS old_city,
       later[1] AS new_country, later[2] AS new_province, later[3] AS new_city
FROM runs WHERE earlier IS DISTINCT FROM later GROUP BY earlier, later, run
"""

OFFSET_GAPS = """
WITH steps AS (
    SELECT topic, partition_no, msg_offset,
           coalesce(lead(msg_offset) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset)
                    - msg_offset - 1, 0) AS gap
    FROM topic_records)
SELECT topic, partition_no, count(*) AS n_records, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (gap > 0) AS n_gaps, sum(gap)::BIGINT AS n_missing, max(gap) AS longest_gap,
       first(msg_offset + 1 ORDER BY gap DESC, msg_offset) FILTER (gap > 0) AS longest_gap_start
FROM steps GROUP BY topic, partition_no
"""

COLLECTOR_LINE_LOSSES = f"""
WITH lines AS (
    SELECT meta__host AS host, meta__file_name AS file_name, IF(n >= 1, n, NULL) AS line
    FROM (SELECT *, {_parse_bigint("meta__line_number")} AS n FROM track_events)
    WHERE meta__host != '' AND meta__file_name != '')
SELECT host, file_name, count(DISTINCT line) AS n_lines, coalesce(max(line), 0) AS last_line,
       last_line - n_lines AS n_lost, count(line) - n_lines AS n_doubled, count(*) - count(line) AS n_unnumbered
FROM lines GROUP BY host, file_name
"""

CLIENT_CLOCK_SKEWS = f"""{EVENTS},
skews AS (
    SELECT av, et, CASE WHEN et > 0 AND length(et::VARCHAR) != 10 THEN et - time_ms END AS skew
    FROM events WHERE time_ms IS NOT NULL)
SELECT av, count(*) AS n_events, count(*) FILTER (et <= 0) AS n_missing,
       count(*) FILTER (et > 0 AND skew IS NULL) AS n_seconds, count(*) FILTER (skew > 300000) AS n_ahead,
       count(*) FILTER (skew < -300000) AS n_behind, count(*) FILTER (skew BETWEEN -300000 AND 300000) AS n_in_step,
       (list(skew ORDER BY skew) FILTER (skew IS NOT NULL))[(count(skew) + 1) // 2] AS median_skew_ms
FROM skews GROUP BY av
"""

VOLUME_ALERTS = """
WITH dated AS (SELECT *, try_strptime(dt, '%Y%m%d')::DATE AS day FROM flow_monitor),
volumes AS (SELECT topic, day, num_from_kafka AS n FROM dated WHERE strftime(day, '%Y%m%d') = dt AND year(day) > 0),
calendar AS (SELECT topic, min(day) + unnest(range(max(day) - min(day) + 1))::INT AS day FROM volumes GROUP BY topic),
usual AS (
    SELECT topic, day + weeks.back AS day, median(n::DOUBLE) AS baseline
    FROM volumes, (VALUES (7), (14), (21), (28)) weeks(back) GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT topic, day, CASE WHEN n IS NULL THEN 'missing' WHEN n < baseline / 2 THEN 'drop'
                        WHEN n > baseline * 2 THEN 'spike' END AS alert, n AS num_from_kafka, baseline
FROM calendar LEFT JOIN volumes USING (topic, day) LEFT JOIN usual USING (topic, day) WHERE alert IS NOT NULL
"""

_TOPIC_EDGES = """
edges AS (
    SELECT DISTINCT a.topic_name AS source, b.topic_name AS target
    FROM topic_flows JOIN topic_info a ON a.id = input_topic_id JOIN topic_info b ON b.id = output_topic_id)
"""

CHAIN_LOSSES = f"""WITH {_TOPIC_EDGES}
SELECT own.topic, own.dt, count(*) AS n_feeders, count(fed.topic) AS n_reporting,
       sum(fed.num_into_kafka)::BIGINT AS n_sent, own.num_from_kafka AS n_received, n_sent - n_received AS n_lost
FROM flow_monitor own JOIN edges ON target = own.topic
LEFT JOIN flow_monitor fed ON fed.topic = source AND fed.dt = own.dt
GROUP BY own.topic, own.dt, own.num_from_kafka HAVING n_reporting > 0
"""

DOWNSTREAM_TOPICS = f"""WITH RECURSIVE {_TOPIC_EDGES},
walks(source, target, hops) AS (
    SELECT source, target, 1 FROM edges
    UNION
    SELECT walks.source, edges.target, hops + 1 FROM walks JOIN edges ON edges.source = walks.target
    WHERE hops < (SELECT count(*) FROM edges))
SELECT source AS source_topic, target AS target_topic, min(hops) AS hops,
       target NOT IN (SELECT source FROM edges) AS is_terminal
FROM walks GROUP BY source, target
"""

_MAPPINGS = f"""
WITH pieces AS (
    SELECT *, unnest(string_split(output_field_ids, ',')) AS piece,
           generate_subscripts(string_split(output_field_ids, ','), 1)::INT AS list_position
    FROM transform_rules),
mappings AS (
    SELECT r.id AS rule_id, list_position, a.topic_name AS input_topic, b.topic_name AS output_topic,
           x.field_name AS input_field, x.field_type AS input_type, udf,
           y.field_name AS output_field, y.field_type AS output_type
    FROM pieces r
    JOIN topic_fields x ON x.id = {_parse_bigint("trim(input_field_ids, ' ')")} JOIN topic_info a ON a.id = x.topic_id
    JOIN topic_flows f ON f.id = pid JOIN topic_info b ON b.id = f.output_topic_id
    JOIN topic_fields y ON y.id = {_parse_bigint("trim(piece, ' ')")} AND y.topic_id = b.id
    LEFT JOIN rule_udfs u ON u.id = uid),
shares AS (
    SELECT *, (SELECT count(*) > 1 FROM mappings o
               WHERE o.input_topic = m.input_topic AND o.input_field = m.input_field AND o.udf = m.udf) AS shared
    FROM mappings m)
"""

RESOLVED_MAPPINGS = f"{_MAPPINGS} SELECT * FROM mappings"

FILTERS_IN_FORCE = """
SELECT topic_name AS topic, v.id AS rule_id, filter_sql, count(*) OVER (PARTITION BY topic_name) AS n_rules
FROM validation_rules v JOIN topic_flows f ON f.id = pid JOIN topic_info t ON t.id = input_topic_id
QUALIFY v.id = max(v.id) OVER (PARTITION BY topic_name)
"""

CALL_PROJECTIONS = f"""{_MAPPINGS},
items AS (
    SELECT input_topic, output_topic, input_field,
           CASE WHEN udf IS NULL THEN string_agg(output_field, ',' ORDER BY output_field)
                ELSE udf || ' ( ' || input_field || ' ) AS  ' || IF(shared, udf, first(output_field)) END AS item
    FROM shares GROUP BY input_topic, output_topic, input_field, input_type, udf, shared)
SELECT input_topic, output_topic, string_agg(item, ',' ORDER BY item) AS projection,
       string_agg(input_field, ',' ORDER BY input_field) AS input_fields
FROM items GROUP BY input_topic, output_topic
"""

READ_PROJECTIONS = f"""{_MAPPINGS},
items AS (
    SELECT *, IF(shared, udf || '[''' || output_field || '''] AS ' || output_field, output_field) AS item FROM shares)
SELECT input_topic, string_agg(item, ',' ORDER BY shared DESC, item) AS projection,
       count(*) FILTER (shared) AS n_map_reads, count(*) FILTER (NOT shared) AS n_plain
FROM items GROUP BY input_topic
"""

TOPIC_ROUTES = f"""{_MAPPINGS}
SELECT input_topic, output_topic, count(*) AS n_mappings, count(*) OVER (PARTITION BY input_topic) AS n_outputs
FROM mappings GROUP BY input_topic, output_topic
"""

RULE_FAULTS = f"""{_MAPPINGS},
rules AS (
    SELECT r.*, f.id IS NOT NULL AS has_flow, f.input_topic_id, f.output_topic_id, x.topic_id, udf
    FROM transform_rules r
    LEFT JOIN (FROM topic_flows WHERE output_topic_id IN (SELECT id FROM topic_info)) f ON f.id = pid
    LEFT JOIN (FROM topic_fields WHERE topic_id IN (SELECT id FROM topic_info)) x
         ON x.id = {_parse_bigint("trim(input_field_ids, ' ')")}
    LEFT JOIN rule_udfs u ON u.id = uid)
SELECT id AS rule_id, 'bad_flow' AS fault FROM rules WHERE NOT has_flow
UNION SELECT id, 'bad_input' FROM rules WHERE topic_id IS NULL
UNION SELECT id, 'foreign_input' FROM rules
      WHERE has_flow AND topic_id IS NOT NULL AND topic_id IS DISTINCT FROM input_topic_id
UNION SELECT id, 'bad_output' FROM rules WHERE has_flow AND output_field_ids IS NULL
UNION SELECT id, 'bad_output' FROM rules JOIN pieces USING (id) WHERE has_flow AND NOT EXISTS (
    SELECT 1 FROM topic_fields y WHERE y.id = {_parse_bigint("trim(piece, ' ')")} AND y.topic_id = rules.output_topic_id)
UNION SELECT id, 'lost_function' FROM rules WHERE uid IS NOT NULL AND udf IS NULL
UNION SELECT id, 'unknown_function' FROM rules
WHERE udf NOT IN ('parse_region', 'parse_time', 'parse_ab', 'parse_gender', 'parse_path')
"""

BATCH_SIZES = """
WITH batches AS (SELECT topic, count(*) AS n FROM topic_records GROUP BY topic, floor(epoch_us(logged_at) / 5e6))
SELECT topic, count(*) AS n_batches, sum(n)::BIGINT AS n_records,
       list(n ORDER BY n)[(50 * count(*) + 99) // 100] AS p50_records,
       list(n ORDER BY n)[(99 * count(*) + 99) // 100] AS p99_records, max(n) AS max_records
FROM batches GROUP BY topic
"""

PARTITION_BALANCE = """
WITH loads AS (
    SELECT topic, partition_no, count(*) AS n_records, count(DISTINCT msg_key) AS n_keys
    FROM topic_records GROUP BY topic, partition_no),
busiest AS (
    SELECT topic, partition_no, msg_key, count(*) AS n FROM topic_records WHERE msg_key IS NOT NULL
    GROUP BY topic, partition_no, msg_key
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no ORDER BY count(*) DESC, msg_key) = 1)
SELECT topic, partition_no, n_records, n_records / avg(n_records) OVER (PARTITION BY topic) AS relative_load,
       n_keys, msg_key AS busiest_key, n / n_records AS busiest_share
FROM loads LEFT JOIN busiest USING (topic, partition_no)
"""
