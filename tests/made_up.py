"""Small synthetic tables for the tests. All IDs, IPs and locations are fake, and many values are deliberately malformed.

Values are sampled from short lists, so that ties, duplicates and boundary cases are common. The data is skewed:
one device, one IP address and one partition each account for about a third of the rows.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone

from tests.plain import KNOWN_SCHEMAS
from tests.tables import write_table
from topicflow.plans.known_topics import TRACKING_SQL

MINUTE = 60_000
# Start of day (UTC+8) on 2024-12-19 and 2024-12-31, in epoch milliseconds.
EVENTS_START = 1_734_537_600_000
RECORDS_START = 1_735_574_400_000

DEVICES = (
    ["hot"] * 9
    + [f"d{n}" for n in range(12)]
    + ["D1", " ", "设备", "😀", "～", "", None]
)
ACCOUNTS = ["u1", "u1", "u1", "u2", "u3", "U1", "0", "00", "", None]
ACTS = [
    "expose",
    "expose",
    "click",
    "click",
    "click",
    "pay",
    "view",
    "view",
    "push_open",
    "reply",
    "share",
    "Click",
    "",
    None,
]
ADDRESSES = ["1.0.0.7"] * 12 + [
    "1.0.0.0",
    "1.0.0.255",
    "1.0.1.0",
    "1.2.3.4",
    "1.2.3.4..",
    "001.002.003.004",
    "+1.2.3.4",
    "16909060",
    "2.0.0.1",
    "1.3.0.0",
    "1.3.0.9",
    "0.0.0.1",
    "1.2",
    "255.255.255.255",
    "256.0.0.0",
    "-1.0",
    "1.-2.3.4",
    "1..2",
    ".",
    "1.2.3.4\n",
    " 1.2.3.4",
    "1.2.3.4:80",
    "::1",
    "١.2.3.4",
    "127.255.255.255.255.255.255.255",
    "128.0.0.0.0.0.0.0",
    "",
    None,
]
EDGE_CASE_EPOCHS = [
    0,
    -5,
    7,
    -100_000_000,
    -1_000_000_000,
    253_402_272_000_000,
    -62_135_625_600_001,
    2**63 - 1,
    -(2**63),
]
AB_TEXTS = [
    *['{"size":{"val":"0","vid":"1"},"a.b c":{"val":"1"}}'] * 3,
    '{"size":{"val":1},"Size":{"val":"x"},"feed_card_size":{"val":"2"}}',
    '{"size":"{\\"val\\":\\"0\\"}","flag":"on","hold":{"vid":"3"},"nil":{"val":null}}',
    '{"rate":{"val":1.50},"deep":{"val":{"k":[1,2]}},"yes":{"val":true},"":{"val":""}}',
    '{"size":{"val":"9"},"size":{"val":"0","val":"1"}}',
    '{"uid":{"val":"from_ab"},"year":{"val":"1"},"ip":{"val":"2.0.0.1"},"ext_label":{"val":"x"},"ab":{"val":"1"}}',
    '{"server_time":{"val":"1572937200"},"meta":{"val":{"pos":"007"}},"ext":{"val":""}}',
    '{"ext":{"val":"no object"}}',
    *(
        "{}",
        "[]",
        "n/a",
        '{"size":{"val":"1"}',
        '{"size":{"val":"1"}} x',
        "{'size':{'val':'1'}}",
        "",
        None,
    ),
]
# Raw JSON literals, as they appear in a payload.
EDGE_CASE_VALUES = [
    "null",
    '""',
    '"  "',
    '" 12 "',
    '"+7"',
    '"007"',
    '"12\\n"',
    '"\\t3"',
    "-0",
    "1.0",
    "1.50",
    "1e3",
    "2E-2",
    "0.00001",
    "12345678.5",
    "2147483648",
    "9223372036854775808",
    "123456789012345678901234567890",
    '"NaN"',
    '"1f"',
    '".5"',
    '"0x1F"',
    "true",
    '"YES"',
    '"f"',
    '"a\\"b\\\\"',
    '"\\u4e2d\\ud83d\\ude00"',
    '"true"',
    '"[1]"',
    "[]",
    '[1.10, "2.20", null]',
    "{}",
    '{ "k" : 1.0, "k" : [ ] }',
]
# Injection attempts that would parse as a single object if they could close the parser's wrapper brackets.
JSON_INJECTION_TEXTS = [
    '{"clt":"a"},null]}junk',
    '{"clt":"a"},null],"x":[1',
    '{"clt":"a"}],"items":[{"clt":"b"}',
    '{"size":{"val":1}},null],"x":null}}',
    '{"clt":"a"},null]},"x":{"items":[1',
]
EDGE_CASE_PARENTS = [
    "null",
    '""',
    '" "',
    "{}",
    '"{}"',
    "7",
    "[]",
    '"null"',
    '"{\\"pos\\":"',
    '"\\"{}\\""',
    '{"pos":null,"extra":1.0}',
    '{"pos":""}',
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "",
    "  ",
    "null",
    "42",
    '"{}"',
    "[{}]",
    '{"clt":"a"',
    '{"clt":"a"} x',
    '{"clt":"a"}{}',
    "{'clt':'a'}",
    '{"dur":NaN}',
    '{"dur":01}',
    '{"a":"\t"}',
    "{1.0:2}",
]
EXTRA_KEYS = [
    "CLT",
    "year",
    "cip",
    "city",
    "ext_label",
    "meta_host",
    "a__b",
    "dotted.key",
    "",
    "来源",
    'quo"te',
]

IP_RANGES = [
    (16777216, 16777471, "C1", "P1", "T1"),
    (16777472, 16777472, "C1", "P1", "T1"),
    (16777473, 16909311, "C2", "P1", "T1"),
    (33554432, 50331647, "C3", "", ""),
    (50331648, 50331650, "C3", "", ""),
    (50331652, 50331660, "C3", "", ""),
    (258, 258, "unknown", "P9", "T9"),
    (4294967040, 4294967295, "C4", "P4", "T4"),
]
IP_RANGE_LINES = [
    "lo,hi,country,province,city",
    "",
    "1,2,a,b",
    "5,4,a,b,c",
    "-1,4,a,b,c",
    "1,4294967296,a,b,c",
    " 1,2,a,b,c",
    "1.0.0.0,9,a,b,c",
    "16777216,16777300,C1,P1,T1",
    "16777301,16777472,C1,P1,T1,extra",
    "+16777473,16800000,C2,P2,",
    "16777216,16777300,C1,P1,T1",
    "16800000,16900000,C5,,",
    "16900000,16909060,C6,,",
    "16973824,16973830,,,",
    "50331640,50331655,C3,,",
    "4294967295,4294967295,C4,P4,T4",
]


def _events(rng):
    events = []
    for record_id in range(1, 901):
        time_ms = (
            EVENTS_START
            + rng.choice([-12, -9, -3, -1, 0, 0, 0, 1, 4]) * 1440 * MINUTE
            + rng.randrange(-9, 10) * 10 * MINUTE
        )
        time_ms += rng.choice([0, 0, 0, 1])
        events.append(
            {
                "record_id": record_id * 3,
                "clt": rng.choice(DEVICES),
                "uid": (
                    rng.choice(ACCOUNTS)
                    if record_id % 40 == 0
                    else rng.choice(["0", "", None])
                ),
                "idfa": (
                    rng.choice(["00000000-0000", "-", None]) if record_id % 90 else "u1"
                ),
                "andid": (
                    f"h{record_id // 14}"
                    if record_id % 7 == 0 and record_id < 60
                    else None
                ),
                "act": rng.choice(ACTS),
                "pg": rng.choice(["home", "feed", "Feed", "a,b", "", None]),
                "blk": rng.choice(["list", "list", "", None]),
                "pos": rng.choice(["T1", "T2", ""]),
                "itemid": rng.choice(
                    ["i1", "i1", "i1", "i2", "i2", f"i{record_id % 17}", "", None]
                ),
                "ip": rng.choice(ADDRESSES),
                "av": rng.choice(["7.1", "7.2", "", None]),
                "imeis": rng.choice(
                    ["01,1, 01 ,,000", "1", " ", "A,a", "0\t", "", None]
                ),
                "kv": rng.choice(['{"a": 1}', 'q"\\/\b\f\n\r\t\x00\x1f\x7f 😀', None]),
                "ab": rng.choice(AB_TEXTS[:3] + [AB_TEXTS[record_id % len(AB_TEXTS)]]),
                "eid": rng.choice([0, 1, 2]),
                "dur": rng.choice(
                    [0, -1, 2**62 + 1, rng.randrange(1, 9000), rng.randrange(1, 9000)]
                ),
                "et": rng.choice(
                    [
                        time_ms,
                        time_ms + 5 * MINUTE,
                        time_ms - 5 * MINUTE - 1,
                        time_ms // 1000,
                        rng.choice(EDGE_CASE_EPOCHS),
                    ]
                ),
                "lt": rng.choice([0, 1]),
                "vt": 0,
                "server_time": rng.choice(
                    [time_ms] * 8
                    + [
                        time_ms // 1000,
                        rng.choice([n for n in EDGE_CASE_EPOCHS if n != 7]),
                    ]
                ),
                "meta__host": rng.choice(["h1", "h2", "", None]),
                "meta__file_name": rng.choice(["f1", "f1", "", None]),
                "meta__line_number": rng.choice(
                    [str(rng.randrange(90)), "+3", "03", " 3", "-2", "x", None]
                ),
            }
        )
    rows = events + rng.choices(events, k=40) + events[:1] * 100
    return rng.sample(rows, len(rows))


def _generate_payload(rng, topic, time_ms):
    epoch = rng.choice(
        [time_ms] * 9
        + [time_ms // 1000, time_ms - 200 * MINUTE, rng.choice(EDGE_CASE_EPOCHS)]
    )
    meta = {
        "pos": rng.choice(["9", 9, "+09", "9", " 9"]),
        "line_number": "1",
        "host": rng.choice(["h1", "h2", None]),
    }
    record = {
        "clt": rng.choice(DEVICES),
        "uid": rng.choice(ACCOUNTS),
        "ip": rng.choice(ADDRESSES),
        "server_time": epoch,
    }
    record |= {
        "app_track": {
            "act": rng.choice(ACTS),
            "pg": rng.choice(["home", "home", "debug", None]),
            "dur": rng.choice([5, "5", -1]),
            "et": rng.choice(
                [
                    time_ms,
                    -1500,
                    253_402_271_999_999,
                    -62_135_625_600_999,
                    *EDGE_CASE_EPOCHS,
                ]
            ),
            "ab": rng.choice(AB_TEXTS),
            "meta": rng.choice([meta, json.dumps(meta)]),
            "ext": {"label": rng.choice(["L", None]), "n": [1]},
        },
        "user_profile": {
            "gender": rng.choice([0, 1, "1", 2, None, " "]),
            "level": rng.choice([1, 1, 2]),
            "vip": rng.choice([True, "N"]),
            "score": rng.choice([1.25, "1e2"]),
            "tags": ["x"],
            "geo": {"lat": 1.5, "shared": 1},
            "stats": json.dumps({"fans": 3}),
        },
        "api_access": {
            "path": rng.choice(["/a", "/a?x=1?y", "/A/", "?q", "", None]),
            "status": rng.choice([200, 500, 0, "503"]),
            "cost": rng.choice([0.5, 2, 1e-7, None]),
            "bytes": 2**40,
            "meta": meta,
        },
        "push_receipt": {
            "push_id": 2**53 + 1,
            "campaign": rng.choice(["c", None]),
            "delivered": rng.choice([True, "y", False]),
        },
    }.get(topic, {"probe": "p"})
    members = [
        (key, json.dumps(value, ensure_ascii=rng.random() < 0.5))
        for key, value in record.items()
    ]
    if (
        topic == "app_track"
        and (record["ab"] or "").endswith("}}")
        and "'" not in record["ab"]
        and rng.random() < 0.7
    ):
        members.append(("ab", record["ab"]))
    schema = KNOWN_SCHEMAS.get(topic, {"probe": "String"})
    for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
        key = rng.choice(
            [key for key in schema if key not in ("server_time", "ab")][-12:]
            + EXTRA_KEYS[:8]
        )
        if isinstance(schema.get(key), dict):
            nested_json = (
                f'{{"{rng.choice(list(schema[key]))}":{rng.choice(EDGE_CASE_VALUES)}}}'
            )
            members.append(
                (
                    key,
                    rng.choice(
                        [
                            nested_json,
                            json.dumps(nested_json),
                            rng.choice(EDGE_CASE_PARENTS),
                        ]
                    ),
                )
            )
        else:
            members.append((key, rng.choice(EDGE_CASE_VALUES)))
    if rng.random() < 0.2:
        members.append(
            (rng.choice([*EXTRA_KEYS, "kv", "nick"]), rng.choice(EDGE_CASE_VALUES))
        )
    colon, comma = rng.choice([(":", ","), (":", ","), (" : ", " ,\n ")])
    payload = (
        "{"
        + comma.join(json.dumps(key) + colon + value for key, value in members)
        + "}"
    )
    return rng.choice(
        [
            payload,
            payload,
            payload,
            f"\n {payload} ",
            payload.replace("push_open", "push\\u005fopen"),
        ]
    )


def generate_records(rng, count=1500):
    """Generate ``topic_records`` rows in arrival order, so offsets increase within each partition."""
    topics = ["app_track"] * 5 + [
        "user_profile",
        "user_profile",
        "api_access",
        "push_receipt",
        "probe",
        "stray",
    ]
    records, offsets, payloads = [], {}, {}
    for n in range(count):
        topic = rng.choice(topics)
        partition = rng.choice([0, 0, 1])
        time_ms = (
            RECORDS_START
            + (n * 600 // count - 100) // 5 * 5 * MINUTE
            + (1440 * MINUTE if n > count * 0.8 else 0)
        )
        previous_payloads = payloads.setdefault((topic, partition), [])
        random_value = rng.random()
        if random_value < (0.4 if 300 < n < 450 else 0.06):
            payload = rng.choice(MALFORMED_PAYLOADS)
        elif random_value > 0.85 and previous_payloads:
            payload = rng.choice(previous_payloads[-12:])
        else:
            payload = _generate_payload(
                rng, topic, time_ms + rng.choice([0, 0, 1, -10 * MINUTE, -30 * MINUTE])
            )
        previous_payloads.append(payload)
        offsets[topic, partition] = offsets.get(
            (topic, partition), 2**33
        ) + rng.choice([1] * 20 + [3, 2**18, 2**19])
        logged_us = time_ms * 1000 + rng.choice(
            [0, 0, 0, 1, -1, 999, -20 * MINUTE * 1000]
        )
        logged_at = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(
            microseconds=logged_us
        )
        records.append(
            (
                topic,
                partition,
                offsets[topic, partition],
                logged_at,
                rng.choice(["k", None]),
                payload,
            )
        )
    return records


def _configs():
    schemas = {topic: json.dumps(schema) for topic, schema in KNOWN_SCHEMAS.items()}
    receipts_sql = (
        "SELECT clt, push_id, campaign FROM tbl_filtered_data WHERE delivered"
    )
    return [
        ("app_track", "app_track_clean", schemas["app_track"], TRACKING_SQL),
        ("user_profile", "user_profile_clean", schemas["user_profile"], None),
        (
            "api_access",
            "api_access_clean",
            schemas["api_access"],
            "SELECT DISTINCT path FROM tbl_filtered_data",
        ),
        ("push_receipt", "push_receipt_clean", schemas["push_receipt"], receipts_sql),
        (
            "probe",
            None,
            '{"probe":"Long", "a__b":"long", "CLT":null, "clt":{}, "ip":"{}",'
            ' "year":{"x":{"y":"Long"}}, "probe":"String"}',
            None,
        ),
        ("stray", "out", '{"probe":"String"', None),
        ("quiet", "out", '{"n":"Integer","m":{"k":"Double"}}', "SELEC 1"),
        *(
            (f"unusable{n}", "out", schema_json, None)
            for n, schema_json in enumerate(["{}", "[]", "", None, '{"a":NaN}'])
        ),
    ]


def _generate_catalog(rng):
    topic_names = [
        "app_track",
        "user_profile",
        "api_access",
        "push_receipt",
        "track_out",
        "profile_out",
        "access_out",
        "quiet",
    ]
    topics = [
        *enumerate(topic_names, start=1),
        *((n, f"t{n % 23}") for n in range(20, 46)),
        (50, "T1"),
    ]
    udfs = [
        (1, "parse_region"),
        (2, "parse_time"),
        (3, "parse_ab"),
        (4, "parse_gender"),
        (5, "parse_path"),
        (6, "Parse_time"),
    ]
    flows = [(1, 1, 5), (2, 2, 6), (3, 3, 7), (4, 4, 7), (5, 4, 6)]
    fields, rules = [], []

    def add_field(topic_id, name, field_type="String"):
        fields.append((len(fields) + 1, topic_id, name, field_type))
        return str(len(fields))

    for flow_id, column, udf_id, outputs in [
        *(
            (1, "clt", None, ["clt"]),
            (1, "act", None, ["dur", "meta__pos"]),
            (1, "ip", 1, ["cip", "city"]),
            (1, "ip", 1, ["zip"]),
        ),
        *(
            (1, "et", 2, ["clock"]),
            (1, "server_time", 2, ["hour", "time"]),
            (1, "ab", 3, ["tests"]),
            (1, "pg", 5, ["route"]),
        ),
        *(
            (2, "gender", 4, ["sex"]),
            (2, "ip", 1, ["region"]),
            (2, "uid", 99, ["score", "vip"]),
            (3, "status", 4, ["a", "b"]),
        ),
        *((4, "clt", None, ["clt"]), (5, "clt", None, ["campaign"])),
    ]:
        _, source, target = flows[flow_id - 1]
        rules.append(
            (
                len(rules) + 1,
                flow_id,
                add_field(source, column),
                ", ".join(add_field(target, name) for name in outputs),
                udf_id,
            )
        )
    add_field(8, "n", "Integer"), add_field(8, "n", "Long"), add_field(
        8, "m__k", "Double"
    ), add_field(8, "N", None)

    chain_topic_ids = list(range(20, 46))
    flows += [(n, n, n + 1) for n in chain_topic_ids[:-1]] + [
        (60, 30, 25),
        (61, 50, 50),
        (62, None, 21),
        (63, 21, None),
        (64, 99, 20),
        (65, 20, 21),
    ]
    field_ids_by_topic = {
        n: [
            add_field(n, name, rng.choice(["Long", "long", None]))
            for name in ("x", "y", "it's", "x")
        ]
        for n in [*chain_topic_ids, 50, 99, None]
    }
    for flow_id, source, target in flows[5:] * 4:
        output_ids = [
            rng.choice(field_ids_by_topic[target] * 5 + ["", "x", "1"])
            for _ in range(rng.choice([1, 1, 2]))
        ]
        input_ids = rng.choice(
            field_ids_by_topic[source] * 5
            + [f" 0{field_ids_by_topic[22][0]} ", "1,2", "1.0", None]
        )
        rules.append(
            (
                len(rules) + 1,
                rng.choice([flow_id] * 9 + [None]),
                input_ids,
                rng.choice([",".join(output_ids)] * 9 + [None]),
                rng.choice([None] * 4 + [1, 2, 6, 99]),
            )
        )

    conditions = [
        *(
            (1, "CAST(act AS INT) > 0"),
            (1, ""),
            (1, "dur >"),
            (1, "clt"),
            (1, "true) OR (false"),
            (1, "count(*) > 0"),
            (1, "partition_no = 0"),
        ),
        *(
            (1, None),
            (1, "clt != '' AND dur >= 0 AND pg != 'debug' -- in force"),
            (2, "nope > 1"),
            (2, "vip OR stats__posts > 0"),
        ),
        *(
            (3, "status < 500"),
            (62, "x"),
            (None, "x"),
            (63, None),
            (20, "a"),
            (43, "b"),
        ),
    ]
    validations = [
        (n, flow_id, condition)
        for n, (flow_id, condition) in enumerate(conditions, start=1)
    ]
    return {
        "topic_info": topics,
        "topic_fields": fields,
        "topic_flows": flows,
        "transform_rules": rules,
        "rule_udfs": udfs,
        "validation_rules": validations,
    }


def _generate_monitor_rows(rng):
    rows = [
        (dt, "t1", 5, 5)
        for dt in ("20240230", "2024-12-01", "2024121", "00000101", "", "202412011")
    ]
    for topic in ("app_track", "t1", "t2", "t3", "t20", "t21", "T1"):
        for days_ago in range(40 if topic == "t3" else 110):
            day = date(2024, 12, 30) - timedelta(days_ago)
            baseline = (
                2**33
                * (1.6 if day.weekday() > 4 else 1)
                * 0.997**days_ago
                * rng.uniform(0.93, 1.07)
            )
            count = int(baseline * rng.choice([1] * 17 + [0, 0.4, 3]))
            if rng.random() > 0.08:
                rows.append((f"{day:%Y%m%d}", topic, count, count // 2))
    return rows


def _generate_next_release(tables):
    """Generate config changes that fix some records, break a topic, change a filter, and unshare or swap a UDF."""
    relaxed_schemas = {
        name: json.dumps(dict.fromkeys(KNOWN_SCHEMAS[name], "String"))
        for name in KNOWN_SCHEMAS
    }
    explode_sql = "SELECT explode(array(1, 2)) AS n, parse_region(ip) AS r FROM tbl_filtered_data WHERE uid = 'u1'"
    rules = [rule for rule in tables["transform_rules"] if rule[0] not in (2, 15)]
    return {
        "topic_configs_next": [
            ("app_track", "app_track_clean", relaxed_schemas["app_track"], None),
            ("user_profile", "profiles", relaxed_schemas["user_profile"], explode_sql),
            (
                "push_receipt",
                "push_receipt_clean",
                relaxed_schemas["push_receipt"],
                "SELECT missing FROM tbl_filtered_data",
            ),
        ],
        "topic_fields_next": [
            (*row[:2], "lt" if row[2] == "et" else row[2], row[3])
            for row in tables["topic_fields"]
        ],
        "transform_rules_next": [
            (*rule[:4], 6) if rule[0] == 9 else rule for rule in rules
        ],
        "validation_rules_next": [
            *tables["validation_rules"],
            (99, 1, "act != 'click'"),
        ],
    }


def write_synthetic_tables(folder):
    rng = random.Random(11)
    range_starts = (rng.randrange(2**20, 2**20 + 3000) for _ in range(150))
    ip_lines = (
        IP_RANGE_LINES
        + [f"{lo},{lo + rng.choice([0, 1, 5, 40])},X,Y,{lo % 2}" for lo in range_starts]
        + ["0,4294967295,all,,"]
    )
    records = generate_records(rng)
    tables = {
        "track_events": _events(rng),
        "topic_records": rng.sample(records, len(records)),
        "ip_ranges": IP_RANGES,
        "ip_lines": list(enumerate(ip_lines, start=1)),
        "topic_configs": _configs(),
        "flow_monitor": _generate_monitor_rows(rng),
        **_generate_catalog(rng),
    }
    for name, rows in (tables | _generate_next_release(tables)).items():
        write_table(folder, name, rows)
