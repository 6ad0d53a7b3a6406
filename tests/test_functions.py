"""Test scalar functions on edge cases against a Python reference. Inputs are synthetic, many deliberately malformed."""

import json
import random
import re

import pytest

from tests import plain
from tests.made_up import (
    AB_TEXTS,
    ADDRESSES,
    MALFORMED_PAYLOADS,
    JSON_INJECTION_TEXTS,
    EDGE_CASE_EPOCHS,
    EDGE_CASE_VALUES,
)
from tests.tables import create_table_df, get_physical_plan, make_topic_records
from topicflow.functions import json_text
from topicflow.functions.addresses import address_number
from topicflow.functions.named import register_functions
from topicflow.functions.text import group_concat, quote_identifier, literal
from topicflow.operators.any_topic import validate_records
from topicflow.operators.decode import decode
from topicflow.operators.schemaless import clean_schemaless
from topicflow.plans.schema import TopicSchema, InvalidSchemaError
from topicflow.plans.user_sql import run_sql
from topicflow.session import configured, small_frame

KEYS = [
    "a",
    "A",
    "n",
    "d",
    "b",
    "ext",
    "meta",
    "pos",
    "ab",
    "val",
    "ip",
    "server_time",
    "year",
    "",
    'q"`$',
    "{,",
    "值",
]
SCHEMA = {
    **{
        "a": "String",
        "A": "Map",
        "n": "Long",
        "d": "Double",
        "b": "Boolean",
        'q"`$': "String",
        "": "String",
    },
    "ext": {"a": "String", "n": "Integer"},
    "meta": {},
}
SCALARS = [
    *EDGE_CASE_VALUES,
    "7",
    "0",
    "-0.0",
    "1E+2",
    "1e999",
    '"1.5"',
    '"x:1.50,"',
    '"\\":1.0"',
    '"]}"',
    '"\\\\"',
]


def random_json(rng, depth, kind=None):
    kind = kind or rng.choice(
        ["scalar"] * 4 + ["object", "object", "array", "quoted", "deep"] * (depth > 0)
    )
    space = rng.choice(["", "", "", " ", "\n\t"])
    if kind == "scalar":
        return rng.choice(SCALARS)
    if kind == "deep":
        return '{"a":[' * 9 + rng.choice(SCALARS) + "]}" * 9
    if kind == "quoted":
        return json.dumps(random_json(rng, depth, "object"))
    values = [random_json(rng, depth - 1) for _ in range(rng.randrange(5))]
    if kind == "array":
        return "[" + f",{space}".join(values) + "]"
    members = (
        f"{json.dumps(rng.choice(KEYS))}{space}:{space}{value}" for value in values
    )
    return "{" + space + f"{space},{space}".join(members) + space + "}"


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(5)
    originals = [random_json(rng, 3, "object") for _ in range(1500)]
    originals += [
        *JSON_INJECTION_TEXTS,
        *(
            json.dumps({key: text})
            for key in ("meta", "ext", "ab")
            for text in JSON_INJECTION_TEXTS
        ),
    ]
    originals += [
        '{"ext":{"\ufdd0":"x","a":"y"}}',
        '{"a":"\ufdd0number\ufdd11","d":1.50}',
    ]
    mutation_points = ((text, rng.randrange(len(text))) for text in originals[:500])
    mutated = [
        text[:pos] + rng.choice(["", '"', "}", ",", "0", "\\"]) + text[pos + 1 :]
        for text, pos in mutation_points
    ]
    # Skip mutations that may contain a lone surrogate: it is invalid Unicode, so the expected result is undefined.
    return list(
        dict.fromkeys(
            [
                *originals,
                *(
                    text
                    for text in mutated
                    if "ud83d" not in text and "ude00" not in text
                ),
            ]
        )
    )


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, spark):
    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def create_payload_df(spark, payloads):
    return small_frame(
        spark, [(text,) for text in [*payloads, *MALFORMED_PAYLOADS]], "payload string"
    ).repartition(4)


def evaluate(spark, expression, values):
    df = small_frame(spark, [(value,) for value in values], "x string").repartition(1)
    return dict(df.selectExpr("x", expression).collect())


@pytest.mark.parametrize(
    "columns",
    [None, ["a"], ["A", "ext__a"]],
    ids=["whole", "one column", "two columns"],
)
def test_decode_matches_reference_on_random_json(
    spark, documents, either_mode, columns
):
    schema_spec = SCHEMA | dict.fromkeys(KEYS[7:13], "String")
    schema = (
        TopicSchema.of(schema_spec).narrowed(columns)
        if columns
        else TopicSchema.of(schema_spec)
    )
    for row in decode(create_payload_df(spark, documents), schema).collect():
        expected = plain.decode(row.payload, schema_spec)
        assert (row.reason, row.bad_fields) == expected[:2], row.payload
        for name, value in zip(schema.columns, row.record) if expected.values else ():
            assert normalize_json_containers(value) == normalize_json_containers(
                expected.values[name]
            ), row.payload


def normalize_json_containers(text):
    """Canonicalize JSON objects and arrays so comparisons ignore formatting; return other values unchanged."""
    return (
        plain.canonicalize_json(text)
        if isinstance(text, str) and text.startswith(("{", "["))
        else text
    )


def test_object_members_match_reference_on_random_json(spark, documents, either_mode):
    members_expr = json_text.object_members("payload")
    typed_expr = f"transform({members_expr}, entry -> struct(entry.key, entry.text, {json_text.json_type('entry')}))"
    for payload, actual, is_object in (
        create_payload_df(spark, documents)
        .selectExpr("payload", typed_expr, json_text.is_object("payload"))
        .collect()
    ):
        expected = plain.as_object(payload)
        assert is_object == (actual is not None) == (expected is not None), payload
        assert [
            (key, normalize_json_containers(text), text is None or kind)
            for key, text, kind in actual or ()
        ] == [
            (
                key,
                normalize_json_containers(plain.to_text(value)),
                value is None or plain.json_type(value),
            )
            for key, value in (expected or {}).items()
        ], payload


def test_clean_schemaless_matches_reference_on_random_json(
    spark, documents, either_mode, made_up, regions
):
    def normalize_message(message):
        return {
            key: (
                plain.json_type(value),
                normalize_json_containers(plain.to_text(value)),
            )
            for key, value in message.items()
        }

    for row in clean_schemaless(create_payload_df(spark, documents), regions).collect():
        parsed = plain.as_object(row.payload)
        expected = None if parsed is None else plain.schemaless(parsed, made_up.region)
        if expected is None or expected.is_broken:
            assert row.record is None and row.reason is not None, row.payload
        else:
            assert normalize_message(plain.as_object(row.record)) == normalize_message(
                expected.message
            ), row.payload
            assert len(list(plain.raw_members(row.record))) == len(
                expected.message
            ), row.payload


def test_validate_records_rejects_json_injection(spark):
    records_df = create_table_df(
        spark, "topic_records", make_topic_records("t", JSON_INJECTION_TEXTS)
    )
    validated_df = validate_records(
        records_df,
        create_table_df(
            spark, "topic_configs", [("t", "out", '{"clt":"String"}', None)]
        ),
    )
    assert [row.reason for row in validated_df.collect()] == ["not_object"] * len(
        JSON_INJECTION_TEXTS
    )


def test_address_number_converts_ip_to_long(spark, either_mode):
    ip_numbers = evaluate(spark, address_number("x"), ADDRESSES)
    assert ip_numbers == {ip: plain.ip_to_long(ip) for ip in ADDRESSES}
    assert (ip_numbers["1.2.3.4"], ip_numbers["1.2"], ip_numbers["::1"]) == (
        16909060,
        258,
        None,
    )


@pytest.mark.parametrize(
    "name, values",
    [
        ("parse_region", ADDRESSES),
        (
            "parse_time",
            [
                *map(str, EDGE_CASE_EPOCHS),
                "1572937200",
                "1572937200123",
                "+157293720",
                " 1",
                "x",
                None,
            ],
        ),
        ("parse_ab", AB_TEXTS),
        ("parse_path", ["/a", None]),
    ],
)
def test_sql_functions_match_reference(
    spark, made_up, regions, either_mode, name, values
):
    register_functions(spark, regions)
    reference_fn = plain.named_functions(made_up.region)[name]
    assert evaluate(spark, f"{name}(x)", values) == {
        value: reference_fn(value) for value in values
    }


@pytest.mark.parametrize(
    "sql_text, wanted",
    [
        ("SELECT explode(parse_ab(ab)) FROM tbl_filtered_data", [("size", "1")]),
        (
            "SELECT v FROM tbl_filtered_data LATERAL VIEW explode(PARSE_AB (trim(ab))) AS k, v",
            [("1",)],
        ),
        (
            "SELECT given FROM tbl_filtered_data ORDER BY parse_time(given)['minute'] DESC",
            [(60_000,), (0,)],
        ),
        (
            "SELECT transform(array(given, 1), x -> parse_gender(x /* ) */)), 'parse_ab(\\')' -- parse_time(\n"
            "FROM tbl_filtered_data WHERE given = 0",
            [(["女", "男"], "parse_ab(')")],
        ),
    ],
)
def test_sql_functions_in_generators_order_by_and_lambdas(
    spark, regions, sql_text, wanted
):
    register_functions(spark, regions)
    df = small_frame(
        spark, [(0, '{"size":{"val":1}}'), (60_000, None)], "given bigint, ab string"
    )
    assert list(map(tuple, run_sql(df, sql_text).collect())) == wanted


@pytest.mark.parametrize(
    "sql_text, wanted",
    [
        (
            "SELECT n FROM tbl_filtered_data ORDER BY parse_region(ip)['city'] DESC, n",
            [(3,), (2,), (1,), (4,)],
        ),
        (
            "SELECT v FROM tbl_filtered_data LATERAL VIEW explode(parse_region(ip)) AS k, v WHERE v = 'P4'",
            [("P4",)],
        ),
        (
            "SELECT a.n, b.n FROM tbl_filtered_data a JOIN tbl_filtered_data b"
            " ON parse_region(a.ip)['city'] = parse_region(b.ip)['city'] AND a.n < b.n",
            [(1, 4)],
        ),
    ],
)
def test_parse_region_in_order_by_generators_and_joins(
    spark, regions, sql_text, wanted
):
    register_functions(spark, regions)
    df = small_frame(
        spark,
        enumerate(["1.0.0.1", "255.255.255.255", None, "1.2.3.4"], 1),
        "n int, ip string",
    )
    result = run_sql(df, sql_text)
    assert list(map(tuple, result.collect())) == wanted
    assert not re.search("NestedLoop|Cartesian|Python", get_physical_plan(result))


def test_parse_region_in_lambda_matches_reference(spark, made_up, regions, either_mode):
    register_functions(spark, regions)
    boundary_ips = [
        str(bound + delta)
        for row in made_up.rows("ip_ranges")
        for bound in row[:2]
        for delta in (-1, 0, 1)
    ]
    df = small_frame(spark, [(ADDRESSES + boundary_ips,)], "ips array<string>")
    (actual,) = run_sql(
        df, "SELECT transform(ips, x -> parse_region(x)) FROM tbl_filtered_data"
    ).first()
    assert actual == list(
        map(
            plain.named_functions(made_up.region)["parse_region"],
            ADDRESSES + boundary_ips,
        )
    )


def test_sql_functions_accept_numeric_arguments(spark, regions):
    register_functions(spark, regions)
    labels = evaluate(
        spark, "parse_gender(CAST(x AS INT))", ["0", "1", "2", "-1", None]
    )
    assert labels == {"0": "女", "1": "男", "2": "ukn", "-1": "ukn", None: None}
    assert evaluate(spark, "parse_time(CAST(x AS BIGINT))", ["1572937200"]) == {
        "1572937200": {
            "time": 1572937200,
            "year": 2019,
            "month": 11,
            "day": 5,
            "hour": 15,
            "minute": 0,
        }
    }


@pytest.mark.parametrize(
    "text", ["it's", "back\\slash\\", "${spark.app.name}", "new\nline", "`", '"', "😀"]
)
def test_literal_escapes_special_characters(spark, text):
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text


def test_quote_identifier_escapes_special_characters(spark):
    assert spark.range(1).selectExpr(
        f"id AS {quote_identifier('a`b.c d')}"
    ).columns == ["a`b.c d"]


def test_group_concat_skips_nulls_and_never_returns_null(spark):
    df = small_frame(
        spark,
        [(1, 2, "a"), (1, 3, None), (1, 1, "b"), (2, 1, None)],
        "g int, place int, x string",
    )
    df.createOrReplaceTempView("texts")
    result = spark.sql(
        f"SELECT g, {group_concat('x')}, {group_concat('x', 'place')} FROM texts GROUP BY g"
    )
    assert sorted(map(tuple, result.collect())) == [(1, "a,b", "b,a"), (2, "", "")]


@pytest.mark.parametrize("text", [None, "", "{}", "[]", '{"a":"Long"', '{"a":NaN}'])
def test_invalid_schemas_are_rejected(text):
    with pytest.raises(InvalidSchemaError):
        TopicSchema.parse(text)


def test_schema_preserves_declared_column_order():
    schema = TopicSchema.parse(
        '{"z":"long", "geo":{"lat":"Double","x":{"y":"Long"}}, "a__b":"Integer"}'
    )
    assert schema.ddl == "`z` string, `geo__lat` double, `geo__x` string, `a__b` int"
