"""Price decoding on hand-built messages, including malformed and boundary values."""

import decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from furrow.functions import prices as P
from furrow.operators import messages as ops

D = decimal.Decimal


def _one(spark, expr, text):
    return spark.createDataFrame([(text,)], "t string").select(expr(F.col("t")).alias("v")).first()["v"]


@pytest.mark.parametrize("text,expected", [
    ("BNI=", D("12.34")), ("+y4=", D("-12.34")), ("AeJA", D("1234.56")), ("Les=", D("117.55")), ("Imc=", D("88.07")),
    ("J8s=", D("101.87")), ("Fns=", D("57.55")), ("Yw==", D("0.99")), ("AAAR3w==", D("45.75")),
    ("QUgAAA==", D("10952376.32")), ("AQEBAQEBAQEB", None), ("", None), ("BNI", None), ("BN I=", None), ("J]", None),
    ("AAAAAAAAAAAE0g==", D("12.34")), ("//////////s=", D("-0.05")),
])
def test_decimal_bytes(spark, text, expected):
    assert _one(spark, P.price_from_decimal_bytes, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("QUgAAA==", 12.5), ("QFjQAAAAAAA=", 99.25), ("AAAR3w==", 6.41e-42), ("AAAAAQ==", 2.0 ** -149),
    ("BNI=", None), ("f8AAAA==", None), ("RHpAAA==", None), ("wUgAAA==", None),
])
def test_ieee_bytes(spark, text, expected):
    got = _one(spark, P.price_from_ieee_bytes, text)
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected, rel=1e-6)


def test_ieee_subnormal_is_exact(spark):
    # 0x000011DF as a big-endian float is the subnormal 4575 * 2^-149.
    assert _one(spark, P.price_from_ieee_bytes, "AAAR3w==") == 4575 * 2.0 ** -149


@pytest.mark.parametrize("text,expected", [
    ("BNI=", 537.64), ("Yw==", 0.99), ("AAAR3w==", 45.75), ("Les=", 602.05), ("Imc=", 264.02), ("J8s=", 520.07),
    ("Fns=", 315.10), ("QUgAAA==", None), ("QFjQAAAAAAA=", None), ("", None), ("AeJA", None),
])
def test_cents_bytes(spark, text, expected):
    got = _one(spark, P.price_from_cents_bytes, text)
    assert (got is None and expected is None) or got == pytest.approx(expected)


def test_token_and_defaults(spark):
    assert _one(spark, P.token_override, "Les=") == D("45.75")
    assert _one(spark, P.token_override, "les=") is None
    assert _one(spark, P.category_default, "soil") == D("19.99")
    assert _one(spark, P.category_default, "Soil") == D("0.00")


# Made-up sales messages for the older consumer's nine price rules (category soil, default 19.99).
HEURISTIC = [
    ('{"category":"soil","quantity":1}', 0.0),
    ('{"category":"soil","quantity":1,"price":12.5}', 12.5),
    ('{"category":"soil","quantity":1,"price":"12.5"}', 12.5),
    ('{"category":"soil","quantity":1,"price":"-3"}', -3.0),
    ('{"category":"soil","quantity":1,"price":"1234"}', 1234.0),
    ('{"category":"soil","quantity":1,"price":"J]"}', 19.99),
    ('{"category":"soil","quantity":1,"price":"Le s="}', 19.99),
    ('{"category":"soil","quantity":1,"price":"QUgAAA=="}', 12.5),
    ('{"category":"soil","quantity":1,"price":"AAAR3w=="}', 4575 * 2.0 ** -149),
    ('{"category":"soil","quantity":1,"price":"QFjQAAAAAAA="}', 99.25),
    ('{"category":"soil","quantity":1,"price":"Les="}', 602.05),
    ('{"category":"soil","quantity":1,"price":"Imc="}', 264.02),
    ('{"category":"soil","quantity":1,"price":"J8s="}', 520.07),
    ('{"category":"soil","quantity":1,"price":"Fns="}', 315.10),
    ('{"category":"soil","quantity":1,"price":"Yw=="}', 0.99),
    ('{"category":"soil","quantity":1,"price":"+y4="}', 120.27),
    ('{"category":"soil","quantity":1,"price":"AeJA"}', 19.99),
    ('{"category":"soil","quantity":1,"price":"AQEBAQEBAQEB"}', 19.99),
    ('{"category":"soil","quantity":1,"price":""}', 19.99),
    ('{"category":"soil","quantity":1,"price":null}', 19.99),
]


def test_heuristic_rules(spark):
    rows = [(0, i, None, None, v) for i, (v, _) in enumerate(HEURISTIC)]
    df = spark.createDataFrame(rows, "log_partition int, log_offset long, log_time timestamp, record_key string, value string")
    got = {r.log_offset: r.price for r in ops.heuristic_lines(df).collect()}
    for i, (_, expected) in enumerate(HEURISTIC):
        assert got[i] == pytest.approx(expected, rel=1e-9, abs=1e-300), HEURISTIC[i]


# Made-up messages covering the category and quantity defaults for missing or odd fields.
MESSAGES = [
    ('{"category":"soil","quantity":2,"price":12.5}', "soil", 25.0),
    ('{"category":"soil","quantity":2.9,"price":10}', "soil", 20.0),
    ('{"category":"soil","price":10}', "soil", 0.0),
    ('{"quantity":2,"price":10}', "unknown", 20.0),
    ('{"category":null,"quantity":1,"price":10}', "null", 10.0),
    ('{"category":"tools","quantity":3,"price":"J]"}', "tools", 0.0),
    ("{}", "unknown", 0.0), ("[1]", "unknown", 0.0), ("7", "unknown", 0.0), ("", "unknown", 0.0),
    ("{bad", "error", 0.0), ("{'price':1}", "error", 0.0), (None, "error", 0.0),
]


def test_heuristic_categories(spark):
    rows = [(0, i, None, None, v) for i, (v, _, _) in enumerate(MESSAGES)]
    df = spark.createDataFrame(rows, "log_partition int, log_offset long, log_time timestamp, record_key string, value string")
    got = {r.log_offset: (r.category, r.revenue) for r in ops.heuristic_lines(df).collect()}
    for i, (_, category, revenue) in enumerate(MESSAGES):
        assert got[i] == (category, pytest.approx(revenue)), MESSAGES[i]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.decimals(min_value=D("-99999999.99"), max_value=D("99999999.99"), places=2, allow_nan=False),
                min_size=1, max_size=300))
def test_decimal_round_trip(spark, values):
    edges = [D("0.00"), D("1.27"), D("1.28"), D("-1.28"), D("-1.29"), D("327.67"), D("327.68"), D("99999999.99"), D("-99999999.99")]
    df = spark.createDataFrame([(v,) for v in values + edges], "p decimal(10,2)")
    out = df.select("p", P.price_from_decimal_bytes(P.decimal_to_base64(F.col("p"))).alias("back")).collect()
    assert all(r.back == r.p for r in out)
