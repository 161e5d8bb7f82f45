"""Messages read to the letter: what counts as blank, and values that are not strings."""

import datetime as dt

from pyspark.sql import functions as F

from furrow import schemas
from furrow.operators import messages


def topic(spark, texts):
    return spark.createDataFrame([(0, i, dt.datetime(2026, 3, 2), None, t) for i, t in enumerate(texts)], schemas.SALES_JSON_TOPIC)


def test_only_json_white_space_is_blank(spark):
    df = topic(spark, ["", " \t\r\n", "\x0c", "\x0b ", " ", None])
    got = {r.log_offset: (r.reason, r.category) for r in messages.malformed(df).collect()}
    assert got == {0: ("empty", "unknown"), 1: ("empty", "unknown"), **{i: ("invalid_json", "error") for i in (2, 3, 4)}, 5: ("null_value", "error")}


def test_values_keep_their_json_text(spark):
    # messages made up for the test
    cases = {
        '{"category": 1.50, "price": 200.0}': ("1.50", "200.0"),
        '{"meta":{"price":200.0,"category":"x"},"price":200,"category":{"b": 1.0, "a":[2]}}': ('{"b": 1.0, "a":[2]}', "200"),
        '{"note":"a \\"price\\": 7, }","price" : 1E2 ,"category":true}': ("true", "1E2"),
        '{"price":"1.50","category":[1, "]"]}': ('[1, "]"]', "1.50"),
        '{"price":null,"category":"caf\\u00e9"}': ("café", "null"),
        '{"category":[[[[[[1.0]]]]]],"price":-0.10}': ("[[[[[[1]]]]]]", None),
        '{"note":"' + "x, " * 20_000 + '","price":12345678901234567890.10}': ("unknown", "12345678901234567890.10"),
    }
    got = messages.json_extract(topic(spark, list(cases))).collect()
    for r, (text, (category, price)) in zip(sorted(got, key=lambda r: r.log_offset), cases.items(), strict=True):
        assert r.category == category and price in (r.price_text, None), text[:90]
    lines = messages.exact_lines(topic(spark, ['{"category": 1.50, "price": 2, "quantity": 3}'])).select("category", F.col("revenue").cast("double"))
    assert [tuple(r) for r in lines.collect()] == [("1.50", 6.0)]
