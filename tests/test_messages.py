"""Sales JSON jobs checked record by record against plain-Python statements of the same rules."""

import collections
import decimal
import math
import os

import duckdb
import pytest

import brute
from furrow.plans import messages as plans


def _records(data_dir, distinct=True):
    q = "SELECT {} log_partition, log_offset, log_time, value FROM read_parquet('{}')".format(
        "DISTINCT" if distinct else "", os.path.join(data_dir, "sales_json_messages.parquet")
    )
    return duckdb.connect().execute(q).fetchall()


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_line_revenue(spark, data_dir):
    expected = {}
    for p, o, _, v in _records(data_dir):
        status, cat, price, q, rev = brute.line(v)
        if status == "ok":
            expected[(p, o)] = (cat, price, q, rev)
    got = {(r.log_partition, r.log_offset): (r.category, r.price, r.quantity, r.revenue)
           for r in plans.line_revenue(spark, data_dir).collect()}
    assert got == expected


def test_malformed_bucket(spark, data_dir):
    expected = {}
    for p, o, _, v in _records(data_dir):
        status, cat, *_ = brute.line(v)
        if status != "ok":
            expected[(p, o)] = (status, cat, v)
    got = {(r.log_partition, r.log_offset): (r.reason, r.category, r.value) for r in plans.malformed_bucket(spark, data_dir).collect()}
    assert got == expected


def test_summary_totals(spark, data_dir):
    totals = collections.defaultdict(lambda: decimal.Decimal(0))
    for _, _, _, v in _records(data_dir, distinct=False):
        _, cat, _, _, rev = brute.line(v)
        totals[cat] += rev if rev is not None else 0
    got = {r.category: r.total_revenue for r in plans.topic_replay_rebuild(spark, data_dir).collect()}
    assert got == dict(totals)


def test_price_repair_exact_rules(spark, data_dir):
    expected = {}
    for p, o, _, v in _records(data_dir):
        status, obj = brute.parse(v)
        if status == "ok":
            expected[(p, o)] = brute.exact_price(obj)
    got = {(r.log_partition, r.log_offset): (r.price, r.rule) for r in plans.price_repair_exact(spark, data_dir).collect()}
    assert got == expected


def test_json_extract_reads_json_null_as_text(spark, data_dir):
    expected = []
    for p, o, _, v in _records(data_dir, distinct=False):
        status, obj = brute.parse(v)
        if status != "ok":
            continue
        c = obj.get("category", "unknown")
        c = "null" if c is None else (c if isinstance(c, str) else str(c))
        expected.append((p, o, c, brute.quantity(obj)))
    got = [(r.log_partition, r.log_offset, r.category, r.quantity) for r in plans.json_extract(spark, data_dir).collect()]
    assert sorted(got) == sorted(expected)


def test_decimal_and_ieee_bytes(spark, data_dir):
    dec, ieee = {}, {}
    for p, o, _, v in _records(data_dir):
        status, obj = brute.parse(v)
        if status == "ok" and isinstance(obj.get("price"), str):
            dec[(p, o)] = brute.decimal_bytes(obj["price"])
            raw = brute.strict_bytes(obj["price"])
            ieee[(p, o)] = brute.float_bits(raw) if raw else None
    got_dec = {(r.log_partition, r.log_offset): r.price for r in plans.price_from_decimal_bytes(spark, data_dir).collect()}
    got_ieee = {(r.log_partition, r.log_offset): r.price for r in plans.price_from_ieee_bytes(spark, data_dir).collect()}
    assert got_dec == dec
    assert got_ieee == ieee


def test_revenue_changelog_brute(spark, data_dir):
    rows = sorted(_records(data_dir, distinct=False), key=lambda r: (r[2], r[0], r[1]))
    running = collections.defaultdict(lambda: decimal.Decimal(0))
    expected = []
    for p, o, _, v in rows:
        _, cat, _, _, rev = brute.line(v)
        running[cat] += rev if rev is not None else 0
        expected.append((p, o, cat, running[cat]))
    got = [(r.log_partition, r.log_offset, r.category, r.running_total) for r in plans.revenue_changelog(spark, data_dir).collect()]
    assert sorted(got) == sorted(expected)


def test_summary_record_encoding(spark, sf001):
    import struct

    totals = {r.category: r.total_revenue for r in plans.topic_replay_rebuild(spark, sf001).collect()}
    for r in plans.summary_record_encoding(spark, sf001).collect():
        assert bytes.fromhex(r.key_hex).decode("utf-8") == r.category
        assert r.value_hex == struct.pack(">d", float(totals[r.category])).hex().upper()


def _objects(data_dir, distinct=True):
    for p, o, t, v in _records(data_dir, distinct):
        status, obj = brute.parse(v)
        if status == "ok":
            yield p, o, t, obj


def test_price_from_text(spark, data_dir):
    expected = {(p, o): brute.price_from_text(obj) for p, o, _, obj in _objects(data_dir) if "price" in obj}
    got = {(r.log_partition, r.log_offset): r.price for r in plans.price_from_text(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert (v is None and got[k] is None) or (v is not None and got[k] is not None and (
            (math.isnan(v) and math.isnan(got[k])) or v == got[k])), (k, v, got[k])


def test_cents_tokens_and_defaults(spark, data_dir):
    strings = {(p, o): obj["price"] for p, o, _, obj in _objects(data_dir) if isinstance(obj.get("price"), str)}
    got = {(r.log_partition, r.log_offset): r.price for r in plans.price_from_cents_bytes(spark, data_dir).collect()}
    assert got == {k: brute.cents(t) for k, t in strings.items()}
    tokens = {"Les=": decimal.Decimal("45.75"), "Imc=": decimal.Decimal("33.50"), "J8s=": decimal.Decimal("39.75"),
              "Fns=": decimal.Decimal("29.99")}
    got = {(r.log_partition, r.log_offset): r.override for r in plans.price_token_override(spark, data_dir).collect()}
    assert got == {k: tokens.get(t) for k, t in strings.items()}
    defaults = {"fertilizers": "79.99", "pesticides": "59.99", "seeds": "24.99", "equipment": "149.99",
                "supplies": "39.99", "soil": "19.99"}
    for r in plans.price_category_default(spark, data_dir).collect():
        fill = r.price if r.price is not None else decimal.Decimal(defaults.get(r.category, "0.00"))
        assert r.filled_price == fill and r.defaulted == (r.price is None)


def test_constant_default(spark, data_dir):
    expected = {}
    for p, o, _, obj in _objects(data_dir):
        v = brute.price_from_text(obj) if "price" in obj else None
        expected[(p, o)] = 50.0 if v is None else v
    got = {(r.log_partition, r.log_offset): r.price for r in plans.price_constant_default(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    assert all((math.isnan(v) and math.isnan(got[k])) or v == got[k] for k, v in expected.items())


def test_decode_audit(spark, data_dir):
    counts = collections.Counter(obj["price"] for _, _, _, obj in _objects(data_dir, distinct=False) if isinstance(obj.get("price"), str))
    got = {r.price_text: r for r in plans.price_decode_audit(spark, data_dir).collect()}
    assert {k: r.messages for k, r in got.items()} == dict(counts)
    for text, r in got.items():
        raw = brute.strict_bytes(text)
        assert r.byte_length == (len(raw) if raw is not None else None)
        assert r.hex == (raw.hex().upper() if raw is not None else None)
        assert r.as_decimal == brute.decimal_bytes(text)
        assert r.as_cents == brute.cents(text)


def test_sales_lateness_profile(spark, data_dir):
    buckets = collections.defaultdict(lambda: [0, None])
    for p, o, t, v in _records(data_dir):
        status, obj = brute.parse(v)
        ms = brute.epoch_ms(obj) if status == "ok" else None
        if ms is None:
            name, late = "unknown", None
        else:
            late = int(t.timestamp() * 1_000_000) // 1000 - ms
            name = ("negative" if late < 0 else "under_1s" if late < 1000 else "under_1m" if late < 60000
                    else "under_1h" if late < 3600000 else "under_1d" if late < 86400000 else "over_1d")
        b = buckets[name]
        b[0] += 1
        if late is not None:
            b[1] = late if b[1] is None else max(b[1], late)
    got = {r.bucket: [r.records, r.max_lateness_ms] for r in plans.sales_lateness_profile(spark, data_dir).collect()}
    assert got == {k: v for k, v in buckets.items()}


def test_minute_summary(spark, data_dir):
    import datetime as dt

    from furrow.plans import streams

    totals = collections.defaultdict(lambda: decimal.Decimal(0))
    for p, o, t, v in _records(data_dir, distinct=False):
        status, obj = brute.parse(v)
        ms = brute.epoch_ms(obj) if status == "ok" else None
        if ms is None or not (-62135596800000 <= ms <= 253402300799999):
            continue
        _, cat, _, _, rev = brute.line(v)
        totals[(ms // 60000, cat)] += rev if rev is not None else 0
    got = {}
    for r in streams.sales_minute_summary_job(spark, data_dir).collect():
        start = r.window_start.replace(tzinfo=dt.timezone.utc)
        assert (r.window_end - r.window_start) == dt.timedelta(minutes=1)
        got[(int(start.timestamp()) // 60, r.category)] = r.total_revenue
    assert got == dict(totals)


def test_approx_transactions_and_quantiles(spark, sf001):
    from furrow.plans import sales

    rows = duckdb.connect().execute(
        f"SELECT category, transaction_id, price * quantity FROM read_parquet('{os.path.join(sf001, 'sales_transactions.parquet')}')"
    ).fetchall()
    by_cat = collections.defaultdict(list)
    ids = collections.defaultdict(set)
    for c, t, rev in rows:
        by_cat[c].append(rev)
        ids[c].add(t)
    for r in sales.approx_distinct_transactions_per_category(spark, sf001).collect():
        assert r.rows == len(by_cat[r.category])
        assert abs(r.transactions - len(ids[r.category])) <= 0.05 * len(ids[r.category])
    for r in sales.approx_revenue_quantiles(spark, sf001).collect():
        vals = sorted(by_cat[r.category])
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_price_roundtrip_holds_for_every_row(spark, sf001):
    from furrow.plans import sales

    df = sales.json_price_roundtrip(spark, sf001)
    assert df.where("NOT matches").count() == 0
    assert df.count() == spark.read.parquet(os.path.join(sf001, "sales_transactions.parquet")).count()


def test_heuristic_summary_adds_every_record(spark, sf001):
    lines = {(r.log_partition, r.log_offset): (r.category, r.revenue) for r in plans.price_repair_heuristic(spark, sf001).collect()}
    copies = collections.Counter((p, o) for p, o, _, _ in _records(sf001, distinct=False))
    expected = collections.defaultdict(float)
    for k, n in copies.items():
        category, revenue = lines[k]
        expected[category] += revenue * n
    got = {r.category: r for r in plans.heuristic_sales_summary(spark, sf001).collect()}
    assert sum(r.records for r in got.values()) == sum(copies.values())
    assert got.keys() == expected.keys()
    for category, total in expected.items():
        value = got[category].total_revenue
        assert (math.isnan(total) and math.isnan(value)) or value == pytest.approx(total, rel=1e-9)
