"""Projections over the sales JSON topic: parsing, rejects, prices and line revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.functions import messages as M
from furrow.functions import prices as P
from furrow.sources.topics import distinct_records

MONEY_TOTAL = "decimal(38,2)"


def parse(df: DataFrame, strict: bool = True) -> DataFrame:
    """Add ``_json`` (the message as a variant) and ``status`` (ok or why it cannot be read).

    The parse is fenced with a non-deterministic (always true) condition.
    Without the fence, Catalyst pushes any later filter on a parsed field
    below this projection and inlines the whole parse into the scan's filter,
    so every message would be parsed several times per row in code too large
    for whole-stage codegen.
    """
    value = F.col("value")
    parsed = M.strict_json(value) if strict else M.lenient_json(value)
    fenced = F.when(F.spark_partition_id() >= 0, parsed)
    return df.withColumn("_json", fenced).withColumn("status", M.message_status(value, F.col("_json")))


def readable(df: DataFrame) -> DataFrame:
    """Records whose value is a JSON object."""
    return parse(df).where(F.col("status") == "ok")


def _members(df: DataFrame, *names: str):
    members = {}
    for name in names:
        df, members[name] = M.stage_member(df, "_json", name)
    return df, members


def _drop_stage(df: DataFrame, *names: str) -> DataFrame:
    cols = ["_json"] + [c for n in names for c in (f"_{n}", f"_{n}_kind", f"_{n}_text")]
    return df.drop(*cols)


def exact_lines(df: DataFrame, event_time: bool = False) -> DataFrame:
    """Category, exact price, quantity and revenue of every record (copies kept).

    Null and unparseable messages become category 'error', empty and
    non-object ones 'unknown'; their price is null, so they add nothing.
    With ``event_time`` the message's own timestamp (epoch ms, a number or
    numeric text) is added as ``event_ms``.
    """
    names = ("category", "quantity", "price") + (("timestamp",) if event_time else ())
    parsed, m = _members(parse(df), *names)
    if event_time:
        parsed = parsed.withColumn("event_ms", F.when(F.col("status") == "ok", M.epoch_ms_of(m["timestamp"])))
    ok = F.col("status") == "ok"
    staged = (
        parsed.withColumn("category", M.category_of(m["category"], F.col("status")))
        .withColumn("quantity", F.when(ok, M.quantity_of(m["quantity"])).otherwise(F.lit(0)))
        .withColumn("price_rule", F.when(ok, P.exact_price_rule(m["price"])))
    )
    out = staged.withColumn("price", P.exact_price_value(m["price"], F.col("price_rule")))
    out = out.withColumn("revenue", (F.col("price") * F.col("quantity")).cast("decimal(21,2)"))
    return _drop_stage(out, *names)


def category_totals(lines: DataFrame) -> DataFrame:
    """All-time revenue per category; null prices add nothing and an unpriced category totals 0."""
    return lines.groupBy("category").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_TOTAL).alias("total_revenue")
    )


def json_extract(df: DataFrame) -> DataFrame:
    """Category, quantity and raw price text as a tree-model reader sees them.

    A JSON null category reads as the text 'null'; a missing one as 'unknown'.
    """
    parsed, m = _members(readable(df), "category", "quantity", "price")
    return parsed.select(
        "log_partition",
        "log_offset",
        M.category_of(m["category"], F.col("status"), json_null_as_text=True).alias("category"),
        M.quantity_of(m["quantity"]).alias("quantity"),
        M.as_text(m["price"]).alias("price_text"),
    )


def malformed(df: DataFrame) -> DataFrame:
    """Records that are not JSON objects, with the first reason and the category they count under."""
    parsed = parse(distinct_records(df))
    return parsed.where(F.col("status") != "ok").select(
        "log_partition",
        "log_offset",
        F.col("value"),
        F.col("status").alias("reason"),
        F.when(F.col("status").isin("null_value", "invalid_json"), F.lit("error")).otherwise(F.lit("unknown")).alias("category"),
    )


def line_revenue(df: DataFrame) -> DataFrame:
    lines = exact_lines(distinct_records(df)).where(F.col("status") == "ok")
    return lines.select("log_partition", "log_offset", "category", "price", "quantity", "revenue")


def _string_prices(df: DataFrame) -> DataFrame:
    """Distinct readable records whose price is a JSON string, with ``price_text`` and its strict-base64 hex."""
    parsed, m = _members(readable(distinct_records(df)), "price")
    out = parsed.where(M.is_string(m["price"])).withColumn("price_text", m["price"].text)
    return out.withColumn("_hex", P.strict_hex(F.col("price_text")))


def price_from_text(df: DataFrame) -> DataFrame:
    parsed, m = _members(readable(distinct_records(df)), "price")
    return parsed.where(m["price"].value.isNotNull()).select("log_partition", "log_offset", P.price_from_text(m["price"]).alias("price"))


def price_from_decimal_bytes(df: DataFrame) -> DataFrame:
    s = _string_prices(df)
    return s.select("log_partition", "log_offset", "price_text", P.decimal_from_hex(F.col("_hex")).alias("price"))


def price_from_ieee_bytes(df: DataFrame) -> DataFrame:
    s = _string_prices(df)
    return s.select("log_partition", "log_offset", "price_text", P.ieee_from_hex(F.col("_hex")).alias("price"))


def price_from_cents_bytes(df: DataFrame) -> DataFrame:
    s = _string_prices(df)
    return s.select("log_partition", "log_offset", "price_text", P.cents_from_hex(F.col("_hex")).alias("price"))


def price_token_override(df: DataFrame) -> DataFrame:
    s = _string_prices(df)
    return s.select("log_partition", "log_offset", "price_text", P.token_override(F.col("price_text")).alias("override"))


def price_category_default(df: DataFrame) -> DataFrame:
    lines = line_revenue(df)
    return lines.select(
        "log_partition",
        "log_offset",
        "category",
        "price",
        F.coalesce(F.col("price"), P.category_default(F.col("category"))).alias("filled_price"),
        F.col("price").isNull().alias("defaulted"),
    )


def price_constant_default(df: DataFrame) -> DataFrame:
    parsed, m = _members(readable(distinct_records(df)), "price")
    return parsed.select("log_partition", "log_offset", P.constant_default_price(m["price"]).alias("price"))


def price_repair_exact(df: DataFrame) -> DataFrame:
    lines = exact_lines(distinct_records(df)).where(F.col("status") == "ok")
    return lines.select("log_partition", "log_offset", "price", F.col("price_rule").alias("rule"))


def heuristic_lines(df: DataFrame) -> DataFrame:
    """Every record priced by the nine byte-guessing rules, with revenue as a double.

    Messages are parsed leniently (text after the first JSON value is
    ignored), a JSON null category reads as 'null', unreadable messages are
    'error' and non-objects 'unknown' with revenue 0.
    """
    parsed, m = _members(parse(df, strict=False), "category", "quantity", "price")
    ok = F.col("status") == "ok"
    parsed = parsed.withColumn("category", M.category_of(m["category"], F.col("status"), json_null_as_text=True)).withColumn(
        "quantity", F.when(ok, M.quantity_of(m["quantity"])).otherwise(F.lit(0))
    )
    priced = P.with_heuristic_price(parsed, m["price"], F.col("category"))
    return _drop_stage(
        priced.withColumn("price", F.when(ok, F.col("price")).otherwise(F.lit(0.0)))
        .withColumn("rule", F.when(ok, F.col("rule")).otherwise(F.col("status")))
        .withColumn("revenue", F.col("price") * F.col("quantity")),
        "category", "quantity", "price",
    )


def price_repair_heuristic(df: DataFrame) -> DataFrame:
    return heuristic_lines(distinct_records(df)).select(
        "log_partition", "log_offset", "category", "quantity", "price", "rule", "revenue"
    )


def price_decode_audit(df: DataFrame) -> DataFrame:
    """Each distinct raw price text with its count and its readings under every decoding.

    Counting comes first (a partial aggregate per task), so each distinct
    text is decoded once.
    """
    parsed, m = _members(readable(df), "price")
    counts = (
        parsed.where(M.is_string(m["price"]))
        .select(m["price"].text.alias("price_text"))
        .groupBy("price_text")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    staged = counts.withColumn("hex", P.strict_hex(F.col("price_text")))
    h = F.col("hex")
    return staged.select(
        "price_text",
        "messages",
        (F.length(h) / 2).cast("int").alias("byte_length"),
        h,
        P.decimal_from_hex(h).alias("as_decimal"),
        P.ieee_from_hex(h).alias("as_ieee"),
        P.cents_from_hex(h).alias("as_cents"),
    )


def csv_revenue(df: DataFrame, category_pos: int = 2, quantity_pos: int = 3, price_pos: int = 4) -> DataFrame:
    """Revenue of comma-separated sales lines by field position; 0.0 on any error.

    Positions are 0-based and follow the table's column order by default.
    """
    fields = F.split(F.col("value"), ",", -1)
    quantity_text = F.get(fields, quantity_pos)
    price_text = F.get(fields, price_pos)
    quantity = F.when(quantity_text.rlike(r"^[+-]?[0-9]+\z"), quantity_text.try_cast("int"))
    price = F.when(price_text.rlike(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"), price_text.try_cast("double"))
    return distinct_records(df).where(F.col("value").isNotNull()).select(
        "log_partition",
        "log_offset",
        F.get(fields, category_pos).alias("category"),
        F.coalesce(price * quantity, F.lit(0.0)).alias("revenue"),
    )


def message_lateness(df: DataFrame) -> DataFrame:
    """Lateness of each record's append time behind its message timestamp (null when unknown)."""
    parsed, m = _members(parse(distinct_records(df)), "timestamp")
    event_ms = F.when(F.col("status") == "ok", M.epoch_ms_of(m["timestamp"]))
    lateness = F.try_subtract(F.unix_millis(F.col("log_time")), event_ms)
    return parsed.select(F.when(event_ms.isNotNull(), lateness).alias("lateness_ms"))
