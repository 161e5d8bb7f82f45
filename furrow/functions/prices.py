"""Price readings for sales messages.

A stored price is DECIMAL(10,2).  In transit it is base64 text of the
big-endian two's-complement unscaled value (scale 2), so 117.55 travels as
``Les=``.  ``exact`` mode reads numeric text or those bytes; ``heuristic``
mode reproduces an older consumer that guessed at the bytes with nine
ordered rules and so reports wrong totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.functions import binary, messages
from furrow.schemas import MONEY

# Fixed prices an older consumer substituted for four raw tokens.
TOKEN_PRICES = {"Les=": "45.75", "Imc=": "33.50", "J8s=": "39.75", "Fns=": "29.99"}

# Per-category fallback prices, matched on the exact category text.
CATEGORY_DEFAULT_PRICES = {
    "fertilizers": "79.99",
    "pesticides": "59.99",
    "seeds": "24.99",
    "equipment": "149.99",
    "supplies": "39.99",
    "soil": "19.99",
}

# Fallback when a price is neither a number nor numeric text.
CONSTANT_DEFAULT_PRICE = 50.0


def _money_map(pairs: dict) -> Column:
    return F.create_map(*[x for k, v in pairs.items() for x in (F.lit(k), F.lit(v).cast(MONEY))])


def price_from_text(m: messages.Member) -> Column:
    """Double value of a JSON number or numeric text (NaN and Infinity included); no range check."""
    return (
        F.when(messages.is_number(m), F.try_variant_get(m.value, "$", "double"))
        .when(messages.is_string(m) & m.text.rlike(messages.NUMERIC_OR_SPECIAL_TEXT), F.trim(m.text).try_cast("double"))
    )


def strict_hex(text: Column) -> Column:
    """Upper-case hex of strict base64 text; null when the text is not strict base64."""
    return F.hex(binary.strict_base64_bytes(text))


def decimal_from_hex(h: Column) -> Column:
    cents = binary.signed_big_endian_hex(h)
    return F.when(F.abs(cents) <= 9999999999, (cents.cast("decimal(12,0)") / 100).cast(MONEY))


def ieee_from_hex(h: Column) -> Column:
    value = F.when(F.length(h) == 8, binary.float_from_hex(h)).when(F.length(h) == 16, binary.double_from_hex(h))
    return F.when((value > 0) & (value < 1000), value)


def cents_from_hex(h: Column) -> Column:
    n = F.length(h) / 2
    little = binary.unsigned_little_endian_hex(h) / 100.0
    big = binary.signed_big_endian_hex(h)
    return (
        F.when(n == 4, F.when((big > 0) & (big < 1000000), big / 100.0))
        .when((n >= 1) & (n <= 7), F.when((little > 0) & (little < 1000), little))
    )


def price_from_decimal_bytes(text: Column) -> Column:
    """DECIMAL(10,2) from strict base64 of a big-endian two's-complement count of cents."""
    return decimal_from_hex(strict_hex(text))


def price_from_ieee_bytes(text: Column) -> Column:
    """Four bytes as a big-endian float or eight as a double, kept strictly inside (0, 1000)."""
    return ieee_from_hex(strict_hex(text))


def price_from_cents_bytes(text: Column) -> Column:
    """Integer cents: little-endian unsigned for 1-3 or 5-7 bytes, signed big-endian for 4."""
    return cents_from_hex(strict_hex(text))


def token_override(text: Column) -> Column:
    """The fixed price of a known raw token, else null."""
    return F.try_element_at(_money_map(TOKEN_PRICES), text)


def category_default(category: Column) -> Column:
    """The category's fallback price, 0.00 for any other category text."""
    return F.coalesce(F.try_element_at(_money_map(CATEGORY_DEFAULT_PRICES), category), F.lit(0).cast(MONEY))


def exact_price_rule(m: messages.Member) -> Column:
    """Which exact-mode rule reads the price: missing, number, text, decimal_bytes or none.

    'text' is a numeric string (trimmed; sign, fraction, exponent; no NaN or
    Infinity); 'decimal_bytes' is strict base64 of at least one byte.
    """
    is_text_number = messages.is_string(m) & m.text.rlike(messages.NUMERIC_TEXT)
    is_bytes = messages.is_string(m) & (F.length(m.text) > 0) & m.text.rlike(binary.STRICT_BASE64)
    return (
        F.when(m.value.isNull(), F.lit("missing"))
        .when(messages.is_number(m), F.lit("number"))
        .when(is_text_number, F.lit("text"))
        .when(is_bytes, F.lit("decimal_bytes"))
        .otherwise(F.lit("none"))
    )


def exact_price_value(m: messages.Member, rule: Column) -> Column:
    """The price under ``rule``, rounded half up to cents; null beyond DECIMAL(10,2) and for 'none' and 'missing'."""
    return (
        F.when(rule == "number", F.try_variant_get(m.value, "$", "decimal(10,2)"))
        .when(rule == "text", F.trim(m.text).try_cast("decimal(10,2)"))
        .when(rule == "decimal_bytes", price_from_decimal_bytes(m.text))
    ).cast(MONEY)


def with_heuristic_price(df: DataFrame, m: messages.Member, category: Column) -> DataFrame:
    """Add ``price`` (double) and ``rule`` under the nine ordered byte-guessing rules of the older consumer.

    1 missing field -> 0.0; 2 text a JVM double parser reads -> that value;
    3 invalid base64 -> category default; 4 four bytes, big-endian float in
    (0, 1000); 5 four bytes, big-endian int in (0, 1e6) / 100; 6 eight bytes,
    big-endian double in (0, 1000); 7 other lengths below eight, little-endian
    unsigned / 100 in (0, 1000); 8 a listed token; 9 category default or 0.0.
    Intermediate readings are staged as columns so each is computed once.
    """
    df = df.withColumn("_ptext", messages.as_text(m))
    text = F.col("_ptext")
    df = df.withColumn(
        "_pdouble",
        F.when(text.rlike(messages.JVM_DOUBLE_TEXT),
               F.regexp_replace(F.regexp_replace(text, r"[\x00-\x20]", ""), r"[fFdD]\z", "").try_cast("double")),
    ).withColumn("_phex", F.hex(binary.lenient_base64_bytes(text)))
    h = F.col("_phex")
    n = F.length(h) / 2
    df = (
        df.withColumn("_pfloat", binary.float_from_hex(h))
        .withColumn("_pint", binary.signed_big_endian_hex(h))
        .withColumn("_pdbl", binary.double_from_hex(h))
        .withColumn("_plittle", binary.unsigned_little_endian_hex(h) / 100.0)
        .withColumn("_ptoken", token_override(text).cast("double"))
        .withColumn("_pdefault", category_default(category).cast("double"))
    )
    f, i, d, le = F.col("_pfloat"), F.col("_pint"), F.col("_pdbl"), F.col("_plittle")
    rule = (
        F.when(m.value.isNull(), F.lit("missing"))
        .when(F.col("_pdouble").isNotNull(), F.lit("text"))
        .when(h.isNull(), F.lit("invalid_base64"))
        .when((n == 4) & (f > 0) & (f < 1000), F.lit("float_bytes"))
        .when((n == 4) & (i > 0) & (i < 1000000), F.lit("int_cents"))
        .when((n == 8) & (d > 0) & (d < 1000), F.lit("double_bytes"))
        .when((n < 8) & (n != 4) & (le > 0) & (le < 1000), F.lit("little_endian_cents"))
        .when(F.col("_ptoken").isNotNull(), F.lit("token"))
        .otherwise(F.lit("category_default"))
    )
    df = df.withColumn("rule", rule)
    r = F.col("rule")
    price = (
        F.when(r == "missing", F.lit(0.0))
        .when(r == "text", F.col("_pdouble"))
        .when(r.isin("invalid_base64", "category_default"), F.col("_pdefault"))
        .when(r == "float_bytes", f)
        .when(r == "int_cents", i / 100.0)
        .when(r == "double_bytes", d)
        .when(r == "little_endian_cents", le)
        .when(r == "token", F.col("_ptoken"))
    )
    return df.withColumn("price", price.cast("double")).drop(
        "_ptext", "_pdouble", "_phex", "_pfloat", "_pint", "_pdbl", "_plittle", "_ptoken", "_pdefault"
    )


def constant_default_price(m: messages.Member) -> Column:
    """A JSON number or numeric text (NaN and Infinity included), else 50.0."""
    return F.coalesce(price_from_text(m), F.lit(CONSTANT_DEFAULT_PRICE))


def decimal_to_base64(price: Column) -> Column:
    """Base64 of the minimal big-endian two's-complement unscaled value of a scale-2 decimal."""
    cents = (price.cast("decimal(20,2)") * 100).cast("bigint")
    return F.base64(binary.minimal_twos_complement(cents))
