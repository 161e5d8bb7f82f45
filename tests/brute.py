"""Plain-Python statements of the message rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import base64
import binascii
import decimal
import json
import math
import re

NUMERIC = re.compile(r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\Z")
STRICT_B64 = re.compile(r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\Z")
MONEY_MAX = decimal.Decimal("99999999.99")


def _reject_constant(name):
    raise ValueError(name)


def parse(value):
    """(status, object) with strict JSON: no NaN/Infinity, no trailing text."""
    if value is None:
        return "null_value", None
    if value.strip() == "" or re.fullmatch(r"\s*", value):
        return "empty", None
    try:
        obj = json.loads(value, parse_constant=_reject_constant, parse_float=decimal.Decimal, parse_int=decimal.Decimal)
    except (ValueError, RecursionError):
        return "invalid_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    return "ok", obj


def category(status, obj):
    if status in ("null_value", "invalid_json"):
        return "error"
    if status != "ok" or "category" not in obj or obj["category"] is None:
        return "unknown"
    c = obj["category"]
    if isinstance(c, str):
        return c
    return json.dumps(c)


def quantity(obj) -> int:
    if "quantity" not in obj:
        return 0
    q = obj["quantity"]
    val = None
    if isinstance(q, decimal.Decimal):
        val = q
    elif isinstance(q, str) and NUMERIC.match(q):
        val = decimal.Decimal(q.strip(" "))
    if val is None:
        return 0
    t = int(val)  # truncates toward zero
    return t if -(2**31) <= t < 2**31 else 0


def decimal_bytes(text: str):
    if not text or not STRICT_B64.match(text):
        return None
    raw = base64.b64decode(text)
    if not raw:
        return None
    cents = int.from_bytes(raw, "big", signed=True)
    v = decimal.Decimal(cents) / 100
    return v if abs(v) <= MONEY_MAX else None


def exact_price(obj):
    """(price, rule) in exact mode."""
    if "price" not in obj:
        return None, "missing"
    p = obj["price"]
    if isinstance(p, decimal.Decimal) and not isinstance(p, bool):
        v = p.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        return (v if abs(v) <= MONEY_MAX else None), "number"
    if isinstance(p, str) and NUMERIC.match(p):
        v = decimal.Decimal(p.strip(" ")).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        return (v if abs(v) <= MONEY_MAX else None), "text"
    if isinstance(p, str) and p and STRICT_B64.match(p):
        return decimal_bytes(p), "decimal_bytes"
    return None, "none"


def line(value):
    """(status, category, price, quantity, revenue) of one message."""
    status, obj = parse(value)
    cat = category(status, obj)
    if status != "ok":
        return status, cat, None, 0, None
    price, _ = exact_price(obj)
    q = quantity(obj)
    return status, cat, price, q, (price * q if price is not None else None)


def float_bits(raw: bytes):
    import struct

    if len(raw) == 4:
        v = struct.unpack(">f", raw)[0]
    elif len(raw) == 8:
        v = struct.unpack(">d", raw)[0]
    else:
        return None
    return v if (not math.isnan(v) and 0 < v < 1000) else None


def strict_bytes(text: str):
    if text is None or not STRICT_B64.match(text):
        return None
    try:
        return base64.b64decode(text, validate=True)
    except binascii.Error:
        return None


SPECIAL = re.compile(r"^ *(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity) *\Z")


def price_from_text(obj):
    p = obj["price"]
    if isinstance(p, decimal.Decimal):
        return float(p)
    if isinstance(p, str) and SPECIAL.match(p):
        return float(p.strip(" "))
    return None


def cents(text):
    raw = strict_bytes(text)
    if not raw:
        return None
    if len(raw) == 4:
        v = int.from_bytes(raw, "big", signed=True)
        return v / 100.0 if 0 < v < 1_000_000 else None
    if 1 <= len(raw) <= 7:
        v = int.from_bytes(raw, "little", signed=False) / 100.0
        return v if 0 < v < 1000 else None
    return None


def epoch_ms(obj):
    if "timestamp" not in obj:
        return None
    t = obj["timestamp"]
    if isinstance(t, decimal.Decimal):
        v = t
    elif isinstance(t, str) and NUMERIC.match(t):
        v = decimal.Decimal(t.strip(" "))
    else:
        return None
    v = int(v)
    return v if -(2**63) <= v < 2**63 else None
