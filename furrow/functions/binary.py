"""Byte-level readings of base64 text: strict decoding, integers and IEEE floats.

Spark has no function that reinterprets bytes as a float or a signed
integer, so these are composed from ``hex``, ``conv`` and arithmetic.
Every expression stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict base64: standard alphabet, length a multiple of four, '=' only as final padding.
STRICT_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"

# Base64 as a lenient JVM decoder accepts it: padding may be left out, nothing else may.
LENIENT_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}(?:==)?|[A-Za-z0-9+/]{3}=?)?\z"


def strict_base64_bytes(text: Column) -> Column:
    """Bytes of strict base64 text; null when the text is not strict base64."""
    return F.when(text.rlike(STRICT_BASE64), F.try_to_binary(text, F.lit("base64")))


def lenient_base64_bytes(text: Column) -> Column:
    """Bytes of base64 text whose padding may be missing; null when invalid."""
    return F.when(text.rlike(LENIENT_BASE64), F.try_to_binary(text, F.lit("base64")))


def _sign_pad(hex_text: Column) -> Column:
    return F.when(F.substring(hex_text, 1, 1).isin("8", "9", "A", "B", "C", "D", "E", "F"), F.lit("F")).otherwise(F.lit("0"))


def signed_big_endian_hex(h: Column) -> Column:
    """Signed big-endian two's-complement integer of the bytes spelled by upper-case hex ``h``, as bigint.

    Longer than eight bytes is accepted when the leading bytes only extend the
    sign; otherwise the value does not fit and the result is null.  No bytes
    give null.
    """
    n = F.length(h) / 2
    pad = _sign_pad(h)
    head = F.substring(h, F.lit(1), F.greatest(F.lit(0), F.length(h) - 16))
    tail = F.substring(h, -16, 16)
    fits_long = (n <= 8) | ((F.regexp_replace(head, pad, "") == "") & (_sign_pad(tail) == pad))
    word = F.when(n <= 8, F.lpad(h, 16, pad)).otherwise(tail)
    return F.when((n > 0) & fits_long, F.conv(word, 16, -10).cast("bigint"))


def unsigned_little_endian_hex(h: Column) -> Column:
    """Unsigned little-endian integer of one to seven bytes spelled by hex ``h``, as bigint."""
    n = F.length(h) / 2
    pairs = F.regexp_extract_all(h, F.lit("(..)"), 1)
    return F.when((n > 0) & (n <= 7), F.conv(F.array_join(F.reverse(pairs), ""), 16, 10).cast("bigint"))


def float_from_hex(h: Column) -> Column:
    """Big-endian IEEE 754 binary32 of four bytes (hex), widened exactly to double; NaN and infinities give null."""
    bits = F.conv(h, 16, 10).cast("bigint")
    sign = F.when(F.shiftright(bits, 31) == 1, F.lit(-1.0)).otherwise(F.lit(1.0))
    exponent = F.shiftright(bits, 23).bitwiseAND(0xFF)
    mantissa = bits.bitwiseAND(0x7FFFFF)
    magnitude = (
        F.when(exponent == 0, mantissa.cast("double") * F.pow(F.lit(2.0), F.lit(-149)))
        .when(exponent < 255, (F.lit(1.0) + mantissa / F.lit(8388608.0)) * F.pow(F.lit(2.0), exponent - 127))
    )
    return F.when(F.length(h) == 8, sign * magnitude)


def double_from_hex(h: Column) -> Column:
    """Big-endian IEEE 754 binary64 of eight bytes (hex); NaN and infinities give null."""
    high = F.conv(F.substring(h, 1, 3), 16, 10).cast("int")  # sign and exponent
    sign = F.when(high >= 2048, F.lit(-1.0)).otherwise(F.lit(1.0))
    exponent = high.bitwiseAND(0x7FF)
    mantissa = F.conv(F.substring(h, 4, 13), 16, 10).cast("bigint")
    magnitude = (
        F.when(exponent == 0, mantissa.cast("double") * F.pow(F.lit(2.0), F.lit(-1074)))
        .when(exponent < 2047, (F.lit(1.0) + mantissa / F.lit(4503599627370496.0)) * F.pow(F.lit(2.0), exponent - 1023))
    )
    return F.when(F.length(h) == 16, sign * magnitude)


def minimal_twos_complement(value: Column) -> Column:
    """Shortest big-endian two's-complement bytes of a bigint (zero is one byte)."""
    length = (
        F.when(value.between(-(1 << 7), (1 << 7) - 1), 1)
        .when(value.between(-(1 << 15), (1 << 15) - 1), 2)
        .when(value.between(-(1 << 23), (1 << 23) - 1), 3)
        .when(value.between(-(1 << 31), (1 << 31) - 1), 4)
        .when(value.between(-(1 << 39), (1 << 39) - 1), 5)
        .when(value.between(-(1 << 47), (1 << 47) - 1), 6)
        .when(value.between(-(1 << 55), (1 << 55) - 1), 7)
        .otherwise(8)
    )
    word = F.lpad(F.hex(value), 16, "0")
    return F.unhex(F.substring(word, F.lit(17) - length * 2, 16))


def double_bits_hex(value: Column) -> Column:
    """Sixteen upper-case hex digits of the IEEE 754 big-endian double."""
    bits = F.call_function("java_method", F.lit("java.lang.Double"), F.lit("doubleToLongBits"), value.cast("double"))
    return F.lpad(F.hex(bits.cast("bigint")), 16, "0")
