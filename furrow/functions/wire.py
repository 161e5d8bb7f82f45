"""Table rows as schemaless JSON, and back: each value in the form a message carries it.

Numbers, text and flags go as they are, with 'NaN' and 'Infinity' as text.  Decimals
become base64 of the minimal big-endian two's-complement unscaled value, binary
columns plain base64, timestamps epoch milliseconds and dates days since 1970.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _word() -> Column:
    """2**64."""
    return F.lit(str(1 << 64)).cast("decimal(20,0)")


def decimal_bytes(value: Column) -> Column:
    """The unscaled value of a decimal of any precision as minimal big-endian two's-complement bytes."""
    unscaled = F.replace(value.cast("string"), F.lit("."), F.lit("")).cast("decimal(38,0)")
    rest = unscaled % _word()  # has the value's own sign
    low = F.when(rest < 0, rest + _word()).otherwise(rest).cast("decimal(20,0)")
    high = F.call_function("div", unscaled, _word()) - F.when(rest < 0, 1).otherwise(0)
    digits = F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.conv(low.cast("string"), 10, 16), 16, "0"))
    short = F.regexp_replace(F.regexp_replace(digits, "^(?:00(?=[0-7].))+", ""), "^(?:FF(?=[89A-F].))+", "")
    return F.unhex(short)


def decimal_from_bytes(value: Column, kind: T.DecimalType) -> Column:
    """The decimal behind ``decimal_bytes``; null where it does not fit its type."""
    digits = F.hex(value)
    negative = F.substring(digits, 1, 1) >= "8"
    digits = F.lpad(digits, 32, F.when(negative, "F").otherwise("0"))
    high, low = F.conv(F.substring(digits, 1, 16), 16, -10), F.conv(F.substring(digits, 17, 16), 16, 10)
    high, low = high.cast("decimal(19,0)"), low.cast("decimal(20,0)")
    unscaled = F.when(negative, (high + 1) * _word() + (low - _word())).otherwise(high * _word() + low)
    if not kind.scale:
        return unscaled.try_cast(kind)
    text = F.replace(unscaled.cast("string"), F.lit("-"), F.lit(""))  # abs would round to 34 digits
    text = F.lpad(text, F.greatest(F.length(text), F.lit(kind.scale + 1)), F.lit("0"))
    whole = F.substring(text, F.lit(1), F.length(text) - kind.scale)
    return F.concat(F.when(negative, "-").otherwise(""), whole, F.lit("."), F.right(text, F.lit(kind.scale))).try_cast(kind)


def _to_wire(name: str, kind: T.DataType) -> Column:
    value = F.col(f"`{name}`")
    if isinstance(kind, T.DecimalType):
        return F.base64(decimal_bytes(value))
    if isinstance(kind, T.TimestampType):
        return F.unix_millis(value)
    if isinstance(kind, T.DateType):
        return F.unix_date(value)
    return F.base64(value) if isinstance(kind, T.BinaryType) else value


def row_to_json(schema: T.StructType) -> Column:
    """One JSON object with exactly the columns of ``schema``, nulls included."""
    fields = [_to_wire(f.name, f.dataType).alias(f.name) for f in schema.fields]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def row_from_json(value: Column, schema: T.StructType) -> list[Column]:
    """The columns of ``schema`` from a message of ``row_to_json``; times come back in whole milliseconds."""
    carried = {T.DecimalType: T.StringType(), T.BinaryType: T.StringType(), T.TimestampType: T.LongType(), T.DateType: T.IntegerType()}
    message = F.from_json(value, T.StructType([T.StructField(f.name, carried.get(type(f.dataType), f.dataType)) for f in schema.fields]))

    def back(field: T.StructField) -> Column:
        value = message[field.name]
        if isinstance(field.dataType, T.DecimalType):
            return decimal_from_bytes(F.unbase64(value), field.dataType)
        if isinstance(field.dataType, T.TimestampType):
            return F.timestamp_millis(value)
        if isinstance(field.dataType, T.DateType):
            return F.date_from_unix_date(value)
        return F.unbase64(value) if isinstance(field.dataType, T.BinaryType) else value

    return [back(f).alias(f.name) for f in schema.fields]
