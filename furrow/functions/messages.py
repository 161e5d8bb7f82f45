"""Reading schemaless sales JSON messages with Spark's variant type.

A message is accepted as JSON only when the whole text is one strict JSON
value: single quotes, bare words, leading zeros and trailing text are
rejected.  ``try_parse_json`` alone stops after the first value, so the text
goes into an array in front of a hash of itself and must be its first element,
with the hash as the second: a text that closes the array early can't hold it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Numeric text: optional spaces, sign, digits with an optional fraction (or a fraction alone), optional exponent.
NUMERIC_TEXT = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"

# Numeric text that also admits NaN and Infinity with an optional sign.
NUMERIC_OR_SPECIAL_TEXT = r"^ *(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity) *\z"

# Text a JVM double parser accepts: surrounding control characters and spaces,
# NaN, Infinity and a trailing float or double suffix.
JVM_DOUBLE_TEXT = (
    r"^[\x00-\x20]*[+-]?(?:NaN|Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?)[\x00-\x20]*\z"
)


# JSON's own white space, strings and values; a value may nest objects and lists four levels deep.
_SPACE = r"[ \t\n\r]*+"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NESTED = r"(?!)"
for _ in range(4):
    _NESTED = rf"[{{\[](?:[^{{}}\[\]\"]++|{_STRING}|{_NESTED})*+[}}\]]"
_VALUE = rf"(?:{_STRING}|[^\s,{{}}\[\]\"]++|{_NESTED})"


def is_blank(value: Column) -> Column:
    """Nothing but JSON white space."""
    return value.rlike(rf"^{_SPACE}\z")


def written_member(value: Column, name: str) -> Column:
    """The text that stands for a member of the JSON object ``value``, digit for digit; empty if it is not found.

    Only the object's own members are looked at, not those of objects inside it.
    """
    others = rf'(?:{_SPACE}(?!"{name}"){_STRING}{_SPACE}:{_SPACE}{_VALUE}{_SPACE},)*+'
    return F.regexp_extract(value, rf'(?s)^{_SPACE}\{{{others}{_SPACE}"{name}"{_SPACE}:{_SPACE}({_VALUE})', 1)


def strict_json(value: Column) -> Column:
    """Variant of the one JSON value in ``value``; null when it is not exactly one strict JSON value."""
    mark = F.concat(F.lit("#"), F.xxhash64(value).cast("string"))
    wrapped = F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"'), mark, F.lit('"]')))
    single = wrapped.isNotNull() & F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == mark, F.lit(False))
    return F.when(single & ~is_blank(value), F.variant_get(wrapped, "$[0]", "variant"))


def lenient_json(value: Column) -> Column:
    """Variant of the first JSON value; trailing text after it is ignored."""
    return F.when(~is_blank(value), F.try_parse_json(value))


def json_kind(v: Column) -> Column:
    """Upper-case type name of a variant: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return v.isNotNull() & json_kind(v).startswith("OBJECT")


def field(v: Column, name: str) -> Column:
    """The named member as a variant: SQL null when missing, a variant null for JSON null."""
    return F.try_variant_get(v, f"$.{name}", "variant")


@dataclass(frozen=True)
class Member:
    """One member of a JSON object: its variant, its type name, its text, and the text as the message has it.

    ``stage_member`` adds the first three as columns once, so later rules compare
    short columns instead of re-parsing the variant in every branch.  The last is
    rarely needed and stays an expression.
    """

    value: Column
    kind: Column
    text: Column
    written: Column


def stage_member(df: DataFrame, parsed: str, name: str) -> tuple[DataFrame, Member]:
    """Add ``_<name>``, ``_<name>_kind`` and ``_<name>_text`` columns to parsed messages; return them as a Member."""
    v, k, t = f"_{name}", f"_{name}_kind", f"_{name}_text"
    df = df.withColumn(v, field(F.col(parsed), name))
    df = df.withColumn(k, json_kind(F.col(v))).withColumn(t, F.variant_get(F.col(v), "$", "string"))
    return df, Member(F.col(v), F.col(k), F.col(t), written_member(F.col("value"), name))


def is_json_null(m: Member) -> Column:
    return m.value.isNotNull() & (m.kind == "VOID")


def is_string(m: Member) -> Column:
    return m.value.isNotNull() & (m.kind == "STRING")


def is_number(m: Member) -> Column:
    return m.value.isNotNull() & (m.kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | m.kind.startswith("DECIMAL"))


def as_text(m: Member) -> Column:
    """A string's content, or any other value's JSON text as it was written; null for a missing member."""
    written = F.coalesce(F.nullif(m.written, F.lit("")), F.to_json(m.value))
    return F.when(is_string(m), m.text).when(m.value.isNotNull(), written)


def message_status(value: Column, parsed: Column) -> Column:
    """Why a message can or cannot be read: ok, null_value, empty, invalid_json, not_object."""
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(is_blank(value), F.lit("empty"))
        .when(parsed.isNull(), F.lit("invalid_json"))
        .when(~is_object(parsed), F.lit("not_object"))
        .otherwise(F.lit("ok"))
    )


def category_of(m: Member, status: Column, json_null_as_text: bool = False) -> Column:
    """Category of a message: the text kept whole, 'unknown' or 'error'.

    With ``json_null_as_text`` a JSON null category reads as the text 'null'
    (how a tree-model ``asText`` reads it); otherwise it is 'unknown'.
    """
    null_text = F.lit("null") if json_null_as_text else F.lit("unknown")
    return (
        F.when(status.isin("null_value", "invalid_json"), F.lit("error"))
        .when(status != "ok", F.lit("unknown"))
        .when(m.value.isNull(), F.lit("unknown"))
        .when(is_json_null(m), null_text)
        .otherwise(as_text(m))
    )


def quantity_of(m: Member) -> Column:
    """Quantity: a number or numeric text truncated toward zero; 0 otherwise."""
    as_double = (
        F.when(is_number(m), F.try_variant_get(m.value, "$", "double"))
        .when(is_string(m) & m.text.rlike(NUMERIC_TEXT), F.trim(m.text).try_cast("double"))
    )
    truncated = (F.when(as_double >= 0, F.floor(as_double)).otherwise(F.ceil(as_double))).try_cast("int")
    return F.coalesce(truncated, F.lit(0)).cast("int")


def epoch_ms_of(m: Member) -> Column:
    """An epoch-millisecond member given as a JSON number or numeric text, as bigint."""
    as_decimal = (
        F.when(is_number(m), F.try_variant_get(m.value, "$", "decimal(38,6)"))
        .when(is_string(m) & m.text.rlike(NUMERIC_TEXT), F.trim(m.text).try_cast("decimal(38,6)"))
    )
    return as_decimal.try_cast("bigint")
