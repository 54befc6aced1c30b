"""Column expressions for message records: strict JSON decoding and encoding.

A record value is valid when it is one strict JSON object without repeated
keys whose ``to``, ``subject`` and ``body`` are JSON strings and whose
``createdAt`` is absent (the caller's clock is used), an integral number, or a
string of ASCII digits.  Everything is evaluated by built-in variant functions,
so decoding stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sendlane.functions.columns import evaluate_once

# Variant type names of integral JSON numbers.
_INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Reject reasons, in the order the checks are made.
REASON_NULL = "null value"
REASON_SYNTAX = "invalid or non-strict JSON"
REASON_TRAILING = "content after the JSON value"
REASON_NOT_OBJECT = "not a JSON object"
REASON_FIELD = "{} is missing or not a string"
REASON_CREATED = "createdAt is not an integral number or digit string"


@dataclass(frozen=True)
class DecodedFields:
    """Expressions produced by :func:`decode_value`."""

    to: Column
    subject: Column
    body: Column
    created_ms: Column
    reject_reason: Column


def _string_field(parsed: Column, path: str) -> tuple[Column, Column]:
    """(value, is a JSON string) of the field at ``path``."""
    node = F.try_variant_get(parsed, path, "variant")
    is_string = F.schema_of_variant(node) == F.lit("STRING")
    value = F.when(is_string, F.try_variant_get(parsed, path, "string"))
    return value, F.coalesce(is_string, F.lit(False))


def parse_value(value: Column) -> Column:
    """Parse a record value once, as a struct of the parsed value (``v``) and
    whether nothing follows it (``closed``); stage it as a column before
    decoding so the parse runs once per record.
    """
    return evaluate_once(_parse(value))


def _parse(value: Column) -> Column:
    # Spark's parser stops after the first JSON value and ignores what
    # follows.  The value is parsed inside ``[...]``: trailing content
    # becomes a syntax error or a second array element, unless it starts
    # with ``]``.  It is also parsed inside ``{"k": ...}``, where content
    # starting with ``]`` is a syntax error.  Trailing content cannot start
    # with both closers, so a value that passes both has none.
    in_array = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"k":'), value, F.lit("}")))
    return F.struct(in_array.alias("v"), in_object.isNotNull().alias("closed"))


def decode_value(value: Column, now_ms: Column, parsed: Column | None = None) -> DecodedFields:
    """Decode a JSON record value into message fields and a reject reason.

    ``parsed`` is the staged result of :func:`parse_value`; without it the
    value is parsed inline.  Rejected records have null fields.
    """
    raw = _decode_raw(value, now_ms, parsed)
    valid = raw["reject_reason"].isNull()
    return DecodedFields(
        to=F.when(valid, raw["to"]),
        subject=F.when(valid, raw["subject"]),
        body=F.when(valid, raw["body"]),
        created_ms=F.when(valid, raw["created_ms"]),
        reject_reason=raw["reject_reason"],
    )


def decode_record(value: Column, now_ms: Column, parsed: Column) -> Column:
    """The decoded fields and reject reason as one struct, computed once per
    record; stage it as a column and read it with :func:`decoded_fields`.

    Reading five output columns straight from :func:`decode_value` makes
    Catalyst evaluate the reason checks once per column.
    """
    raw = _decode_raw(value, now_ms, parsed)
    return evaluate_once(F.struct(*(expr.alias(name) for name, expr in raw.items())))


def decoded_fields(record: Column) -> DecodedFields:
    """Fields of a staged :func:`decode_record` struct; null when rejected."""
    valid = record.getField("reject_reason").isNull()
    return DecodedFields(
        to=F.when(valid, record.getField("to")),
        subject=F.when(valid, record.getField("subject")),
        body=F.when(valid, record.getField("body")),
        created_ms=F.when(valid, record.getField("created_ms")),
        reject_reason=record.getField("reject_reason"),
    )


def _decode_raw(value: Column, now_ms: Column, parsed: Column | None) -> dict[str, Column]:
    """Unmasked field values and the reject reason (null when valid)."""
    parsed = parsed if parsed is not None else _parse(value)
    wrapped = parsed.getField("v")
    closed = parsed.getField("closed")
    second = F.try_variant_get(wrapped, "$[1]", "variant")
    starts_object = value.rlike(r"^[ \t\n\r]*\{")

    # Fields are read by path from the parsed value, never by first copying
    # the whole object out of the wrapping array.
    to, to_ok = _string_field(wrapped, "$[0].to")
    subject, subject_ok = _string_field(wrapped, "$[0].subject")
    body, body_ok = _string_field(wrapped, "$[0].body")

    created = F.try_variant_get(wrapped, "$[0].createdAt", "variant")
    created_type = F.schema_of_variant(created)
    created_text = F.try_variant_get(created, "$", "string")
    exact = F.try_variant_get(created, "$", "decimal(38,18)")
    created_value = (
        F.when(created.isNull(), now_ms)
        .when(created_type.isin(*_INTEGRAL_TYPES) | created_type.rlike(r"^DECIMAL\([0-9]+,0\)$"),
              F.try_variant_get(created, "$", "bigint"))
        .when(created_type == F.lit("STRING"),
              F.when(created_text.rlike(r"^[0-9]+\z"), created_text.try_cast("bigint")))
        .when(created_type.startswith("DECIMAL") | created_type.isin("DOUBLE", "FLOAT"),
              F.when(exact == F.floor(exact), exact.try_cast("bigint")))
        .otherwise(F.lit(None).cast("bigint"))
    ).cast("bigint")

    reason = (
        F.when(value.isNull(), F.lit(REASON_NULL))
        .when(wrapped.isNull() | ~closed, F.lit(REASON_SYNTAX))
        .when(second.isNotNull(), F.lit(REASON_TRAILING))
        .when(~starts_object, F.lit(REASON_NOT_OBJECT))
        .when(~to_ok, F.lit(REASON_FIELD.format("to")))
        .when(~subject_ok, F.lit(REASON_FIELD.format("subject")))
        .when(~body_ok, F.lit(REASON_FIELD.format("body")))
        .when(created_value.isNull(), F.lit(REASON_CREATED))
        .otherwise(F.lit(None).cast("string"))
    )
    return {"to": to, "subject": subject, "body": body, "created_ms": created_value, "reject_reason": reason}


def string_or_empty(obj: Column, name: str) -> Column:
    """String value of a field, or '' when absent, JSON null or not a string."""
    return F.coalesce(F.try_variant_get(obj, f"$.{name}", "string"), F.lit(""))


def encode_value(to: Column, subject: Column, body: Column, created_ms: Column) -> Column:
    """JSON object text with keys to, subject, body, createdAt.

    Strings are escaped by the JSON writer, so quotes, backslashes, control
    and non-ASCII characters decode back unchanged; nulls are written as null.
    """
    return F.to_json(
        F.struct(to.alias("to"), subject.alias("subject"), body.alias("body"), created_ms.alias("createdAt")),
        {"ignoreNullFields": "false"},
    )


def form_encode(value: Column) -> Column:
    """UTF-8 form encoding: letters, digits and . - * _ stay, space is '+',
    every other byte is %XX; a null encodes as ''."""
    return F.coalesce(F.url_encode(value), F.lit(""))
