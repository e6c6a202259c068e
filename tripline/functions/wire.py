"""The wire format: each log record is a UTF-8 JSON object with four string fields."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripline.functions.levels import ERROR
from tripline.functions.messages import (
    PAYMENT_FAILURE_TEMPLATE,
    PAYMENT_SUCCESS_TEMPLATE,
)
from tripline.functions.times import format_wire_time

# Wire record keys, in serialization order.
WIRE_KEYS = ("timestamp", "log_level", "log_type", "message")
WIRE_SCHEMA = ", ".join(f"{key} string" for key in WIRE_KEYS)
WRITE_NULLS = {"ignoreNullFields": "false"}

_SENTINEL_KEY = f"k{secrets.token_hex(6)}"


def wire_fields() -> list[Column]:
    """Map `log_ts`, `log_level`, `log_type` and `message` to the wire format columns."""
    return [format_wire_time("log_ts").alias("timestamp"), *map(F.col, WIRE_KEYS[1:])]


def encode_record() -> Column:
    """Serialize a log row to a binary JSON payload, including null fields."""
    return F.to_json(F.struct(*wire_fields()), WRITE_NULLS).cast("binary")


def may_have_field_prefix(prefix: str, any_case: bool = False) -> Column:
    """Build a cheap prefilter on the raw `payload`, true whenever a field starts with `prefix`.

    JSON parsing dominates the cost of reading the topic, so selective jobs filter the raw bytes
    first, as in Sparser (Palkar et al., 2018). Letters and spaces appear literally in JSON unless
    they are Unicode-escaped, so payloads with such escapes always pass to avoid false negatives.
    """
    if not (prefix.isascii() and prefix.replace(" ", "").isalpha()):
        raise ValueError(f"expected ASCII letters and spaces, got {prefix!r}")
    payload_text = F.col("payload").cast("string")
    search_text, prefix = (
        (F.upper(payload_text), prefix.upper()) if any_case else (payload_text, prefix)
    )
    return (
        search_text.contains(f'"{prefix}')
        | search_text.contains(f"'{prefix}")
        | payload_text.contains("\\u")
    )


def may_be_error(any_case: bool = True) -> Column:
    """Build a raw payload prefilter that passes every ERROR record."""
    return may_have_field_prefix(ERROR, any_case)


def may_be_payment() -> Column:
    """Build a raw payload prefilter that passes every payment success or failure message."""
    may_be_success, may_be_failure = (
        may_have_field_prefix(template.split("{}")[0])
        for template in (PAYMENT_SUCCESS_TEMPLATE, PAYMENT_FAILURE_TEMPLATE)
    )
    return may_be_success | may_be_failure


def parse_wrapped_json(payload: Column, data_type: str) -> Column:
    """Parse a payload as `data_type` inside a JSON wrapper; `unwrap_json` extracts the value.

    On its own, `from_json` ignores content after the first value and returns partial results for
    some syntax errors. Wrapping the payload as the first element of a two-element array means the
    array only parses intact if the payload is exactly one well-formed value. The array's key and
    second element use a secret sentinel, so a payload cannot close the wrapper or inject another.
    """
    prefix = f'{{"{_SENTINEL_KEY}":['
    suffix = f',{{"message":"{_SENTINEL_KEY}"}}]}}'
    wrapped_json = F.concat(F.lit(prefix), payload.cast("string"), F.lit(suffix))
    options = {"columnNameOfCorruptRecord": "fault", "allowNonNumericNumbers": "false"}
    return F.from_json(
        wrapped_json, f"{_SENTINEL_KEY} array<{data_type}>, fault string", options
    )


def unwrap_json(wrapper: Column) -> Column:
    """Extract the value parsed by `parse_wrapped_json`; null unless it was a single JSON object."""
    elements = wrapper[_SENTINEL_KEY]
    is_valid = wrapper["fault"].isNull() & (
        F.get(elements, 1)["message"] == _SENTINEL_KEY
    )
    return F.when(is_valid, F.get(elements, 0))
