"""Remove byte spans from text. Spans are half-open, zero-based, sorted and non-overlapping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def covered_bytes(spans: Column) -> Column:
    """Return the total number of bytes covered by the spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def byte_slices(data: Column, starts: Column, ends: Column) -> Column:
    """Return the slice of `data` for each pair of start and end offsets."""
    # A one-element array binds the bytes once, instead of copying them for every slice.
    return F.transform(
        F.array(data),
        lambda buf: F.zip_with(
            starts, ends, lambda start, end: F.substring(buf, start + 1, end - start)
        ),
    )[0]


def _gaps(text: Column, spans: Column) -> Column:
    """Return the byte strings before, between and after the spans."""
    data = F.coalesce(text, F.lit("")).cast("binary")
    starts = F.array_prepend(spans["end"], 0)
    return byte_slices(
        data, starts, F.array_append(spans["start"], F.octet_length(data))
    )


def remaining_bytes(text: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans. The result is empty for null text."""
    return F.array_join(_gaps(text, spans).cast("array<string>"), "").cast("binary")


def _trim_partial_utf8(piece: Column) -> Column:
    """Decode bytes as text, dropping incomplete UTF-8 sequences at either end."""
    pattern = r"\A[\x80-\xBF]+|(?:[\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
    trimmed = F.encode(
        F.regexp_replace(F.decode(piece, "ISO-8859-1"), pattern, ""), "ISO-8859-1"
    )
    return F.coalesce(F.try_validate_utf8(piece.cast("string")), trimmed.cast("string"))


def remaining_text(text: Column, spans: Column) -> Column:
    """Return the characters entirely outside the spans, or the original text if it has no spans."""
    remaining = F.array_join(F.transform(_gaps(text, spans), _trim_partial_utf8), "")
    return F.when(F.size(spans) > 0, remaining).otherwise(text)
