"""Time arithmetic, parsing and formatting, always in UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE, HOUR, DAY = 60, 3_600, 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Wire timestamp format: yyyy-MM-dd HH:mm:ss. Year 0000 is rejected as an invalid calendar year.
_WIRE_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
# Also accepts unpadded fields, a T separator, fractional seconds and a zone offset.
_LENIENT_TIME_PATTERN = (
    r"\A((?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})"
    r"(?:\.[0-9]+)?(?:Z|([+-][0-9]{2}:[0-9]{2}))?\z"
)


def utc(text: str) -> datetime:
    """Parse an ISO date or timestamp into a UTC datetime, assuming UTC if it has no offset."""
    return from_epoch_micros(epoch_micros(datetime.fromisoformat(text)))


def epoch_micros(moment: datetime) -> int:
    """Convert a datetime to epoch microseconds, treating naive datetimes as UTC."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return (moment - EPOCH) // timedelta(microseconds=1)


def from_epoch_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def timestamp_lit_from_micros(micros: int | None) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(micros).cast("long"))


def timestamp_lit(moment: datetime) -> Column:
    """Create a timestamp literal from a datetime."""
    return timestamp_lit_from_micros(epoch_micros(moment))


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add the given number of elapsed seconds to `time`."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def bucket_number(time: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket that contains `time`."""
    return F.floor(F.unix_seconds(time) / bucket_seconds)


def bucket_start(time: Column | str, bucket_seconds: int) -> Column:
    """Round `time` down to a multiple of `bucket_seconds`."""
    return F.timestamp_seconds(bucket_number(time, bucket_seconds) * bucket_seconds)


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of `time`."""
    return F.date_from_unix_date(bucket_number(time, DAY).cast("int"))


def parse_wire_time(text: Column) -> Column:
    """Parse a timestamp in strict `yyyy-MM-dd HH:mm:ss` format, returning null if invalid."""
    return F.when(
        text.rlike(_WIRE_TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def parse_loose_time(text: Column) -> Column:
    """Parse like `parse_wire_time`, but allow minor format variations and drop fractional seconds."""
    offset = F.regexp_extract(text, _LENIENT_TIME_PATTERN, 2)
    text_with_offset = F.concat(
        F.regexp_extract(text, _LENIENT_TIME_PATTERN, 1),
        F.when(offset == "", "Z").otherwise(offset),
    )
    return F.when(
        text.rlike(_LENIENT_TIME_PATTERN), text_with_offset.try_cast("timestamp")
    )


def format_wire_time(time: Column | str) -> Column:
    """Format `time` as `yyyy-MM-dd HH:mm:ss`, truncating to seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(time), epoch).cast("string")


def format_precise_time(time: Column | str) -> Column:
    """Format `time` in the wire format, appending six fractional digits unless all are zero."""
    micros = F.pmod(F.unix_micros(time), MICROS_PER_SECOND)
    fraction_digits = F.when(micros != 0, F.lpad(micros.cast("string"), 6, "0"))
    return F.concat_ws(".", format_wire_time(time), fraction_digits)
