"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    left,
    length,
    lit,
    month,
    overlay,
    pmod,
    regexp_replace,
    replace,
    substring,
    timestamp_micros,
    timestamp_seconds,
    to_json,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from tillworks.functions.text import matches

# Accepted formats. The patterns restrict the year and time ranges; the cast rejects invalid dates.
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECOND = r":[0-5][0-9]"
_ZONE = rf"Z|[+-]{_HOUR_MINUTE}"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DATE_OPTIONAL_TIME_PATTERN = rf"{DATE_PATTERN}(?: {_HOUR_MINUTE}{_SECOND})?"
ISO_TIMESTAMP_PATTERN = (
    rf"{DATE_PATTERN}(?:T{_HOUR_MINUTE}(?:{_SECOND}(?:\.[0-9]+)?)?(?:{_ZONE})?)?"
)

# Defaults for the components omitted from an ISO-8601 timestamp.
_TIMESTAMP_TEMPLATE = "0000-00-00T00:00:00.000000"

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def to_day(text: Column, layout: str = DATE_PATTERN) -> Column:
    """Parse the leading date; return null if it is invalid or ``text`` does not match ``layout``."""
    return when(matches(text, layout), substring(text, 1, 10).try_cast("date"))


def date_parts(date_col: Column) -> dict[str, Column]:
    """Return ``year``, ``month`` and ``day`` expressions for use with ``withColumns``."""
    return {
        "year": year(date_col),
        "month": month(date_col),
        "day": dayofmonth(date_col),
    }


def date_key(date_col: Column) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def is_iso_timestamp(text: Column) -> Column:
    """Check for a valid ISO-8601 date with an optional time and zone. Never returns null."""
    return to_day(text, ISO_TIMESTAMP_PATTERN).isNotNull()


def standard_iso_time(text: Column) -> Column:
    """Normalize an ISO-8601 timestamp string, or return null if it is invalid.

    Seconds are always included; a six-digit fraction is included only when nonzero. The original
    offset, or its absence, is preserved, except that ``Z`` and ``-00:00`` become ``+00:00``.
    """
    local_time, zone = _split_timestamp_and_zone(text)
    offset = when(zone.isin("Z", "-00:00"), "+00:00").otherwise(zone)
    return when(
        is_iso_timestamp(text), concat(replace(local_time, lit(".000000")), offset)
    )


def to_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, truncating to microseconds. Assume UTC if it has no zone."""
    local_time, zone = _split_timestamp_and_zone(text)
    local_micros = unix_micros(concat(local_time, lit("Z")).try_cast("timestamp"))
    # Apply the offset manually because Spark's parser only supports offsets up to 18 hours.
    hhmm = when(length(zone) > 1, replace(zone, lit(":")).try_cast("long")).otherwise(0)
    offset_minutes = (hhmm / 100).cast("long") * 60 + hhmm % 100
    return when(
        is_iso_timestamp(text),
        timestamp_micros(local_micros - offset_minutes * 60_000_000),
    )


def _split_timestamp_and_zone(text: Column) -> tuple[Column, Column]:
    """Split a valid timestamp into local time, padded to ``_TIMESTAMP_TEMPLATE``, and raw zone."""
    suffix = substring(text, -6, 6)
    is_offset = substring(suffix, 1, 1).isin("+", "-") & suffix.contains(":")
    zone = when(text.endswith("Z"), "Z").when(is_offset, suffix).otherwise("")
    local_time = overlay(
        lit(_TIMESTAMP_TEMPLATE), left(text, length(text) - length(zone)), 1
    )
    return substring(local_time, 1, len(_TIMESTAMP_TEMPLATE)), zone


def utc_iso_time(instant: Column) -> Column:
    """Format a timestamp like ``standard_iso_time``, with the UTC offset ``+00:00``."""
    json_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    }
    # Unlike ``date_format``, ``to_json`` accepts an explicit time zone.
    return regexp_replace(to_json(array(instant), json_options), r'\["|"\]|\.0{6}', "")


def period_start(instant: Column, window_seconds: int) -> Column:
    """Floor a timestamp to the start of its tumbling window, aligned to the Unix epoch."""
    epoch_seconds = unix_seconds(instant)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, window_seconds))


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )
