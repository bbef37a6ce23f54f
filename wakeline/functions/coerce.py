"""Lenient type coercion from strings. Unparseable values become null, never NaN or an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    nanvl,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    timestamp_seconds,
    translate,
    unix_micros,
    when,
    zeroifnull,
)

from wakeline.functions.text import trimmed

# Strings parsed as true after trimming and lowercasing.
TRUE_STRINGS = ("true", "1", "yes")

_DECIMAL = r"\A\s*+[+-]?+(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?0*\d{1,4})?\s*+\z"
_DECIMAL_PARTS = (r"\.(\d*[1-9])", r"\A\s*+[+-]?+\d*[1-9](0*+)", r"[eE]([+-]?\d++)")
_DIGITS = r"\A\d++\z"
_ZERO = r"\A[^1-9eE]*+(?:[eE]|\z)"
_ISO_DATE = r"\A(\d{4})-?(\d\d)-?(\d\d)"
_ISO_TIME = r"[T ](\d\d):?(\d\d)(?::?(\d\d(?:[.,]\d+)?))?(Z|[+-]\d\d(?::?\d\d)?)?\z"
_ISO_COMPLETE = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:Z|[+-]\d\d:\d\d)\z"
# Epoch seconds for the start of year 1 and the end of year 9999, inclusive.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)
_MICROSECONDS_PER_HOUR = 3_600_000_000


def finite_number(text: Column) -> Column:
    """Parse a decimal string with an optional exponent as a finite double."""
    # Modulo infinity leaves finite values unchanged and yields NaN if the cast overflowed.
    number = nanvl(text.try_cast("double") % float("inf"), lit(None))
    return when(text.rlike(_DECIMAL), number)


def whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse a string such as ``2`` or ``2.0`` as an integer; null if fractional or out of range."""
    fraction, zeros, exponent = (
        regexp_extract(text, pattern, 1) for pattern in _DECIMAL_PARTS
    )
    # Read the decimal place of the last nonzero digit from the text; a double could round it away.
    scale = when(fraction != "", length(fraction)).otherwise(-length(zeros))
    is_integral = text.rlike(_ZERO) | (scale <= zeroifnull(exponent.try_cast("int")))
    is_valid = text.rlike(_DIGITS) | text.rlike(_DECIMAL) & is_integral
    return when(is_valid, text.try_cast("decimal(20,0)").try_cast(data_type))


def flag(text: Column) -> Column:
    """Parse a boolean: true for ``TRUE_STRINGS``, false for other strings, null for null."""
    return lower(trimmed(text)).isin(*TRUE_STRINGS)


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp. A missing offset means UTC, regardless of session time zone."""
    pattern = _ISO_DATE + _ISO_TIME
    extended = regexp_replace(text, pattern, "$1-$2-$3T$4:$5:$6 $7")
    with_seconds = replace(translate(extended, ",", "."), lit(": "), lit(":00 "))
    with_zone = regexp_replace(with_seconds, " $", " Z")
    normalized = when(text.rlike(_ISO_COMPLETE), text).when(
        text.rlike(pattern), with_zone
    )
    return normalized.try_cast("timestamp")


def parse_iso_date_or_timestamp(text: Column) -> Column:
    """Parse like ``iso_instant``, treating a date-only string as midnight UTC."""
    return iso_instant(regexp_replace(text, _ISO_DATE + r"\z", "$0T00:00"))


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a timestamp; null outside the years 1 to 9999."""
    return when(seconds.between(*_EPOCH_RANGE), timestamp_seconds(seconds))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from timestamp ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / _MICROSECONDS_PER_HOUR


def floor_to_interval(seconds: Column, interval_s: int) -> Column:
    """Round epoch seconds down to a multiple of ``interval_s``."""
    return seconds - pmod(seconds, lit(interval_s))


def from_text(text: Column, data_type: str) -> Column:
    """Coerce a string column to one of the scalar types in the history schema."""
    if data_type == "string":
        return text
    if data_type in ("int", "bigint"):
        return whole_number(text, data_type)
    return {"double": finite_number, "boolean": flag, "timestamp": iso_instant}[
        data_type
    ](text)
