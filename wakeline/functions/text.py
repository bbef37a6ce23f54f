"""String cleaning and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    format_string,
    get,
    greatest,
    length,
    lit,
    lower,
    nullif,
    overlay,
    repeat,
    rpad,
    substring_index,
    transform,
    translate,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = "".join(
    chr(code)
    for code in (
        *range(0x09, 0x0E),
        *(0x20, 0x85, 0xA0, 0x1680),
        *range(0x2000, 0x200B),
        *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)
_DOUBLE_DIGITS = 17


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def clean_text(text: Column | str) -> Column:
    """Trim the text and convert empty strings to null."""
    return nullif(trimmed(text), lit(""))


def normalize_aircraft_id(icao24: Column | str = "icao24") -> Column:
    """Trim and lowercase a transponder address."""
    return lower(trimmed(icao24))


def display_name(
    callsign: Column | str = "callsign", icao24: Column | str = "icao24"
) -> Column:
    """Return the aircraft's callsign, falling back to its address if null or blank."""
    return coalesce(clean_text(callsign), icao24)


def plain_decimal(number: Column) -> Column:
    """Format a number as its shortest round-trip decimal, with a decimal point and no exponent."""
    as_string = number.cast("string")
    plain_notation = get(transform(_scientific_forms(number), _to_plain_notation), 0)
    return when(as_string.contains("E"), plain_notation).otherwise(as_string)


def _scientific_forms(number: Column) -> Column:
    """Return round-trip scientific notation strings such as ``1.25e+08``, shortest first."""
    forms = array(
        *[format_string(f"%.{places}e", number) for places in range(_DOUBLE_DIGITS)]
    )
    return F.filter(forms, lambda form: form.cast("double") == number)


def _to_plain_notation(form: Column) -> Column:
    sign = when(form.startswith("-"), "-").otherwise("")
    digits = translate(substring_index(form, "e", 1), "-.", "")
    integer_digits = substring_index(form, "e", -1).cast("int") + 1
    point_index = greatest(integer_digits, lit(1))
    shifted = concat(repeat(lit("0"), point_index - integer_digits), digits)
    padded = rpad(shifted, greatest(length(shifted), point_index + 1), "0")
    return concat(sign, overlay(padded, lit("."), point_index + 1, 0))
