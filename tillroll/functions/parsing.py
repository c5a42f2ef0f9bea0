"""Parse raw strings into typed values. Every parser returns null for invalid input.

Input is validated with regexes, because Spark's casts are too lenient and depend on the ANSI
setting. This also keeps malformed input from reaching the casts, where each failure costs a JVM exception.
In Java regexes ``\\d`` and ``\\s`` match ASCII characters only.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    when,
)

from tillroll.tables import LINE_PRICE_TYPE

_ZERO_FRACTION = r"(?:\.0*)?"
_ANY_FRACTION = r"(?:\.\d*)?"
_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_YEAR = r"(?!0000)\d{4}"

# Alternative date formats that tills are known to send, each with a regex and a year-month-day replacement.
_OTHER_DATE_LAYOUTS = {
    "yyyy-MM-dd HH:mm": (rf"\A({_YEAR})-(\d\d)-(\d\d) (\d\d:\d\d)\z", "$1-$2-$3 $4"),
    "dd/MM/yyyy HH:mm": (rf"\A(\d\d)/(\d\d)/({_YEAR}) (\d\d:\d\d)\z", "$3-$2-$1 $4"),
    "dd-MM-yyyy HH:mm:ss": (
        rf"\A(\d\d)-(\d\d)-({_YEAR}) (\d\d:\d\d:\d\d)\z",
        "$3-$2-$1 $4",
    ),
    "d-M-yyyy H:mm": (rf"\A(\d\d?)-(\d\d?)-({_YEAR}) (\d\d?:\d\d)\z", "$3-$2-$1 $4"),
}


def _matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches ``pattern``, ignoring surrounding whitespace."""
    return text.rlike(rf"\A\s*{pattern}\s*\z")


def _is_fixed_width_digits(text: Column, width: int) -> Column:
    """Check for exactly ``width`` digits with no leading zero. This fast path avoids a regex for most values."""
    is_candidate = (octet_length(text) == width) & text.between("1", "9" * width)
    return is_candidate & (text.try_cast("int") >= 10 ** (width - 1))


def _extract_integer_part(text: Column) -> Column:
    return regexp_extract(text, r"-?\d+", 0).try_cast("int")


def is_digits(text: Column) -> Column:
    """Return whether the text is digits with an optional sign and no decimal point."""
    return _matches_pattern(text, r"[+-]?\d+")


def is_integer(text: Column, cut_fraction: bool = False) -> Column:
    """Return whether the text is an integer of any size. Any fractional part must be zero unless ``cut_fraction`` is set."""
    return _matches_pattern(
        text, r"[+-]?\d+" + (_ANY_FRACTION if cut_fraction else _ZERO_FRACTION)
    )


def is_number(text: Column) -> Column:
    """Return whether the text is a decimal number of any size, excluding NaN and Infinity."""
    return _matches_pattern(text, _NUMBER)


def is_missing(text: Column) -> Column:
    """Return whether a field is null or empty, since CSV does not distinguish the two."""
    return text.isNull() | (text == "")


def has_invoice_date_layout(text: Column) -> Column:
    """Return whether the text has the format dd-MM-yyyy HH:mm, without checking that the timestamp is valid."""
    return text.rlike(rf"\A\d\d-\d\d-{_YEAR} \d\d:\d\d\z")


def parse_text(text: Column) -> Column:
    """Return the text unchanged, or null if it is empty."""
    return when(text != "", text)


def parse_integer(text: Column, cut_fraction: bool = False) -> Column:
    """Parse a 32-bit integer. With ``cut_fraction``, 12.9 is truncated to 12 instead of being rejected."""
    is_small_integer = _is_fixed_width_digits(text, 1) | _is_fixed_width_digits(text, 2)
    return when(is_small_integer, text.try_cast("int")).when(
        is_integer(text, cut_fraction), _extract_integer_part(text)
    )


def parse_id(text: Column, width: int, cut_fraction: bool = False) -> Column:
    """Parse an integer ID that has ``width`` characters after stripping whitespace, plus sign, leading zeros and fraction.

    A minus sign counts towards the width.
    """
    digits_pattern = rf"(?:\+?0*[1-9]\d{{{width - 1}}}|-0*[1-9]\d{{{width - 2}}})"
    is_valid = _matches_pattern(
        text, digits_pattern + (_ANY_FRACTION if cut_fraction else _ZERO_FRACTION)
    )
    return when(_is_fixed_width_digits(text, width), text).when(
        is_valid, _extract_integer_part(text).cast("string")
    )


def parse_price(text: Column) -> Column:
    """Parse a price, rounding half away from zero to four decimals. The rounded magnitude must be below a million."""
    price = text.try_cast(LINE_PRICE_TYPE)
    # A huge exponent takes minutes to expand as a decimal, so check the magnitude as a double first.
    magnitude = F.abs(text.try_cast("double"))
    range_checked_price = when(magnitude < 1e-5, lit(0).cast(LINE_PRICE_TYPE)).when(
        magnitude < 1e6, price
    )
    return when(text.rlike(r"\A\d{1,5}\.\d+\z"), price).when(
        is_number(text), range_checked_price
    )


def parse_invoice_date(text: Column) -> Column:
    """Parse a timestamp in the exact format dd-MM-yyyy HH:mm.

    The text is rearranged and cast, since ``to_timestamp`` would apply the session time
    zone and shift times that fall into a daylight saving gap.
    """
    octets = text.cast("binary")
    iso = concat(
        octets.substr(7, 4),
        octets.substr(3, 4),
        octets.substr(1, 2),
        octets.substr(11, 6),
    ).cast("string")
    return when(has_invoice_date_layout(text), iso.try_cast("timestamp_ntz"))


def parse_other_date(text: Column) -> Column:
    """Parse a timestamp in one of the alternative formats that tills send."""
    iso = coalesce(
        *(
            when(text.rlike(pattern), regexp_replace(text, pattern, replacement))
            for pattern, replacement in _OTHER_DATE_LAYOUTS.values()
        )
    )
    return iso.try_cast("timestamp_ntz")
