"""Expressions that parse amounts, numbers, timestamps and coordinates from free text.

Unparseable text returns null instead of raising an error, whether or not ANSI mode is enabled.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnull,
    lit,
    nullif,
    regexp_extract,
    replace,
    rlike,
    split,
    substring_index,
    when,
)

# The formats that the feeds use for monetary amounts, numbers, timestamps and geotags.
AMOUNT_PATTERN = r"[0-9]+([,.][0-9]+)?"
INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
PADDING_PATTERN = r"[\x00-\x20]*+"
TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
GEOTAG_PATTERN = r"\A[^(]*+\([^,]*+,[^)]*+\)"
PARENTHESISED_PATTERN = r"\(([^)\n\r\x85\u2028\u2029]*)\)"

# Fast path: nearly all points use this format, and a single match avoids splitting the address.
STANDARD_POINT_PATTERN = r"\A[^(]*+\((-?[0-9]+\.[0-9]+, -?[0-9]+\.[0-9]+)\)"

ColumnOrName = Column | str


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def number(text: ColumnOrName) -> Column:
    """Parse an optionally padded decimal number. ``NaN``, ``42,5``, ``1f`` and ``0x1p3`` return null."""
    return _cast_if_matches(
        text, PADDING_PATTERN + DECIMAL_PATTERN + PADDING_PATTERN, "double"
    )


def parse_truncated_int(text: ColumnOrName) -> Column:
    """Parse a number and truncate toward zero, so ``3.7`` becomes 3. Return null on 32-bit overflow."""
    return number(text).try_cast("int")


def cast_field(text: ColumnOrName, data_type: str) -> Column:
    """Cast a field of a delimited file to ``int``, ``bigint``, ``double`` or ``timestamp_ntz``."""
    match data_type:
        case "int" | "bigint":
            return _cast_if_matches(text, INTEGER_PATTERN, data_type)
        case "double":
            return number(text)
        case "timestamp_ntz":
            return _cast_if_matches(text, TIMESTAMP_PATTERN, data_type)
    raise ValueError(f"Cannot read text as {data_type!r}.")


def parse_amount(text: ColumnOrName) -> Column:
    """Extract the first unsigned number from a currency string.

    A number with a comma is ambiguous and returns null: ``1,500`` could mean 1500 or 1.5.
    """
    amount_text = regexp_extract(text, AMOUNT_PATTERN, 0)
    return when(
        (amount_text != "") & ~amount_text.contains(","), amount_text.cast("double")
    )


def has_unparseable_amount(text: ColumnOrName) -> Column:
    """Check whether the text contains a number for which :func:`parse_amount` returns null."""
    return _to_column(text).contains(",") & regexp_extract(
        text, AMOUNT_PATTERN, 0
    ).contains(",")


def is_geotagged(address: ColumnOrName) -> Column:
    """Check whether the address contains ``(``, ``,`` and ``)`` in that order, possibly across lines."""
    return rlike(address, lit(GEOTAG_PATTERN))


def parse_point(address: ColumnOrName) -> tuple[Column, Column]:
    """Parse latitude and longitude from the first parenthesised group that opens and closes on the same line.

    Later groups are ignored, so an address with ``(REAR)`` before the coordinates returns nulls.
    """
    standard_point = nullif(regexp_extract(address, STANDARD_POINT_PATTERN, 1), lit(""))
    fallback_parts = split(
        replace(regexp_extract(address, PARENTHESISED_PATTERN, 1), lit("(")), ","
    )
    lat = coalesce(
        substring_index(standard_point, ",", 1).cast("double"),
        number(get(fallback_parts, 0)),
    )
    lng = coalesce(
        substring_index(standard_point, " ", -1).cast("double"),
        number(get(fallback_parts, 1)),
    )
    return lat, lng


def has_unparseable_point(address: ColumnOrName) -> Column:
    """Check whether the address has a parenthesised group for which :func:`parse_point` returns a null coordinate."""
    lat, lng = parse_point(address)
    is_nonstandard = ~rlike(address, lit(STANDARD_POINT_PATTERN)) & rlike(
        address, lit(PARENTHESISED_PATTERN)
    )
    return is_nonstandard & (isnull(lat) | isnull(lng))


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return when(matches(text, pattern), _to_column(text).try_cast(data_type))


def _to_column(text: ColumnOrName) -> Column:
    return col(text) if isinstance(text, str) else text
