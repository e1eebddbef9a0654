"""Expressions that split the contents of a delimited file into records and fields.

Spark's CSV reader cannot handle mixed LF and CRLF in a multi-line file without altering other CRs, does not
report a record's field count, and fails on records with too many fields. These expressions avoid those limits.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, regexp_extract_all, when

from lotwatch.feeds import FEEDS
from lotwatch.functions.text import ColumnOrName

# Possessive quantifiers prevent recursion in the regex engine, regardless of field length.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_BYTE_ORDER_MARK = r"\A\ufeff"


def split_records(body: ColumnOrName, delimiter: str) -> Column:
    """Split file contents into records, including the header, on unquoted LF or CRLF. Empty lines are skipped."""
    quoted_pattern = rf'(?<=[{_escape_delimiter(delimiter)}\n]|\A|{_BYTE_ORDER_MARK})"{_INSIDE_QUOTES}"'
    record_pattern = (
        rf'(?!{_BYTE_ORDER_MARK})(?:[^"\r\n]++|{quoted_pattern}|"|\r(?!\n))++'
    )
    return regexp_extract_all(body, lit(record_pattern), 0)


def split_fields(record: ColumnOrName, delimiter: str) -> Column:
    """Split a record into fields, including empty ones. Outer quotes are stripped; inner quotes stay escaped."""
    non_delimiter = f"[^{_escape_delimiter(delimiter)}]"
    quoted_pattern = f'(?<="){_INSIDE_QUOTES}(?="(?!{non_delimiter}))'
    unquoted_pattern = f'(?<!"){non_delimiter}*+'
    return regexp_extract_all(
        record, lit(f'(?<!{non_delimiter})"?({quoted_pattern}|{unquoted_pattern})"?'), 1
    )


def parse_field(field_sql: str) -> Column:
    """Unescape quotes in a field from :func:`split_fields`, given as a SQL expression. Null if empty or missing."""
    return expr(f"""replace(nullif({field_sql}, ''), '""', '"')""")


def value_at(position: int) -> Column:
    """Apply :func:`parse_field` to the element at a zero-based position in the ``fields`` column."""
    return parse_field(f"get(fields, {position})")


def split_by_feed_delimiter(
    split_fn: Callable[[ColumnOrName, str], Column], text: ColumnOrName
) -> Column:
    """Apply ``split_fn`` with the delimiter of each row's ``feed``, defaulting to a comma for unknown feeds."""
    is_tab_separated = col("feed").isin(
        [feed.name for feed in FEEDS if feed.delimiter == "\t"]
    )
    return when(is_tab_separated, split_fn(text, "\t")).otherwise(split_fn(text, ","))


def _escape_delimiter(delimiter: str) -> str:
    if len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError(
            f"A delimiter is one character other than a quote or a line end, not {delimiter!r}."
        )
    return rf"\x{{{ord(delimiter):x}}}"
