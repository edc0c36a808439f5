"""Strict parsing and type inference for individual CSV lines.

``from_csv`` pads, truncates and repairs malformed lines. Deliveries must be validated instead, so
each field must either contain no quotes or be fully quoted, with embedded quotes doubled.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

from tradeloom.schemas import MONEY

# Possessive quantifiers give linear-time matching and constant stack depth, regardless of line length.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_PLAIN_TEXT = r'[^,"]*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|{_PLAIN_TEXT})'
_WELL_FORMED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_TEXT_AND_COMMA = rf'"?+((?<="){_QUOTED_TEXT}|{_PLAIN_TEXT})"?+,'

# Inferred column types in widening order. Each type accepts all values of the preceding types.
TYPES_BY_WIDTH = ("int", "bigint", "double", "string")


def strip_carriage_return(line: Column) -> Column:
    """Remove the single trailing carriage return left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def strip_bom(line: Column) -> Column:
    """Remove a leading byte-order mark (BOM), if present."""
    return when(line.startswith("\ufeff"), substr(line, lit(2))).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into fields for :func:`field_text`; null if the quoting is malformed."""
    text = strip_carriage_return(line)
    return when(~line.contains('"'), split(text, ",")).when(
        text.rlike(_WELL_FORMED_LINE),
        regexp_extract_all(concat(text, lit(",")), lit(_FIELD_TEXT_AND_COMMA), 1),
    )


def field_text(field: Column) -> Column:
    """Unescape doubled quotes in a field; null if the field is empty."""
    return when(field != "", replace(field, lit('""'), lit('"')))


def field_period(field: Column) -> Column:
    """Parse a field of one to nine digits as a raw period; null if invalid."""
    return when(field.rlike(r"\A[0-9]{1,9}\z"), field.try_cast("int"))


def field_amount(field: Column) -> Column:
    """Parse a field as a dollar amount with at most two decimal places; null if invalid."""
    return when(
        field.rlike(r"\A-?[0-9]{1,16}(?:\.[0-9]{1,2})?\z"), field.try_cast(MONEY)
    )


def field_width(field: Column) -> Column:
    """Return the index in ``TYPES_BY_WIDTH`` of the narrowest type that fits a field; null if empty."""
    int_, bigint, double, string = range(len(TYPES_BY_WIDTH))
    int_value = field.try_cast("bigint")
    int_width = (
        when(int_value.between(-(2**31), 2**31 - 1), int_)
        .when(int_value.isNotNull(), bigint)
        .otherwise(double)
    )
    return (
        when(field.rlike(r"\A[+-]?[0-9]++\z"), int_width)
        .when(
            field.rlike(r"\A[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"), double
        )
        .when(field != "", string)
    )
