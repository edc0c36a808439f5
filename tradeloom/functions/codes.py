"""Column expressions for parsing and classifying product and partner codes."""

from pyspark.sql import Column
from pyspark.sql.functions import left, length, lit, replace, trim, when

from tradeloom.schemas import GOODS, TOTAL_LABELS


def is_total_label(country_code: Column) -> Column:
    """Check whether a country code exactly matches one of the publisher's subtotal labels."""
    return country_code.isin(*TOTAL_LABELS)


def is_goods_heading(code: Column, product_type: Column) -> Column:
    """Check whether a code is a goods heading: a chapter followed by two more characters."""
    return (product_type == GOODS) & length(code).isin(3, 4)


def rollup_goods_code(code: Column, product_type: Column) -> Column:
    """Roll up a goods heading to its chapter, e.g. ``0401`` to ``04`` and ``401`` to ``4``."""
    return when(
        is_goods_heading(code, product_type), left(code, length(code) - 2)
    ).otherwise(code)


def goods_chapter(code: Column) -> Column:
    """Extract the chapter from a goods code of any granularity: ``4``, ``401``, ``04.01`` and ``040110`` return 4.

    Surrounding spaces and all dots are ignored. Returns null unless one to six digits remain, and 0 for
    undisclosed goods.
    """
    digits = replace(trim(code), lit("."))
    return when(
        digits.rlike(r"\A[0-9]{1,6}\z"),
        left(digits, 2 - length(digits) % 2).try_cast("int"),
    )


def code_number(code: Column) -> Column:
    """Parse a code as a 32-bit integer, allowing a sign and surrounding whitespace; null if invalid."""
    # A failed try_cast throws and catches a JVM exception, which is far more expensive than the regex check.
    return when(code.rlike(r"\A\s*[+-]?[0-9]+\s*\z"), code.try_cast("int"))


def is_disclosed_good(code: Column) -> Column:
    """Check whether a code identifies a disclosed good. Any code that parses to zero means undisclosed goods."""
    return code_number(code) != 0
