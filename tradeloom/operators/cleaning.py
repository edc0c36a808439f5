"""Cleaning of the raw trade figures.

All transformations are row-wise and need no shuffle, and predicates on source columns are pushed
down to the scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tradeloom.functions.codes import is_total_label, rollup_goods_code
from tradeloom.functions.periods import parse_period

GOODS_COLUMN_NAMES = {"level_1": "code", "level_1_desc": "goods_category"}
# The only columns whose values are modified by cleaning.
STANDARDISED_COLUMNS = ("time_ref", "code")


def exclude_totals(facts: DataFrame) -> DataFrame:
    """Filter to partner rows, dropping the publisher's subtotals and rows without a country."""
    return facts.where(~is_total_label(col("country_code")))


def parse_periods(facts: DataFrame) -> DataFrame:
    """Parse ``time_ref`` as the 30th of its month, or null if that is not a valid date."""
    return facts.withColumn("time_ref", parse_period(col("time_ref")))


def standardise(facts: DataFrame) -> DataFrame:
    """Parse periods as dates and roll goods headings up to chapters, keeping every row."""
    return parse_periods(facts).withColumn(
        "code", rollup_goods_code(col("code"), col("product_type"))
    )


def clean_trade(facts: DataFrame) -> DataFrame:
    """Drop total rows, parse periods as dates and roll goods headings up to chapters.

    Values are not trimmed or case-folded, rows are not merged, and extra columns pass through.
    """
    return standardise(exclude_totals(facts))


def clean_goods(goods_classes: DataFrame) -> DataFrame:
    """Rename the classification's chapter column to ``code`` and its label to ``goods_category``."""
    return goods_classes.withColumnsRenamed(GOODS_COLUMN_NAMES)
