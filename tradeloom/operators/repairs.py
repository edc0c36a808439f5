"""Repair of misspelt accounts, countries and product codes using the classification tables."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    lpad,
    struct,
    translate,
    trim,
    when,
)

from tradeloom.functions.codes import goods_chapter
from tradeloom.functions.periods import parse_period
from tradeloom.operators.cleaning import exclude_totals
from tradeloom.operators.joins import join_lookup
from tradeloom.operators.selections import quoted_column_names
from tradeloom.schemas import EXPORTS, GOODS, IMPORTS, SERVICES

# Order matters: the first column that cannot be repaired is reported as the row's failure reason.
REPAIRED_COLUMNS = ("time_ref", "country_code", "account", "product_type", "code")

_UNDISCLOSED_CODE = "00"


def repair_facts(
    facts: DataFrame, goods: DataFrame, countries: DataFrame, services: DataFrame
) -> DataFrame:
    """Normalise partner-level rows to the classifications' canonical values, setting ``reason`` on failure.

    Matching ignores surrounding spaces and ASCII case, and goods codes are rolled up to their two-digit chapter.
    A field that cannot be repaired is set to null, and its row keeps the five original values in the ``raw`` struct.
    """
    product_type = _match_canonical_value("product_type", [GOODS, SERVICES])
    code = _normalise_text("code")
    repair_exprs = {
        "raw": struct(*REPAIRED_COLUMNS),
        "time_ref": parse_period(col("time_ref")),
        "country_code": _normalise_text("country_code"),
        "account": _match_canonical_value("account", [EXPORTS, IMPORTS]),
        "product_type": product_type,
        "code": when(
            product_type == GOODS, _zero_pad_chapter(goods_chapter(code))
        ).when(product_type == SERVICES, code),
    }
    products = goods.select(lit(GOODS), _zero_pad_chapter(col("code"))).union(
        services.select(lit(SERVICES), "code")
    )
    products = (
        products.toDF("product_type", "code")
        .distinct()
        .withColumn("_listed_code", col("code"))
    )
    partners = (
        countries.select("country_code")
        .distinct()
        .withColumn("_listed_country", col("country_code"))
    )
    joined = join_lookup(
        exclude_totals(facts).withColumns(repair_exprs),
        partners,
        ["country_code"],
        "left",
    )
    joined = join_lookup(joined, products, ["product_type", "code"], "left")

    is_undisclosed = (col("product_type") == GOODS) & (col("code") == _UNDISCLOSED_CODE)
    valid_code = when(is_undisclosed, _UNDISCLOSED_CODE).otherwise(col("_listed_code"))
    reason = coalesce(*(when(isnull(name), name) for name in REPAIRED_COLUMNS))
    return joined.withColumns(
        {"country_code": col("_listed_country"), "code": valid_code}
    ).select(
        *quoted_column_names(facts, "reason", "raw"),
        reason.alias("reason"),
        when(reason.isNotNull(), col("raw")).alias("raw"),
    )


def _normalise_text(column: str) -> Column:
    return translate(trim(column), string.ascii_lowercase, string.ascii_uppercase)


def _match_canonical_value(column: str, canonical_values: Sequence[str]) -> Column:
    return coalesce(
        *(
            when(_normalise_text(column) == value.upper(), value)
            for value in canonical_values
        )
    )


def _zero_pad_chapter(chapter: Column) -> Column:
    return when(chapter.between(0, 99), lpad(chapter.cast("string"), 2, "0"))
