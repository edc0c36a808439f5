"""Lookups and rollups of trade data using the country, goods and service classifications."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    lower,
    min_by,
    stack,
    struct,
    substring,
    when,
)

from tradeloom.functions.codes import code_number
from tradeloom.functions.money import safe_divide, sum_or_zero
from tradeloom.operators.cleaning import parse_periods, exclude_totals
from tradeloom.operators.joins import join_lookup
from tradeloom.operators.selections import (
    quoted_column_names,
    exports_and_imports,
    goods_exports,
    all_not_null,
    yearly_totals,
)
from tradeloom.schemas import GOODS, SERVICES


def product_labels(goods: DataFrame, services: DataFrame) -> DataFrame:
    """Return one row per classified product, keyed by ``product_type`` and ``product_key``.

    A chapter with several labels gets its most frequent one, with ties broken by ascending code point order.
    """
    label_counts = (
        goods.where(all_not_null("code"))
        .groupBy("code", "goods_category")
        .agg(count("goods_category").alias("votes"))
    )
    chapters = label_counts.groupBy("code").agg(
        min_by("goods_category", struct(-col("votes"), "goods_category")).alias(
            "product_label"
        )
    )
    return chapters.select(
        lit(GOODS).alias("product_type"),
        col("code").cast("string").alias("product_key"),
        "product_label",
    ).union(services.select(lit(SERVICES), "code", "service_label"))


def labelled_facts(
    trade: DataFrame, goods: DataFrame, countries: DataFrame, services: DataFrame
) -> DataFrame:
    """Add ``country_label`` and ``product_label`` without dropping or duplicating rows."""
    with_country = join_lookup(
        trade,
        countries.select("country_code", "country_label"),
        ["country_code"],
        "left",
    )
    keyed = with_country.withColumn("product_key", _product_key())
    labelled = join_lookup(
        keyed, product_labels(goods, services), ["product_type", "product_key"], "left"
    )
    return labelled.select(
        *quoted_column_names(trade), "country_label", "product_label"
    )


def find_unmatched_codes(
    trade: DataFrame, goods: DataFrame, countries: DataFrame, services: DataFrame
) -> DataFrame:
    """List the codes missing from their classification, with the row count and total value of each."""
    flows = trade.groupBy("country_code", "product_type", "code").agg(
        count("*").alias("n_rows"), F.sum("value").alias("total")
    )
    product_lookup_name = when(
        col("product_type").isin(GOODS, SERVICES), lower("product_type")
    )
    partner_ref = (lit("countries"), col("country_code"), col("country_code"))
    product_ref = (product_lookup_name, col("code"), _product_key())
    stacked_refs = stack(lit(2), *partner_ref, *product_ref).alias(
        "lookup_name", "code", "key"
    )
    referenced_codes = (
        flows.select(stacked_refs, "n_rows", "total")
        .where(all_not_null("lookup_name"))
        .groupBy("lookup_name", "code", "key")
        .agg(F.sum("n_rows").alias("n_rows"), sum_or_zero(col("total")).alias("total"))
    )
    lookup_keys = (
        product_labels(goods, services)
        .select(
            product_lookup_name.alias("lookup_name"), col("product_key").alias("key")
        )
        .union(countries.select(lit("countries"), "country_code"))
    )
    return referenced_codes.join(lookup_keys, ["lookup_name", "key"], "left_anti").drop(
        "key"
    )


def heading_drilldown(facts: DataFrame, goods: DataFrame) -> DataFrame:
    """Break each chapter's yearly exports down into the headings that cleaning would roll up."""
    code_totals = yearly_totals(
        goods_exports(parse_periods(exclude_totals(facts))), "code"
    )
    heading = when(col("code").rlike(r"\A[0-9]{3,4}\z"), col("code").try_cast("int"))
    descriptions = goods.groupBy(col("level_2").alias("heading")).agg(
        F.min("level_2_desc").alias("description")
    )
    return (
        code_totals.groupBy("year", heading.alias("heading"))
        .agg(F.sum("total").alias("total"))
        .withColumn("chapter", floor(col("heading") / 100))
        .withColumn(
            "share",
            safe_divide(
                col("total"), F.sum("total").over(Window.partitionBy("year", "chapter"))
            ),
        )
        .where(all_not_null("heading"))
        .join(descriptions, "heading", "left")
        .select("year", "heading", "chapter", "description", "total", "share")
    )


def service_rollup(trade: DataFrame, services: DataFrame) -> DataFrame:
    """Roll up yearly services trade to every node of the service hierarchy.

    A row counts towards each classified code that is a prefix of its own, even if its own code is unclassified.
    """
    service_trade = exports_and_imports(trade).where(col("product_type") == SERVICES)
    totals = (
        _explode_prefixes(yearly_totals(service_trade, "account", "code"), services)
        .groupBy("prefix", "year", "account")
        .agg(
            F.sum("total").alias("total"),
            sum_or_zero(col("total"), col("code") == col("prefix")).alias("own_total"),
        )
        .withColumnRenamed("prefix", "code")
    )
    return totals.join(service_tree(services), "code").select(
        "code", "year", "account", "parent_code", "service_label", "total", "own_total"
    )


def service_tree(services: DataFrame) -> DataFrame:
    """Add each service's ``parent_code``: the longest proper prefix of its code found in the classification."""
    ancestors = _explode_prefixes(services, services).join(
        services.select(col("code").alias("prefix")), "prefix"
    )
    parent = F.max(when(col("prefix") != col("code"), col("prefix")))
    return ancestors.groupBy("code", "service_label").agg(parent.alias("parent_code"))


def _product_key() -> Column:
    """Build the classification join key: the numeric code for goods, and the exact code otherwise."""
    code = col("code")
    return when(
        col("product_type") == GOODS, code_number(code).cast("string")
    ).otherwise(code)


def _explode_prefixes(df: DataFrame, services: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct ``prefix`` of its code, using the lengths of the service codes.

    This turns a prefix match into an equi-join, which avoids a nested loop join.
    """
    lengths = services.agg(collect_set(F.length("code"))).first()[0]
    prefixes = array(*[substring("code", 1, length) for length in lengths]).cast(
        "array<string>"
    )
    return df.withColumn("prefix", explode(array_distinct(prefixes)))
