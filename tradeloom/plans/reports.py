"""Definitions of the six tables that a refresh derives from the inputs and publishes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tradeloom.operators.cleaning import clean_goods, clean_trade
from tradeloom.operators.exports import largest_export, top_export_deviation
from tradeloom.operators.partners import partner_trend, period_totals
from tradeloom.workspace import checkpoint

# Published names of the staged tables and the two reports, as used by downstream readers.
FACTS_TABLE = "cleaned_data"
GOODS_TABLE = "cleaned_goods"
COUNTRIES_TABLE = "cleaned_countries"
SERVICES_TABLE = "cleaned_services"
TREND_REPORT = "task1"
DEVIATION_REPORT = "task2"
PUBLISHED_TABLES = (
    FACTS_TABLE,
    GOODS_TABLE,
    COUNTRIES_TABLE,
    SERVICES_TABLE,
    TREND_REPORT,
    DEVIATION_REPORT,
)


@dataclass(frozen=True)
class RawTables:
    """The raw trade facts and their three classification tables."""

    facts: DataFrame
    goods: DataFrame
    countries: DataFrame
    services: DataFrame

    def cleaned(self) -> dict[str, DataFrame]:
        """Return the four cleaned tables to stage, keyed by table name."""
        classifications = cleaned_classifications(
            self.goods, self.countries, self.services
        )
        return {FACTS_TABLE: clean_trade(self.facts), **classifications}


def cleaned_classifications(
    goods: DataFrame, countries: DataFrame, services: DataFrame
) -> dict[str, DataFrame]:
    """Return the three classification tables to stage, keyed by table name."""
    return {
        GOODS_TABLE: clean_goods(goods),
        COUNTRIES_TABLE: countries,
        SERVICES_TABLE: services,
    }


@dataclass(frozen=True)
class TrendChoice:
    """Trend report settings: the two ``partners`` (default: the largest two) and whether to include join ``fanout``."""

    partners: tuple[str, str] | None = None
    fanout: bool = False


def report_builders(
    trade: DataFrame, goods: DataFrame, trend: TrendChoice, share_totals: bool = False
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each report, keyed by name, so both can be computed concurrently.

    With ``share_totals``, totals per partner and period are checkpointed eagerly and reused by both reports.
    This saves one scan of the facts when both are built.
    """
    totals = (
        checkpoint(period_totals(trade, largest_export())) if share_totals else None
    )
    return {
        TREND_REPORT: lambda: partner_trend(
            trade, trend.partners, trend.fanout, totals
        ),
        DEVIATION_REPORT: lambda: top_export_deviation(trade, goods, peaks=totals),
    }
