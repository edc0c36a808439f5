"""Stage cleaned facts and classifications as plain Parquet folders that any tool can read."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tradeloom import schemas
from tradeloom.functions.periods import period_starts_with_year
from tradeloom.operators.cleaning import clean_goods, clean_trade
from tradeloom.operators.deliveries import clean_or_reject_lines
from tradeloom.operators.repairs import repair_facts
from tradeloom.operators.selections import all_not_null, with_year
from tradeloom.plans.reports import RawTables, cleaned_classifications
from tradeloom.sources.csv import read_csv, read_lines, get_stable_split_settings
from tradeloom.sources.filesystem import check_overwritable
from tradeloom.sources.parquet import (
    get_concurrent_write_settings,
    write_parquet,
    write_single_file,
)
from tradeloom.workspace import run_concurrently, session_settings

# Valid and rejected rows are written in one pass to the ``outcome=staged`` and ``outcome=quarantined`` partitions.
STAGED, QUARANTINED = "staged", "quarantined"


def with_outcome(validated: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: quarantined if the row has a rejection ``reason``, otherwise staged."""
    return validated.withColumn(
        "outcome", when(all_not_null("reason"), QUARANTINED).otherwise(STAGED)
    )


def read_staged_rows(ingested: DataFrame) -> DataFrame:
    """Read the cleaned rows of ingested deliveries, with their source file and line number."""
    return ingested.where(col("outcome") == STAGED).drop(
        "line_text", "reason", "outcome"
    )


def read_quarantined_lines(ingested: DataFrame) -> DataFrame:
    """Read the rejected lines of ingested deliveries, with their source file, line number, text and reason."""
    return ingested.where(col("outcome") == QUARANTINED).drop(
        *schemas.FACT_COLUMNS, "outcome"
    )


def ingest_deliveries(lines: DataFrame, output: str) -> DataFrame:
    """Overwrite ``output`` with the cleaned rows and rejected lines of deliveries, and read it back."""
    return _write_partitioned(
        with_outcome(clean_or_reject_lines(lines)), output, "outcome"
    )


def ingest_inbox(spark: SparkSession, input_dir: str, output: str) -> DataFrame:
    """Run :func:`ingest_deliveries` on all files under ``input_dir``."""
    with session_settings(spark, get_stable_split_settings(spark)):
        return ingest_deliveries(read_lines(spark, input_dir), output)


def stage_repaired(raw: RawTables, output: str) -> DataFrame:
    """Overwrite ``output`` with the repaired facts and quarantined unrepairable rows, and read it back."""
    validated = repair_facts(
        raw.facts, clean_goods(raw.goods), raw.countries, raw.services
    )
    return _write_partitioned(with_outcome(validated), output, "outcome")


def stage_classifications(
    spark: SparkSession,
    goods_csv: str,
    countries_csv: str,
    services_csv: str,
    output: str,
) -> dict[str, DataFrame]:
    """Overwrite one Parquet file per classification under ``output``, and read them back."""
    classifications = cleaned_classifications(
        read_csv(spark, goods_csv, schemas.GOODS_CLASSES, multiline=True),
        read_csv(spark, countries_csv, schemas.COUNTRY_CLASSES, multiline=True),
        read_csv(spark, services_csv, schemas.SERVICE_CLASSES, multiline=True),
    )
    writes = {
        name: partial(write_single_file, df, f"{output}/{name}")
        for name, df in classifications.items()
    }
    return run_concurrently(spark, writes)


def stage_by_year(facts: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the cleaned facts partitioned by year. Undated rows go to the null partition."""
    # Rebalance for even file sizes: skewed years are split, and late-arriving rows don't create small files.
    return _write_partitioned(
        with_year(clean_trade(facts)).hint("rebalance", "year"), path, "year"
    )


def reload_year(facts: DataFrame, path: str, year: int) -> DataFrame:
    """Overwrite one year's partition of a :func:`stage_by_year` table, leaving the other partitions untouched.

    The partition is replaced only after its new files are fully written. Returns the whole table.
    """
    candidates = facts.where(period_starts_with_year(col("time_ref"), year))
    year_facts = with_year(clean_trade(candidates)).where(col("year") == year)
    if year_facts.isEmpty():
        # Dynamic partition overwrite skips partitions with no incoming rows, so clear this one explicitly.
        write_parquet(year_facts.drop("year"), f"{path}/year={year}")
    else:
        check_overwritable(facts.sparkSession, f"{path}/year={year}", "parquet")
        writer = year_facts.write.option("partitionOverwriteMode", "dynamic")
        with session_settings(
            facts.sparkSession, get_concurrent_write_settings(facts.sparkSession)
        ):
            writer.parquet(
                path, mode="overwrite", partitionBy="year", compression="snappy"
            )
    return facts.sparkSession.read.schema(year_facts.schema).parquet(path)


def _write_partitioned(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    with session_settings(
        df.sparkSession, get_concurrent_write_settings(df.sparkSession)
    ):
        return write_parquet(df, path, partition_by=[partition_col])
