"""Schema evolution for deliveries: extra fields are added as columns of the staged fact table."""

import hashlib
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, count, lit, nullif, year
from pyspark.sql.types import StructType

from tradeloom.operators.cleaning import clean_trade
from tradeloom.operators.deliveries import (
    HEADER_LINE,
    list_extra_headers,
    load_with_columns,
)
from tradeloom.operators.exports import top_export_deviation
from tradeloom.operators.joins import Lookup
from tradeloom.plans.reports import DEVIATION_REPORT, FACTS_TABLE
from tradeloom.schemas import FACT_COLUMNS
from tradeloom.sources.store import StoredTable, TableStore

LOADED_FILES_TABLE = "loaded_files"

_LINEAGE_COLUMNS = ("file_id", "line_no")
_RESERVED_NAMES = {
    *_LINEAGE_COLUMNS,
    *FACT_COLUMNS,
    "year",
    "goods_category",
    "mean_value",
    "deviation",
}


def column_name(header: str) -> str:
    """Derive a stable column name from an extra header, independent of any other current or future headers.

    Spark column names are case-insensitive, so ``Mode`` and ``mode`` would collide. Headers that are reserved or
    not already in lower snake case are normalised and given a hash suffix.
    """
    normalised = "_".join(re.findall("[a-z0-9]+", header.lower()))
    if normalised == header and normalised not in _RESERVED_NAMES:
        return normalised
    return f"{normalised[:40] or 'column'}__{hashlib.sha256(header.encode()).hexdigest()[:12]}"


def further_columns(df: DataFrame) -> dict[str, str]:
    """Map each extra header in a staged table or report to its column name, sorted by header."""
    return dict(
        sorted(
            (field.metadata["header"], field.name)
            for field in df.schema
            if "header" in field.metadata
        )
    )


def append_deliveries(store: TableStore, lines: DataFrame) -> None:
    """Append the cleaned rows from a batch of complete files, skipping files that are already loaded.

    Adding a column only extends the stored schema. Existing files are not rewritten and return null for it.
    """
    snapshot = store.latest()
    file_ids = lines.where(col("line_no") == HEADER_LINE).select("file_id").distinct()
    loaded_files = snapshot.table(LOADED_FILES_TABLE, file_ids.schema)
    new_files = Lookup(file_ids.join(store.read(loaded_files), "file_id", "left_anti"))
    if new_files.is_empty and FACTS_TABLE in snapshot.tables:
        return
    lines = new_files.join(lines, ["file_id"], "left_semi")
    headers = {column_name(header): header for header in list_extra_headers(lines)}
    rows = clean_trade(
        load_with_columns(lines, {header: name for name, header in headers.items()})
    )

    staged = snapshot.table(FACTS_TABLE, rows.drop(*headers).schema)
    schema = StructType(list(staged.schema))
    for name in sorted(headers.keys() - set(schema.fieldNames())):
        schema.add(name, "string", metadata={"header": headers[name]})
    appends = {
        FACTS_TABLE: (StoredTable(schema, staged.parts), rows),
        LOADED_FILES_TABLE: (loaded_files, new_files.frame),
    }
    store.commit(
        snapshot,
        {
            name: store.append(*table_and_rows)
            for name, table_and_rows in appends.items()
        },
    )


def publish_deviations(store: TableStore, goods: DataFrame) -> None:
    """Rebuild the deviation report from the staged facts. Deduplication includes extra columns but not lineage."""
    snapshot = store.latest()
    report = top_export_deviation(
        store.read(snapshot.tables[FACTS_TABLE]).drop(*_LINEAGE_COLUMNS), goods
    )
    store.commit(snapshot, {DEVIATION_REPORT: store.write(report)})


def totals_by_extra_fields(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count and sum the staged facts and report by partner, year and extra fields (``further``, as ``name=text``)."""

    def summarise_table(name: str, amount_col: str) -> DataFrame:
        fields = [
            concat(lit(f"{header}="), column)
            for header, column in further_columns(tables[name]).items()
        ]
        extra_fields = nullif(concat_ws(";", *fields), lit("")).alias("further")
        keys = [
            lit(name).alias("table_name"),
            "country_code",
            year("time_ref").alias("year"),
            extra_fields,
        ]
        return (
            tables[name]
            .groupBy(*keys)
            .agg(count("*").alias("n_rows"), F.sum(amount_col).alias("total"))
        )

    return summarise_table(FACTS_TABLE, "value").union(
        summarise_table(DEVIATION_REPORT, "deviation")
    )
