"""Read input tables from a data directory, where each is stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradeloom import schemas


@dataclass(frozen=True)
class InputTableReader:
    """Reads the input tables with their declared schemas."""

    spark: SparkSession
    path: str

    def facts(self) -> DataFrame:
        """Read the raw trade facts, validating the seven required columns and preserving any extra ones."""
        facts_df = self.spark.read.parquet(f"{self.path}/trade_facts.parquet")
        if missing_columns := [
            name for name in schemas.FACT_COLUMNS if name not in facts_df.columns
        ]:
            raise ValueError(
                f"the trade figures in {self.path} lack the columns {missing_columns}"
            )
        declared_fields = {field.name: field for field in schemas.FACTS}
        return facts_df.to(
            StructType(
                [declared_fields.get(field.name, field) for field in facts_df.schema]
            )
        )

    def revisions(self) -> DataFrame:
        """Read the change feed, one row per version of a trade record."""
        return self._read("trade_revisions", schemas.REVISIONS)

    def deliveries(self) -> DataFrame:
        """Read the delivery metadata, one row per delivered CSV file."""
        return self._read("trade_files", schemas.DELIVERIES)

    def delivery_lines(self) -> DataFrame:
        """Read the raw text of the delivered files, one row per line."""
        return self._read("trade_file_lines", schemas.DELIVERY_LINES)

    def goods(self) -> DataFrame:
        """Read the goods classification of chapters and their headings."""
        return self._read("goods_classes", schemas.GOODS_CLASSES)

    def countries(self) -> DataFrame:
        """Read the lookup table of partner country names."""
        return self._read("country_classes", schemas.COUNTRY_CLASSES)

    def services(self) -> DataFrame:
        """Read the service classification, a hierarchy defined by code prefix."""
        return self._read("service_classes", schemas.SERVICE_CLASSES)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}.parquet")
