"""Input table schemas and constants for categorical values in the trade data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Values of country_code that mark the publisher's subtotals rather than a partner.
TOTAL_LABELS = (
    "TOT",
    "TOT (BoP basis)",
    "TOT (OMT FOB)",
    "TOT (OMT CIF)",
    "TOT (OMT VFD)",
)

EXPORTS, IMPORTS = "Exports", "Imports"
GOODS, SERVICES = "Goods", "Services"
INCREASE, DECREASE = "Increase", "Decrease"

# Use exact decimals for dollar amounts so that sums do not depend on aggregation order.
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def _build_schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


_COMMON_FACT_TYPES = {
    "account": StringType(),
    "code": StringType(),
    "country_code": StringType(),
    "product_type": StringType(),
    "value": MONEY,
    "status": StringType(),
}

FACTS = _build_schema(time_ref=IntegerType(), **_COMMON_FACT_TYPES)
CLEANED_FACTS = _build_schema(time_ref=DateType(), **_COMMON_FACT_TYPES)
FACT_COLUMNS = tuple(FACTS.fieldNames())

REVISIONS = _build_schema(
    revision_id=LongType(),
    record_id=LongType(),
    released_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
    withdrawn=BooleanType(),
    time_ref=IntegerType(),
    **_COMMON_FACT_TYPES,
)

DELIVERIES = _build_schema(
    file_id=LongType(), file_name=StringType(), arrived_at=TimestampNTZType()
)
DELIVERY_LINES = _build_schema(
    file_id=LongType(), line_no=LongType(), line_text=StringType()
)

GOODS_CLASSES = _build_schema(
    level_1=IntegerType(),
    level_1_desc=StringType(),
    level_2=IntegerType(),
    level_2_desc=StringType(),
)
COUNTRY_CLASSES = _build_schema(country_code=StringType(), country_label=StringType())
SERVICE_CLASSES = _build_schema(code=StringType(), service_label=StringType())
