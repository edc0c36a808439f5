"""Validation and ingestion of delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import deliveries
from tradeloom.operators.presentation import cast_numeric_for_output
from tradeloom.plans.staging import ingest_deliveries, read_staged_rows
from tradeloom.queries.common import build_cleaning_ctes
from tradeloom.schemas import FACT_COLUMNS
from tradeloom.sources.tables import InputTableReader
from tradeloom.workspace import generate_unique_path

# `split` parses each line into a list of fields `f`, which is null if the quoting is malformed.
_SPLIT_LINES_CTES = r"""
ended AS (
    SELECT file_id, line_no, if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS unmarked,
           regexp_replace(unmarked, '\r$', '') || ',' AS text
    FROM trade_file_lines),
split AS (
    SELECT file_id, line_no, CASE WHEN regexp_full_match(text, '(([^,"]*|"([^"]|"")*"),)+') THEN
        [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
         FOR field IN regexp_extract_all(text, '("(?:[^"]|"")*"|[^,"]*),', 1)] END AS f
    FROM ended)"""

_IS_PERIOD_TEMPLATE = "regexp_full_match({}, '[0-9]{{1,9}}')"
_IS_AMOUNT_TEMPLATE = r"regexp_full_match({}, '-?[0-9]{{1,16}}(\.[0-9]{{1,2}})?')"

PARSED_LINES_CTES = f"""{_SPLIT_LINES_CTES},
judged AS (
    SELECT file_id, line_no,
           CASE WHEN len(f) IS DISTINCT FROM 7 THEN 'shape'
                WHEN NOT {_IS_PERIOD_TEMPLATE.format("f[1]")} THEN 'period'
                WHEN NOT {_IS_AMOUNT_TEMPLATE.format("f[6]")} THEN 'value' END AS reason,
           CASE WHEN reason IS NULL THEN f END AS good
    FROM split WHERE line_no > 1),
scanned AS (
    SELECT file_id, line_no, good[1]::BIGINT AS time_ref, good[2] AS account, good[3] AS code, good[4] AS country_code,
           good[5] AS product_type, good[6]::DECIMAL(18, 2) AS value, good[7] AS status, reason
    FROM judged),
{build_cleaning_ctes("(SELECT * EXCLUDE (reason) FROM scanned WHERE reason IS NULL)", "staged")}"""

_BODY_LINES_CTES = f"""{_SPLIT_LINES_CTES},
headers AS (SELECT file_id, f AS names FROM split WHERE line_no = 1 AND f IS NOT NULL),
bodies AS (SELECT * FROM split JOIN headers USING (file_id) WHERE line_no > 1 AND len(f) = len(names))"""


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV lines against the declared schema, returning typed fields or a rejection reason."""
    return cast_numeric_for_output(
        deliveries.parse_lines(InputTableReader(spark, data_dir).delivery_lines()).drop(
            "line_text"
        )
    )


CSV_SCAN_SQL = (
    f"WITH {PARSED_LINES_CTES} SELECT * REPLACE (value::DOUBLE AS value) FROM scanned"
)


def ingest_clean_stage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid CSV lines, clean the valid rows, stage them as Parquet and read them back."""
    lines_df = InputTableReader(spark, data_dir).delivery_lines()
    return cast_numeric_for_output(
        read_staged_rows(
            ingest_deliveries(lines_df, output or generate_unique_path(spark, "ingest"))
        )
    )


INGEST_CLEAN_STAGE_SQL = (
    f"WITH {PARSED_LINES_CTES} SELECT * REPLACE (value::DOUBLE AS value) FROM staged"
)


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header and count its rejected lines to identify files that need to be resent."""
    reader = InputTableReader(spark, data_dir)
    return deliveries.delivery_health(reader.deliveries(), reader.delivery_lines())


DELIVERY_HEALTH_SQL = f"""
WITH {PARSED_LINES_CTES}
SELECT file_id, file_name,
       file_id IN (SELECT file_id FROM split WHERE line_no = 1 AND f = {list(FACT_COLUMNS)}) AS standard_header,
       count(line_no) AS n_lines, count(*) FILTER (reason = 'shape') AS n_shape,
       count(*) FILTER (reason = 'period') AS n_period, count(*) FILTER (reason = 'value') AS n_value
FROM trade_files LEFT JOIN scanned USING (file_id) GROUP BY file_id, file_name
"""


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's schema and flag columns whose inferred type would drop leading zeros."""
    return cast_numeric_for_output(
        deliveries.infer_schemas(InputTableReader(spark, data_dir).delivery_lines())
    )


CSV_INFER_SCHEMA_SQL = rf"""
WITH {_BODY_LINES_CTES},
columns AS (SELECT file_id, generate_subscripts(names, 1) AS pos, unnest(names) AS column_name FROM headers),
fields AS (SELECT file_id, generate_subscripts(f, 1) AS pos, unnest(f) AS field FROM bodies),
filled AS (SELECT *, regexp_full_match(field, '[+-]?[0-9]+') AS whole FROM fields WHERE field IS NOT NULL)
SELECT file_id, pos, column_name, count(field) AS n_filled,
       CASE WHEN count(field) = 0 THEN 'string'
            WHEN bool_and(whole AND TRY_CAST(field AS INTEGER) IS NOT NULL) THEN 'int'
            WHEN bool_and(whole AND TRY_CAST(field AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS data_type,
       data_type <> 'string' AND bool_or(regexp_matches(field, '^0[0-9]')) AS loses_zeros
FROM columns LEFT JOIN filled USING (file_id, pos) GROUP BY file_id, pos, column_name
"""


def csv_load_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files with different column layouts into one table by header name, preserving unknown columns."""
    return cast_numeric_for_output(
        deliveries.load_by_header(InputTableReader(spark, data_dir).delivery_lines())
    )


BY_HEADER_CTES = f"""{_BODY_LINES_CTES},
placed AS (SELECT *, [list_position(names, name) FOR name IN {list(FACT_COLUMNS)}] AS places FROM bodies),
by_header AS (
    SELECT *, CASE WHEN {_IS_PERIOD_TEMPLATE.format("f[places[1]]")} THEN f[places[1]]::BIGINT END AS time_ref,
           f[places[2]] AS account, f[places[3]] AS code, f[places[4]] AS country_code, f[places[5]] AS product_type,
           CASE WHEN {_IS_AMOUNT_TEMPLATE.format("f[places[6]]")} THEN f[places[6]]::DECIMAL(18, 2) END AS value,
           f[places[7]] AS status
    FROM placed)"""

CSV_LOAD_BY_HEADER_SQL = f"""
WITH {BY_HEADER_CTES}
SELECT * EXCLUDE (f, names, places) REPLACE (value::DOUBLE AS value),
       list_aggregate([coalesce(names[i], '') || '=' || f[i] FOR i IN range(1, len(f) + 1)
                       IF list_position(places, i) IS NULL], 'string_agg', ';') AS extras
FROM by_header
"""


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each resent file against its previous version, returning added and removed rows for review."""
    reader = InputTableReader(spark, data_dir)
    return cast_numeric_for_output(
        deliveries.delivery_changes(reader.deliveries(), reader.delivery_lines())
    )


DELIVERY_CHANGES_SQL = f"""
WITH {PARSED_LINES_CTES},
resent AS (
    SELECT file_name, file_id, lag(file_id) OVER (PARTITION BY file_name ORDER BY arrived_at, file_id) AS prev_file_id
    FROM trade_files QUALIFY prev_file_id IS NOT NULL),
sides AS (SELECT *, unnest([file_id, prev_file_id]) AS side, unnest([1, -1]) AS sign FROM resent)
SELECT file_name, sides.file_id, prev_file_id, time_ref, account, code, country_code, product_type,
       scanned.value::DOUBLE AS value, status, sum(sign)::BIGINT AS n_change
FROM sides JOIN scanned ON scanned.file_id = side WHERE reason IS NULL
GROUP BY file_name, sides.file_id, prev_file_id, {", ".join(f"scanned.{name}" for name in FACT_COLUMNS)}
HAVING n_change <> 0
"""


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier file's content, regardless of name, and would be double-counted."""
    reader = InputTableReader(spark, data_dir)
    return cast_numeric_for_output(
        deliveries.duplicate_deliveries(reader.deliveries(), reader.delivery_lines())
    )


DUPLICATE_DELIVERIES_SQL = r"""
WITH contents AS (
    SELECT file_id, list_sort(list(regexp_replace(line_text, '\r$', ''))) AS content
    FROM trade_file_lines WHERE line_no > 1 GROUP BY file_id)
SELECT file_id, file_name, first(file_id) OVER (PARTITION BY content ORDER BY arrived_at, file_id) AS first_file_id,
       len(content) AS n_lines
FROM trade_files JOIN contents USING (file_id) QUALIFY file_id <> first_file_id
"""
