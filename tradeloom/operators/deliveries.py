"""Delivered CSV files as tables of lines: validation, schema inference and duplicate detection.

Lines are processed in their existing partitions. A file's lines are never collected into one task, and
per-file results are partially aggregated before the shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count_if,
    create_map,
    explode,
    get,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    nullif,
    posexplode,
    sha2,
    struct,
    substring,
    to_date,
    transform,
    when,
    zip_with,
)

from tradeloom.functions.codes import is_total_label
from tradeloom.functions.csv_text import (
    TYPES_BY_WIDTH,
    field_amount,
    field_period,
    field_text,
    field_width,
    split_fields,
    strip_bom,
    strip_carriage_return,
)
from tradeloom.operators.cleaning import clean_trade, standardise
from tradeloom.operators.joins import join_lookup
from tradeloom.operators.selections import with_columns_computed_once, all_not_null
from tradeloom.schemas import FACT_COLUMNS
from tradeloom.workspace import checkpoint

HEADER_LINE = 1
REJECTION_REASONS = BAD_SHAPE, BAD_PERIOD, BAD_VALUE = ("shape", "period", "value")

# Spark's conv handles up to 16 hex digits at a time; two such parts cover 128 bits of a line's digest.
_DIGEST_PART_DIGITS = 16
_DIGEST_PARTS = 2


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header lines by field position, adding the seven fact columns and ``reason``.

    ``reason`` is null for an accepted line. Otherwise it is the first of ``REJECTION_REASONS`` that applies, and
    the fact columns are null. Malformed lines never raise an error.
    """
    fields = {name: get("fields", index) for index, name in enumerate(FACT_COLUMNS)}
    reason = (
        when(~array_size("fields").eqNullSafe(len(FACT_COLUMNS)), BAD_SHAPE)
        .when((fields["time_ref"] != "") & col("time_ref").isNull(), BAD_PERIOD)
        .when((fields["value"] != "") & col("value").isNull(), BAD_VALUE)
    )
    validated = (
        with_columns_computed_once(_body_fields(lines), _cast_fields(fields))
        .withColumn("reason", reason)
        .drop("fields")
    )
    return validated.withColumns(
        {name: when(col("reason").isNull(), col(name)) for name in FACT_COLUMNS}
    )


def clean_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Clean the lines accepted by :func:`parse_lines`, keeping their lineage columns."""
    return clean_trade(parsed.where(col("reason").isNull()).drop("reason", "line_text"))


def clean_or_reject_lines(lines: DataFrame) -> DataFrame:
    """Parse lines once into one table: cleaned rows, and rejected lines with their ``line_text`` and ``reason``."""
    parsed = parse_lines(lines).withColumn(
        "line_text", when(all_not_null("reason"), col("line_text"))
    )
    return standardise(
        parsed.where(all_not_null("reason") | ~is_total_label(col("country_code")))
    )


def delivery_health(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each delivery's lines by rejection reason, and validate its header.

    A file without a ``standard_header`` is entirely rejected or misparsed by :func:`parse_lines`, and
    should be loaded with :func:`load_by_header` instead.
    """
    counts = {"n_lines": F.count("*")} | {
        f"n_{name}": count_if(col("reason") == name) for name in REJECTION_REASONS
    }
    file_stats = (
        parse_lines(lines)
        .groupBy("file_id")
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    is_standard = col("fields") == lit(list(FACT_COLUMNS))
    return (
        deliveries.select("file_id", "file_name")
        .join(
            _header_fields(lines).select(
                "file_id", is_standard.alias("standard_header")
            ),
            "file_id",
            "left",
        )
        .join(file_stats, "file_id", "left")
        .fillna({"standard_header": False} | dict.fromkeys(counts, 0))
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's column types from all lines whose field count matches the header.

    ``loses_zeros`` flags columns where the inferred type would drop leading zeros, turning ``0401`` into ``401``.
    """
    column_keys = ["file_id", "n_fields", "index"]
    field = col("field")

    def explode_fields(df: DataFrame) -> DataFrame:
        return df.select(
            "file_id",
            array_size("fields").alias("n_fields"),
            posexplode("fields").alias("index", "field"),
        )

    column_stats = (
        explode_fields(_body_fields(lines))
        .where(field != "")
        .groupBy(*column_keys)
        .agg(
            F.count("*").alias("n_filled"),
            F.max(field_width(field)).alias("width"),
            bool_or(field.rlike(r"\A0[0-9]")).alias("zero_padded"),
        )
    )
    data_type = coalesce(get(lit(list(TYPES_BY_WIDTH)), "width"), lit("string"))
    return (
        explode_fields(_header_fields(lines))
        .join(column_stats, column_keys, "left")
        .select(
            "file_id",
            (col("index") + 1).alias("pos"),
            field_text(field).alias("column_name"),
            coalesce("n_filled", lit(0)).alias("n_filled"),
            data_type.alias("data_type"),
            ((data_type != "string") & col("zero_padded")).alias("loses_zeros"),
        )
    )


def load_by_header(lines: DataFrame) -> DataFrame:
    """Read files whose columns differ in order or number into one table, matching columns by name.

    Unparseable periods and values become null. The fields of unknown columns are kept in ``extras``
    as semicolon-separated ``name=text`` pairs.
    """
    pairs = zip_with(
        "extra_names",
        "fields",
        lambda name, field: concat(name, lit("="), field_text(field)),
    )
    extras = when(col("has_extras"), nullif(array_join(pairs, ";"), lit("")))
    return _map_fields_by_header(lines).select(
        "file_id", "line_no", *FACT_COLUMNS, extras.alias("extras")
    )


def list_extra_headers(lines: DataFrame, max_headers: int = 10_000) -> list[str]:
    """List non-empty header names other than the fact columns, raising ``ValueError`` if they exceed ``max_headers``."""
    names = (
        _header_fields(lines)
        .select(explode("fields").alias("field"))
        .select(field_text(col("field")))
    )
    extra_headers = (
        names.where(~names[0].isin(*FACT_COLUMNS)).distinct().take(max_headers + 1)
    )
    if len(extra_headers) > max_headers:
        raise ValueError(f"the headers name more than {max_headers} further columns")
    return sorted(row[0] for row in extra_headers)


def load_with_columns(lines: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Read files like :func:`load_by_header`, with a string column for each header name in ``column_mapping``.

    Each column takes the first field with that header name, and is null if the field is empty or missing.
    """

    def get_field_by_header(header: str) -> Column:
        return field_text(
            get("fields", (array_position("extra_names", header) - 1).cast("int"))
        )

    extra_columns = [
        get_field_by_header(header).alias(name)
        for header, name in column_mapping.items()
    ]
    return _map_fields_by_header(lines).select(
        "file_id", "line_no", *FACT_COLUMNS, *extra_columns
    )


def content_fingerprints(lines: DataFrame) -> DataFrame:
    """Identify each file's multiset of lines by ``n_lines`` and a ``fingerprint``.

    The fingerprint sums the lines' SHA-256 digests, so it ignores line order but is sensitive to
    duplicates, and tasks can compute partial sums independently (Clarke et al., "Incremental
    multiset hash functions", 2003). The collision probability is at most 2^-128.
    """
    digests = lines.where(col("line_no") > HEADER_LINE).select(
        "file_id", sha2(strip_carriage_return(col("line_text")), 256).alias("digest")
    )
    parts = [
        substring("digest", 1 + i * _DIGEST_PART_DIGITS, _DIGEST_PART_DIGITS)
        for i in range(_DIGEST_PARTS)
    ]
    sums = [F.sum(conv(part, 16, 10).cast("decimal(28,0)")) for part in parts]
    return digests.groupBy("file_id").agg(
        F.count("*").alias("n_lines"), concat_ws(":", *sums).alias("fingerprint")
    )


def duplicate_deliveries(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Find the files that duplicate an earlier file's lines, regardless of file name or line order."""
    content_keys = ["n_lines", "fingerprint"]
    files = checkpoint(deliveries.join(content_fingerprints(lines), "file_id"))
    originals = (
        files.groupBy(*content_keys)
        .agg(
            min_by("file_id", struct("arrived_at", "file_id")).alias("first_file_id"),
            F.count("*").alias("n"),
        )
        .where(col("n") > 1)
    )
    duplicates = join_lookup(files, originals, content_keys).where(
        col("file_id") != col("first_file_id")
    )
    return duplicates.select("file_id", "file_name", "first_file_id", "n_lines")


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest ``file_id`` and ``n_deliveries`` per file name, breaking ties by highest ID."""
    return deliveries.groupBy("file_name").agg(
        max_by("file_id", struct("arrived_at", "file_id")).alias("file_id"),
        F.count("*").alias("n_deliveries"),
    )


def delivery_changes(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Diff each redelivered file's accepted rows against its ``prev_file_id``, with the net count as ``n_change``.

    Only files with a predecessor or a successor are parsed, and each only once: its rows count as +1 in its own
    diff and as -1 in its successor's.
    """
    comparison_keys = ["file_name", "file_id", "prev_file_id"]
    signed_file_ids = explode(
        create_map(lit(1), "file_id", lit(-1), "prev_file_id")
    ).alias("sign", "file_id")
    comparisons = _find_redeliveries(deliveries).select(
        struct(*comparison_keys).alias("comparison"), signed_file_ids
    )
    files = comparisons.groupBy("file_id").agg(
        collect_list(struct("comparison", "sign")).alias("roles")
    )
    accepted = parse_lines(join_lookup(lines, files, ["file_id"])).where(
        col("reason").isNull()
    )
    return (
        accepted.select(inline("roles"), *FACT_COLUMNS)
        .select("comparison.*", "sign", *FACT_COLUMNS)
        .groupBy(*comparison_keys, *FACT_COLUMNS)
        .agg(F.sum("sign").alias("n_change"))
        .where(col("n_change") != 0)
    )


def _find_redeliveries(deliveries: DataFrame) -> DataFrame:
    """Find each delivery's predecessor, partitioning by arrival day first to avoid skew on frequent file names."""
    with_day = deliveries.withColumn("day", to_date("arrived_at"))
    arrival_order = struct("arrived_at", "file_id")
    prev_within_day = lag("file_id").over(
        Window.partitionBy("file_name", "day").orderBy(arrival_order)
    )
    prev_across_days = lag("last_id").over(
        Window.partitionBy("file_name").orderBy("day")
    )
    daily_bounds = with_day.groupBy("file_name", "day").agg(
        min_by("file_id", arrival_order).alias("file_id"),
        max_by("file_id", arrival_order).alias("last_id"),
    )
    return (
        with_day.select("file_name", "file_id", prev_within_day.alias("prev_file_id"))
        .union(daily_bounds.select("file_name", "file_id", prev_across_days))
        .where(all_not_null("prev_file_id"))
    )


def _map_fields_by_header(lines: DataFrame) -> DataFrame:
    """Keep lines whose field count matches the header, adding the fact columns, ``fields`` and ``extra_names``."""
    names = col("fields")

    def get_extra_name(name: Column, index: Column) -> Column:
        is_mapped = name.isin(*FACT_COLUMNS) & (
            array_position(names, name) == index + 1
        )
        return when(~is_mapped, coalesce(field_text(name), lit("")))

    layouts = _header_fields(lines).select(
        "file_id",
        array_size(names).alias("n_names"),
        array(
            *[(array_position(names, name) - 1).cast("int") for name in FACT_COLUMNS]
        ).alias("places"),
        transform(names, get_extra_name).alias("extra_names"),
    )
    layouts = layouts.withColumn(
        "has_extras", array_size(array_compact("extra_names")) > 0
    )
    fields = {
        name: get("fields", get("places", index))
        for index, name in enumerate(FACT_COLUMNS)
    }
    body_lines = _body_fields(join_lookup(lines, layouts, ["file_id"]))
    return body_lines.where(array_size("fields") == col("n_names")).withColumns(
        _cast_fields(fields)
    )


def _cast_fields(fields: Mapping[str, Column]) -> dict[str, Column]:
    parsers = {"time_ref": field_period, "value": field_amount}
    return {
        name: parsers.get(name, field_text)(field) for name, field in fields.items()
    }


def _header_fields(lines: DataFrame) -> DataFrame:
    names = split_fields(strip_bom(col("line_text")))
    return with_columns_computed_once(
        lines.where(col("line_no") == HEADER_LINE), {"fields": names}
    )


def _body_fields(lines: DataFrame) -> DataFrame:
    return with_columns_computed_once(
        lines.where(col("line_no") > HEADER_LINE),
        {"fields": split_fields(col("line_text"))},
    )
