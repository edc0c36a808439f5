"""Test reading and writing CSV files. All edge-case and malformed input is synthetic."""

import csv
import random
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from tests.datasets import HEADER
from tests.support import assert_same_rows, frame_of, collect_sorted_rows
from tradeloom import schemas
from tradeloom.operators import deliveries
from tradeloom.sources.csv import read_csv, read_lines, write_csv

SINGLE_LINE_FRAGMENTS = [
    "a",
    " ",
    '"',
    ",",
    "\\",
    "\t",
    "#",
    "'",
    "\0",
    "NA",
    "null",
    "\ufeff",
    "\ufffd",
    "\u2028",
    "é",
    "😀",
]


@pytest.fixture
def lines_of(spark):
    """Return a factory that builds a delivery lines DataFrame from each file's contents."""

    def build_lines(*file_contents):
        lines = [
            (file_id, *line)
            for file_id, text in enumerate(file_contents)
            for line in enumerate(text.split("\n"), 1)
        ]
        return frame_of(spark, lines, schemas.DELIVERY_LINES)

    return build_lines


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "pieces",
    [SINGLE_LINE_FRAGMENTS, [*SINGLE_LINE_FRAGMENTS, "\n", "\r\n", "\r"]],
    ids=["one line", "line breaks"],
)
def test_round_trip_preserves_arbitrary_text(spark, tmp_path, line_end, pieces):
    rng = random.Random(3)
    rows = [
        tuple("".join(rng.choices(pieces, k=rng.randrange(5))) or None for _ in "ab")
        for _ in range(3000)
    ]
    write_csv(frame_of(spark, rows, schemas.COUNTRY_CLASSES), str(tmp_path), line_end)
    assert_same_rows(
        read_csv(
            spark, str(tmp_path), schemas.COUNTRY_CLASSES, multiline="\n" in pieces
        ),
        rows,
    )


@pytest.mark.parametrize("multiline", [False, True])
def test_matches_columns_by_name_ignoring_order_and_case(spark, tmp_path, multiline):
    with open(tmp_path / "goods.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(
            [["Level_1_desc", "unit.name", "Level_1"], ['Milk, "raw"', "007", "04"]]
        )
    goods = read_csv(
        spark, str(tmp_path / "goods.csv"), schemas.GOODS_CLASSES, multiline
    )
    assert goods.columns == [*schemas.GOODS_CLASSES.fieldNames(), "unit.name"]
    assert collect_sorted_rows(goods) == [(4, 'Milk, "raw"', None, None, "007")]


def test_preserves_unnamed_column(spark, tmp_path):
    (tmp_path / "indexed.csv").write_text(",country_code,country_label\n0,NA,Land\n")
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), schemas.COUNTRY_CLASSES)
    ) == [("NA", "Land", "0")]


def test_raises_on_mismatched_headers_in_directory(spark, tmp_path):
    (tmp_path / "a.csv").write_text("country_code,country_label\nNA,Land\n")
    (tmp_path / "b.csv").write_text("country_label,country_code\nIsles,TO\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path), schemas.COUNTRY_CLASSES).collect()


def test_raises_when_no_columns_match_schema(spark, tmp_path):
    (tmp_path / "other.csv").write_text("a;b\n1;2\n")
    with pytest.raises(ValueError, match="country_code"):
        read_csv(spark, str(tmp_path), schemas.COUNTRY_CLASSES)


def test_explicit_schema_preserves_leading_zeros_lost_by_inference(spark, tmp_path):
    (tmp_path / "facts.csv").write_text(
        f"{HEADER}\n202003,Exports,0401,NA,Goods,1.10,F"
    )
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), schemas.FACTS), "code", "value"
    ) == [("0401", Decimal("1.10"))]
    assert collect_sorted_rows(read_csv(spark, str(tmp_path)), "code", "value") == [
        (401, 1.1)
    ]


def test_raises_on_type_mismatch(spark, tmp_path):
    (tmp_path / "facts.csv").write_text(
        f"{HEADER}\n202003,Exports,0401,CN,Goods,n/a,F\n"
    )
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path), schemas.FACTS).collect()


def test_large_file_is_split_into_partitions_with_correct_line_numbers(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    texts = [
        "country_code,country_label",
        *[f'C{n},"Land, {n}"\r' if n % 50 else "" for n in range(1000)],
    ]
    (tmp_path / "large file.csv").write_bytes("\n".join(texts).encode())
    (tmp_path / "small.csv").write_text(f"{texts[0]}\n")
    assert (
        read_csv(spark, str(tmp_path), schemas.COUNTRY_CLASSES).rdd.getNumPartitions()
        > 5
    )
    lines = read_lines(spark, str(tmp_path))
    assert lines.rdd.getNumPartitions() > 5
    assert collect_sorted_rows(lines, "line_no", "line_text") == [
        (1, texts[0]),
        *enumerate(texts, 1),
    ]


def test_file_with_unbalanced_quote_remains_splittable(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    statuses = ['5" pipe', *["F"] * 999]
    (tmp_path / "facts.csv").write_text(
        "\n".join([HEADER, *[f"202003,,,CN,,1,{status}" for status in statuses]])
    )
    facts = read_csv(spark, str(tmp_path), schemas.FACTS)
    assert facts.rdd.getNumPartitions() > 5
    assert collect_sorted_rows(facts, "status") == list(zip(statuses))


def test_read_lines_raises_when_input_splits_change(spark, configure, tmp_path):
    (tmp_path / "a.csv").write_text("line\n" * 1000)
    lines = read_lines(spark, str(tmp_path))
    configure("spark.sql.files.maxPartitionBytes", 2000)
    with pytest.raises(SparkRuntimeException, match="split anew"):
        lines.collect()


def test_reports_first_applicable_rejection_reason(lines_of):
    expected_reasons = {
        '202003,"Exports",0401,NA,Goods,-1.5,"a ""b"", c"\r': None,
        "2020Q1,Exports,0401,CN,Goods,n/a": "shape",
        "2020Q1,Exports,0401,CN,Goods,n/a,F": "period",
        "202003,Exports,0401,CN,Goods,1.234,F": "value",
        "": "shape",
    }
    parsed = deliveries.parse_lines(lines_of("\n".join([HEADER, *expected_reasons])))
    assert dict(collect_sorted_rows(parsed, "line_text", "reason")) == expected_reasons
    valid_row = (202003, "Exports", "0401", "NA", "Goods", Decimal("-1.5"), 'a "b", c')
    assert set(collect_sorted_rows(parsed, *schemas.FACT_COLUMNS)) == {
        valid_row,
        (None,) * 7,
    }


def test_unknown_and_duplicate_columns_are_stored_in_extras(lines_of):
    loaded = deliveries.load_by_header(
        lines_of("\ufeffvalue,mode,code,code\r\nn/a,air,01,02\r\n5,,01,\r\ntoo,short")
    )
    assert_same_rows(
        loaded.select("line_no", "code", "value", "status", "extras"),
        [(2, "01", None, None, "mode=air;code=02"), (3, "01", 5, None, None)],
    )


def test_schema_inference_flags_loss_of_leading_zeros(lines_of):
    inferred = deliveries.infer_schemas(
        lines_of("a,b,c,\n0401,0401,0.5,\n7,X,,\nnot,counted")
    )
    assert collect_sorted_rows(inferred.drop("file_id")) == [
        (1, "a", 2, "int", True),
        (2, "b", 2, "string", False),
        (3, "c", 1, "double", False),
        (4, None, 0, "string", False),
    ]


def test_duplicate_detection_ignores_order_and_header_but_not_row_frequency(
    spark, lines_of
):
    lines = lines_of("h\na\na\nb", "other\nb\r\na\na", "h\na\nb\nb", "h", "h")
    files = frame_of(
        spark,
        [(n, f"{n}.csv", f"2020-01-{9 - n:02}") for n in range(5)],
        schemas.DELIVERIES,
    )
    assert collect_sorted_rows(deliveries.duplicate_deliveries(files, lines)) == [
        (0, "0.csv", 1, 3)
    ]


def test_redelivered_file_is_diffed_against_previous_delivery(spark, lines_of):
    original = "202003,,,CN,,1,"
    equivalent = '0202003,"",,CN,,1.00,\r'
    changed = "202003,,,CN,,2,"
    lines = lines_of(
        f"h\n{original}\n{original}",
        f"h\n{equivalent}\nrejected\n{original}",
        f"h\n{changed}\n{original}",
        "h",
        f"h\n{changed}",
    )
    arrivals = [("a", "01"), ("a", "01"), ("a", "02"), ("a", "03"), ("b", "02")]
    files = frame_of(
        spark,
        [(n, name, f"2020-01-{day}") for n, (name, day) in enumerate(arrivals)],
        schemas.DELIVERIES,
    )
    changes = collect_sorted_rows(
        deliveries.delivery_changes(files, lines),
        "file_id",
        "prev_file_id",
        "value",
        "n_change",
    )
    assert changes == [(2, 1, 1, -1), (2, 1, 2, 1), (3, 2, 1, -1), (3, 2, 2, -1)]


def test_delivery_health_counts_rejections_by_reason_and_flags_header_mismatches(
    spark, lines_of
):
    lines = lines_of(
        f"\ufeff{HEADER}\r\n,,,,,,\nshort\n\nQ1,,,,,x,\n,,,,,x,",
        f"{HEADER},mode\n,,,,,,,air",
    )
    files = frame_of(
        spark, [(n, f"{n}.csv", "2020-01-01") for n in range(3)], schemas.DELIVERIES
    )
    assert collect_sorted_rows(deliveries.delivery_health(files, lines)) == [
        (0, "0.csv", True, 5, 2, 1, 1),
        (1, "1.csv", False, 1, 1, 0, 0),
        (2, "2.csv", False, 0, 0, 0, 0),
    ]
