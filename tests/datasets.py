"""Builders for small test datasets. All rows, including the malformed text, are synthetic."""

import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import TABLE_SCHEMAS, arrow_table, make_export_row, version
from tradeloom.schemas import FACT_COLUMNS, TOTAL_LABELS

HEADER = ",".join(FACT_COLUMNS)
QUARTERS = [year * 100 + month for year in range(2017, 2023) for month in (3, 6, 9, 12)]

_EDGE_CASE_PERIODS = [
    None,
    202002,
    202013,
    202000,
    202005,
    2020,
    20201,
    20200315,
    2020061501,
    -202003,
    0,
    201403,
]
_EDGE_CASE_CODES = [
    None,
    "",
    "00",
    "0",
    "-0",
    "00 ",
    " 401",
    "+401",
    "-401",
    "X302",
    "4.01",
    "040110",
]
_EDGE_CASE_CODES += ["٤٠١", "😀😀😀", "9" * 12]
_EDGE_CASE_COUNTRIES = [
    None,
    "",
    "tot",
    "TOT ",
    "TOT (other)",
    "cn",
    "CN ",
    "ÅÖ",
    "😀",
    "\uffee",
    *TOTAL_LABELS,
]
_EDGE_CASE_TEXT = [
    None,
    'a "note", with commas',
    "two\nlines",
    " spaced ",
    "back\\slash\\",
    "NA",
    "\ufffd",
]
_MALFORMED_LINES = [
    "",
    "\r",
    ",,,,,,",
    '"","","","","","",""\r',
    HEADER,
    "202003,Exports",
    "202003;Exports;0401;CN;Goods;5;F",
    "202003,Exports,0401,CN,Goods,5,F,",
    "202003,Exports,0401,CN,Goods,5,F\r\r",
    "2020Q1,Exports,0401,CN,Goods,n/a,F",
    "1234567890,Exports,0401,CN,Goods,5,F",
    "000202003,Exports,0401,NA,Goods,-0.5,a\rb",
    '202003,Exports,0401,CN,Goods,"1,234.50",F',
    "202003,Exports,99999999999,CN,Goods,1e5,F",
    "202003,Exports,+5,CN,Goods,5.123,F",
    '202003,"Exports","0401","CN","Goods","7.25","say ""hi"", twice"',
    '202003,Exports,0401,CN,Goods,5,""""',
    '202003,Exp"orts,0401,CN,Goods,5,F',
    '202003,"Exports" ,0401,CN,Goods,5,F',
    '202003,Exports,0401,CN,Goods,5,"open',
    "\ufeff202003,Exports,0401,CN,Goods,5,F",
    "202003,Exports,0401,CN,Goods,5\u2028,F",
]
_HEADERS = [
    HEADER,
    HEADER + "\r",
    "\ufeff" + HEADER,
    '\ufeff"time_ref",account,code,country_code,product_type,value,status',
    "value,account,code,country_code,product_type,time_ref,status",
    "time_ref,code,code,,mode,value,mode",
    HEADER + ",mode",
    'broken"header',
    "",
    None,
]
_GOODS_CODES = [
    "0401",
    "0402",
    "401",
    "201",
    "4403",
    "8703",
    "9601",
    "9701",
    "5001",
    "04",
]
_VALID_LINES = [
    "202003,Exports,0401,CN,Goods,100.25,F",
    "202006,Imports,S101,NA,Services,,\r",
    "202002,Exports,401,TO,Goods,-3,P",
    "202003,Exports,0401,TOT,Goods,999,F",
]
_SERVICE_CLASSES = [
    ("S1", "All"),
    ("S101", "Freight, sea"),
    ("S1011", "Rest"),
    ("S2", "Rest"),
    ("T9", "Unused"),
]
_GOODS_CLASSES = [
    (0, "Undisclosed", 0, None),
    (2, "Meat", 201, "Zebu"),
    (2, "Meat", 201, "Beef"),
    (2, "meat", 202, None),
    (4, "Dairy", 401, 'Milk, "fresh"\nor not\\'),
    (4, "Dairy ", 402, "line one\r\nline two"),
    (44, None, 4403, " Logs "),
    (87, "Vehicles", None, "Cars"),
    (87, "Vehicles", None, "Cars"),
    (96, "Other", 9601, "😀"),
    (97, "Other", 9601, "\uffee"),
    (None, "Lost", 5001, "Silk"),
    (None, None, None, None),
]


def write_dataset(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write one Parquet file per table; tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Sample tables from small value sets so that ties, duplicates, nulls, zero sums and unusual text are common."""
    rng = random.Random(seed)

    def sample_value(typical: Sequence, edge_cases: Sequence):
        return rng.choice(edge_cases if rng.random() < 0.12 else typical)

    def generate_fact() -> tuple:
        is_service = rng.random() < 0.25
        typical_codes = (
            ["S1", "S10", "S101", "S1011", "S1019x", "S2", "s10"]
            if is_service
            else _GOODS_CODES
        )
        return (
            sample_value(QUARTERS, _EDGE_CASE_PERIODS),
            sample_value(
                ["Exports", "Exports", "Imports"],
                [None, "exports", "Exports ", "Re-exports"],
            ),
            sample_value(typical_codes, _EDGE_CASE_CODES),
            sample_value(
                ["CN", "CN", "CN", "AU", "AU", "NA", "TO", "ZZ"], _EDGE_CASE_COUNTRIES
            ),
            sample_value(
                ["Services" if is_service else "Goods"],
                [None, "goods", "Goods ", "Goods", "Services"],
            ),
            sample_value(
                [1, 2, 5, "10.50", "10.50", "0.01", "7.77"],
                [None, None, 0, -5, "-10.50", "-0.01", 4000],
            ),
            sample_value(["F", "P"], _EDGE_CASE_TEXT),
        )

    def generate_timestamp() -> str:
        day = rng.choice(
            ["2018-12-31", "2019-01-01", "2019-03-10", "2021-11-07", "2022-06-01"]
        )
        return f"{day} {rng.choice(['00:00:00', '01:30:00', '02:30:00', '02:30:00.000001', '23:59:59.999999'])}"

    facts = [generate_fact() for _ in range(1500)]
    facts += [make_export_row(period, "FLAT", 3) for period in QUARTERS] + [
        make_export_row(202003, "VOID", None, code="5501")
    ]
    # Make each edge-case code the largest export for one partner, ranked above a regular code.
    for n, code in enumerate(_EDGE_CASE_CODES):
        facts += [
            make_export_row(202003, f"W{n}", 9, code),
            make_export_row(202006, f"W{n}", 8),
        ]
    revisions = [
        version(
            revision_id,
            rng.randrange(40),
            generate_timestamp(),
            sample_value(facts[:2] * 8 + facts[:12], [None]),
            generate_timestamp(),
        )
        for revision_id in range(400)
    ]
    files = [
        (file_id, f"inbox/{rng.randrange(14)}.csv", generate_timestamp())
        for file_id in range(-1, 30)
    ]
    lines = []
    for file_id in range(1, 33):
        # Files with the same file_id % 12 get the same lines in a different order.
        body = random.Random(file_id % 12).choices(
            _MALFORMED_LINES + _VALID_LINES * 4, k=(file_id % 12) * 4
        )
        rng.shuffle(body)
        texts = [_HEADERS[file_id % len(_HEADERS)], *body]
        lines += [
            (file_id, line_no, text)
            for line_no, text in enumerate(texts, 1)
            if text is not None
        ]
    return {
        "trade_facts": facts + facts[:150],
        "trade_revisions": revisions + revisions[:60],
        "trade_files": files,
        "trade_file_lines": lines,
        "goods_classes": _GOODS_CLASSES,
        "country_classes": [
            ("CN", "First, People's"),
            ("NA", "NA"),
            ("TO", 'The "Isles" '),
            ("XX", "Never \ufffd"),
        ],
        "service_classes": _SERVICE_CLASSES,
    }


# A worked example, small enough to check by hand.
EXAMPLE_FACTS = [
    make_export_row(202003, "CN", 100, "0401"),
    make_export_row(202003, "CN", 50, "201"),
    make_export_row(202003, "AU", 40, "4403"),
    (202003, "Imports", "S1204", "AU", "Services", 10, "F"),
    (202003, "Imports", "8703", "AU", "Goods", 10, "F"),
    make_export_row(202006, "CN", 200, "402"),
    make_export_row(202006, "AU", 40, "201"),
    (202006, "Imports", "S12", "AU", "Services", 20, "F"),
    make_export_row(202009, "CN", 80, "4403"),
    (202012, "Imports", "8703", "CN", "Goods", 300, "F"),
    (202012, "Imports", "8703", "AU", "Goods", 90, "F"),
    make_export_row(202012, "AU", None, "201"),
    make_export_row(202003, "US", 70, "00"),
    make_export_row(202003, "US", 30, "201"),
    make_export_row(202103, "NA", 25, "4403"),
    make_export_row(202103, "NA", 25, "4407"),
    make_export_row(202103, "JP", 15, "9601"),
    make_export_row(202102, "JP", 20, "201"),
    make_export_row(202103, "TO", 5, "0402"),
    *[make_export_row(202003, label, 9999, "201") for label in (*TOTAL_LABELS, None)],
]
EXAMPLE_GOODS = [
    (chapter, label, chapter * 100 + 1, None)
    for chapter, label in [
        (2, "Meat"),
        (2, "Meat"),
        (4, "Dairy"),
        (44, "Wood"),
        (96, "Other"),
        (97, "Other"),
    ]
]
