"""Test schema evolution across deliveries."""

import pytest
from pyspark.sql.functions import col

from tests.datasets import EXAMPLE_GOODS, HEADER
from tests.support import assert_same_rows, frame_of, collect_sorted_rows
from tradeloom import schemas
from tradeloom.operators.cleaning import clean_goods
from tradeloom.plans import evolution
from tradeloom.plans.reports import DEVIATION_REPORT, FACTS_TABLE
from tradeloom.sources.store import TableStore

ROW = "202003,Exports,0401,CN,Goods,10,F"
FILES = [
    [HEADER, ROW, ROW, ROW.replace("10", "4")],
    [f"mode,{HEADER},mode", f"air,{ROW},ignored", f",{ROW},ignored"],
    [f"{HEADER},Mode,year,port.name,mode", f"{ROW},Sea,1999,north,rail"],
]


@pytest.mark.parametrize("batches", [[[0], [1], [2], [1]], [[2], [0, 1, 2]]])
def test_extra_fields_become_columns_regardless_of_batching(spark, tmp_path, batches):
    rows = [
        (file_id, *line)
        for file_id, file_lines in enumerate(FILES)
        for line in enumerate(file_lines, 1)
    ]
    lines_df = frame_of(spark, rows, schemas.DELIVERY_LINES)
    store = TableStore(spark, str(tmp_path))
    stored_files = set()
    for batch in batches:
        evolution.append_deliveries(store, lines_df.where(col("file_id").isin(batch)))
        assert stored_files <= (
            stored_files := set(store.read(FACTS_TABLE).inputFiles())
        )
    evolution.publish_deviations(
        store, clean_goods(frame_of(spark, EXAMPLE_GOODS, schemas.GOODS_CLASSES))
    )

    tables = {name: store.read(name) for name in (FACTS_TABLE, DEVIATION_REPORT)}
    assert list(evolution.further_columns(tables[DEVIATION_REPORT])) == [
        "Mode",
        "mode",
        "port.name",
        "year",
    ]
    assert collect_sorted_rows(tables[DEVIATION_REPORT], "year", "mode") == [
        (2020, "air"),
        (2020, "rail"),
        (2020, None),
    ]
    extra_fields = [None, "mode=air", "Mode=Sea;mode=rail;port.name=north;year=1999"]
    assert_same_rows(
        evolution.totals_by_extra_fields(tables).drop("country_code", "year"),
        [
            *zip([FACTS_TABLE] * 3, extra_fields, [4, 1, 1], [34, 10, 10]),
            *[("task2", fields, 1, 1) for fields in extra_fields],
        ],
    )
