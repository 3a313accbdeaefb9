"""Descriptions of tables, views and columns last through every kind of run."""

import datetime as dt

import pytest

from tablesmith.operators import snapshot as scd
from tablesmith.plans import catalog

COMMENTS = {"K": "it's the key", "v": "a value"}
STORED = ("what it's for", {"k": "it's the key", "v": "a value"})


def rows(spark, *values):
    return spark.createDataFrame([*values], "k int, v int")


@pytest.mark.parametrize("run", [
    {"unique_key": "k"},
    {"unique_key": "k", "strategy": "delete+insert"},
    {"strategy": "append"},
    {"unique_key": "k", "full_refresh": True},
])
def test_incremental_runs_keep_descriptions(spark, wh, run):
    wh.table("t", rows(spark, (1, 1)), comment=STORED[0], column_comments=COMMENTS)
    wh.incremental("t", rows(spark, (1, 2), (2, 2)), **run)
    assert wh.descriptions("t") == STORED


def test_descriptions_declared_before_or_after_the_first_build(spark, wh):
    wh.describe("before", STORED[0], COMMENTS)
    for name in ("before", "after"):
        wh.table(name, rows(spark, (1, 1)))
    wh.describe("after", STORED[0], COMMENTS)
    assert wh.descriptions("before") == wh.descriptions("after") == STORED


def test_history_runs_keep_descriptions(spark, wh):
    wh.describe("h", STORED[0], COMMENTS)
    for day in (1, 2):
        wh.snapshot("h", rows(spark, (1, day)), scd.Check("k", ["v"]), now=dt.datetime(2024, 1, day))
    assert wh.read_history("h").count() == 2
    assert wh.descriptions("h") == STORED


def test_views_store_and_keep_descriptions(spark, wh):
    wh.table("t", rows(spark, (1, 1)))
    wh.describe("w", STORED[0], COMMENTS)
    for _ in range(2):
        wh.view("w", f"SELECT * FROM {wh.qualified('t')}")
    assert wh.descriptions("w") == STORED


def test_report_lists_relations_as_stored(spark, wh):
    wh.table("t", rows(spark), comment=STORED[0], column_comments={"v": "a value"})
    wh.view("w", f"SELECT v FROM {wh.qualified('t')}")
    assert [tuple(r) for r in catalog.warehouse_report(wh).collect()] == [
        ("t", "table", STORED[0], 2, 0, "k", 1, "int", None),
        ("t", "table", STORED[0], 2, 0, "v", 2, "int", "a value"),
        ("w", "view", None, 1, 0, "v", 1, "int", "a value"),  # as in its table
    ]


def test_catalog_of_the_warehouse_describes_every_column(spark, small_dir):
    found = catalog.warehouse_catalog(spark, small_dir).collect()
    assert {(r.table_name, r.table_type) for r in found} == {
        ("account_history", "table"), ("current_headers", "table"), ("open_orders", "view"), ("sales_regions", "table")}
    for r in found:
        assert r.table_comment == f"It's {r.table_name}"
        assert r.column_comment == f"{r.table_name}'s {r.column_name}"
        assert r.row_count > 0
