"""Seed parsing and type inference, and the publish protocol of the warehouse."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablesmith.plans import seeds as D
from tablesmith.sources import seed as sd
from tablesmith.warehouse import APPLIED_PROPERTY, BACKUP_SUFFIX, STAGE_SUFFIX

PEOPLE = [
    "id,name,city,score,active,born,seen_at,opens,zip,note",
    "1,Ann,Łódź Śródmieście Północ,1.5,true,1990-01-31,2024-01-01 10:00:00,09:30:00,00501,",
    '2,"Bo, Jr",Oslo,2,false,1985-12-01,2024-01-02 11:30:00.25,17:00:00,10001,',
    "3,,Rome,,,,,,,",
]


def seed_lines(spark, files):
    rows = [(name, version, i, line) for (name, version), lines in files.items()
            for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "seed_name string, version int, line_no int, line string")


def inferred(spark, files):
    header, cells = sd.parse_lines(seed_lines(spark, files))
    return {(r["seed_name"], r["column_name"]): (r["kind"], r["spark_type"], r["char_length"])
            for r in sd.infer_types(header, cells).collect()}


def test_inference_of_each_kind(spark):
    t = inferred(spark, {("people", 1): PEOPLE})
    assert t[("people", "id")] == ("number", "int", None)
    assert t[("people", "name")] == ("text", "string", 16)
    assert t[("people", "city")] == ("text", "string", 31)
    assert t[("people", "score")] == ("number", "double", None)
    assert t[("people", "active")] == ("boolean", "boolean", None)
    assert t[("people", "born")] == ("date", "date", None)
    assert t[("people", "seen_at")] == ("timestamp", "timestamp_ntz", None)
    assert t[("people", "opens")] == ("time", "string", None)
    assert t[("people", "zip")] == ("number", "int", None)
    assert t[("people", "note")] == ("text", "string", 64)


def test_whole_numbers_widen_past_32_bits(spark):
    t = inferred(spark, {("big", 1): ["id,n", "3000000000,1", "1,99999999999999999999"]})
    assert t[("big", "id")][1] == "bigint"
    assert t[("big", "n")][1] == "decimal(38,0)"


def test_load_keeps_quoted_commas_and_declared_text(spark, wh):
    lines = seed_lines(spark, {("people", 1): PEOPLE})
    _, plan = D._plan(lines)
    df = D.load(wh, lines, "people", 1, plan[("people", 1)], overrides={"zip": "string"})
    rows = {r["id"]: r for r in df.collect()}
    assert rows[2]["name"] == "Bo, Jr" and rows[1]["zip"] == "00501"
    assert rows[2]["seen_at"] == dt.datetime(2024, 1, 2, 11, 30, 0, 250000)
    assert rows[3]["name"] is None and rows[3]["score"] is None


def test_reload_keeps_schema_and_rejects_misfits(spark, wh):
    files = {
        ("rates", 1): ["tier,n", "a,1", "b,2", "c,3", "d,4", "e,5", "f,6"],
        ("rates", 2): ["tier,n", "a,1", "b,2", "c,3"],
        ("wide", 1): ["tier,n", "a,1"],
        ("wide", 2): ["tier,n", "a,3000000000"],
        ("shape", 1): ["tier,n", "a,1"],
        ("shape", 2): ["tier,n,extra", "a,1,x"],
        ("empty", 1): ["a,b,c"],
    }
    report = {r["seed_name"]: (r["loaded_version"], r["outcome"], r["row_count"], r["column_count"])
              for r in D.build_all(wh, seed_lines(spark, files)).collect()}
    assert report == {
        "rates": (2, "reloaded", 3, 2),
        "wide": (1, "reload_failed", 1, 2),
        "shape": (1, "reload_failed", 1, 2),
        "empty": (1, "created", 0, 3),
    }
    assert wh.read("rates").count() == 3 and wh.read("wide").first()["n"] == 1


def test_seed_over_a_view_is_an_error(spark, wh):
    wh.table("base", spark.range(1))
    wh.view("people", f"SELECT * FROM {wh.qualified('base')}")
    lines = seed_lines(spark, {("people", 1): PEOPLE})
    _, plan = D._plan(lines)
    with pytest.raises(D.SeedError):
        D.load(wh, lines, "people", 1, plan[("people", 1)])


def test_failed_build_leaves_the_old_table(spark, wh):
    wh.table("t", spark.createDataFrame([(1,)], "x int"))
    bad = spark.createDataFrame([(0,)], "x int").select(F.expr("1 / x").cast("int").alias("x"))
    with pytest.raises(Exception):
        wh.table("t", bad.select(F.expr("assert_true(x > 5)").alias("y"), "x"))
    assert [r["x"] for r in wh.read("t").collect()] == [1]
    assert not wh.exists("t" + STAGE_SUFFIX)


def test_table_replaces_view_and_view_replaces_table(spark, wh):
    wh.table("src", spark.createDataFrame([(1,), (2,)], "x int"))
    wh.view("t", f"SELECT x FROM {wh.qualified('src')} WHERE x = 1")
    assert wh.kind("t") == "view"
    wh.table("t", spark.createDataFrame([(5,)], "x int"))
    assert wh.kind("t") == "table" and wh.read("t").first()["x"] == 5
    wh.view("t", f"SELECT x FROM {wh.qualified('src')}")
    assert wh.kind("t") == "view" and wh.read("t").count() == 2


def test_view_follows_swaps_of_its_table(spark, wh):
    wh.table("src", spark.createDataFrame([(1,)], "x int"))
    wh.view("v", f"SELECT x FROM {wh.qualified('src')}")
    wh.table("src", spark.createDataFrame([(7,), (8,)], "x int"))
    assert sorted(r["x"] for r in wh.read("v").collect()) == [7, 8]


def test_recover_restores_a_lone_backup(spark, wh):
    wh.table("t", spark.createDataFrame([(1,)], "x int"))
    spark.sql(f"ALTER TABLE {wh.qualified('t')} RENAME TO {wh.qualified('t' + BACKUP_SUFFIX)}")
    assert wh.recover("t") and wh.read("t").first()["x"] == 1


def test_partitioned_swap_keeps_new_rows(spark, wh):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "x int, p string")
    wh.table("t", df, partition_by=["p"])
    wh.table("t", spark.createDataFrame([(3, "a"), (4, "c")], "x int, p string"),
             partition_by=["p"])
    assert sorted(r["x"] for r in wh.read("t").collect()) == [3, 4]


def test_partitioned_merge_rewrites_only_touched_partitions(spark, wh):
    df = spark.createDataFrame([(1, "a", "m1"), (2, "b", "m2"), (3, "c", "m3")],
                               "k int, v string, p string")
    wh.table("t", df, partition_by=["p"])
    loc = spark.sql(f"DESCRIBE TABLE EXTENDED {wh.qualified('t')}").where(
        "col_name = 'Location'").first()["data_type"].replace("file:", "")
    import os

    before = {d: sorted(os.listdir(f"{loc}/{d}")) for d in os.listdir(loc) if d.startswith("p=")}
    batch = spark.createDataFrame([(1, "A", "m2"), (4, "d", "m4")], "k int, v string, p string")
    out = wh.incremental("t", batch, unique_key="k", unique_source=True)
    assert sorted(tuple(r) for r in out.select("k", "v", "p").collect()) == [
        (1, "A", "m2"), (2, "b", "m2"), (3, "c", "m3"), (4, "d", "m4")]
    after = {d: sorted(os.listdir(f"{loc}/{d}")) for d in os.listdir(loc) if d.startswith("p=")}
    assert after["p=m3"] == before["p=m3"]
    assert "p=m1" not in after or not [f for f in after["p=m1"] if f.endswith(".parquet")]


def test_read_csv_file_infers_types_and_keeps_declared_text(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_text("\n".join(PEOPLE) + "\n", encoding="utf-8")
    df, columns = sd.read_csv(spark, str(path), column_types={"zip": "string"})
    types = {c.name: c.spark_type for c in columns}
    assert types["id"] == "int" and types["score"] == "double" and types["born"] == "date"
    rows = {r["id"]: r for r in df.collect()}
    assert rows[1]["zip"] == "00501" and rows[2]["name"] == "Bo, Jr"


def test_table_and_column_descriptions_are_stored(spark, wh):
    df = spark.createDataFrame([(1, 2)], "a int, b int")
    wh.table("t", df, comment="it's a table", column_comments={"a": "first 'column'"})
    info = {r["col_name"]: r["data_type"] for r in
            spark.sql(f"DESCRIBE TABLE EXTENDED {wh.qualified('t')}").collect()}
    assert info.get("Comment") == "it's a table"
    cols = {c.name: c.description for c in spark.catalog.listColumns(f"{wh.database}.t")}
    assert cols["a"] == "first 'column'"


def test_incremental_run_over_a_view_builds_the_table(spark, wh):
    wh.table("src", spark.createDataFrame([(1, "a")], "k int, v string"))
    wh.view("t", f"SELECT * FROM {wh.qualified('src')}")
    out = wh.incremental("t", spark.createDataFrame([(2, "b")], "k int, v string"),
                         unique_key="k")
    assert wh.kind("t") == "table" and [tuple(r) for r in out.collect()] == [(2, "b")]


def test_history_run_rejects_a_null_key(spark, wh):
    from tablesmith.operators import snapshot as scd

    src = spark.createDataFrame([(None, "gold")], "id int, tier string")
    wh.snapshot("h", spark.createDataFrame([(1, "gold")], "id int, tier string"),
                scd.Check("id", ["tier"]), now=dt.datetime(2024, 1, 1))
    with pytest.raises(Exception, match="NULL key"):
        wh.snapshot("h", src, scd.Check("id", ["tier"]), now=dt.datetime(2024, 2, 1))


def test_partitioned_merge_with_integer_partitions_drops_only_emptied_ones(spark, wh):
    df = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, "c", 3)], "k int, v string, p int")
    wh.table("t", df, partition_by=["p"])
    batch = spark.createDataFrame([(1, "A", 2)], "k int, v string, p int")
    out = wh.incremental("t", batch, unique_key="k", unique_source=True)
    assert sorted(tuple(r) for r in out.select("k", "v", "p").collect()) == [
        (1, "A", 2), (2, "b", 2), (3, "c", 3)]
    parts = sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {wh.qualified('t')}").collect())
    assert parts == ["p=2", "p=3"]


class Stopped(Exception):
    pass


def stop_at(wanted):
    def hook(step, name):
        if step == wanted:
            raise Stopped(step)

    return hook


@pytest.mark.parametrize("step", ["staged", "replacing", "partitions_written", "partitions_recorded"])
def test_stopped_partitioned_merge_leaves_one_row_per_key(spark, wh, step):
    df = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, "c", 3)], "k int, v string, p int")
    wh.table("t", df, partition_by=["p"])
    batch = spark.createDataFrame([(1, "A", 2)], "k int, v string, p int")
    run = lambda: wh.incremental("t", batch, unique_key="k", properties={APPLIED_PROPERTY: "7"})
    wh.hook = stop_at(step)
    with pytest.raises(Stopped):
        run()
    wh.hook = None
    if 7 not in wh.applied("t"):
        assert step == "staged"
        run()
    assert sorted(tuple(r) for r in wh.read("t").select("k", "v", "p").collect()) == [
        (1, "A", 2), (2, "b", 2), (3, "c", 3)]
    assert not wh.exists("t" + STAGE_SUFFIX)


@pytest.mark.parametrize("step", ["append_noted", "appended"])
def test_stopped_append_neither_loses_nor_doubles_rows(spark, wh, step):
    wh.table("t", spark.createDataFrame([(1,)], "k int"))
    run = lambda: wh.incremental("t", spark.createDataFrame([(2,), (2,)], "k int"), properties={APPLIED_PROPERTY: "7"})
    wh.hook = stop_at(step)
    with pytest.raises(Stopped):
        run()
    wh.hook = None
    assert (7 in wh.applied("t")) == (step == "appended")
    if step == "append_noted":
        run()
    assert sorted(r["k"] for r in wh.read("t").collect()) == [1, 2, 2] and wh.applied("t") == {7}


def test_stop_while_a_table_replaces_a_view_keeps_the_view(spark, wh):
    wh.table("src", spark.createDataFrame([(1,)], "x int"))
    wh.view("t", f"SELECT x FROM {wh.qualified('src')}")
    wh.hook = stop_at("target_moved")
    with pytest.raises(Stopped):
        wh.table("t", spark.createDataFrame([(5,)], "x int"))
    wh.hook = None
    assert wh.recover("t") and wh.kind("t") == "view" and wh.read("t").first()["x"] == 1
    assert wh.table("t", spark.createDataFrame([(5,)], "x int")).first()["x"] == 5
