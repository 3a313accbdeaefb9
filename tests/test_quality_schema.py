"""Data tests, relation comparison and schema evolution on hand-built rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.operators import quality as q
from tablesmith.operators import schema as sch

SCHEMA = "id int, name string, amt int, batch int"
ROWS = [(1, "a", 10, 1), (2, "b", 20, 1), (3, "c", 30, 2), (None, "n", 40, 2)]


@pytest.fixture
def target(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def failing(r):
    return r.where(F.col("amt") >= 20)


def result(df):
    r = df.first()
    return r["failures"], r["should_warn"], r["should_error"]


@pytest.mark.parametrize("kwargs, expected", [
    ({}, (3, 1, 1)),
    ({"where": "batch = 1"}, (1, 1, None)),
    ({"limit": 2}, (2, 1, None)),
    ({"fail_calc": "sum(amt)"}, (90, 1, 1)),
])
def test_data_test_thresholds(target, kwargs, expected):
    assert result(q.run_test(target, failing, warn_if="> 0", error_if="> 2", **kwargs)) == expected


def none(r):
    return r.where(F.col("amt") > 100)


def test_data_test_without_failures(target):
    assert result(q.run_test(target, none, warn_if="> 0", error_if="> 2")) == (0, None, None)
    assert result(q.run_test(target, none, fail_calc="sum(amt)", warn_if="> 0",
                             error_if="> 2")) == (None, None, None)


@pytest.fixture
def sides(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (3, None)], "id int, v string")
    b = spark.createDataFrame([(1, "x"), (2, "z"), (3, None)], "id int, v string")
    return a, b


def test_diff_set_and_multiset(sides):
    a, b = sides
    assert tuple(q.diff(a, b).first()) == (1, 2)
    assert tuple(q.diff(a, b, multiset=True).first()) == (1, 3)
    assert tuple(q.diff(a, a).first()) == (0, 0)


def test_diff_rows_tags_sides(sides):
    a, b = sides
    got = sorted(tuple(r) for r in q.diff_rows(a, b).collect())
    assert got == [("a_only", 2, "y"), ("b_only", 2, "z")]


def test_diff_on_column_subset(sides):
    a, b = sides
    assert tuple(q.diff(a, b, columns=["id"]).first()) == (1, 0)


@pytest.fixture
def stored(spark):
    return spark.createDataFrame([(1, "a", 7)], "id int, name string, old int")


@pytest.fixture
def batch(spark):
    return spark.createDataFrame([(2, "longname", 9)], "id bigint, name string, extra int")


def test_ignore_needs_the_targets_columns(stored, batch):
    with pytest.raises(sch.SchemaChangeError, match="old"):
        sch.reconcile(stored, batch, "ignore")
    t, s = sch.reconcile(stored, batch.withColumn("old", F.lit(5)), "ignore")
    assert t.columns == s.columns == ["id", "name", "old"]
    assert t.schema["id"].dataType == T.LongType()


def test_fail_names_both_columns(stored, batch):
    with pytest.raises(sch.SchemaChangeError) as e:
        sch.reconcile(stored, batch, "fail")
    assert "old" in str(e.value) and "extra" in str(e.value)


def test_append_new_columns(stored, batch):
    t, s = sch.reconcile(stored, batch, "append_new_columns")
    rows = sorted(tuple(r) for r in t.unionByName(s).collect())
    assert t.columns == ["id", "name", "old", "extra"]
    assert rows == [(1, "a", 7, None), (2, "longname", None, 9)]


def test_sync_all_columns(stored, batch):
    t, s = sch.reconcile(stored, batch, "sync_all_columns")
    rows = sorted(tuple(r) for r in t.unionByName(s).collect())
    assert t.columns == ["id", "name", "extra"]
    assert rows == [(1, "a", None), (2, "longname", 9)]


@pytest.mark.parametrize("stored_t, incoming, expected", [
    (T.IntegerType(), T.LongType(), T.LongType()),
    (T.LongType(), T.IntegerType(), T.LongType()),
    (T.DecimalType(9, 3), T.DecimalType(11, 3), T.DecimalType(11, 3)),
    (T.DecimalType(13, 4), T.DecimalType(11, 4), T.DecimalType(13, 4)),
    (T.DecimalType(5, 2), T.DecimalType(5, 3), T.DecimalType(6, 3)),
    (T.FloatType(), T.DoubleType(), T.DoubleType()),
    (T.StringType(), T.IntegerType(), T.StringType()),
])
def test_widening_never_narrows(stored_t, incoming, expected):
    assert sch.wider_type(stored_t, incoming) == expected


def test_retype_keeps_position(spark):
    df = spark.createDataFrame([(1, 500000000001, "x")], "a int, account_no bigint, c string")
    out = sch.retype(df, "account_no", "string")
    assert out.columns == ["a", "account_no", "c"]
    assert out.first()["account_no"] == "500000000001"


def test_sized_text_keeps_and_widens_its_length(spark, wh):
    from tablesmith.operators.schema import text_lengths, with_text_lengths

    rows = lambda *r: spark.createDataFrame(r, "id int, name string, note string")
    wh.incremental("t", with_text_lengths(rows((1, "a", "b")), {"name": 4}), unique_key="id")
    lengths = lambda: text_lengths(wh.read("t").schema)
    assert lengths() == {"name": 4}
    wh.incremental("t", rows((2, "b", "x" * 50)), unique_key="id")  # measured: 16 bytes at least
    assert lengths() == {"name": 16}
    wh.incremental("t", rows((1, "é" * 20, None)), unique_key="id", strategy="delete+insert")
    assert lengths() == {"name": 40}
    got = wh.incremental("t", with_text_lengths(rows((3, None, None)), {"name": 5}), strategy="append")
    assert lengths() == {"name": 40}
    assert sorted((r.id, r.name) for r in got.collect()) == [(1, "é" * 20), (2, "b"), (3, None)]
    assert wh.properties("t")["tablesmith.widened"] == '{"name": 2}'
