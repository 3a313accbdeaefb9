"""Incremental strategies on small hand-built rows, NULL keys and repeats included."""

import pytest
from pyspark.sql import functions as F

from tablesmith.operators import incremental as inc
from tablesmith.plans import headers as H

SCHEMA = "id int, name string, amt int, batch int"
T1, T2, T3, TN = (1, "a", 10, 1), (2, "b", 20, 1), (3, "c", 30, 2), (None, "n", 40, 2)
S2, S3, S4, SN = (2, "B", 21, 2), (3, "C", 31, 2), (4, "D", 41, 3), (None, "N", 42, 2)


@pytest.fixture
def target(spark):
    return spark.createDataFrame([T1, T2, T3, TN], SCHEMA)


@pytest.fixture
def source(spark):
    return spark.createDataFrame([S2, S3, S4, SN], SCHEMA)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def expect(*rs):
    return sorted(rs, key=repr)


def test_merge_on_key_replaces_matches_and_inserts_null_keys(target, source):
    assert rows(inc.merge(target, source, "id")) == expect(T1, TN, S2, S3, S4, SN)


def test_merge_composite_key(target, source):
    assert rows(inc.merge(target, source, ["id", "batch"])) == expect(T1, T2, TN, S2, S3, S4, SN)


def test_merge_update_columns_keeps_other_values(target, source):
    got = rows(inc.merge(target, source, "id", update_columns=["amt"]))
    assert got == expect(T1, (2, "b", 21, 1), (3, "c", 31, 2), TN, S4, SN)


def test_merge_predicate_narrows_the_match(target, source):
    got = rows(inc.merge(target, source, "id", predicates=["target.batch >= 2"]))
    assert got == expect(T1, T2, TN, S2, S3, S4, SN)


def test_merge_without_key_appends(target, source):
    assert rows(inc.merge(target, source, None)) == expect(T1, T2, T3, TN, S2, S3, S4, SN)


def test_merge_matched_null_overwrites(spark):
    t = spark.createDataFrame([(1, "a", 10, 1)], SCHEMA)
    s = spark.createDataFrame([(1, None, None, 2)], SCHEMA)
    assert rows(inc.merge(t, s, "id")) == [(1, None, None, 2)]


def test_merge_updates_every_target_duplicate(spark, source):
    t = spark.createDataFrame([T1, T2, T2, T3, TN], SCHEMA)
    assert rows(inc.merge(t, source, "id")) == expect(T1, TN, S2, S2, S3, S4, SN)


def test_merge_rejects_two_source_rows_for_one_target_row(target, spark):
    s = spark.createDataFrame([S2, S2, S3], SCHEMA)
    with pytest.raises(inc.DuplicateMatchError):
        inc.merge(target, s, "id").collect()


def test_delete_insert_on_repeated_key(target, source):
    assert rows(inc.delete_insert(target, source, "batch")) == expect(T1, T2, S2, S3, S4, SN)


def test_delete_insert_composite(target, source):
    got = rows(inc.delete_insert(target, source, ["id", "batch"]))
    assert got == expect(T1, T2, TN, S2, S3, S4, SN)


def test_insert_overwrite_keeps_null_predicate_rows(target, source):
    got = rows(inc.insert_overwrite(target, source, ["id >= 3"]))
    assert got == expect(T1, T2, TN, S2, S3, S4, SN)


def test_insert_overwrite_without_predicate_replaces(target, source):
    assert rows(inc.insert_overwrite(target, source)) == expect(S2, S3, S4, SN)


def test_distinct_by_key_collapses_copies_and_keeps_null_keys(spark):
    df = spark.createDataFrame([S2, S2, SN, SN, (None, "M", 1, 1)], SCHEMA)
    assert rows(inc.distinct_by_key(df, "id")) == expect(S2, SN, (None, "M", 1, 1))


def test_distinct_by_key_fails_on_two_different_rows(spark):
    df = spark.createDataFrame([S2, (2, "X", 1, 1)], SCHEMA)
    with pytest.raises(Exception, match="two different rows"):
        inc.distinct_by_key(df, "id").collect()


def test_positional_append(spark, target):
    renamed = spark.createDataFrame([S4], "c1 int, c2 string, c3 int, c4 int")
    assert rows(inc.append(target, renamed, by_position=True)) == expect(T1, T2, T3, TN, S4)


def test_merge_plan_has_no_python_or_cartesian_step(target, source):
    plan = inc.merge(target, source, "id")._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_merge_keeps_column_order_and_types(target, source):
    out = inc.merge(target, source.select("batch", "amt", "name", "id"), "id")
    assert out.schema == target.schema
    assert out.where(F.col("id") == 2).first()["name"] == "B"


@pytest.mark.parametrize("parts", [None, ["year"]])
def test_delete_insert_by_an_expression(spark, wh, parts):
    rows = lambda *r: spark.createDataFrame(r, "day string, v int, year int")
    wh.table("t", rows(("2024-01-05", 1, 2024), ("2024-01-09", 2, 2024), ("2023-12-01", 3, 2023), (None, 4, 2023)), partition_by=parts)
    got = wh.incremental("t", rows(("2024-01-31", 9, 2024)), unique_key="substring(day, 1, 7)", strategy="delete+insert")
    assert sorted(r.v for r in got.collect()) == [3, 4, 9]


@pytest.mark.parametrize("key", ["id", ["id", "batch"], "id % 2"])
def test_loads_applied_together_equal_one_after_another(spark, target, source, key):
    more = spark.createDataFrame([T1, T1, (3, "x", 5, 2), (None, "m", 1, 2)], SCHEMA)
    loads = source.withColumn("load", F.lit(1)).union(more.withColumn("load", F.lit(2)))
    expected = inc.delete_insert(inc.delete_insert(target, source, key), more, key)
    assert rows(inc.delete_insert_loads(target, loads, key, "load")) == rows(expected)


@pytest.mark.parametrize("key", ["id", ["id", "batch"]])
def test_merges_applied_together_equal_one_after_another(spark, target, source, key):
    target = target.union(target)  # each copy of a row is updated
    source = inc.distinct_by_key(source.dropDuplicates(["id"]), key)
    more = spark.createDataFrame([T1, (3, "x", 5, 2), (None, "m", 1, 2), (8, "n", None, 2)], SCHEMA)
    loads = source.withColumn("load", F.lit(1)).union(more.withColumn("load", F.lit(2)))
    expected = inc.merge(inc.merge(target, source, key), more, key)
    assert rows(inc.merge_loads(target, loads, key, "load")) == rows(expected)


def test_merges_to_catch_up_on_rewrite_the_table_once(spark, wh):
    steps = []
    wh.hook = lambda step, name: steps.append(step)
    images = [(order, batch, f"{order}/{batch}") for batch in range(1, 7) for order in range(batch, 12, 2)]
    headers = spark.createDataFrame(images, "order_no long, batch_no int, status string")
    got = H.apply_header_batches(wh, "t", headers, upto=5)
    assert steps.count("staged") == 2  # the first batch makes the table
    assert rows(got) == rows(H.current_headers(headers.where("batch_no <= 5")))
    assert wh.applied("t") == set(range(1, 6))


@pytest.mark.parametrize("parts", [None, ["batch"]])
def test_deferred_batches_count_at_once_and_before_any_other_change(spark, wh, target, source, parts):
    wh.table("t", target, partition_by=parts)
    got = wh.incremental("t", source, unique_key="id", strategy="delete+insert", defer=True, properties={"tablesmith.applied": "2"})
    assert rows(got.select(target.columns)) == rows(inc.delete_insert(target, source, "id"))
    new = spark.createDataFrame([(4, "E", 5, 3), (9, "F", 6, 1)], SCHEMA)
    expected = rows(inc.merge(inc.delete_insert(target, source, "id"), new, "id"))
    assert wh.applied("t") == {2}
    assert rows(wh.incremental("t", new, unique_key="id").select(target.columns)) == expected
    assert rows(wh.append("t", spark.createDataFrame([], wh.read("t").schema)).select(target.columns)) == expected
    assert [t.name for t in spark.catalog.listTables(wh.database)] == ["t"]
