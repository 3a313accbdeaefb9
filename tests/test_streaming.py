"""Streams keep every row, whatever checkpoint or pause they arrive with."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from tablesmith.operators.schema import SchemaChangeError, wider_type
from tablesmith.operators.snapshot import Check
from tablesmith.session import shared_root
from tablesmith.streaming import history_stream, merge_stream


@pytest.fixture
def base(spark, wh):
    return f"{shared_root(spark)}/streams/{wh.database}"


def test_a_new_checkpoint_applies_its_rows(spark, wh, base):
    for n in (1, 2):
        rows = spark.createDataFrame([(n, 1, "v")], "k int, seq int, v string")
        rows.write.parquet(f"{base}/in{n}")
        stream = spark.readStream.schema(rows.schema).parquet(f"{base}/in{n}")
        merge_stream(stream, wh, "t", "k", "seq", f"{base}/checkpoint{n}")
    assert sorted(r.k for r in wh.read("t").collect()) == [1, 2]


def test_a_run_split_by_a_pause_is_applied_whole(spark, wh, base):
    schema = "run_no int, run_at timestamp_ntz, id int, tier string"
    at = dt.datetime(2024, 1, 31)

    def arrive(id, ended):
        spark.createDataFrame([(1, at, id, "GOLD")], schema).write.mode("append").parquet(f"{base}/in")
        stream = spark.readStream.schema(schema).parquet(f"{base}/in")
        return history_stream(stream, wh, "h", Check("id", ["tier"]), "run_no", "run_at",
                              f"{base}/checkpoint", ended=ended)

    assert arrive(1, False) is None
    assert sorted(r.id for r in arrive(2, True).collect()) == [1, 2]


def test_widening_never_loses_digits():
    assert wider_type(T.IntegerType(), T.DecimalType(5, 2)) == T.DecimalType(12, 2)
    assert wider_type(T.DecimalType(38, 0), T.DecimalType(20, 0)) == T.DecimalType(38, 0)
    with pytest.raises(SchemaChangeError):
        wider_type(T.DecimalType(38, 0), T.DecimalType(38, 10))
