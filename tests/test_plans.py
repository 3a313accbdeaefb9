"""Physical plans: filters reach the Parquet scan, scans read only needed columns, and no
job evaluates Python per row or builds a cartesian product."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tablesmith.operators import incremental as inc
from tablesmith.plans import accounts as A
from tablesmith.plans import catalog as C
from tablesmith.plans import headers as H
from tablesmith.session import read_table

SLOW_PATHS = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_batch_filter_is_pushed_into_the_scan(spark, small_dir):
    headers = read_table(spark, small_dir, "order_headers")
    batch = inc.distinct_by_key(H.header_batch(headers, 3), "order_no")
    text = formatted(batch)
    assert "PushedFilters: [IsNotNull(batch_no), EqualTo(batch_no,3)]" in text


def test_comparison_reads_only_compared_columns(spark, small_dir):
    text = formatted(H.mirror_reconcile_columns(spark, small_dir))
    mirror_scans = [ln for ln in text.splitlines() if ln.startswith("ReadSchema")]
    assert any(ln == "ReadSchema: struct<order_no:bigint,status:string>" for ln in mirror_scans)


@pytest.mark.parametrize("job", [
    H.mirror_reconcile, H.mirror_mismatch_rows, H.order_data_tests, H.batch_load_audit,
     C.table_profile_approx, C.catalog_report_job,
])
def test_no_python_or_cartesian_steps(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    assert not any(p in text for p in SLOW_PATHS)


@pytest.mark.parametrize("step", [
    lambda lines: inc.delete_insert_loads(lines, lines.withColumn("load", F.lit(1)), "order_no", "load"),
])
def test_keys_of_lines_are_not_gathered_in_one_place(spark, small_dir, step):
    assert "Broadcast" not in plan(step(read_table(spark, small_dir, "order_lines")))


def test_merges_and_tier_lookups_broadcast_nothing(spark):
    orders = spark.createDataFrame([(1, 7, None)], "order_no long, account_no long, order_date date")
    history = spark.createDataFrame([], "account_no long, tier string, scd_id string, scd_valid_from timestamp_ntz, scd_valid_to timestamp_ntz")
    for joined in (A.tier_as_of(orders, history), inc.merge(orders, orders, "order_no", check=False)):
        assert "Broadcast" not in plan(joined) and "SortMergeJoin" in plan(joined)


def test_as_of_lookup_is_an_equi_join(spark, small_dir):
    orders = H.current_headers(read_table(spark, small_dir, "order_headers"))
    history = read_table(spark, small_dir, "account_extracts").select(
        "account_no", "tier", F.lit("x").alias("scd_id"),
        F.col("updated_at").alias("scd_valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("scd_valid_to"))
    text = plan(A.tier_as_of(orders, history))
    assert "HashJoin" in text or "SortMergeJoin" in text
    assert not any(p in text for p in SLOW_PATHS)


def test_merge_into_bucketed_table_shuffles_only_the_batch(spark, small_dir, wh):
    headers = read_table(spark, small_dir, "order_headers")
    H.apply_header_batches(wh, "cur", headers, upto=2)
    assert wh.bucket_spec("cur") == (H.key_buckets(spark), ["order_no"])
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        batch = inc.distinct_by_key(H.header_batch(headers, 3), "order_no")
        text = plan(inc.merge(wh.read("cur"), batch, "order_no", check=False))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    target_scans = [ln for ln in text.splitlines() if "FileScan" in ln and ".cur[" in ln]
    assert len(target_scans) == 2 and all("Bucketed: true" in ln for ln in target_scans)
