"""Header batches that are tested before any of their rows is published."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators import incremental as inc
from tablesmith.parts import PART, PartedTables
from tablesmith.plans.headers import ACCEPTED_STATUS, BATCH, HEADER_KEY, batch_numbers, header_batch
from tablesmith.session import job_warehouse, read_table
from tablesmith.warehouse import Warehouse, decode_applied, encode_applied

#: Tests of a row: the condition under which it fails, and whether that is an error or only a warning.
ROW_TESTS = {
    "accepted_status": (f"NOT coalesce(status IN ({', '.join(map(repr, ACCEPTED_STATUS))}), false)", True),
    "account_exists": ("account_no IS NOT NULL AND __ts_known IS NULL", False),
    "not_null_account_no": ("account_no IS NULL", True),
    "not_null_order_total": ("order_total IS NULL", True),
}
#: Percent of a batch's rows that may have errors.
MOST_ERRORS = 5


def publish_checked(
    wh: Warehouse, headers: DataFrame, accounts: DataFrame, upto: int | None = None, **options
) -> PartedTables:
    """Tests every batch not applied yet, then merges its good rows, or refuses it.

    ``tested_rows`` keeps each row of each batch with its outcome and the tests it fails; so it is the
    quarantine of the rows with errors and of refused batches. ``checked_orders`` holds the merged
    rows. Both are published by one change, and a refused batch leaves ``checked_orders`` alone.
    """
    tables = PartedTables(wh, "tested_rows", "checked_orders", **options)
    known = accounts.select("account_no").distinct().withColumn("__ts_known", F.lit(True))
    for b in batch_numbers(headers):
        applied = decode_applied(tables.notes.get("applied"))
        if b in applied or (upto is not None and b > upto):
            continue
        batch = inc.distinct_by_key(header_batch(headers, b), HEADER_KEY)
        names = F.array_compact(F.array(*[F.when(F.expr(fails), F.lit(n)) for n, (fails, _) in ROW_TESTS.items()]))
        errors = [n for n, (_, is_error) in ROW_TESTS.items() if is_error]
        tested = batch.join(known, "account_no", "left").select(
            *batch.columns, F.when(F.size(names) > 0, F.array_join(names, ",")).alias("failed_tests"),
            F.arrays_overlap(names, F.array(*map(F.lit, errors))).alias("has_error"),
        ).persist(StorageLevel.MEMORY_AND_DISK)
        rows, bad = tested.agg(F.count("*"), F.count(F.when(F.col("has_error"), 1))).first()
        refused = 100 * bad > MOST_ERRORS * rows
        outcome = F.lit("refused") if refused else F.when(F.col("has_error"), "quarantined").otherwise("merged")
        judged = tested.withColumn("outcome", outcome).drop("has_error").withColumn(PART, F.lit(str(b)))
        notes = {"applied": encode_applied(applied | {b})}
        if refused:
            tables.publish({"tested_rows": (judged, [])}, notes)
        else:
            good, merged, touched = tested.where(~F.col("has_error")).select(batch.columns), None, []
            if tables.exists("checked_orders"):
                touched = [r[0] for r in good.select(tables.range_of("checked_orders", HEADER_KEY)).distinct().collect()]
                merged = inc.delete_insert(tables.read("checked_orders", touched), good, HEADER_KEY)
            tables.publish_ranges("checked_orders", good if merged is None else merged, [HEADER_KEY], touched, {"tested_rows": (judged, [])}, notes)
        tested.unpersist()
    return tables


def row_outcomes(tables: PartedTables) -> DataFrame:
    """What became of each row of each batch: refused, quarantined, stored, or replaced by a later one."""
    tested = tables.read("tested_rows")
    if tables.exists("checked_orders"):
        held = tables.read("checked_orders").select(HEADER_KEY, BATCH, F.lit(True).alias("held"))
    else:
        held = tested.select(HEADER_KEY, BATCH, F.lit(True).alias("held")).limit(0)
    outcome = F.when(F.col("outcome") != "merged", F.col("outcome")).when(F.col("held"), "stored").otherwise("replaced")
    return tested.join(held, [HEADER_KEY, BATCH], "left").select(
        BATCH, HEADER_KEY, "account_no", "status", "order_total", outcome.alias("outcome"), "failed_tests")


def checked_batch_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header row with the tests it fails and what became of it."""
    wh = job_warehouse(spark, "checked_batch_publish")
    headers, accounts = read_table(spark, data_dir, "order_headers"), read_table(spark, data_dir, "account_extracts")
    return row_outcomes(publish_checked(wh, headers, accounts))


ROW_OUTCOMES_SQL = """
WITH h AS (
  SELECT DISTINCT *, coalesce(status NOT IN ('OPEN', 'PICK', 'SHIP', 'INVC', 'CANC'), true) AS a,
         account_no IS NOT NULL AND account_no NOT IN (SELECT account_no FROM account_extracts) AS b,
         account_no IS NULL AS c, order_total IS NULL AS d
  FROM order_headers
),
j AS (SELECT *, a OR c OR d AS bad, 100 * count(*) FILTER (a OR c OR d) OVER (PARTITION BY batch_no)
             > 5 * count(*) OVER (PARTITION BY batch_no) AS refused FROM h),
k AS (SELECT *, max(CASE WHEN NOT bad AND NOT refused THEN batch_no END) OVER (PARTITION BY order_no) AS top FROM j)
SELECT batch_no, order_no, account_no, status, order_total,
       CASE WHEN refused THEN 'refused' WHEN bad THEN 'quarantined' WHEN batch_no = top THEN 'stored' ELSE 'replaced' END AS outcome,
       nullif(concat_ws(',', CASE WHEN a THEN 'accepted_status' END, CASE WHEN b THEN 'account_exists' END,
                        CASE WHEN c THEN 'not_null_account_no' END, CASE WHEN d THEN 'not_null_order_total' END), '') AS failed_tests
FROM k
"""
