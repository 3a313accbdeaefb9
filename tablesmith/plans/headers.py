"""Jobs over the order header extracts.

Order headers arrive as fortnightly extract batches: each batch holds the full image of every
order placed or changed since the previous one, and may repeat rows identically. The current
header table is the image from the highest batch holding each order. These jobs keep that
table by merging batch after batch, publish reports from it, and test and reconcile it.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators import quality as q
from tablesmith.operators.latest import latest_row
from tablesmith.operators.schema import measured_lengths, text_lengths, with_text_lengths
from tablesmith.session import job_warehouse, read_table
from tablesmith.warehouse import APPLIED_PROPERTY, WIDENED_PROPERTY, Warehouse, encode_applied

HEADER_KEY = "order_no"
BATCH = "batch_no"
CURRENT_TABLE = "order_headers_current"
ACCEPTED_STATUS = ["OPEN", "PICK", "SHIP", "INVC", "CANC"]
OPEN_STATUS = ["OPEN", "PICK", "SHIP"]
COMPARED = ["order_no", "account_no", "status", "order_total", "changed_at"]

# Current headers: each order's row from the highest batch holding it, repeats once.
CURRENT_HEADERS_SQL = """
SELECT DISTINCT h.*
FROM order_headers h
JOIN (SELECT order_no, max(batch_no) AS top_batch FROM order_headers GROUP BY order_no) m
  ON h.order_no = m.order_no AND h.batch_no = m.top_batch
"""

REVENUE_BY_STATUS_SQL = f"""
WITH cur AS ({CURRENT_HEADERS_SQL})
SELECT upper(trim(status)) AS status_code, count(*) AS orders,
       CAST(sum(order_total) AS DECIMAL(23,2)) AS revenue
FROM cur GROUP BY upper(trim(status))
"""


def status_code(c: str = "status"):
    """A status compared after trimming blanks and upper-casing."""
    return F.upper(F.trim(F.col(c)))


def current_headers(headers: DataFrame) -> DataFrame:
    """One row per order: its image from the highest batch holding it."""
    return latest_row(headers, HEADER_KEY, BATCH)


def batch_numbers(df: DataFrame, column: str = BATCH) -> list[int]:
    """The batch numbers present, ascending (one small aggregate)."""
    return [r[0] for r in df.select(column).distinct().orderBy(column).collect()]


def key_buckets(spark: SparkSession) -> int:
    """Buckets for a table kept by key: one per shuffle partition of the session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def header_batch(headers: DataFrame, batch_no: int) -> DataFrame:
    """One extract batch as delivered, repeats included."""
    return headers.where(F.col(BATCH) == F.lit(batch_no))


def apply_header_batches(
    wh: Warehouse,
    name: str,
    headers: DataFrame,
    upto: int | None = None,
    partition_by: list[str] | None = None,
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Merge every batch not yet applied into ``name`` on order_no, in batch order.

    The first batch creates the table. A batch holding one order_no in two different rows
    is rejected before anything is written. Each published merge records its batch number
    with the table (a table property written in the same swap), so a restarted job skips
    what was published and a stopped run leaves the previous table. The table is bucketed
    on order_no (unless partitioned), so a merge shuffles only the batch. With several batches to
    catch up on, each is written once, and the rows they replace are removed in one rewrite at the end.
    ``derive`` adds stored-only columns, such as a partition column, to each batch.
    """
    applied = wh.applied(name)
    missing = [b for b in batch_numbers(headers) if b not in applied and (upto is None or b <= upto)]
    for b in missing:
        batch = header_batch(headers, b)
        if derive is not None:
            batch = derive(batch)
        wh.incremental(
            name, batch, unique_key=HEADER_KEY, strategy="merge", unique_source=True,
            partition_by=partition_by,
            bucket_by=None if partition_by else (key_buckets(wh.spark), [HEADER_KEY]),
            properties={APPLIED_PROPERTY: encode_applied(applied | {b})},
            defer=len(missing) > 1 and derive is None,
        )
        applied.add(b)
    return wh.carry_out_loads(name)


def rebuild_current_headers(wh: Warehouse, name: str, headers: DataFrame) -> DataFrame:
    """Build the current header table in one pass and swap it in for ``name``."""
    return wh.table(name, current_headers(headers))


def revenue_by_status(current: DataFrame) -> DataFrame:
    """Orders and summed totals per normalised status."""
    return current.groupBy(status_code().alias("status_code")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").cast("decimal(23,2)").alias("revenue"),
    )


def account_summary(current: DataFrame) -> DataFrame:
    """Per account: orders, open orders, summed totals and the latest change."""
    return current.groupBy("account_no").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(status_code().isin(OPEN_STATUS), 1)).alias("open_orders"),
        F.sum("order_total").cast("decimal(23,2)").alias("total_amount"),
        F.max("changed_at").alias("last_changed_at"),
    )


ACCOUNT_SUMMARY_COMMENTS = {
    "account_no": "Account of the orders; NULL groups orders without an account",
    "orders": "Number of current orders",
    "open_orders": "Current orders whose status is OPEN, PICK or SHIP",
    "total_amount": "Sum of order totals, NULL totals ignored",
    "last_changed_at": "Latest change time among the account's orders",
}


def open_orders_sql(header_table: str) -> str:
    """A view body over the stored header table, by name, so it follows later swaps."""
    codes = ", ".join(f"'{s}'" for s in OPEN_STATUS)
    return (
        "SELECT order_no, account_no, upper(trim(status)) AS status_code, order_total, "
        f"changed_at FROM {header_table} WHERE upper(trim(status)) IN ({codes})"
    )


def month_of_order(df: DataFrame) -> DataFrame:
    """Adds the partition column ``order_month`` (``yyyy-MM`` of order_date)."""
    return df.withColumn("order_month", F.date_format("order_date", "yyyy-MM"))


def accepted_status_failures(rel: DataFrame) -> DataFrame:
    return rel.where(~F.col("status").isin(ACCEPTED_STATUS))


# -- jobs ------------------------------------------------------------------------------


def _headers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "order_headers")


def orders_incremental_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current header table kept by merging every extract batch in order."""
    wh = job_warehouse(spark, "orders_incremental_merge")
    return apply_header_batches(wh, CURRENT_TABLE, _headers(spark, sf_dir))


def late_batch_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revenue by status after every batch, late ones included, is merged; a table."""
    wh = job_warehouse(spark, "late_batch_revenue")
    current = apply_header_batches(wh, CURRENT_TABLE, _headers(spark, sf_dir))
    return wh.table("revenue_by_status", revenue_by_status(current))


def orders_full_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current header table rebuilt in one pass and swapped in."""
    wh = job_warehouse(spark, "orders_full_refresh")
    return rebuild_current_headers(wh, CURRENT_TABLE, _headers(spark, sf_dir))


def account_summary_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-account order summary published whole, with descriptions."""
    wh = job_warehouse(spark, "account_summary_table")
    current = current_headers(_headers(spark, sf_dir))
    return wh.table(
        "account_order_summary", account_summary(current),
        comment="Orders per account from the current order headers",
        column_comments=ACCOUNT_SUMMARY_COMMENTS,
    )


def open_orders_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A stored view of open current orders over the merged header table."""
    wh = job_warehouse(spark, "open_orders_view")
    headers = _headers(spark, sf_dir)
    last = batch_numbers(headers)[-1]
    apply_header_batches(wh, CURRENT_TABLE, headers, upto=last - 1)
    wh.view("open_orders", open_orders_sql(wh.qualified(CURRENT_TABLE)))
    apply_header_batches(wh, CURRENT_TABLE, headers)
    return wh.read("open_orders")


def _target_before_last(spark: SparkSession, sf_dir: str, job: str):
    wh = job_warehouse(spark, job)
    headers = _headers(spark, sf_dir)
    last = batch_numbers(headers)[-1]
    wh.table(CURRENT_TABLE, current_headers(headers.where(F.col(BATCH) < last)))
    return wh, headers, last


def merge_update_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Last batch merged on order_no, updating only status and change columns."""
    wh, headers, last = _target_before_last(spark, sf_dir, "merge_update_columns")
    return wh.incremental(
        CURRENT_TABLE, header_batch(headers, last), unique_key=HEADER_KEY,
        update_columns=["status", "changed_at", "changed_by"], unique_source=True,
    )


def merge_predicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Last batch merged on order_no where only newer images overwrite stored ones."""
    wh, headers, last = _target_before_last(spark, sf_dir, "merge_predicates")
    return wh.incremental(
        CURRENT_TABLE, header_batch(headers, last), unique_key=HEADER_KEY,
        predicates=["source.changed_at > target.changed_at"], unique_source=True,
    )


def merge_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keyless incremental run: the last batch's rows appended as stored."""
    wh, headers, last = _target_before_last(spark, sf_dir, "merge_append")
    batch = headers.where(F.col(BATCH) == last)
    return wh.incremental(CURRENT_TABLE, batch, unique_key=None, strategy="merge")


def alter_column_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored header table with account_no converted to text in place."""
    from tablesmith.operators.schema import retype

    wh = job_warehouse(spark, "alter_column_type")
    wh.table(CURRENT_TABLE, current_headers(_headers(spark, sf_dir)))
    return wh.table(CURRENT_TABLE, retype(wh.read(CURRENT_TABLE), "account_no", "string"))


def orders_partitioned_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batches merged into a target partitioned by order month, touching few partitions."""
    wh = job_warehouse(spark, "orders_partitioned_merge")
    headers = _headers(spark, sf_dir)
    stored = apply_header_batches(
        wh, CURRENT_TABLE, headers, partition_by=["order_month"], derive=month_of_order
    )
    return stored.drop("order_month")


# The longest length that any batch declared; a run widens a column when it exceeds all earlier ones.
TEXT_LENGTHS_SQL = """
WITH declared AS (
  SELECT column_name, batch_no, coalesce(greatest(16, max(strlen(value))), 64) AS n
  FROM (SELECT batch_no, status, currency, warehouse, ship_to_name, changed_by FROM order_headers)
       UNPIVOT INCLUDE NULLS (value FOR column_name IN (status, currency, warehouse, ship_to_name, changed_by))
  GROUP BY column_name, batch_no
),
runs AS (
  SELECT *, max(n) OVER (PARTITION BY column_name ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored
  FROM declared
),
longest AS (
  SELECT column_name, max(strlen(value)) AS longest_value
  FROM (SELECT * FROM order_headers QUALIFY batch_no = max(batch_no) OVER (PARTITION BY order_no))
       UNPIVOT (value FOR column_name IN (status, currency, warehouse, ship_to_name, changed_by)) GROUP BY column_name
)
SELECT column_name, max(n) AS char_length, count(*) FILTER (n > stored) AS widened_runs, any_value(longest_value) AS longest_value
FROM runs LEFT JOIN longest USING (column_name) GROUP BY column_name
"""

TEXT_COLUMNS = ["status", "currency", "warehouse", "ship_to_name", "changed_by"]


def text_column_lengths(wh: Warehouse, name: str) -> DataFrame:
    """Of each sized text column: its length, how many runs lengthened it, and its longest value in bytes."""
    stored = wh.read(name)
    lengths, widened = text_lengths(stored.schema), json.loads(wh.properties(name).get(WIDENED_PROPERTY, "{}"))
    known = wh.spark.createDataFrame(
        [(c, n, widened.get(c, 0)) for c, n in lengths.items()], "column_name string, char_length int, widened_runs int")
    longest = stored.agg(*[F.max(F.octet_length(c)).alias(c) for c in lengths]).unpivot([], list(lengths), "column_name", "longest_value")
    return known.join(longest, "column_name")


def text_length_widening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Header batches merged into a table with sized text columns, which grow when longer text comes."""
    wh = job_warehouse(spark, "text_length_widening")
    sized = lambda batch: with_text_lengths(batch, measured_lengths(batch, TEXT_COLUMNS))
    apply_header_batches(wh, CURRENT_TABLE, _headers(spark, sf_dir), derive=sized)
    return text_column_lengths(wh, CURRENT_TABLE)


def string_affix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """An account label per current order: 'ACC-' and the account number."""
    from tablesmith.functions import string_affix as affix

    cur = current_headers(_headers(spark, sf_dir))
    return cur.select("order_no", affix("account_no", "ACC-", "prepend").alias("account_label"))


def timestamp_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each header image's change time moved back three hours."""
    from tablesmith.functions import timestamp_shift as shift

    h = _headers(spark, sf_dir).select("order_no", "batch_no", "changed_at").dropDuplicates(
        ["order_no", "batch_no"]
    )
    return h.withColumn("shifted_at", shift("changed_at", 3, "hour"))


# -- tests and comparison -------------------------------------------------------------


def data_test_where(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted-status test on euro orders only."""
    cur = current_headers(_headers(spark, sf_dir))
    return q.run_test(cur, accepted_status_failures, warn_if="> 0", error_if="> 2",
                      where="currency = 'EUR'")


def data_test_limit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Accepted-status test keeping at most 10 failing rows."""
    cur = current_headers(_headers(spark, sf_dir))
    return q.run_test(cur, accepted_status_failures, warn_if="> 0", error_if="> 2", limit=10)


def data_test_fail_calc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A test measuring the total amount of large orders instead of counting them."""
    cur = current_headers(_headers(spark, sf_dir))
    return q.run_test(
        cur, lambda r: r.where(F.col("order_total") > 5000),
        fail_calc=F.sum("order_total").cast("decimal(23,2)"),
        warn_if="> 0", error_if="> 1000000",
    )


def order_data_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Uniqueness, not-null, accepted-values and orphan tests on current headers."""
    cur = current_headers(_headers(spark, sf_dir))
    accounts = read_table(spark, sf_dir, "account_extracts").select("account_no").distinct()
    tests = {
        "unique_order_no": lambda r: r.groupBy("order_no").count().where(F.col("count") > 1),
        "not_null_account_no": lambda r: r.where(F.col("account_no").isNull()),
        "accepted_status": accepted_status_failures,
        "account_exists": lambda r: r.where(F.col("account_no").isNotNull())
        .join(accounts, "account_no", "left_anti"),
        "not_null_order_total": lambda r: r.where(F.col("order_total").isNull()),
    }
    return q.run_tests(cur, tests, warn_if="> 0", error_if="> 100")


def _mirror_sides(spark: SparkSession, sf_dir: str, columns: list[str]):
    cur = current_headers(_headers(spark, sf_dir)).select(*columns)
    mirror = read_table(spark, sf_dir, "header_mirror").select(*columns)
    return cur, mirror


def mirror_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current headers against the mirror: row count difference and distinct mismatches."""
    a, b = _mirror_sides(spark, sf_dir, COMPARED)
    return q.diff(a, b)


def mirror_reconcile_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The same comparison on order_no and status only."""
    a, b = _mirror_sides(spark, sf_dir, ["order_no", "status"])
    return q.diff(a, b)


def mirror_reconcile_multiset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The comparison counting repeated rows."""
    a, b = _mirror_sides(spark, sf_dir, COMPARED)
    return q.diff(a, b, multiset=True)


def mirror_mismatch_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The distinct rows found on one side only, tagged with the side."""
    a, b = _mirror_sides(spark, sf_dir, COMPARED)
    return q.diff_rows(a, b)


def merge_vs_rebuild_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merging batch by batch against a one-pass rebuild: expected (0, 0)."""
    wh = job_warehouse(spark, "merge_vs_rebuild_diff")
    headers = _headers(spark, sf_dir)
    merged = apply_header_batches(wh, CURRENT_TABLE, headers)
    rebuilt = rebuild_current_headers(wh, "order_headers_rebuilt", headers)
    return q.diff(merged, rebuilt)


def batch_load_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per batch: rows, repeats, new, changed and late orders, and line rows."""
    from pyspark.sql import Window

    headers = _headers(spark, sf_dir)
    lines = read_table(spark, sf_dir, "order_lines")
    per_batch = headers.groupBy(BATCH).agg(
        F.min("extracted_at").alias("extracted_at"),
        F.count(F.lit(1)).alias("header_rows"),
    )
    distinct_rows = headers.dropDuplicates().groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("distinct_rows")
    )
    images = headers.groupBy(HEADER_KEY, BATCH).agg(F.max("changed_at").alias("changed_at"))
    earlier = Window.partitionBy(HEADER_KEY).orderBy(BATCH).rowsBetween(
        Window.unboundedPreceding, -1
    )
    flagged = images.select(
        HEADER_KEY, BATCH,
        F.count(F.lit(1)).over(earlier).alias("earlier_images"),
        (F.col("changed_at") < F.max("changed_at").over(earlier)).alias("late"),
    )
    per_order = flagged.groupBy(BATCH).agg(
        F.count(F.when(F.col("earlier_images") == 0, 1)).alias("new_orders"),
        F.count(F.when(F.col("earlier_images") > 0, 1)).alias("changed_orders"),
        F.count(F.when(F.col("late"), 1)).alias("late_images"),
    )
    line_rows = lines.groupBy(BATCH).agg(F.count(F.lit(1)).alias("line_rows"))
    return (
        per_batch.join(distinct_rows, BATCH).join(per_order, BATCH)
        .join(line_rows, BATCH, "left")
        .select(
            BATCH, "extracted_at", "header_rows",
            (F.col("header_rows") - F.col("distinct_rows")).alias("repeated_rows"),
            "new_orders", "changed_orders", "late_images",
            F.coalesce(F.col("line_rows"), F.lit(0)).cast("bigint").alias("line_rows"),
        )
    )


# -- reference SQL (DuckDB dialect) ----------------------------------------------------

_LAST = "(SELECT max(batch_no) FROM order_headers)"
_HEADER_COLS = ("batch_no, extracted_at, order_no, account_no, order_date, status, currency, "
                "order_total, warehouse, ship_to_name, changed_at, changed_by")

# Current headers after every batch but the last, and the last batch without repeats.
BEFORE_LAST_SQL = f"""
SELECT DISTINCT h.* FROM order_headers h
JOIN (SELECT order_no, max(batch_no) AS top_batch FROM order_headers
      WHERE batch_no < {_LAST} GROUP BY order_no) m
  ON h.order_no = m.order_no AND h.batch_no = m.top_batch
"""
LAST_BATCH_SQL = f"SELECT DISTINCT * FROM order_headers WHERE batch_no = {_LAST}"

MERGE_UPDATE_COLUMNS_SQL = f"""
WITH t AS ({BEFORE_LAST_SQL}), s AS ({LAST_BATCH_SQL})
SELECT t.batch_no, t.extracted_at, t.order_no, t.account_no, t.order_date, s.status,
       t.currency, t.order_total, t.warehouse, t.ship_to_name, s.changed_at, s.changed_by
FROM t JOIN s ON t.order_no = s.order_no
UNION ALL SELECT t.* FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.order_no = t.order_no)
UNION ALL SELECT s.* FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.order_no = s.order_no)
"""

MERGE_PREDICATES_SQL = f"""
WITH t AS ({BEFORE_LAST_SQL}), s AS ({LAST_BATCH_SQL})
SELECT s.* FROM t JOIN s ON t.order_no = s.order_no AND s.changed_at > t.changed_at
UNION ALL SELECT t.* FROM t WHERE NOT EXISTS
  (SELECT 1 FROM s WHERE s.order_no = t.order_no AND s.changed_at > t.changed_at)
UNION ALL SELECT s.* FROM s WHERE NOT EXISTS
  (SELECT 1 FROM t WHERE t.order_no = s.order_no AND s.changed_at > t.changed_at)
"""

MERGE_APPEND_SQL = f"""
SELECT * FROM ({BEFORE_LAST_SQL})
UNION ALL SELECT * FROM order_headers WHERE batch_no = {_LAST}
"""

INSERT_APPEND_SQL = "SELECT * FROM order_headers"

ALTER_COLUMN_TYPE_SQL = f"""
SELECT batch_no, extracted_at, order_no, CAST(account_no AS VARCHAR) AS account_no, order_date,
       status, currency, order_total, warehouse, ship_to_name, changed_at, changed_by
FROM ({CURRENT_HEADERS_SQL})
"""

STRING_AFFIX_SQL = f"""
SELECT order_no, 'ACC-' || CAST(account_no AS VARCHAR) AS account_label
FROM ({CURRENT_HEADERS_SQL})
"""

TIMESTAMP_SHIFT_SQL = """
SELECT DISTINCT order_no, batch_no, changed_at, changed_at - INTERVAL 3 HOUR AS shifted_at
FROM order_headers
"""

_ACCEPTED = "('OPEN', 'PICK', 'SHIP', 'INVC', 'CANC')"

DATA_TEST_WHERE_SQL = f"""
WITH f AS (SELECT count(*) AS failures FROM ({CURRENT_HEADERS_SQL}) c
           WHERE currency = 'EUR' AND status NOT IN {_ACCEPTED})
SELECT failures, CASE WHEN failures > 0 THEN 1 END AS should_warn,
       CASE WHEN failures > 2 THEN 1 END AS should_error FROM f
"""

DATA_TEST_LIMIT_SQL = f"""
WITH f AS (SELECT least(10, count(*)) AS failures FROM ({CURRENT_HEADERS_SQL}) c
           WHERE status NOT IN {_ACCEPTED})
SELECT failures, CASE WHEN failures > 0 THEN 1 END AS should_warn,
       CASE WHEN failures > 2 THEN 1 END AS should_error FROM f
"""

DATA_TEST_FAIL_CALC_SQL = f"""
WITH f AS (SELECT CAST(sum(order_total) AS DECIMAL(23,2)) AS failures
           FROM ({CURRENT_HEADERS_SQL}) c WHERE order_total > 5000)
SELECT failures, CASE WHEN failures > 0 THEN 1 END AS should_warn,
       CASE WHEN failures > 1000000 THEN 1 END AS should_error FROM f
"""

ORDER_DATA_TESTS_SQL = f"""
WITH c AS ({CURRENT_HEADERS_SQL}),
f AS (
  SELECT 'unique_order_no' AS test_name,
         (SELECT count(*) FROM (SELECT order_no FROM c GROUP BY order_no HAVING count(*) > 1))
         AS failures
  UNION ALL SELECT 'not_null_account_no', (SELECT count(*) FROM c WHERE account_no IS NULL)
  UNION ALL SELECT 'accepted_status', (SELECT count(*) FROM c WHERE status NOT IN {_ACCEPTED})
  UNION ALL SELECT 'account_exists', (SELECT count(*) FROM c WHERE account_no IS NOT NULL
      AND account_no NOT IN (SELECT account_no FROM account_extracts))
  UNION ALL SELECT 'not_null_order_total', (SELECT count(*) FROM c WHERE order_total IS NULL))
SELECT test_name, failures, CASE WHEN failures > 0 THEN 1 END AS should_warn,
       CASE WHEN failures > 100 THEN 1 END AS should_error FROM f
"""

_A = f"SELECT order_no, account_no, status, order_total, changed_at FROM ({CURRENT_HEADERS_SQL})"
_B = "SELECT order_no, account_no, status, order_total, changed_at FROM header_mirror"

MIRROR_RECONCILE_SQL = f"""
SELECT (SELECT count(*) FROM ({_A})) - (SELECT count(*) FROM ({_B})) AS row_count_difference,
       (SELECT count(*) FROM (({_A}) EXCEPT ({_B})))
     + (SELECT count(*) FROM (({_B}) EXCEPT ({_A}))) AS num_mismatched
"""

MIRROR_RECONCILE_COLUMNS_SQL = f"""
WITH a AS (SELECT order_no, status FROM ({CURRENT_HEADERS_SQL})),
     b AS (SELECT order_no, status FROM header_mirror)
SELECT (SELECT count(*) FROM a) - (SELECT count(*) FROM b) AS row_count_difference,
       (SELECT count(*) FROM (SELECT * FROM a EXCEPT SELECT * FROM b))
     + (SELECT count(*) FROM (SELECT * FROM b EXCEPT SELECT * FROM a)) AS num_mismatched
"""

MIRROR_RECONCILE_MULTISET_SQL = f"""
SELECT (SELECT count(*) FROM ({_A})) - (SELECT count(*) FROM ({_B})) AS row_count_difference,
       (SELECT count(*) FROM (({_A}) EXCEPT ALL ({_B})))
     + (SELECT count(*) FROM (({_B}) EXCEPT ALL ({_A}))) AS num_mismatched
"""

MIRROR_MISMATCH_ROWS_SQL = f"""
SELECT 'a_only' AS side, * FROM (({_A}) EXCEPT ({_B}))
UNION ALL SELECT 'b_only' AS side, * FROM (({_B}) EXCEPT ({_A}))
"""

MERGE_VS_REBUILD_DIFF_SQL = f"""
SELECT CAST((SELECT count(*) FROM ({CURRENT_HEADERS_SQL})) - (SELECT count(*) FROM
       ({CURRENT_HEADERS_SQL})) AS BIGINT) AS row_count_difference,
       (SELECT count(*) FROM (({CURRENT_HEADERS_SQL}) EXCEPT ({CURRENT_HEADERS_SQL})))
       AS num_mismatched
"""

ACCOUNT_SUMMARY_SQL = f"""
SELECT account_no, count(*) AS orders,
       count(*) FILTER (WHERE upper(trim(status)) IN ('OPEN', 'PICK', 'SHIP')) AS open_orders,
       CAST(sum(order_total) AS DECIMAL(23,2)) AS total_amount,
       max(changed_at) AS last_changed_at
FROM ({CURRENT_HEADERS_SQL}) GROUP BY account_no
"""

OPEN_ORDERS_SQL = f"""
SELECT order_no, account_no, upper(trim(status)) AS status_code, order_total, changed_at
FROM ({CURRENT_HEADERS_SQL}) WHERE upper(trim(status)) IN ('OPEN', 'PICK', 'SHIP')
"""

BATCH_LOAD_AUDIT_SQL = """
WITH img AS (SELECT order_no, batch_no, max(changed_at) AS changed_at
             FROM order_headers GROUP BY order_no, batch_no),
flag AS (
  SELECT batch_no,
         count(*) OVER (PARTITION BY order_no ORDER BY batch_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier,
         changed_at < max(changed_at) OVER (PARTITION BY order_no ORDER BY batch_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late
  FROM img),
per AS (SELECT batch_no, count(*) FILTER (WHERE earlier = 0) AS new_orders,
               count(*) FILTER (WHERE earlier > 0) AS changed_orders,
               count(*) FILTER (WHERE late) AS late_images FROM flag GROUP BY batch_no),
b AS (SELECT batch_no, min(extracted_at) AS extracted_at, count(*) AS header_rows
      FROM order_headers GROUP BY batch_no),
d AS (SELECT batch_no, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM order_headers) GROUP BY batch_no),
l AS (SELECT batch_no, count(*) AS line_rows FROM order_lines GROUP BY batch_no)
SELECT b.batch_no, b.extracted_at, b.header_rows, b.header_rows - d.distinct_rows AS repeated_rows,
       per.new_orders, per.changed_orders, per.late_images, coalesce(l.line_rows, 0) AS line_rows
FROM b JOIN d USING (batch_no) JOIN per USING (batch_no) LEFT JOIN l USING (batch_no)
"""
