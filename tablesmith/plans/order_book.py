"""How the book of open orders developed from batch to batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.plans.headers import BATCH, HEADER_KEY, OPEN_STATUS, batch_numbers, status_code
from tablesmith.session import job_warehouse, read_table


def order_book(headers: DataFrame) -> DataFrame:
    """Per batch and warehouse: orders open after it, their value and oldest date, and how many came and went.

    An image of an order holds until the order's next one. Images that hold for the same span of batches
    are summed up before they are dealt to the batches, so what is dealt doesn't grow with the orders.
    """
    batches = F.array(*[F.lit(b) for b in batch_numbers(headers)])
    # Dealt by order once, for both the removal of repeats and the window.
    images = headers.select(
        HEADER_KEY, BATCH, "warehouse", "order_date", "order_total",
        F.coalesce(status_code().isin(OPEN_STATUS), F.lit(False)).alias("open"),
    ).repartition(HEADER_KEY).dropDuplicates([HEADER_KEY, BATCH])
    of_order = Window.partitionBy(HEADER_KEY).orderBy(BATCH)
    images = images.select(
        "*", F.lead(BATCH).over(of_order).alias("until"), F.lag("warehouse").over(of_order).alias("from_warehouse"),
        F.coalesce(F.lag("open").over(of_order), F.lit(False)).alias("was_open"),
    )
    stays = F.col("open") & F.col("was_open") & F.col("warehouse").eqNullSafe(F.col("from_warehouse"))
    none = F.lit(0).cast("long")
    counted = images.groupBy(BATCH, "until", "warehouse", "from_warehouse", "open", "was_open", stays.alias("stays")).agg(
        F.count("*").alias("n"), F.sum("order_total").alias("value"), F.min("order_date").alias("oldest"))

    held = F.filter(batches, lambda b: (b >= F.col(BATCH)) & (F.col("until").isNull() | (b < F.col("until"))))
    entry = lambda batch, warehouse, n, value, oldest, came, went: F.struct(
        batch.alias(BATCH), F.col(warehouse).alias("warehouse"), n.alias("n"), value.alias("value"),
        oldest.alias("oldest"), came.alias("came"), went.alias("went"))
    no_value, no_date = F.lit(None).cast(counted.schema["value"].dataType), F.lit(None).cast("date")
    n = F.col("n")
    entries = F.concat(
        F.when(F.col("open"), F.transform(held, lambda b: entry(
            b, "warehouse", n, F.col("value"), F.col("oldest"),
            F.when((b == F.col(BATCH)) & ~F.col("stays"), n).otherwise(none), none))).otherwise(F.array()),
        F.when(F.col("was_open") & ~F.col("stays"), F.array(entry(
            F.col(BATCH), "from_warehouse", none, no_value, no_date, none, n))).otherwise(F.array()),
    )
    return counted.select(F.inline(entries)).groupBy(BATCH, "warehouse").agg(
        F.sum("n").alias("open_orders"), F.sum("value").cast("decimal(23,2)").alias("open_value"),
        F.min("oldest").alias("oldest_order_date"), F.sum("came").alias("orders_in"), F.sum("went").alias("orders_out"),
    )


def order_book_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order book after every batch, published as a table."""
    wh = job_warehouse(spark, "order_book_history")
    return wh.table("order_book_history", order_book(read_table(spark, data_dir, "order_headers")))


# Every book in full, compared with the one before it.
ORDER_BOOK_SQL = """
WITH b AS (SELECT batch_no, lag(batch_no) OVER (ORDER BY batch_no) AS before FROM (SELECT DISTINCT batch_no FROM order_headers)),
books AS (
  SELECT b.batch_no, h.order_no, h.warehouse, h.order_date, h.order_total, upper(trim(h.status)) IN ('OPEN', 'PICK', 'SHIP') AS open
  FROM b JOIN (SELECT DISTINCT * FROM order_headers) h ON h.batch_no <= b.batch_no
  QUALIFY h.batch_no = max(h.batch_no) OVER (PARTITION BY b.batch_no, h.order_no)
),
o AS (SELECT * FROM books WHERE open),
prev AS (SELECT b.batch_no, o.order_no, o.warehouse FROM o JOIN b ON o.batch_no = b.before),
both_books AS (
  SELECT coalesce(o.batch_no, p.batch_no) AS batch_no, coalesce(o.warehouse, p.warehouse) AS warehouse,
         o.order_no AS now, p.order_no AS earlier, o.order_total, o.order_date
  FROM o FULL JOIN prev p ON o.batch_no = p.batch_no AND o.order_no = p.order_no AND o.warehouse IS NOT DISTINCT FROM p.warehouse
)
SELECT batch_no, warehouse, count(now) AS open_orders, CAST(sum(order_total) AS DECIMAL(23,2)) AS open_value,
       min(order_date) AS oldest_order_date, count(*) FILTER (earlier IS NULL) AS orders_in, count(*) FILTER (now IS NULL) AS orders_out
FROM both_books GROUP BY batch_no, warehouse
"""
