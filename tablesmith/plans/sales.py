"""The sales fact table: order lines with what reports need to know of order, site and account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.plans import accounts as A
from tablesmith.plans import headers as H
from tablesmith.plans import lines as L
from tablesmith.plans import seeds as D
from tablesmith.session import job_warehouse, read_table


def sales_facts(lines: DataFrame, orders: DataFrame, history: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per line, with its order, the order's site, and the account's tier on the order date.

    Lines without an order stay, their order columns NULL. Amounts are computed exactly in
    hundredths and rounded once, halves away from zero; a missing discount counts as none.
    """
    hundredths = F.col("qty") * F.col("unit_price") * (F.lit(100) - F.coalesce("discount_pct", F.lit(0).cast("decimal(5,2)")))
    net = (F.round(hundredths, 0) / F.lit(100)).cast("decimal(23,2)")
    tiered = A.tier_as_of(orders, history, "status", "warehouse").drop("scd_id")
    names = sites.select(F.col("site").alias("warehouse"), "site_name")
    # Sites are joined to orders, which are fewer than lines.
    return lines.join(tiered.join(names, "warehouse", "left"), L.ORDER_KEY, "left").select(
        "order_no", "line_no", "item_code", "line_status", "order_date", "status", "account_no", "tier",
        "warehouse", "site_name", "qty", net.alias("net_amount"),
    )


def sales_fact_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The facts of all current order lines, published as a table."""
    wh = job_warehouse(spark, "sales_fact_table")
    history = A.build_history(wh, A.HISTORY_TABLE, read_table(spark, sf_dir, "account_extracts"), A.TIMESTAMP)
    lines = L.current_lines(read_table(spark, sf_dir, "order_lines")).distinct()
    orders = H.current_headers(read_table(spark, sf_dir, "order_headers"))
    sites = D.first_sites(wh, read_table(spark, sf_dir, "seed_lines"))
    return wh.table("sales_facts", sales_facts(lines, orders, history, sites))


SALES_FACTS_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM ({L.CURRENT_LINES_SQL})),
c AS (SELECT DISTINCT * FROM ({H.CURRENT_HEADERS_SQL})),
t AS ({A.TIER_AS_OF_SQL}),
s AS ({D.SITE_SEED_SQL})
SELECT l.order_no, l.line_no, l.item_code, l.line_status, c.order_date, c.status, c.account_no, t.tier,
       c.warehouse, s.site_name, l.qty,
       CAST(round(l.qty * l.unit_price * (100 - coalesce(l.discount_pct, 0)), 0) / 100 AS DECIMAL(23,2)) AS net_amount
FROM l LEFT JOIN c ON c.order_no = l.order_no
LEFT JOIN t ON t.order_no = l.order_no
LEFT JOIN s ON s.site = c.warehouse
"""
