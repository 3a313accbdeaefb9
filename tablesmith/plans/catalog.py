"""Catalog documentation, catalog tests and column profiles.

The system catalog of the source system arrives as two tables, ``sys_tables`` and
``sys_columns``. The report joins them into one documented row per column; the tests check
that they agree with each other. The library's own databases are reported from the relations
stored in them. Profiles scan stored tables: one aggregate per table gives
the row count and every column's NULL count (and, approximately, its distinct count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators import quality as q
from tablesmith.operators import snapshot as scd
from tablesmith.plans import accounts, headers, seeds
from tablesmith.session import job_warehouse, read_table
from tablesmith.sources import seed as sd
from tablesmith.warehouse import BACKUP_SUFFIX, STAGE_SUFFIX, Warehouse

TABLE_KEY = ["table_schema", "table_name"]
PROFILED = ["order_headers", "order_lines", "account_extracts", "header_mirror", "seed_lines",
            "sys_tables", "sys_columns"]
# Relative standard error of the distinct-count sketch; 1.5 percent keeps the estimate
# well inside five percent of the exact count.
DISTINCT_RSD = 0.015


def catalog_report(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """One documented row per column of every table and view, in catalog order."""
    kind = (F.when(F.col("table_type").contains("TABLE"), F.lit("table"))
            .when(F.col("table_type") == "VIEW", F.lit("view")))
    t = tables.select(
        *TABLE_KEY, kind.alias("kind"), F.col("table_text").alias("table_comment"),
        "table_owner", "column_count", "system_table_name", "file_type", "last_altered",
    ).where(F.col("kind").isNotNull())
    c = columns.select(*TABLE_KEY, "column_name", "ordinal_position", "data_type",
                       "system_column_name")
    return (
        t.join(c, TABLE_KEY, "inner")
        .select(
            F.trim("table_schema").alias("table_schema"),
            F.trim("table_name").alias("table_name"),
            F.col("kind").alias("table_type"),
            "table_comment", "table_owner", "column_count", "system_table_name", "file_type",
            "last_altered",
            F.lower(F.trim("column_name")).alias("column_name"),
            F.col("ordinal_position").alias("column_index"),
            F.col("data_type").alias("column_type"),
            F.lit(None).cast("string").alias("column_comment"),
            F.trim("system_column_name").alias("system_column_name"),
        )
        .orderBy("table_schema", "table_name", "column_index")
    )


def warehouse_report(wh: Warehouse) -> DataFrame:
    """One row per column of every relation in the warehouse's database, with its descriptions.

    Names, types and descriptions come from the catalog; one count per relation reads data.
    Staging and backup tables, and the storage partition of histories, are left out.
    """
    names = [t.name for t in wh.spark.catalog.listTables(wh.database) if not t.isTemporary]
    report = None
    for name in sorted(n for n in names if not n.endswith((STAGE_SUFFIX, BACKUP_SUFFIX))):
        rows = wh.read_history(name)
        comment, comments = wh.descriptions(name)
        columns = F.array(*[
            F.struct(
                F.lit(f.name.lower()).alias("column_name"), F.lit(i).alias("column_index"),
                F.lit(f.dataType.simpleString()).alias("column_type"),
                F.lit(comments.get(f.name.lower())).cast("string").alias("column_comment"),
            )
            for i, f in enumerate(rows.schema.fields, 1)
        ])
        part = rows.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(wh.kind(name)).alias("table_type"),
            F.lit(comment).cast("string").alias("table_comment"),
            F.lit(len(rows.columns)).alias("column_count"), "row_count", F.inline(columns),
        )
        report = part if report is None else report.union(part)
    if report is None:
        raise ValueError(f"database {wh.database} has no relations")
    return report.orderBy("table_name", "column_index")


def catalog_tests(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Column counts, orphan columns, dense positions and unique names; one row per test."""
    per_table = columns.groupBy(*TABLE_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ordinal_position").alias("lo"),
        F.max("ordinal_position").alias("hi"),
        F.count_distinct("ordinal_position").alias("nd"),
    )
    tests = {
        "column_count_matches": lambda _: tables.join(per_table, TABLE_KEY, "left").where(
            F.col("column_count") != F.coalesce(F.col("n"), F.lit(0))),
        "orphan_columns": lambda _: columns.join(tables.select(*TABLE_KEY), TABLE_KEY,
                                                 "left_anti"),
        "dense_positions": lambda _: per_table.where(
            (F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("nd") != F.col("n"))),
        "unique_column_name": lambda _: columns.groupBy(*TABLE_KEY, "column_name").count()
        .where(F.col("count") > 1),
    }
    return q.run_tests(columns, tests, warn_if="> 0", error_if="> 10")


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: position, type, row count and NULL count.

    One aggregate pass over the table; the per-column results are unpivoted from that one
    row, so the table is read once however many columns it has.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__ts_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count(F.when(F.col(f"`{f.name}`").isNull(), 1)).alias(f"__ts_n{i}"))
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("column_index"),
            F.lit(f.dataType.simpleString()).alias("column_type"),
            F.col(f"__ts_n{i}").cast("bigint").alias("null_count"),
        )
        for i, f in enumerate(fields)
    ]
    return df.agg(*aggs).select(
        F.lit(table_name).alias("table_name"),
        F.explode(F.array(*entries)).alias("e"), F.col("__ts_rows").alias("row_count"),
    ).select("table_name", "e.column_name", "e.column_index", "e.column_type",
             F.col("row_count").cast("bigint").alias("row_count"), "e.null_count")


def profile_distinct(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: row count, NULL count and an estimated number of distinct values.

    Each row is unpivoted into (column position, 64-bit hash of the value) and one
    HyperLogLog aggregate runs grouped by position. The partial aggregate combines map-side,
    so the shuffle carries one sketch per column and partition; one sketch expression keeps
    code generation small however many columns the table has. Hashing each value in its
    own type keeps comparisons exact (case and blanks count).
    """
    fields = df.schema.fields
    cells = F.array(*[
        F.struct(F.lit(i + 1).alias("i"),
                 F.when(F.col(f"`{f.name}`").isNotNull(), F.xxhash64(F.col(f"`{f.name}`")))
                 .alias("h"))
        for i, f in enumerate(fields)
    ])
    names = F.create_map(*[x for i, f in enumerate(fields) for x in (F.lit(i + 1), F.lit(f.name))])
    per_column = (
        df.select(F.explode(cells).alias("c"))
        .groupBy(F.col("c.i").alias("column_index"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count("c.h").alias("__ts_values"),
            F.approx_count_distinct("c.h", DISTINCT_RSD).alias("__ts_distinct"),
        )
    )
    return per_column.select(
        F.lit(table_name).alias("table_name"),
        names[F.col("column_index")].alias("column_name"),
        "column_index",
        F.col("row_count").cast("bigint").alias("row_count"),
        (F.col("row_count") - F.col("__ts_values")).cast("bigint").alias("null_count"),
        F.col("__ts_distinct").cast("double").alias("distinct_estimate"),
    )


def profile_tables(frames: dict[str, DataFrame], distinct: bool = False) -> DataFrame:
    out = None
    for name, df in frames.items():
        p = profile_distinct(df, name) if distinct else profile(df, name)
        out = p if out is None else out.unionByName(p)
    return out.orderBy("table_name", "column_index")


# -- jobs ------------------------------------------------------------------------------


def catalog_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every column of every table and view, documented from the system catalog."""
    return catalog_report(read_table(spark, sf_dir, "sys_tables"),
                          read_table(spark, sf_dir, "sys_columns"))


def catalog_consistency_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tests that the two catalog tables agree."""
    return catalog_tests(read_table(spark, sf_dir, "sys_tables"),
                         read_table(spark, sf_dir, "sys_columns"))


def table_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row and NULL counts of every column of the stored input tables."""
    return profile_tables({n: read_table(spark, sf_dir, n) for n in PROFILED})


def table_profile_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row and NULL counts plus an estimated distinct count per column."""
    return profile_tables({n: read_table(spark, sf_dir, n) for n in PROFILED}, distinct=True)


# -- reference SQL (DuckDB dialect) ----------------------------------------------------

CATALOG_REPORT_SQL = """
SELECT trim(t.table_schema) AS table_schema, trim(t.table_name) AS table_name,
       CASE WHEN t.table_type LIKE '%TABLE%' THEN 'table' ELSE 'view' END AS table_type,
       t.table_text AS table_comment, t.table_owner, t.column_count, t.system_table_name,
       t.file_type, t.last_altered, lower(trim(c.column_name)) AS column_name,
       c.ordinal_position AS column_index, c.data_type AS column_type,
       CAST(NULL AS VARCHAR) AS column_comment, trim(c.system_column_name) AS system_column_name
FROM sys_tables t JOIN sys_columns c
  ON t.table_schema = c.table_schema AND t.table_name = c.table_name
WHERE t.table_type LIKE '%TABLE%' OR t.table_type = 'VIEW'
"""

CATALOG_TESTS_SQL = """
WITH n AS (SELECT table_schema, table_name, count(*) AS n, min(ordinal_position) AS lo,
                  max(ordinal_position) AS hi, count(DISTINCT ordinal_position) AS nd
           FROM sys_columns GROUP BY table_schema, table_name),
f AS (
  SELECT 'column_count_matches' AS test_name, (SELECT count(*) FROM sys_tables t LEFT JOIN n
      USING (table_schema, table_name) WHERE t.column_count <> coalesce(n.n, 0)) AS failures
  UNION ALL SELECT 'orphan_columns', (SELECT count(*) FROM sys_columns c WHERE NOT EXISTS
      (SELECT 1 FROM sys_tables t WHERE t.table_schema = c.table_schema
       AND t.table_name = c.table_name))
  UNION ALL SELECT 'dense_positions', (SELECT count(*) FROM n WHERE lo <> 1 OR hi <> n OR nd <> n)
  UNION ALL SELECT 'unique_column_name', (SELECT count(*) FROM (SELECT 1 FROM sys_columns
      GROUP BY table_schema, table_name, column_name HAVING count(*) > 1)))
SELECT test_name, failures, CASE WHEN failures > 0 THEN 1 END AS should_warn,
       CASE WHEN failures > 10 THEN 1 END AS should_error FROM f
"""


def _profile_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, n.column_name, c.ordinal_position AS column_index,
       CASE lower(c.data_type) WHEN 'integer' THEN 'int' WHEN 'varchar' THEN 'string'
            WHEN 'timestamp' THEN 'timestamp_ntz' ELSE lower(c.data_type) END AS column_type,
       (SELECT count(*) FROM {table}) AS row_count, n.null_count
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {table})
      ON COLUMNS(*) INTO NAME column_name VALUE null_count) n
JOIN information_schema.columns c ON c.table_name = '{table}' AND c.column_name = n.column_name
"""


# Row and NULL counts per column of each profiled table, from DuckDB's own catalog.
TABLE_PROFILE_SQL = " UNION ALL ".join(_profile_sql(t) for t in PROFILED)


def warehouse_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The catalog of a database after merges, history runs, a seed load and a view, all run again."""
    wh = job_warehouse(spark, "warehouse_catalog")
    orders, extracts = read_table(spark, sf_dir, "order_headers"), read_table(spark, sf_dir, "account_extracts")
    current, history, seed, view = "current_headers", accounts.HISTORY_TABLE, "sales_regions", "open_orders"
    lines = read_table(spark, sf_dir, "seed_lines").where(F.col("seed_name") == seed)
    plan = sd.column_plan(sd.infer_types(*sd.parse_lines(lines)))
    first = min(plan)
    columns = {
        current: orders.columns,
        history: [*extracts.columns, *scd.SCD_COLUMNS],
        seed: [c.name for c in plan[first]],
        view: orders.columns,
    }
    for name, names in columns.items():
        wh.describe(name, f"It's {name}", {c: f"{name}'s {c.lower()}" for c in names})

    headers.apply_header_batches(wh, current, orders)
    accounts.build_history(wh, history, extracts, accounts.CHECK)
    seeds.load(wh, lines, seed, first[1], plan[first])
    seeds.reload(wh, lines, seed, first[1], plan[first])
    for _ in range(2):
        wh.view(view, f"SELECT * FROM {wh.qualified(current)} WHERE status = 'OPEN'")
    return warehouse_report(wh)
