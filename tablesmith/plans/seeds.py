"""Seed jobs: reference CSV files delivered as text lines, loaded as typed tables.

Run 1 creates one table per seed from version 1. A re-delivered version 2 reloads into the
kept schema (header names must match, case aside, and every value must fit the kept type) or,
as a full refresh, replaces the table with freshly inferred types. A failed reload keeps the
old rows, because the new rows are only published once they have been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.plans.headers import current_headers
from tablesmith.session import job_warehouse, read_table
from tablesmith.sources import seed as sd
from tablesmith.warehouse import Warehouse

SITES = "warehouse_sites"


class SeedError(ValueError):
    """A seed cannot be loaded into the relation of its name."""


def load(wh: Warehouse, lines: DataFrame, name: str, version: int,
         columns: list[sd.SeedColumn], overrides: dict[str, str] | None = None) -> DataFrame:
    """Create or replace the seed table ``name`` from one file with the given columns."""
    if wh.kind(name) == "view":
        raise SeedError(f"{name} is a view; a seed needs a table of that name")
    raw = sd.file_rows(lines, name, version, columns)
    return wh.table(name, sd.typed(raw, columns, overrides))


def reload(wh: Warehouse, lines: DataFrame, name: str, version: int,
           columns: list[sd.SeedColumn]) -> bool:
    """Load a later version into the existing table, keeping its columns and types.

    Returns False, leaving the stored rows, when the header differs from the table's columns
    (case aside) or a value does not fit its column's kept type. The fit check is one
    aggregate over the file.
    """
    if wh.kind(name) != "table":
        raise SeedError(f"{name} is not a stored seed table")
    kept = wh.read(name).schema.fields
    if [c.name.lower() for c in columns] != [f.name.lower() for f in kept]:
        return False
    kept_cols = [sd.SeedColumn(c.position, f.name, f.dataType.simpleString())
                 for c, f in zip(columns, kept)]
    raw = sd.file_rows(lines, name, version, kept_cols)
    ok = raw.agg(F.bool_and(F.lit(True)).alias("__ts_any"), *[
        F.bool_and(sd.fits(F.col(f"`{c.name}`"), c.spark_type)).alias(f"__ts_{i}")
        for i, c in enumerate(kept_cols)
    ]).first()
    if any(v is False for v in ok[1:]):
        return False
    wh.table(name, sd.typed(raw, kept_cols))
    return True


def _plan(lines: DataFrame):
    header, cells = sd.parse_lines(lines)
    types = sd.infer_types(header, cells)
    return types, sd.column_plan(types)


def _line_counts(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") > 0).groupBy("seed_name", "version").agg(
        F.count(F.lit(1)).alias("row_count"))


def build_all(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Load each seed's first version, then reload every later one in order; a row per seed."""
    _, plan = _plan(lines)
    outcomes = {}
    for (name, version), cols in sorted(plan.items()):
        if name not in outcomes:
            load(wh, lines, name, version, cols)
            outcomes[name] = [name, version, "created", len(cols)]
        elif reload(wh, lines, name, version, cols):
            outcomes[name][1:3] = version, "reloaded"
        else:
            outcomes[name][2] = "reload_failed"
    outcomes = [*outcomes.values()]
    report = wh.spark.createDataFrame(
        outcomes, "seed_name string, loaded_version int, outcome string, column_count int")
    counts = _line_counts(lines).withColumnRenamed("version", "loaded_version")
    return report.join(counts, ["seed_name", "loaded_version"], "left").select(
        "seed_name", "loaded_version", "outcome",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        "column_count",
    )


def full_refresh_all(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Replace every re-delivered seed with each later version in order, types inferred again."""
    _, plan = _plan(lines)
    versions = {}
    for name, version in sorted(plan):
        versions.setdefault(name, []).append(version)
    done = []
    for name, all_versions in versions.items():
        if all_versions == [1]:
            continue
        for version in all_versions:
            load(wh, lines, name, version, plan[(name, version)])
        kinds = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in wh.read(name).schema.fields)
        done.append((name, all_versions[-1], kinds))
    report = wh.spark.createDataFrame(done, "seed_name string, version int, column_types string")
    return report.join(_line_counts(lines), ["seed_name", "version"], "left").select(
        "seed_name", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        "column_types")


# -- jobs ------------------------------------------------------------------------------


def _lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "seed_lines")


def seed_infer_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The inferred column types of every seed file."""
    header, cells = sd.parse_lines(_lines(spark, sf_dir))
    return sd.infer_types(header, cells)


def seed_column_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The warehouse sites seed with zip declared as text, keeping leading zeros."""
    lines = _lines(spark, sf_dir)
    wh = job_warehouse(spark, "seed_column_types")
    v1 = lines.where((F.col("seed_name") == SITES) & (F.col("version") == 1))
    _, plan = _plan(v1)
    return load(wh, lines, SITES, 1, plan[(SITES, 1)], overrides={"zip": "string"})


def seed_build_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every seed loaded, re-deliveries reloaded into the kept schema; one row per seed."""
    return build_all(job_warehouse(spark, "seed_build_all"), _lines(spark, sf_dir))


def seed_full_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every re-delivered seed replaced with freshly inferred types."""
    return full_refresh_all(job_warehouse(spark, "seed_full_refresh"), _lines(spark, sf_dir))


def first_sites(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """The first delivery of the warehouse sites, loaded as a table."""
    v1 = lines.where((F.col("seed_name") == SITES) & (F.col("version") == 1))
    _, plan = _plan(v1)
    return load(wh, lines, SITES, 1, plan[(SITES, 1)])


def warehouse_revenue_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders and revenue per warehouse, named from the sites seed; published."""
    lines = _lines(spark, sf_dir)
    wh = job_warehouse(spark, "warehouse_revenue_table")
    sites = first_sites(wh, lines)
    current = current_headers(read_table(spark, sf_dir, "order_headers"))
    per_wh = current.groupBy("warehouse").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").cast("decimal(23,2)").alias("revenue"),
    )
    names = sites.select(F.col("site").alias("warehouse"), "site_name")
    result = per_wh.join(names, "warehouse", "left").select(
        "warehouse", "site_name", "orders", "revenue")
    return wh.table("warehouse_revenue", result)


# -- reference SQL (DuckDB dialect) ----------------------------------------------------

# One CSV field: a quoted run with doubled inner quotes, or anything up to the next comma.
_FIELD = r'("(?:[^"]|"")*"|[^,]*)'
_SITE_COLUMNS = ["site", "zip", "site_name", "capacity", "opens", "last_audit"]


def _unquote(f: str) -> str:
    return (f"CASE WHEN {f} = '' THEN NULL WHEN {f} LIKE '\"%' "
            f"THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END")


_SITES_RAW = f"""
SELECT regexp_extract(line, '^{','.join([_FIELD] * len(_SITE_COLUMNS))}$',
                      {_SITE_COLUMNS!r}) AS f
FROM seed_lines WHERE seed_name = 'warehouse_sites' AND version = 1 AND line_no > 0
"""

# The warehouse sites file, version 1, typed with zip kept as text.
SITE_SEED_SQL = f"""
SELECT {_unquote('f.site')} AS site, {_unquote('f.zip')} AS zip,
       {_unquote('f.site_name')} AS site_name,
       CAST({_unquote('f.capacity')} AS INTEGER) AS capacity, {_unquote('f.opens')} AS opens,
       CAST({_unquote('f.last_audit')} AS TIMESTAMP) AS last_audit
FROM ({_SITES_RAW})
"""

WAREHOUSE_REVENUE_SQL = f"""
WITH cur AS (SELECT DISTINCT h.* FROM order_headers h
             JOIN (SELECT order_no, max(batch_no) AS b FROM order_headers GROUP BY order_no) m
               ON h.order_no = m.order_no AND h.batch_no = m.b),
sites AS ({SITE_SEED_SQL})
SELECT c.warehouse, s.site_name, count(*) AS orders,
       CAST(sum(c.order_total) AS DECIMAL(23,2)) AS revenue
FROM cur c LEFT JOIN sites s ON s.site = c.warehouse
GROUP BY c.warehouse, s.site_name
"""
