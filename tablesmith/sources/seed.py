"""Seed files: CSV reference data loaded as typed tables.

A seed arrives as text lines (``seed_lines``: one row per physical line, line 0 the header)
or as CSV files. Parsing runs on the executors with Spark's CSV parser (``from_csv``), type
inference is one aggregate over all cells of all files, and only the inferred column types
(one small row per file and column) reach the driver, to build the casts.

Inference takes, per column, the first kind that every non-NULL value matches: boolean
(``true``/``false``), number, date (``yyyy-MM-dd``), timestamp (``yyyy-MM-dd HH:mm:ss`` with an
optional fraction), time (``HH:mm:ss``), else text. A column without values is text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Value forms, anchored, in the order kinds are tried.
BOOLEAN_FORM = r"^(true|false)$"
NUMBER_FORM = r"^-?[0-9]+(\.[0-9]+)?$"
DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
TIME_FORM = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"
KINDS = ["boolean", "number", "date", "timestamp", "time", "text"]
# Text columns get at least this many bytes, and this many when they hold no values.
MIN_TEXT_BYTES = 16
EMPTY_TEXT_BYTES = 64

CSV_OPTIONS = {
    "sep": ",", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

FILE = ["seed_name", "version"]


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split seed lines into ``(header, cells)``.

    ``header``: ``seed_name, version, column_position (1-based), column_name``.
    ``cells``: ``seed_name, version, line_no, column_position, value`` for data lines, only
    positions the header names. The parse schema is as wide as the widest header, found
    by one aggregate.
    """
    width = lines.where(F.col("line_no") == 0).agg(
        F.max(F.size(F.split(F.col("line"), ",", -1)))
    ).first()[0] or 1
    schema = ", ".join(f"c{i} string" for i in range(width))
    parsed = lines.select(
        *FILE, "line_no",
        F.from_csv(F.col("line"), schema, CSV_OPTIONS).alias("f"),
    )
    cells = parsed.select(
        *FILE, "line_no",
        F.posexplode(F.array(*[F.col(f"f.c{i}") for i in range(width)])).alias("pos", "value"),
    ).withColumn("column_position", F.col("pos") + 1).drop("pos")
    header = cells.where((F.col("line_no") == 0) & F.col("value").isNotNull()).select(
        *FILE, "column_position", F.col("value").alias("column_name"))
    data = cells.where(F.col("line_no") > 0).join(header.select(*FILE, "column_position"),
                                                   [*FILE, "column_position"], "left_semi")
    return header, data


def _all(cond: Column) -> Column:
    # NULL values do not vote; a column without values gives NULL (no kind matched).
    return F.bool_and(F.when(F.col("value").isNotNull(), cond))


def infer_types(header: DataFrame, cells: DataFrame) -> DataFrame:
    """Column types of every file: one row per file and header column.

    Columns: ``seed_name, version, column_position, column_name, kind, spark_type,
    char_length``. One aggregate over the cells grouped by file and position.
    """
    v = F.col("value")
    stats = cells.groupBy(*FILE, "column_position").agg(
        F.count(v).alias("n_values"),
        _all(v.rlike(BOOLEAN_FORM)).alias("is_boolean"),
        _all(v.rlike(NUMBER_FORM)).alias("is_number"),
        _all(v.rlike(DATE_FORM) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()).alias("is_date"),
        _all(v.rlike(TIMESTAMP_FORM) & v.try_cast("timestamp_ntz").isNotNull()).alias("is_timestamp"),
        _all(v.rlike(TIME_FORM)).alias("is_time"),
        F.bool_or(v.contains(".")).alias("has_point"),
        _all(v.try_cast("int").isNotNull()).alias("fits_int"),
        _all(v.try_cast("bigint").isNotNull()).alias("fits_bigint"),
        F.max(F.octet_length(v)).alias("max_bytes"),
    )
    j = header.join(stats, [*FILE, "column_position"], "left")
    has = F.coalesce(F.col("n_values"), F.lit(0)) > 0
    kind = (
        F.when(has & F.col("is_boolean"), "boolean")
        .when(has & F.col("is_number"), "number")
        .when(has & F.col("is_date"), "date")
        .when(has & F.col("is_timestamp"), "timestamp")
        .when(has & F.col("is_time"), "time")
        .otherwise("text")
    )
    j = j.withColumn("kind", kind)
    spark_type = (
        F.when(F.col("kind") == "boolean", "boolean")
        .when((F.col("kind") == "number") & F.col("has_point"), "double")
        .when((F.col("kind") == "number") & F.col("fits_int"), "int")
        .when((F.col("kind") == "number") & F.col("fits_bigint"), "bigint")
        .when(F.col("kind") == "number", "decimal(38,0)")
        .when(F.col("kind") == "date", "date")
        .when(F.col("kind") == "timestamp", "timestamp_ntz")
        .otherwise("string")
    )
    char_length = F.when(
        F.col("kind") == "text",
        F.when(has, F.greatest(F.lit(MIN_TEXT_BYTES), F.col("max_bytes")))
        .otherwise(F.lit(EMPTY_TEXT_BYTES)),
    ).cast("int")
    return j.select(*FILE, "column_position", "column_name", "kind",
                    spark_type.alias("spark_type"), char_length.alias("char_length"))


@dataclass(frozen=True)
class SeedColumn:
    position: int
    name: str
    spark_type: str


def column_plan(types: DataFrame) -> dict[tuple[str, int], list[SeedColumn]]:
    """The inferred columns of every file, gathered on the driver (metadata only)."""
    out: dict[tuple[str, int], list[SeedColumn]] = {}
    for r in types.orderBy(*FILE, "column_position").collect():
        out.setdefault((r["seed_name"], r["version"]), []).append(
            SeedColumn(r["column_position"], r["column_name"], r["spark_type"]))
    return out


def convert(value: Column, spark_type: str) -> Column:
    """A raw CSV value as ``spark_type`` (the forms inference accepted)."""
    if spark_type == "date":
        return F.to_date(value, "yyyy-MM-dd")
    return value.cast(spark_type)


def fits(value: Column, spark_type: str) -> Column:
    """True when a raw value converts to ``spark_type`` without loss (NULL always fits)."""
    checks = {
        "boolean": value.rlike(BOOLEAN_FORM),
        "int": value.rlike(r"^-?[0-9]+$") & value.try_cast("int").isNotNull(),
        "bigint": value.rlike(r"^-?[0-9]+$") & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(NUMBER_FORM),
        "date": value.rlike(DATE_FORM) & F.try_to_date(value, "yyyy-MM-dd").isNotNull(),
        "timestamp_ntz": value.rlike(TIMESTAMP_FORM) & value.try_cast("timestamp_ntz").isNotNull(),
    }
    if spark_type.startswith("decimal"):
        c = value.rlike(NUMBER_FORM) & value.try_cast(spark_type).isNotNull()
    else:
        c = checks.get(spark_type, F.lit(True))
    return value.isNull() | c


def file_rows(lines: DataFrame, seed_name: str, version: int, columns: list[SeedColumn],
              width: int | None = None) -> DataFrame:
    """The data rows of one file with raw string columns named by its header."""
    n = width or max(c.position for c in columns)
    schema = ", ".join(f"c{i} string" for i in range(max(n, 1)))
    f = lines.where((F.col("seed_name") == seed_name) & (F.col("version") == version)
                    & (F.col("line_no") > 0))
    parsed = f.select(F.from_csv(F.col("line"), schema, CSV_OPTIONS).alias("f"))
    return parsed.select(*[F.col(f"f.c{c.position - 1}").alias(c.name) for c in columns])


def typed(raw: DataFrame, columns: list[SeedColumn], overrides: dict[str, str] | None = None
          ) -> DataFrame:
    """Raw string columns converted to their seed types; ``overrides`` win by name."""
    ov = {k.lower(): v for k, v in (overrides or {}).items()}
    return raw.select(*[
        convert(F.col(f"`{c.name}`"), ov.get(c.name.lower(), c.spark_type)).alias(c.name)
        for c in columns
    ])


def read_csv(spark, path: str, column_types: dict[str, str] | None = None) -> tuple[DataFrame, list[SeedColumn]]:
    """Read CSV files with a header as a typed DataFrame, inferring types as for seed lines."""
    raw = spark.read.options(**CSV_OPTIONS).option("header", "true").csv(path)
    names = raw.columns
    cells = raw.select(F.posexplode(F.array(*[F.col(f"`{c}`") for c in names]))
                       .alias("pos", "value")).select(
        F.lit("file").alias("seed_name"), F.lit(1).alias("version"), F.lit(1).alias("line_no"),
        (F.col("pos") + 1).alias("column_position"), "value")
    header = spark.createDataFrame(
        [("file", 1, i + 1, n) for i, n in enumerate(names)],
        "seed_name string, version int, column_position int, column_name string")
    columns = column_plan(infer_types(header, cells))[("file", 1)]
    return typed(raw, columns, column_types), columns
