"""Tables that grow load by load, each with a column profile that is kept up to date.

A load writes its rows as a new part of the table and the table's new profile as a part of
``column_profiles``, and publishes both by one change. The profile is the last one with the new rows
added, so no load reads old rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.profile import added, sketched
from tablesmith.parts import PART, PartedTables
from tablesmith.plans.headers import BATCH, batch_numbers
from tablesmith.session import job_warehouse, read_table
from tablesmith.warehouse import Warehouse, decode_applied, encode_applied

PROFILES = "column_profiles"


def load_with_profiles(wh: Warehouse, inputs: dict[str, DataFrame], last_change: str = "extracted_at") -> PartedTables:
    """Appends every batch not loaded yet of ``inputs`` to the tables they are named for.

    A batch's rows for all tables, and the tables' profiles after it, are published together.
    """
    tables = PartedTables(wh, PROFILES, *inputs)
    batches = {name: set(batch_numbers(df)) for name, df in inputs.items()}
    loaded = decode_applied(tables.notes.get("loaded"))
    for b in sorted(set().union(*batches.values()) - loaded):
        changes, profiles, held = {}, [], []
        last = dict(tables.notes.get("profiled", {}))
        for name in (n for n in inputs if b in batches[n]):
            rows = inputs[name].where(F.col(BATCH) == b).persist(StorageLevel.MEMORY_AND_DISK)
            held.append(rows)
            changes[name] = (rows.withColumn(PART, F.lit(str(b))), [])
            profile = sketched(rows, last_change)
            if name in last:
                stored = tables.read(PROFILES, [str(last[name])]).where(F.col("table_name") == name)
                profile = added(stored.select(profile.columns), profile)
            profiles.append(profile.select(F.lit(name).alias("table_name"), F.lit(b).alias(BATCH), *profile.columns))
            last[name] = b
        profile = profiles[0]
        for other in profiles[1:]:
            profile = profile.unionByName(other)
        changes[PROFILES] = (profile.withColumn(PART, F.lit(str(b))), [])
        loaded.add(b)
        tables.publish(changes, {"loaded": encode_applied(loaded), "profiled": last})
        for rows in held:
            rows.unpersist()
    return tables


def growing_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column profiles of order headers and lines as each batch left them."""
    wh = job_warehouse(spark, "growing_table_profile")
    tables = load_with_profiles(wh, {n: read_table(spark, data_dir, n) for n in ("order_headers", "order_lines")})
    return tables.read(PROFILES).select(
        "table_name", BATCH, "column_name", "column_index", "row_count", "null_count",
        F.hll_sketch_estimate("sketch").cast("double").alias("distinct_estimate"), "last_change",
    )
