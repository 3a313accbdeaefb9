"""Session helpers: where jobs keep their tables, and reading the input tables."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    Jobs write their tables below ``spark.checkpoint.dir`` so that every executor, and a
    restarted driver, sees the same files. A machine-local folder would break on a cluster,
    so an unset setting is an error rather than a silent fallback.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def job_database(spark: SparkSession, job: str, location: str | None = None) -> tuple[str, str]:
    """A fresh database name and location for one run of ``job``.

    Each run gets its own database so that concurrent or repeated runs never see each other's
    staging tables. The tables stay in place after the run: results are lazy and are read
    after the job returns.
    """
    safe = re.sub(r"[^a-z0-9_]", "_", job.lower())
    name = f"ts_{safe}_{uuid.uuid4().hex[:10]}"
    base = (location or shared_root(spark)).rstrip("/")
    return name, f"{base}/tablesmith/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet input table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def job_warehouse(spark: SparkSession, job: str, location: str | None = None, hook=None):
    """A :class:`~tablesmith.warehouse.Warehouse` on a fresh database for one job run."""
    from tablesmith.warehouse import Warehouse

    name, loc = job_database(spark, job, location)
    return Warehouse(spark, name, loc, hook=hook)
