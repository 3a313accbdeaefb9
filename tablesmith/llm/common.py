"""Pieces the text operators share: staging in the cluster's shared folder, words, id bytes."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.session import shared_root

#: White space between words, as a regular expression class.
SPACE = r"[\x20\x09-\x0D]"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path, not yet in use, below the folder that driver and executors share."""
    return f"{shared_root(spark)}/tablesmith/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written to the shared folder and read back.

    Later steps read the files, so a lost executor costs a few reads instead of the whole
    computation, and a result used twice is not computed twice.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str) -> Column:
    """The text column by its exact name, with NULL as the empty text."""
    return F.coalesce(F.col(f"`{column}`"), F.lit(""))
