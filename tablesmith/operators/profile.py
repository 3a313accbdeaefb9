"""Column profiles that add up: the profile of old and new rows follows from the profiles of each.

Counts are exact. Distinct values are estimated from HyperLogLog sketches, which merge without the
rows they were made of. So a growing table's profile needs only its new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Binary logarithm of a sketch's size in bytes. At 14 the standard error is about 0.8%.
SKETCH_BITS = 14


def sketched(df: DataFrame, last_change: str) -> DataFrame:
    """One row per column of ``df``: its position from 1, counts, and a sketch of its distinct values.

    ``last_change`` names the column whose highest value says how fresh the rows are. Text counts as
    it is: case and blanks make different values, and the empty text is one too.
    """
    # The mark before each value is there because sketches pass over empty texts.
    value = lambda c: F.concat(F.lit("="), F.col(f"`{c}`").cast("string"))
    columns = [
        F.struct(
            F.lit(c).alias("column_name"), F.lit(i).alias("column_index"), F.count("*").alias("row_count"),
            (F.count("*") - F.count(F.col(f"`{c}`"))).alias("null_count"),
            F.hll_sketch_agg(value(c), SKETCH_BITS).alias("sketch"), F.max(f"`{last_change}`").alias("last_change"),
        )
        for i, c in enumerate(df.columns, 1)
    ]
    return df.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def added(before: DataFrame, new: DataFrame) -> DataFrame:
    """The profile of the rows of both profiles. Columns that only one of them has count as they are."""
    return before.unionByName(new).groupBy("column_name").agg(
        F.max("column_index").alias("column_index"), F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"), F.hll_union_agg("sketch").alias("sketch"),
        F.max("last_change").alias("last_change"),
    )
