"""Reduce a feed of row images to the current image of each key.

Extract feeds deliver the full image of a changed entity in every batch. The current state is
the image from the highest batch holding the key. Both reductions are a hash aggregate with a
map-side partial step, so a key that repeats in every batch costs one small partial row per
input partition, never one task holding all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.operators.incremental import GROWING_JOIN, as_key


def latest_row(df: DataFrame, key: str | Sequence[str], order_by: str) -> DataFrame:
    """One row per key: the row with the highest ``order_by``.

    Rows that tie on ``(key, order_by)`` must be identical copies (as in an extract that
    repeats rows), and one of them is returned. ``max_by`` over the whole row keeps it to a
    single shuffle with partial aggregation.
    """
    keys = as_key(key)
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, F.col(order_by)).alias("__ts_row"))
        .select(*[F.col(f"__ts_row.{c}").alias(c) for c in cols])
    )


def latest_rows(df: DataFrame, key: str | Sequence[str], order_by: str) -> DataFrame:
    """Every row, repeats included, of the highest ``order_by`` holding each key.

    The per-key maximum is a partial hash aggregate; the semi join back on
    ``(key, order_by)`` spreads a key that is hot across batches over one join key per
    batch, and adaptive execution splits any join partition that is still skewed.
    """
    keys = as_key(key)
    top = df.groupBy(*keys).agg(F.max(order_by).alias(order_by))
    return df.join(top.hint(GROWING_JOIN), [*keys, order_by], "left_semi").select(*df.columns)
