"""Binary part files through Spark's own text writer.

The writer puts a string column's bytes down as they are, with a separator after each row. With
a zero byte as the separator, values that end in a zero byte come out exactly, one after the
other. So binary output gets Spark's commit protocol: retried and lost tasks leave no trace, and
the folder may be on any file system that Spark can write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_binary(df: DataFrame, column: str, path: str, **options: str) -> None:
    """Writes the binary ``column`` back to back, in row order, a file for each partition.

    Every value must end in a zero byte; the write fails if one doesn't. Any other column is
    used as a folder level, as with ``partitionBy``.
    """
    value = F.col(column)
    whole = F.when(F.substring(value, -1, 1) == F.lit(b"\0"), F.expr(f"substring({column}, 1, length({column}) - 1)"))
    whole = whole.otherwise(F.raise_error(F.lit("a value doesn't end in a zero byte")).cast("binary"))
    folders = [c for c in df.columns if c != column]
    df.select(*folders, whole.cast("string").alias("value")).write.partitionBy(*folders).options(
        lineSep="\0", **options
    ).text(path)
