"""Mixes sources to target weights by Poisson replication.

To reach its weight, a source's documents must occur at a certain mean rate. Each document gets
its own number of copies from a Poisson distribution with that mean. The number is found by
inverting the distribution at a point that a seeded hash of the document gives, so that it needs
no state, and any task that runs again makes the same copies.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.common import staged, text_or_empty
from tablesmith.session import read_table

#: Largest mean whose distribution is inverted at once. The copies for a higher rate are the sum
#: over several draws, whose means add up to it.
STEP = 8.0
#: Draws for a document made together. Where the rate asks for more, they are spread over tasks.
DRAWS = 1024


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None, source: str = "source", text: str = "text") -> DataFrame:
    """(source, rate): mean copies of each document, so that sources' texts have the target weights.

    Weights are shares of the corpus's code points, in any unit. Without weights every source
    counts the same. The expected size of the mixture is that of the weighted sources' texts.
    Sources without a weight, or without any text, get no copies.
    """
    sizes = docs.groupBy(F.col(f"`{source}`").alias("source")).agg(F.sum(F.length(text_or_empty(text))).alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.lit(1.0))
    else:
        named = docs.sparkSession.createDataFrame([(k, float(w)) for k, w in weights.items()], "source string, weight double")
        sizes = sizes.join(named, "source")
    sizes = sizes.where("size > 0 and weight > 0")
    total = sizes.agg(F.sum("size"), F.sum("weight")).first()
    return sizes.select("source", (F.col("weight") / F.lit(total[1]) * F.lit(total[0]) / F.col("size")).alias("rate"))


def mix(
    docs: DataFrame, weights: dict[str, float] | None = None, seed: int = 0, id: str = "doc_id",
    source: str = "source", text: str = "text",
) -> DataFrame:
    """``docs`` with each row repeated so that sources take their target shares, in random order.

    Columns are those of ``docs``; copies of a document are equal rows. Documents whose source
    is NULL form a source of their own, which only counts where no weights are given. Rows that
    repeat an id and its text get the same number of copies each.
    """
    # Written first, the rates have a known size: Spark sends them to all tasks if the sources are few.
    rates = staged(repetition_rates(docs, weights, source, text), "repetition-rates")
    rows = docs.select(F.struct("*").alias("doc"), F.col(f"`{source}`").alias("source"), F.col(f"`{id}`").alias("id"))
    rows = rows.join(rates, rows["source"].eqNullSafe(rates["source"])).select("doc", "id", "rate")

    # One draw for each full STEP of the rate, and one for the rest.
    last = F.floor(F.col("rate") / STEP).cast("int")
    rows = rows.withColumn("first", F.explode(F.sequence(F.lit(0), last, F.lit(DRAWS))))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if (rates.agg(F.max("rate")).first()[0] or 0) >= STEP * DRAWS:
        # Only the few texts of very small sources are sent elsewhere before they are copied.
        often = F.col("rate") >= STEP * DRAWS
        rows = rows.where(~often).union(rows.where(often).repartition(parts, "id", "first"))
    draws = F.sequence("first", F.least(F.col("first") + DRAWS - 1, last))

    def drawn(total, i):
        mean = F.least(F.lit(STEP), F.col("rate") - i * STEP)
        point = (F.xxhash64(F.lit(seed), F.col("id"), i).cast("double") / 2.0**64) + 0.5
        # Copies: how many k have a cumulative probability, up to and with k, below the point.
        below = F.aggregate(
            F.sequence(F.lit(0), F.lit(_most(STEP))),
            F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.lit(0).alias("n")),
            lambda a, k: F.struct(
                (a["p"] * mean / (k + 1)).alias("p"), (a["sum"] + a["p"] * mean / (k + 1)).alias("sum"),
                (a["n"] + (a["sum"] <= point).cast("int")).alias("n"),
            ),
            lambda a: a["n"],
        )
        return total + below

    copies = rows.withColumn("copies", F.aggregate(draws, F.lit(0), drawn)).where("copies > 0")
    copies = copies.select("doc", "id", "first", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), "id", "first", "copy")
    return copies.withColumn("place", place).repartition(parts, "place").sortWithinPartitions("place").select("doc.*")


def _most(mean: float) -> int:
    """A count that a Poisson variable with this mean exceeds less than once in 2^64 draws."""
    p, k = math.exp(-mean), 0
    while p > 2.0**-66 or k < mean:
        k += 1
        p *= mean / k
    return k


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with every source repeated or thinned to an equal share of the text."""
    return mix(read_table(spark, data_dir, "documents"))
