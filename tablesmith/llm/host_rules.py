"""Quality rules for documents, with a verdict on each host that tightens them.

Each document is measured against simple rules. The share of failing documents per host is
then shrunk towards the corpus-wide share by a beta prior fitted to all hosts, so that a host
with three documents is not judged by three documents. Documents of a host whose shrunk share
is too high lose the benefit of the doubt: they must also pass a stricter set of rules.

Everything runs as DataFrame expressions. Text never leaves its row: repeated word windows are
found inside arrays of hashes, and only counts are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.common import SPACE, staged, text_or_empty
from tablesmith.session import read_table

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8


@dataclass(frozen=True)
class Limits:
    """What a document must meet: a least number of words and greatest shares, in percent."""

    words: int
    repeated_words: float
    repeated_lines: float = 100
    symbols: float = 100

    def failed_by(self) -> Column:
        return (
            (F.col("n_words") < self.words)
            | (100 * F.col("n_repeat_words") > self.repeated_words * F.col("n_words"))
            | (100 * F.col("n_dup_lines") > self.repeated_lines * F.col("n_lines"))
            | (100 * F.col("n_symbols") > self.symbols * F.col("word_chars"))
        )


BASE = Limits(words=20, repeated_words=30)
STRICT = Limits(words=30, repeated_words=20, repeated_lines=30, symbols=10)


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Adds n_repeat_words: words covered by windows whose hash (in _windows) occurs again.

    Window i starts at word i. Each step is a column of its own, so that the next step's lambda
    reads an array instead of computing it for every element.
    """
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    by_hash = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("_placed", F.when(repeats, by_hash))

    def twice(x, i):
        same = lambda j: F.coalesce(F.get("_placed", j)["h"] == x["h"], F.lit(False))
        return same(i + 1) | same(i - 1)

    starts = F.array_sort(F.transform(F.filter("_placed", twice), lambda x: x["i"]))
    # In order of their starts, each window covers WINDOW words, or fewer if the last one reaches in.
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct(
            (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")
        ),
        lambda a: a["n"],
    )
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def _joined(hashes: str, step: int) -> Column:
    """Each hash combined with the one ``step`` places on."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))


def measure(docs: DataFrame, text: str, carry: dict[str, Column]) -> DataFrame:
    """The ``carry`` columns and the counts the rules use, one row per document.

    Words are runs of anything but ASCII white space. NULL text counts as text without words.
    """
    df = docs.select(
        *[c.alias(k) for k, c in carry.items()],
        text_or_empty(text).alias("_text"),
    ).withColumn("_words", F.array_remove(F.split("_text", f"{SPACE}+"), ""))
    df = df.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike(f"[^{SPACE[1:-1]}]")))
    df = df.withColumn("_h", F.transform("_words", lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):  # hashes of 2, 4 and then 8 words in a row
        df = df.withColumn("_h", _joined("_h", step))
    windows = F.slice("_h", F.lit(1), F.greatest(F.size("_h") - (WINDOW - 1), F.lit(0)))
    df = _with_repeated_words(df.withColumn("_windows", windows))
    return df.select(
        *carry,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("_lines").cast("long").alias("n_lines"),
    )


def host_failure_rates(measured: DataFrame) -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk by the fitted beta prior.

    The prior's mean is the corpus-wide rate. Its weight, in documents, comes from how much the
    hosts' rates differ beyond what chance explains; if they do not, every host gets the mean.
    """
    hosts = measured.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed")
    )
    total = hosts.agg(
        F.count("*").alias("hosts"), F.sum("n").alias("n"), F.sum("failed").alias("failed"),
        F.sum(F.col("n").cast("double") ** 2).alias("n2"),
        F.sum(F.col("failed").cast("double") ** 2 / F.col("n")).alias("f2"),
    ).first()
    mean, weight = beta_prior(total.hosts, total.n or 0, total.failed or 0, total.n2 or 0, total.f2 or 0)
    return hosts.withColumn(
        "failure_rate", (F.col("failed") + weight * mean) / (F.col("n") + weight)
    )


def beta_prior(hosts: int, n: int, failed: int, n2: float, f2: float) -> tuple[float, float]:
    """Mean and weight (in documents) of the beta prior, by the method of moments.

    ``n2`` is the sum of squared document counts, ``f2`` the sum of failures squared by count.
    """
    if not n:
        return 0.0, 1.0
    mean = failed / n
    chance, spread = (hosts - 1) / n, 1 - n2 / n**2
    variance = mean * (1 - mean)
    if variance == 0 or spread <= chance:
        return mean, float(n)
    share = ((f2 / n - mean**2) - variance * chance) / (variance * (spread - chance))
    share = min(max(share, 1 / (n + 1)), 0.999)
    return mean, (1 - share) / share


def judge(
    docs: DataFrame, carry: dict[str, Column], text: str = "text", host: str = "source",
    base: Limits = BASE, strict: Limits = STRICT, distrust_above: float = 0.5,
) -> DataFrame:
    """One row per document: ``carry`` under its names, the counts, base_failed and kept.

    A document is kept unless it fails ``base``, or fails ``strict`` and comes from a host whose
    shrunk failure rate is above ``distrust_above``. Documents without a host are judged by
    ``base`` alone. Repeated rows are judged one by one; names in ``carry`` must not be those of
    the result, so pass the input's columns as one struct where they may clash.
    """
    measured = measure(docs, text, {**carry, "host": F.col(f"`{host}`")})
    measured = staged(
        measured.withColumn("base_failed", base.failed_by()).withColumn("strict_failed", strict.failed_by()),
        "host-rules",
    )
    distrusted = host_failure_rates(measured).where(F.col("failure_rate") > distrust_above)
    # Written first, the hosts have a known size: Spark sends them to all tasks if they are few.
    distrusted = staged(distrusted.select("host", F.lit(True).alias("distrusted")), "distrusted-hosts")
    joined = measured.join(distrusted, "host", "left")
    kept = ~F.col("base_failed") & ~(F.col("strict_failed") & F.coalesce("distrusted", F.lit(False)))
    return joined.select(
        *carry, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", kept.alias("kept"),
    )


def document_quality(spark, data_dir: str) -> DataFrame:
    """The rule counts and the verdict on every document."""
    return judge(read_table(spark, data_dir, "documents"), {"doc_id": F.col("doc_id")})


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with the columns they came with."""
    return judge(docs, {"doc": F.struct("*")}).where("kept").select("doc.*")
