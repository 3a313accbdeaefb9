"""Data tests and relation comparison.

A data test is a query of failing rows. :func:`run_test` aggregates it into ``failures`` and
applies two independent thresholds; each flag is 1 or NULL, never 0. Comparison counts rows of
two relations in one shuffle: both sides are tagged, unioned and grouped on the compared
columns, so NULLs group together (NULL equals NULL, as in ``EXCEPT``) and text compares exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SIDE = "__ts_side"


def run_test(
    relation: DataFrame,
    failing: Callable[[DataFrame], DataFrame] | None = None,
    fail_calc: str | Column = "count(*)",
    warn_if: str = "!= 0",
    error_if: str = "!= 0",
    where: str | Column | None = None,
    limit: int | None = None,
) -> DataFrame:
    """One row ``failures, should_warn, should_error`` for a failing-rows query.

    ``where`` filters the tested relation before ``failing`` sees it. ``limit`` caps the
    failing rows before the aggregate, which also caps a count. ``warn_if`` and ``error_if``
    are conditions on ``failures`` such as ``"> 0"``; a NULL ``failures`` gives NULL flags.
    """
    rel = relation
    if where is not None:
        rel = rel.where(F.expr(where) if isinstance(where, str) else where)
    rows = failing(rel) if failing is not None else rel
    if limit is not None:
        rows = rows.limit(int(limit))
    calc = F.expr(fail_calc) if isinstance(fail_calc, str) else fail_calc
    agg = rows.agg(calc.alias("failures"))
    return agg.select(
        "failures",
        F.when(F.expr(f"failures {warn_if}"), F.lit(1)).cast("int").alias("should_warn"),
        F.when(F.expr(f"failures {error_if}"), F.lit(1)).cast("int").alias("should_error"),
    )


def run_tests(
    relation: DataFrame,
    tests: dict[str, Callable[[DataFrame], DataFrame]],
    warn_if: str = "!= 0",
    error_if: str = "!= 0",
    fail_calc: str = "count(*)",
) -> DataFrame:
    """One row per named test: ``test_name, failures, should_warn, should_error``."""
    out = None
    for name, failing in tests.items():
        r = run_test(relation, failing, fail_calc=fail_calc, warn_if=warn_if, error_if=error_if)
        r = r.select(F.lit(name).alias("test_name"), "*")
        out = r if out is None else out.unionByName(r)
    return out


def _tagged_counts(a: DataFrame, b: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    cols = list(columns) if columns is not None else list(a.columns)
    left = a.select(*cols).withColumn(_SIDE, F.lit(1))
    right = b.select(*cols).withColumn(_SIDE, F.lit(2))
    return left.unionByName(right).groupBy(*cols).agg(
        F.count(F.when(F.col(_SIDE) == 1, 1)).alias("__ts_a"),
        F.count(F.when(F.col(_SIDE) == 2, 1)).alias("__ts_b"),
    )


def diff(
    a: DataFrame,
    b: DataFrame,
    columns: Sequence[str] | None = None,
    multiset: bool = False,
) -> DataFrame:
    """One row ``row_count_difference, num_mismatched`` comparing ``a`` with ``b``.

    Columns are ``a``'s, or ``columns``. ``row_count_difference`` is rows of ``a`` minus
    rows of ``b``. ``num_mismatched`` is the size of the symmetric difference: of distinct
    rows by default (``EXCEPT``), of rows counted with their repeats when ``multiset``
    (``EXCEPT ALL``). One shuffle on the compared columns; partial counts combine map-side.
    """
    g = _tagged_counts(a, b, columns)
    if multiset:
        mismatch = F.sum(F.abs(F.col("__ts_a") - F.col("__ts_b")))
    else:
        mismatch = F.count(F.when((F.col("__ts_a") > 0) != (F.col("__ts_b") > 0), 1))
    return g.agg(
        F.coalesce(F.sum(F.col("__ts_a") - F.col("__ts_b")), F.lit(0)).cast("bigint")
        .alias("row_count_difference"),
        F.coalesce(mismatch, F.lit(0)).cast("bigint").alias("num_mismatched"),
    )


def diff_rows(a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The distinct rows present on one side only, tagged ``a_only`` or ``b_only``."""
    cols = list(columns) if columns is not None else list(a.columns)
    g = _tagged_counts(a, b, cols)
    return g.where((F.col("__ts_a") > 0) != (F.col("__ts_b") > 0)).select(
        F.when(F.col("__ts_a") > 0, F.lit("a_only")).otherwise(F.lit("b_only")).alias("side"),
        *cols,
    )
