"""Incremental strategies: how a new batch turns the stored table into its next version.

Every function here is pure: it takes the stored rows ``target`` and the batch ``source`` and
returns the rows the table should hold afterwards, as one lazy plan of joins and unions. The
caller (:class:`tablesmith.warehouse.Warehouse`) writes that plan under a staging name and swaps
it in, because Spark's file tables have no row-level ``MERGE``/``DELETE``.

Semantics kept on purpose:

* keys compare with plain ``=``, so a NULL key never matches and its row is inserted;
* neither side is deduplicated; every matching target duplicate is updated;
* a matched NULL overwrites the stored value (a match marker decides, not ``coalesce``);
* a merge predicate narrows the *match*: a target row failing it is unmatched and stays,
  and the source row is inserted beside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How to join two sides that both grow with the data. Tables are stored compactly: what Spark takes for small
#: enough to broadcast can be many times as large in the driver's memory.
GROWING_JOIN = "merge"
_MATCHED = "__ts_matched"
_TID = "__ts_target_row"


def as_key(key: str | Sequence[str] | None) -> list[str]:
    """Normalise a key given as one column name, a list of names, or ``None``."""
    if key is None:
        return []
    if isinstance(key, str):
        return [key]
    return list(key)


def with_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """``df`` with a column for each key that is an expression, and the names of all key columns."""
    known = {c.lower() for c in df.columns}
    names = [k if k.lower() in known else f"__ts_key{i}" for i, k in enumerate(keys)]
    computed = {n: F.expr(k) for n, k in zip(names, keys) if n != k}
    return (df.withColumns(computed) if computed else df), names


def as_predicates(predicates: str | Column | Sequence[str | Column] | None) -> list[Column]:
    """Each predicate is its own Column, so an ``OR`` inside one cannot escape the key match."""
    if predicates is None:
        return []
    if isinstance(predicates, (str, Column)):
        predicates = [predicates]
    return [F.expr(p) if isinstance(p, str) else p for p in predicates]


def _match_condition(keys: list[str], predicates: list[Column]) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"target.{k}") == F.col(f"source.{k}")
        cond = c if cond is None else cond & c
    for p in predicates:
        cond = p if cond is None else cond & p
    return cond


class DuplicateMatchError(ValueError):
    """Several source rows match one target row, which a merge cannot resolve."""


def _present(keys: list[str]) -> Column:
    cond = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        cond = cond & F.col(k).isNotNull()
    return cond


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def distinct_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Collapse identical repeated rows; a key held by two different rows fails the plan.

    One aggregate per key keeps the smallest and largest whole row; they are equal exactly
    when every row of the key is a copy. The check runs inside the job that consumes the
    batch (``raise_error``), so it costs no separate pass, and a failing batch stops its
    own build before anything is published.
    """
    keys = as_key(key)
    cols = df.columns
    packed = "struct(" + ", ".join(_q(c) for c in cols) + ")"
    present = " AND ".join(f"{_q(k)} IS NOT NULL" for k in keys)
    key_json = "to_json(struct(" + ", ".join(f"__ts_lo.{_q(k)}" for k in keys) + "))"
    message = f"concat('key {', '.join(keys)} occurs in two different rows of the batch: ', {key_json})"
    # NULL-key rows never match, so they group by their whole row: only copies collapse.
    null_row = f"CASE WHEN NOT ({present}) THEN {packed} END"
    return (
        df.groupBy(*[F.col(_q(k)) for k in keys], F.expr(null_row).alias("__ts_null_row"))
        .agg(F.expr(f"min({packed})").alias("__ts_lo"), F.expr(f"max({packed})").alias("__ts_hi"))
        .selectExpr(
            f"CASE WHEN NOT (__ts_lo <=> __ts_hi) THEN raise_error({message}) "
            "ELSE __ts_lo END AS __ts_row"
        )
        .select("__ts_row.*")
    )


def check_single_match(
    target: DataFrame,
    source: DataFrame,
    key: str | Sequence[str],
    predicates: str | Column | Sequence[str | Column] | None = None,
) -> None:
    """Raise if two or more source rows match the same target row.

    Only source rows whose key repeats can cause that, so the common case costs one
    aggregate over the batch. When repeats exist, the target rows they match are counted
    under the full match condition.
    """
    keys = as_key(key)
    dup_keys = (
        source.where(_present(keys))
        .groupBy(*keys).count().where(F.col("count") > 1).select(*keys)
    )
    if dup_keys.isEmpty():
        return
    repeated = source.join(dup_keys, keys, "left_semi")
    preds = as_predicates(predicates)
    hits = (
        target.withColumn(_TID, F.monotonically_increasing_id()).alias("target")
        .join(repeated.alias("source"), _match_condition(keys, preds), "inner")
        .groupBy(F.col(f"target.{_TID}")).count().where(F.col("count") > 1)
    )
    if not hits.isEmpty():
        sample = [r.asDict() for r in dup_keys.limit(5).collect()]
        raise DuplicateMatchError(
            f"several source rows match one target row for key {keys}: e.g. {sample}"
        )


def merge(
    target: DataFrame,
    source: DataFrame,
    key: str | Sequence[str] | None,
    update_columns: Sequence[str] | None = None,
    predicates: str | Column | Sequence[str | Column] | None = None,
    check: bool = True,
) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``key``.

    Matched target rows take the source values (only ``update_columns`` if given, every
    column otherwise, NULLs included); unmatched source rows are inserted; other target rows
    stay. With no key nothing matches and the result is an append. Predicates may refer to
    the sides as ``target`` and ``source`` and are ANDed into the match.

    Plan: one left join from the target plus one anti join of the batch against the target's
    match columns, then a union. The target is scanned twice but its exchange on the key is shared.
    """
    keys = as_key(key)
    cols = target.columns
    if not keys:
        return target.unionByName(source.select(*cols))
    preds = as_predicates(predicates)
    if check:
        check_single_match(target, source, keys, preds)
    updates = {c.lower() for c in (cols if update_columns is None else update_columns)}
    unknown = updates - {c.lower() for c in cols}
    if unknown:
        raise ValueError(f"update columns not in the target: {sorted(unknown)}")
    cond = _match_condition(keys, preds)
    src = source.select(*cols).withColumn(_MATCHED, F.lit(True))
    joined = target.alias("target").join(src.hint(GROWING_JOIN).alias("source"), cond, "left")
    kept = joined.selectExpr(*[
        (f"CASE WHEN source.{_MATCHED} IS NOT NULL THEN source.{_q(c)} ELSE target.{_q(c)} END"
         if c.lower() in updates else f"target.{_q(c)}") + f" AS {_q(c)}"
        for c in cols
    ])
    inserted = (
        source.select(*cols).alias("source")
        .join(target.hint(GROWING_JOIN).alias("target"), cond, "left_anti")
        .select(*cols)
    )
    return kept.unionByName(inserted)


def delete_insert(
    target: DataFrame,
    source: DataFrame,
    key: str | Sequence[str] | None,
) -> DataFrame:
    """Delete target rows whose key occurs in ``source``, then insert every source row.

    The key may repeat on both sides, and may be an expression over columns that both sides have,
    such as the month of a date. Keys compare with ``=`` so NULL keys never delete.
    With no key every source row is appended. The anti join needs only the batch's distinct
    keys.
    """
    keys = as_key(key)
    cols = target.columns
    if not keys:
        return target.unionByName(source.select(*cols))
    target, names = with_keys(target, keys)
    doomed = with_keys(source, keys)[0].select(*names).distinct()
    survivors = target.join(doomed.hint(GROWING_JOIN), names, "left_anti")
    return survivors.select(*cols).unionByName(source.select(*cols))


def delete_insert_loads(target: DataFrame, loads: DataFrame, key: str | Sequence[str], load: str) -> DataFrame:
    """What :func:`delete_insert` leaves after applying each load of ``loads`` in turn.

    Column ``load`` numbers the loads from 1. A row stays if no later load holds its key, so one join
    on key and load does for all of them, and a key that is in every load is spread over several tasks.
    """
    rows, last, same = _last_loads(target, loads, key, load)
    return rows.join(last, same, "left_semi").select(*target.columns)


def merge_loads(target: DataFrame, loads: DataFrame, key: str | Sequence[str], load: str) -> DataFrame:
    """What :func:`merge` leaves after applying each load of ``loads`` in turn, updating all columns.

    Column ``load`` numbers the loads from 1, and a load holds each key once. Where the target has a
    key several times, each of these rows is updated, so the last image is there as often.
    """
    rows, last, same = _last_loads(target, loads, key, load)
    copies = F.when(F.col(f"rows.{_TID}") == 0, 1).otherwise(F.greatest("last.__ts_stored", F.lit(1)))
    repeated = F.explode(F.array_repeat(F.lit(1), copies.cast("int")))
    return rows.join(last, same).select(*[F.col(f"rows.{_q(c)}") for c in target.columns], repeated).select(*target.columns)


def _last_loads(target: DataFrame, loads: DataFrame, key: str | Sequence[str], load: str) -> tuple[DataFrame, DataFrame, Column]:
    """All rows, the last load of each key with the number of its target rows, and what joins the two."""
    rows = target.withColumn(load, F.lit(0)).unionByName(loads.select(*target.columns, load))
    rows, names = with_keys(rows, as_key(key))
    # Rows with a NULL key are never replaced: as if all came with one load.
    rows = rows.withColumn(_TID, F.when(_present(names), F.col(load)).otherwise(F.lit(0)))
    last = rows.groupBy(*names).agg(F.max(_TID).alias(_TID), F.count_if(F.col(load) == 0).alias("__ts_stored"))
    same = F.col(f"rows.{_TID}") == F.col(f"last.{_TID}")
    for n in names:
        same = same & F.col(f"rows.{_q(n)}").eqNullSafe(F.col(f"last.{_q(n)}"))
    return rows.alias("rows"), last.hint(GROWING_JOIN).alias("last"), same


def insert_overwrite(
    target: DataFrame,
    source: DataFrame,
    predicates: str | Column | Sequence[str | Column] | None = None,
) -> DataFrame:
    """Delete target rows for which every predicate is true, then insert all source rows.

    A row where a predicate is NULL is kept. With no predicates the table is replaced.
    """
    cols = target.columns
    preds = as_predicates(predicates)
    if not preds:
        return source.select(*cols)
    cond = preds[0]
    for p in preds[1:]:
        cond = cond & p
    return target.where(~F.coalesce(cond, F.lit(False))).unionByName(source.select(*cols))


def append(target: DataFrame, source: DataFrame, by_position: bool = False) -> DataFrame:
    """Rows of both sides. By position, source columns land in the target's columns in order."""
    if by_position:
        if len(source.columns) != len(target.columns):
            raise ValueError(
                f"positional append needs {len(target.columns)} columns, got {len(source.columns)}"
            )
        renamed = source.select(*[
            F.col(f"`{s}`").cast(f.dataType).alias(f.name)
            for s, f in zip(source.columns, target.schema.fields)
        ])
        return target.unionByName(renamed)
    return target.unionByName(source.select(*target.columns))
