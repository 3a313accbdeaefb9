"""Type-2 history (slowly changing dimension) as DataFrame operators.

A history holds every version of every key: the source columns plus

* ``scd_id``: version id, the hash of key and version time;
* ``scd_updated_at``: the version time;
* ``scd_valid_from`` / ``scd_valid_to``: the validity interval ``[from, to)``, NULL ``to``
  marking the open (current) version.

A strategy says when a key changed and what time stamps its new version:

* :class:`Check`: any listed column differs from the open version, NULL-safely; versions are
  stamped with the run time ``now``. ``columns="all"`` compares every shared column, and a
  column the history lacks counts as a change for every key.
* :class:`Timestamp`: the source ``updated_at`` is later than the open version's start;
  versions are stamped with that ``updated_at``.

A run is :func:`changes` (one join of the source with the open versions, each joined row
exploding into zero to two change rows) followed by :func:`apply` (close by version id, add
versions whose id is new).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.functions import run_timestamp, version_hash
from tablesmith.operators.incremental import GROWING_JOIN, as_key
from tablesmith.operators.schema import cast_columns, widen_plan

SCD_ID = "scd_id"
SCD_UPDATED_AT = "scd_updated_at"
SCD_VALID_FROM = "scd_valid_from"
SCD_VALID_TO = "scd_valid_to"
SCD_CHANGE_TYPE = "scd_change_type"
_KEY = "__ts_key"
SCD_COLUMNS = [SCD_ID, SCD_UPDATED_AT, SCD_VALID_FROM, SCD_VALID_TO]


@dataclass(frozen=True)
class Check:
    """Changed when any of ``columns`` differs from the open version (NULL equals NULL)."""

    key: str | Sequence[str]
    columns: str | Sequence[str] = "all"

    def __post_init__(self):
        cols = self.columns
        if isinstance(cols, str) and cols != "all":
            object.__setattr__(self, "columns", [cols])
        elif not isinstance(cols, str):
            if not list(cols):
                raise ValueError("check strategy needs at least one column, or 'all'")
            object.__setattr__(self, "columns", list(cols))


@dataclass(frozen=True)
class Timestamp:
    """Changed when ``updated_at`` is later than the open version's start."""

    key: str | Sequence[str]
    updated_at: str = "updated_at"


Strategy = Check | Timestamp


class SnapshotError(ValueError):
    """The stored relation is not a history, or a run would break the history's order."""


def _now(now: _dt.datetime | Column | None) -> Column:
    return now if isinstance(now, Column) else run_timestamp(now)


def _stamp(strategy: Strategy, now: Column, side: str = "") -> Column:
    if isinstance(strategy, Timestamp):
        return F.col(f"{side}{strategy.updated_at}").cast("timestamp_ntz")
    return now


def _version_id(strategy: Strategy, stamp: Column, side: str = "") -> Column:
    keys = as_key(strategy.key)
    return version_hash(*[F.col(f"{side}{k}") for k in keys], (stamp, T.TimestampNTZType()))


def keyed(df: DataFrame, strategy: Strategy) -> tuple[DataFrame, Strategy]:
    """``df`` and ``strategy`` with key expressions as columns named ``__ts_key...``; keys that are
    columns stay as they are."""
    names, columns, keys = {c.lower() for c in df.columns}, {}, []
    for i, k in enumerate(as_key(strategy.key)):
        if k.lower() not in names:
            columns[f"{_KEY}{i}"] = F.expr(k)
        keys.append(k if k.lower() in names else f"{_KEY}{i}")
    return (df.withColumns(columns), replace(strategy, key=keys)) if columns else (df, strategy)


def _without_key(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(_KEY)])


def initial(source: DataFrame, strategy: Strategy, now: _dt.datetime | Column | None = None) -> DataFrame:
    """First run: every source row opens a version. A NULL key fails the plan."""
    source, strategy = keyed(source, strategy)
    stamp = _stamp(strategy, _now(now))
    has_key = F.lit(True)
    for k in as_key(strategy.key):
        has_key &= F.col(f"`{k}`").isNotNull()
    no_key = F.raise_error(F.lit("a source row has a NULL key")).cast("string")
    return _without_key(source.select(
        *[F.col(f"`{c}`") for c in source.columns],
        F.when(has_key, _version_id(strategy, stamp)).otherwise(no_key).alias(SCD_ID),
        stamp.alias(SCD_UPDATED_AT),
        stamp.alias(SCD_VALID_FROM),
        F.lit(None).cast("timestamp_ntz").alias(SCD_VALID_TO),
    ))


def is_history(df: DataFrame) -> bool:
    cols = {c.lower() for c in df.columns}
    return all(c in cols for c in SCD_COLUMNS)


def payload_columns(history: DataFrame) -> list[str]:
    """The history's source columns (everything but the version columns)."""
    return [c for c in history.columns if c not in SCD_COLUMNS]


def changes(
    history: DataFrame,
    source: DataFrame,
    strategy: Strategy,
    now: _dt.datetime | Column | None = None,
    hard_deletes: bool | str = False,
) -> DataFrame:
    """The change set a run makes: ``scd_change_type`` plus source and version columns.

    * ``insert``: a key without an open version, or a changed key; the new version.
    * ``update``: the open version of a changed key, to be closed at the new version's time
      (``scd_id`` is the open version's; valid from and to are the new time).
    * ``delete``: with ``hard_deletes``, an open version whose key is missing from the
      source, closed at ``now`` with a NULL payload. If ``hard_deletes`` names a column, only
      where the source holds other rows with the version's value in it: a line that is missing
      from its order is closed, but not the lines of an order that the source does not hold.

    The source must hold one row per key. One join (left, or full with hard deletes) of the
    source with the open versions; each joined row becomes zero to two change rows through an
    array of tags, so the join runs once.
    """
    if not is_history(history):
        raise SnapshotError("the target is not a history table")
    now_c = _now(now)
    if isinstance(hard_deletes, str):
        held = source.select(hard_deletes).where(F.col(hard_deletes).isNotNull()).distinct()
        history = history.join(held, hard_deletes, "left_semi").select(history.columns)
    history, _ = keyed(history, strategy)
    source, strategy = keyed(source, strategy)
    keys = as_key(strategy.key)
    src_cols = source.columns
    hist_cols = payload_columns(history)
    hist_lower = {c.lower() for c in hist_cols}
    new_cols = [c for c in src_cols if c.lower() not in hist_lower]

    open_v = history.where(F.col(SCD_VALID_TO).isNull()).select(
        *[F.col(k).alias(f"__ts_o_{k}") for k in keys],
        *[F.col(f"`{c}`").alias(f"__ts_o_{c}") for c in hist_cols if c not in keys],
        F.col(SCD_ID).alias("__ts_v_id"),
        F.col(SCD_VALID_FROM).alias("__ts_v_from"),
    )
    src = source.withColumn("__ts_in_source", F.lit(True))
    cond = None
    for k in keys:
        c = F.col(f"`{k}`") == F.col(f"__ts_o_{k}")
        cond = c if cond is None else cond & c
    joined = src.join(open_v.hint(GROWING_JOIN), cond, "full" if hard_deletes else "left")

    in_source = F.col("__ts_in_source").isNotNull()
    has_open = F.col("__ts_v_id").isNotNull()
    stamp = _stamp(strategy, now_c)
    if isinstance(strategy, Timestamp):
        changed = stamp > F.col("__ts_v_from")
    else:
        if strategy.columns == "all":
            if new_cols:
                changed = F.lit(True)
            else:
                compared = [c for c in src_cols if c not in keys and c.lower() in hist_lower]
                changed = _any_differs(compared)
        else:
            changed = _any_differs(list(strategy.columns))
        changed = F.when(
            changed & (stamp <= F.col("__ts_v_from")),
            F.raise_error(F.lit("a change is not later than the version it closes")),
        ).otherwise(changed)

    key_null = None
    for k in keys:
        c = F.col(f"`{k}`").isNull()
        key_null = c if key_null is None else key_null | c
    guard = F.when(in_source & key_null, F.raise_error(F.lit("a source row has a NULL key")))

    tags = F.array_compact(F.array(
        F.when(in_source & (~has_open | changed), F.lit("insert")),
        F.when(in_source & has_open & changed, F.lit("update")),
        F.when(~in_source & has_open, F.lit("delete")),
        guard.cast("string"),
    ))
    exploded = joined.select("*", F.explode(tags).alias(SCD_CHANGE_TYPE))
    is_ins = F.col(SCD_CHANGE_TYPE) == "insert"
    is_del = F.col(SCD_CHANGE_TYPE) == "delete"
    delete_time = now_c
    change_time = F.when(is_del, delete_time).otherwise(stamp)
    out = [F.col(SCD_CHANGE_TYPE)]
    for c in src_cols:
        if c in keys:
            out.append(F.when(is_del, F.col(f"__ts_o_{c}")).otherwise(F.col(f"`{c}`")).alias(c))
        else:
            out.append(F.when(is_del, F.lit(None)).otherwise(F.col(f"`{c}`")).alias(c))
    out += [
        F.when(is_ins, _version_id(strategy, stamp)).otherwise(F.col("__ts_v_id")).alias(SCD_ID),
        change_time.alias(SCD_UPDATED_AT),
        change_time.alias(SCD_VALID_FROM),
        F.when(is_ins, F.lit(None).cast("timestamp_ntz")).otherwise(change_time).alias(SCD_VALID_TO),
    ]
    return _without_key(exploded.select(*out))


def _any_differs(columns: list[str]) -> Column:
    out = F.lit(False)
    for c in columns:
        out = out | ~F.col(f"`{c}`").eqNullSafe(F.col(f"__ts_o_{c}"))
    return out


def apply(history: DataFrame, change_set: DataFrame) -> DataFrame:
    """The history after a change set: closes by version id, then new versions.

    ``update`` and ``delete`` rows set ``scd_valid_to`` on the matching open version and
    change nothing else; ``insert`` rows are added unless their id already exists (so a
    re-applied run adds nothing). New source columns join the history, NULL in older
    versions; columns the source dropped stay, NULL in new versions. Types widen to fit.
    """
    hist_payload = payload_columns(history)
    src_payload = [c for c in change_set.columns if c not in SCD_COLUMNS and c != SCD_CHANGE_TYPE]
    widen = widen_plan(history.select(*hist_payload).schema, change_set.select(*src_payload).schema)
    history = cast_columns(history, widen)
    hist_lower = {c.lower() for c in hist_payload}
    payload = hist_payload + [c for c in src_payload if c.lower() not in hist_lower]
    columns = payload + SCD_COLUMNS

    closes = change_set.where(F.col(SCD_CHANGE_TYPE).isin("update", "delete")).select(
        F.col(SCD_ID).alias("__ts_close_id"), F.col(SCD_VALID_TO).alias("__ts_close_to")
    )
    closed = (
        history.join(closes, history[SCD_ID] == closes["__ts_close_id"], "left")
        .withColumn(
            SCD_VALID_TO,
            F.when(F.col(SCD_VALID_TO).isNull() & F.col("__ts_close_id").isNotNull(),
                   F.col("__ts_close_to")).otherwise(F.col(SCD_VALID_TO)),
        )
        .drop("__ts_close_id", "__ts_close_to")
    )
    inserts = (
        change_set.where(F.col(SCD_CHANGE_TYPE) == "insert").drop(SCD_CHANGE_TYPE)
        .join(history.select(F.col(SCD_ID)), SCD_ID, "left_anti")
    )
    merged = closed.unionByName(inserts, allowMissingColumns=True)
    return merged.select(*[F.col(f"`{c}`") for c in columns])


def evolves(history: DataFrame, change_set: DataFrame) -> bool:
    """True when applying ``change_set`` adds columns to the history or widens one."""
    hist_payload = payload_columns(history)
    src_payload = [c for c in change_set.columns if c not in SCD_COLUMNS and c != SCD_CHANGE_TYPE]
    lowered = {c.lower() for c in hist_payload}
    if any(c.lower() not in lowered for c in src_payload):
        return True
    return bool(widen_plan(history.select(*hist_payload).schema,
                           change_set.select(*src_payload).schema))


def apply_to_open(
    open_versions: DataFrame, change_set: DataFrame, version_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a run's effect on the open versions into ``(open, newly_closed)``.

    ``open``: open versions the run leaves open plus its new versions (those whose id is
    not in ``version_ids``). ``newly_closed``: open versions the run closes, with their
    ``scd_valid_to`` set. An id can only repeat that of a version which began at the same time, so
    of the whole history only such versions need to be in ``version_ids``.
    """
    columns = open_versions.columns
    closes = change_set.where(F.col(SCD_CHANGE_TYPE).isin("update", "delete")).select(
        F.col(SCD_ID).alias("__ts_close_id"), F.col(SCD_VALID_TO).alias("__ts_close_to"))
    j = open_versions.join(closes.hint(GROWING_JOIN), open_versions[SCD_ID] == closes["__ts_close_id"], "left")
    kept = j.where(F.col("__ts_close_id").isNull()).select(*columns)
    closed = j.where(F.col("__ts_close_id").isNotNull()).withColumn(
        SCD_VALID_TO, F.col("__ts_close_to")).select(*columns)
    inserts = (
        change_set.where(F.col(SCD_CHANGE_TYPE) == "insert").drop(SCD_CHANGE_TYPE)
        .join(version_ids.select(SCD_ID).hint(GROWING_JOIN), SCD_ID, "left_anti")
        .select(*[F.col(f"`{c}`") for c in columns])
    )
    return kept.unionByName(inserts), closed
