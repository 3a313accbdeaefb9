"""Account history that takes late extracts in where they belong, and remembers what it said before.

Runs are applied as they arrive, in any order. After each, the current versions are those that all runs
so far give in the order of their times. A late run may split, shorten or undo versions, but only of
accounts that it shows in another state than the history has for its time. Versions that no longer hold
move to a table of their own, with the run that replaced them. So any earlier report can be explained.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.functions import version_hash
from tablesmith.operators.incremental import distinct_by_key
from tablesmith.operators.snapshot import SCD_ID, SCD_VALID_FROM, SCD_VALID_TO
from tablesmith.parts import PART, PartedTables
from tablesmith.plans.accounts import ACCOUNT_KEY, CHECKED, RUN, RUN_AT
from tablesmith.streaming.batches import complete_batch_tables, held_back, publish_complete
from tablesmith.warehouse import Warehouse

CURRENT = "account_versions"
REPLACED = "account_versions_replaced"
RUNS = "account_runs"


def _state() -> Column:
    return F.struct(*CHECKED)


def versions(states: DataFrame) -> DataFrame:
    """The versions that dated states of accounts give: one for each state that differs from the one before."""
    of_account = Window.partitionBy(ACCOUNT_KEY).orderBy(SCD_VALID_FROM)
    before = F.lag(_state()).over(of_account)
    starts = states.withColumn("__ts_starts", before.isNull() | ~before.eqNullSafe(_state())).where("__ts_starts").drop("__ts_starts")
    return starts.select(
        ACCOUNT_KEY, *CHECKED, version_hash(F.col(ACCOUNT_KEY), (F.col(SCD_VALID_FROM), T.TimestampNTZType())).alias(SCD_ID), SCD_VALID_FROM,
        F.lead(SCD_VALID_FROM).over(of_account).alias(SCD_VALID_TO),
    )


def take_in(history: PartedTables, run: DataFrame, run_no: int, run_at: dt.datetime, later: DataFrame | None = None) -> None:
    """Applies one run to the history and publishes the outcome.

    ``run`` has one row per account. ``later`` are the rows of applied runs with a later time, which say
    when an account was seen again in the state it had before. The newest run needs none.
    """
    at, columns = F.lit(run_at).cast("timestamp_ntz"), [ACCOUNT_KEY, *CHECKED, SCD_VALID_FROM]
    run = run.select(ACCOUNT_KEY, *CHECKED, at.alias(SCD_VALID_FROM))
    if history.exists(CURRENT):
        current = history.read(CURRENT)
    else:
        current = versions(run).withColumn("recorded_run", F.lit(run_no)).limit(0)
    then = current.where((F.col(SCD_VALID_FROM) <= at) & (F.col(SCD_VALID_TO).isNull() | (F.col(SCD_VALID_TO) > at)))
    then = then.select(ACCOUNT_KEY, _state().alias("__ts_state"))
    changed = run.join(then, ACCOUNT_KEY, "left").where(F.col("__ts_state").isNull() | ~F.col("__ts_state").eqNullSafe(_state()))
    changed = changed.select(columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accounts = changed.select(ACCOUNT_KEY)
        touched = [r[0] for r in changed.select(history.range_of(CURRENT, ACCOUNT_KEY)).distinct().collect()]
        near = history.read(CURRENT, touched) if history.exists(CURRENT) else current
        old = near.join(accounts, ACCOUNT_KEY, "left_semi")
        # Between the starts of versions nothing changes, so they, the new state and the next one seen
        # after it tell as much as all the runs.
        states = old.select(columns).unionByName(changed)
        if later is not None:
            seen = later.join(accounts, ACCOUNT_KEY, "left_semi").withColumnRenamed(RUN_AT, SCD_VALID_FROM)
            following = seen.groupBy(ACCOUNT_KEY).agg(F.min_by(F.struct(*CHECKED, SCD_VALID_FROM), SCD_VALID_FROM).alias("s"))
            states = states.unionByName(following.select(ACCOUNT_KEY, "s.*")).dropDuplicates([ACCOUNT_KEY, SCD_VALID_FROM])
        new = versions(states)

        known = old.select(SCD_ID, F.col(SCD_VALID_TO).alias("__ts_to"), "recorded_run")
        same = F.col("recorded_run").isNotNull() & F.col("__ts_to").eqNullSafe(F.col(SCD_VALID_TO))
        holding = new.join(known, SCD_ID, "left").withColumn("recorded_run", F.when(same, F.col("recorded_run")).otherwise(F.lit(run_no)))
        holding = holding.select(current.columns)
        kept = new.select(SCD_ID, F.struct(SCD_VALID_TO).alias("__ts_kept"))
        gone = old.join(kept, SCD_ID, "left").where(
            F.col("__ts_kept").isNull() | ~F.col(f"__ts_kept.{SCD_VALID_TO}").eqNullSafe(F.col(SCD_VALID_TO)))
        gone = gone.select(*current.columns, F.lit(run_no).alias("replaced_run"), F.lit(str(run_no)).alias(PART))

        rows = near.join(accounts, ACCOUNT_KEY, "left_anti").unionByName(holding)
        notes = {"runs": [*history.notes.get("runs", []), run_no]}
        history.publish_ranges(CURRENT, rows, [ACCOUNT_KEY], touched, {REPLACED: (gone, [])}, notes)
    finally:
        changed.unpersist()


def take_in_complete(wh: Warehouse, arrived: PartedTables, arrival: Sequence[int]) -> PartedTables:
    """Applies every complete run that the history lacks, in the order of ``arrival``."""
    history = PartedTables(wh, CURRENT, REPLACED)
    complete = {int(p) for p in arrived.parts(RUNS)}
    if lost := set(history.notes.get("runs", [])) - complete:
        raise ValueError(f"runs {sorted(lost)} got more rows than announced after the history took them in")
    for run_no in (r for r in arrival if r in complete):
        done = history.notes.get("runs", [])
        if run_no in done:
            continue
        rows = arrived.read(RUNS, [str(run_no)])
        later = [str(r) for r in done if r > run_no]
        take_in(
            history, distinct_by_key(rows.select(ACCOUNT_KEY, *CHECKED), ACCOUNT_KEY), run_no, rows.agg(F.min(RUN_AT)).first()[0],
            arrived.read(RUNS, later).select(ACCOUNT_KEY, *CHECKED, RUN_AT) if later else None,
        )
    return history


def arrival_of_runs(files: DataFrame) -> list[int]:
    """The announced runs in the order in which their last files were sent; a row for each run."""
    sent = files.groupBy(RUN).agg(F.max("sent_at").alias("sent_at"))
    return [r[0] for r in sent.orderBy("sent_at", RUN).collect()]


def late_run_history(wh: Warehouse, extracts: DataFrame, files: DataFrame, checkpoint: str) -> DataFrame:
    """The history of a stream of extracts, with every version it ever held.

    A run is applied as soon as all rows that ``files`` announce are there. Others are listed in the
    table ``held_back_runs``. ``recorded_run`` and ``replaced_run`` are the arrivals between which the
    history had a version with this end.
    """
    arrived, arrival = complete_batch_tables(wh, [RUNS]), arrival_of_runs(files)
    announced = files.groupBy(RUN).agg(F.sum("row_count").alias(RUNS))
    publish_complete({RUNS: extracts}, arrived, announced, checkpoint, RUN, lambda: take_in_complete(wh, arrived, arrival))
    history = take_in_complete(wh, arrived, arrival)
    wh.table("held_back_runs", held_back(arrived, [RUNS], announced, RUN))
    current = history.read(CURRENT).withColumn("replaced_run", F.lit(None).cast("int"))
    return current.unionByName(history.read(REPLACED))


# The whole history after each arrival; then stretches of arrivals in which a version is the same.
LATE_RUNS_SQL = """
WITH src AS (SELECT DISTINCT * FROM account_extracts),
sent AS (SELECT run_no, sum(row_count) AS n, max(sent_at) AS sent_at FROM account_files GROUP BY run_no),
arrivals AS (
  SELECT run_no, row_number() OVER (ORDER BY sent_at, run_no) AS seq FROM sent
  WHERE n = (SELECT count(*) FROM src WHERE src.run_no = sent.run_no)
),
seen AS (
  SELECT a.seq, s.*, lag({'a': tier, 'b': credit_limit, 'c': status}) OVER (PARTITION BY a.seq, account_no ORDER BY s.run_no) AS before
  FROM arrivals a JOIN arrivals r ON r.seq <= a.seq JOIN src s ON s.run_no = r.run_no
),
held AS (
  SELECT seq, account_no, tier, credit_limit, status, upper(md5(account_no || '|' || strftime(run_at, '%Y-%m-%d %H:%M:%S.%f'))) AS scd_id, run_at AS scd_valid_from,
         lead(run_at) OVER (PARTITION BY seq, account_no ORDER BY run_no) AS scd_valid_to
  FROM seen WHERE before IS NULL OR before IS DISTINCT FROM {'a': tier, 'b': credit_limit, 'c': status}
),
runs AS (SELECT *, seq - row_number() OVER (PARTITION BY scd_id, scd_valid_to ORDER BY seq) AS stretch FROM held),
stretches AS (SELECT * EXCLUDE (seq), min(seq) AS first, max(seq) AS last FROM runs GROUP BY ALL)
SELECT s.* EXCLUDE (stretch, first, last), a.run_no AS recorded_run, b.run_no AS replaced_run
FROM stretches s JOIN arrivals a ON a.seq = first LEFT JOIN arrivals b ON b.seq = last + 1
"""
