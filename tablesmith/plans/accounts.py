"""Type-2 account history from the monthly account extracts, and what reads it.

Each monthly run is a full extract of the account master taken at ``run_at``. The history
keeps every version of every account; the jobs differ in the strategy that decides when an
account changed (checked columns or ``updated_at``) and in whether accounts missing from a
run are closed. Reports read the stored history: current accounts, per-run change counts,
as-of lookups and integrity tests.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.operators import quality as q
from tablesmith.operators import snapshot as scd
from tablesmith.operators.incremental import GROWING_JOIN, distinct_by_key
from tablesmith.plans.headers import current_headers
from tablesmith.session import job_warehouse, read_table
from tablesmith.warehouse import Warehouse

ACCOUNT_KEY = "account_no"
RUN = "run_no"
RUN_AT = "run_at"
HISTORY_TABLE = "account_history"
CHECKED = ["tier", "credit_limit", "status"]

CHECK = scd.Check(ACCOUNT_KEY, CHECKED)
CHECK_ALL = scd.Check(ACCOUNT_KEY, "all")
TIMESTAMP = scd.Timestamp(ACCOUNT_KEY, "updated_at")


def runs(extracts: DataFrame) -> list[tuple[int, _dt.datetime]]:
    """``(run_no, run_at)`` of every extract run, ascending (one small aggregate)."""
    rows = extracts.groupBy(RUN).agg(F.min(RUN_AT).alias(RUN_AT)).orderBy(RUN).collect()
    return [(r[RUN], r[RUN_AT]) for r in rows]


def run_source(extracts: DataFrame, run_no: int) -> DataFrame:
    """One run's rows without the run columns; identical repeats collapse, and an account
    held by two different rows fails the run."""
    rows = extracts.where(F.col(RUN) == F.lit(run_no)).drop(RUN, RUN_AT)
    return distinct_by_key(rows, ACCOUNT_KEY)


def build_history(
    wh: Warehouse,
    name: str,
    extracts: DataFrame,
    strategy: scd.Strategy,
    hard_deletes: bool = False,
    upto: int | None = None,
    reapply: bool = False,
    sources=None,
) -> DataFrame:
    """Apply every extract run in run order to the history ``name``; ``now`` = run_at.

    Each published run is recorded with the history, and a recorded run is skipped; a run
    that was stopped before it was published is applied again. With ``reapply`` every run is
    applied, as by a restart that does not know which ones finished; a recorded run adds and
    closes nothing.
    ``sources`` may map a run number to its source rows when a run's columns differ from
    the table's.
    """
    applied = wh.applied(name)
    for run_no, run_at in runs(extracts):
        if upto is not None and run_no > upto:
            break
        if run_no in applied and not reapply:
            continue
        source = sources(run_no) if sources is not None else run_source(extracts, run_no)
        wh.snapshot(
            name, source, strategy, now=run_at, hard_deletes=hard_deletes, run_no=run_no,
        )
    return wh.read_history(name)


def current_versions(history: DataFrame) -> DataFrame:
    """Open versions: one per account still present."""
    return history.where(F.col(scd.SCD_VALID_TO).isNull())


def change_counts(history: DataFrame, run_list: DataFrame) -> DataFrame:
    """Per run: versions opened and closed at its run time, new and deleted accounts."""
    opened = history.groupBy(F.col(scd.SCD_VALID_FROM).alias(RUN_AT)).agg(
        F.count(F.lit(1)).alias("opened"))
    closed = history.where(F.col(scd.SCD_VALID_TO).isNotNull()).groupBy(
        F.col(scd.SCD_VALID_TO).alias(RUN_AT)).agg(F.count(F.lit(1)).alias("closed"))
    first = history.groupBy(ACCOUNT_KEY).agg(F.min(scd.SCD_VALID_FROM).alias(RUN_AT)) \
        .groupBy(RUN_AT).agg(F.count(F.lit(1)).alias("new_accounts"))
    opens = history.select(ACCOUNT_KEY, F.col(scd.SCD_VALID_FROM).alias(RUN_AT))
    deleted = (
        history.where(F.col(scd.SCD_VALID_TO).isNotNull())
        .select(ACCOUNT_KEY, F.col(scd.SCD_VALID_TO).alias(RUN_AT))
        .join(opens, [ACCOUNT_KEY, RUN_AT], "left_anti")
        .groupBy(RUN_AT).agg(F.count(F.lit(1)).alias("deleted"))
    )
    out = run_list
    for part in (opened, closed, first, deleted):
        out = out.join(part, RUN_AT, "left")
    return out.select(
        RUN, RUN_AT,
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("opened", "closed", "new_accounts", "deleted")],
    )


def tier_as_of(orders: DataFrame, history: DataFrame, *carry: str) -> DataFrame:
    """Each order, with its ``carry`` columns and the account version valid when its date began.

    An equi join on the account with the interval test as join condition: an account has
    one version per change, so each order meets only its own account's few versions, and
    adaptive execution splits the partition of a very large account.
    """
    t = F.col("order_date").cast("timestamp_ntz")
    h = history.select(
        F.col(ACCOUNT_KEY).alias("__ts_h_account"), "tier", scd.SCD_ID,
        F.col(scd.SCD_VALID_FROM).alias("__ts_h_from"), F.col(scd.SCD_VALID_TO).alias("__ts_h_to"),
    )
    o = orders.select("order_no", ACCOUNT_KEY, "order_date", *carry)
    cond = (
        (F.col(ACCOUNT_KEY) == F.col("__ts_h_account"))
        & (F.col("__ts_h_from") <= t)
        & (F.col("__ts_h_to").isNull() | (t < F.col("__ts_h_to")))
    )
    return o.join(h.hint(GROWING_JOIN), cond, "left").select(*o.columns, "tier", scd.SCD_ID)


def overlapping_pairs(history: DataFrame) -> DataFrame:
    """Pairs of versions of one key whose ``[from, to)`` intervals intersect.

    A sweep over interval starts and ends per key: at each start, the number of intervals
    already open is the number of earlier-starting versions it overlaps, so the pairs are
    counted without being built. Ends sort before starts at the same instant (half-open
    intervals that touch do not intersect); empty intervals are left to the interval test.
    Each key holds as many events as it has versions, so no group grows with the data.
    """
    v = history.where(
        F.col(scd.SCD_VALID_TO).isNull() | (F.col(scd.SCD_VALID_TO) > F.col(scd.SCD_VALID_FROM))
    )
    starts = v.select(ACCOUNT_KEY, F.col(scd.SCD_VALID_FROM).alias("t"), F.lit(1).alias("kind"),
                      F.lit(1).alias("delta"))
    ends = v.where(F.col(scd.SCD_VALID_TO).isNotNull()).select(
        ACCOUNT_KEY, F.col(scd.SCD_VALID_TO).alias("t"), F.lit(0).alias("kind"),
        F.lit(-1).alias("delta"))
    w = Window.partitionBy(ACCOUNT_KEY).orderBy("t", "kind").rowsBetween(
        Window.unboundedPreceding, -1)
    events = starts.unionByName(ends).select(
        "*", F.coalesce(F.sum("delta").over(w), F.lit(0)).alias("active"))
    return events.where((F.col("kind") == 1) & (F.col("active") > 0)).select(
        ACCOUNT_KEY, F.col("active").alias("pairs"))


def integrity_tests(history: DataFrame) -> DataFrame:
    """One open version per key, no overlaps, no empty intervals, unique version ids."""
    tests = {
        "one_open_version": lambda h: current_versions(h).groupBy(ACCOUNT_KEY).count()
        .where(F.col("count") > 1),
        "no_overlap": overlapping_pairs,
        "positive_interval": lambda h: h.where(
            F.col(scd.SCD_VALID_TO).isNotNull()
            & (F.col(scd.SCD_VALID_TO) <= F.col(scd.SCD_VALID_FROM))),
        "unique_scd_id": lambda h: h.groupBy(scd.SCD_ID).count().where(F.col("count") > 1),
    }
    out = None
    for name, failing in tests.items():
        calc = "coalesce(sum(pairs), 0)" if name == "no_overlap" else "count(*)"
        r = q.run_test(history, failing, fail_calc=f"CAST({calc} AS BIGINT)",
                       warn_if="> 0", error_if="> 0")
        r = r.select(F.lit(name).alias("test_name"), "*")
        out = r if out is None else out.unionByName(r)
    return out


# -- jobs ------------------------------------------------------------------------------


def _extracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "account_extracts")


def _history(spark, sf_dir, job, strategy, hard_deletes=False, upto=None):
    wh = job_warehouse(spark, job)
    hist = build_history(wh, HISTORY_TABLE, _extracts(spark, sf_dir), strategy,
                         hard_deletes=hard_deletes, upto=upto)
    return wh, hist


def account_history_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """History opening a version when tier, credit limit or status changes."""
    return _history(spark, sf_dir, "account_history_check", CHECK)[1]


def account_history_timestamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """History opening a version when updated_at moves forward."""
    return _history(spark, sf_dir, "account_history_timestamp", TIMESTAMP)[1]


def account_history_hard_deletes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Checked history that also closes accounts missing from a run."""
    return _history(spark, sf_dir, "account_history_hard_deletes", CHECK, hard_deletes=True)[1]


def account_history_timestamp_hard_deletes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Timestamp history that also closes accounts missing from a run."""
    return _history(spark, sf_dir, "account_history_timestamp_hard_deletes", TIMESTAMP,
                    hard_deletes=True)[1]


def account_changes_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The change set the last run makes against the history of the runs before it."""
    extracts = _extracts(spark, sf_dir)
    wh = job_warehouse(spark, "account_changes_feed")
    run_list = runs(extracts)
    last, last_at = run_list[-1]
    history = build_history(wh, HISTORY_TABLE, extracts, CHECK, hard_deletes=True,
                            upto=last - 1)
    cs = scd.changes(history, run_source(extracts, last), CHECK, now=last_at, hard_deletes=True)
    return cs.select(scd.SCD_CHANGE_TYPE, ACCOUNT_KEY, "tier", "credit_limit", "status",
                     "updated_at", scd.SCD_ID, scd.SCD_VALID_FROM, scd.SCD_VALID_TO)


def current_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The open version of every account present in the last run."""
    _, hist = _history(spark, sf_dir, "current_accounts", CHECK, hard_deletes=True)
    return current_versions(hist).select(
        ACCOUNT_KEY, "account_name", "tier", "credit_limit", "status", "region_code",
        scd.SCD_VALID_FROM)


def account_change_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per run: versions opened and closed, new and deleted accounts."""
    extracts = _extracts(spark, sf_dir)
    _, hist = _history(spark, sf_dir, "account_change_counts", CHECK, hard_deletes=True)
    run_list = extracts.groupBy(RUN).agg(F.min(RUN_AT).alias(RUN_AT))
    return change_counts(hist, run_list)


def order_account_tier_asof(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each current order with its account's tier at the start of the order date."""
    _, hist = _history(spark, sf_dir, "order_account_tier_asof", TIMESTAMP)
    orders = current_headers(read_table(spark, sf_dir, "order_headers"))
    return tier_as_of(orders, hist)


def account_tier_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Current orders and their revenue by the tier the account had on the order date.

    Orders without a known account, version or tier count under a NULL tier.
    """
    _, hist = _history(spark, sf_dir, "account_tier_revenue", TIMESTAMP)
    orders = current_headers(read_table(spark, sf_dir, "order_headers"))
    return tier_as_of(orders, hist, "order_total").groupBy("tier").agg(
        F.count("*").alias("orders"), F.sum("order_total").alias("revenue"))


def history_integrity_tests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Integrity tests on the history that closes missing accounts."""
    _, hist = _history(spark, sf_dir, "history_integrity_tests", CHECK, hard_deletes=True)
    return integrity_tests(hist)


def version_hash(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The version id of every distinct (account, updated_at) pair."""
    from pyspark.sql import types as T

    from tablesmith.functions import version_hash as vh

    pairs = _extracts(spark, sf_dir).select(ACCOUNT_KEY, "updated_at").distinct()
    return pairs.withColumn(
        "version_id", vh(F.col(ACCOUNT_KEY), (F.col("updated_at"), T.TimestampNTZType())))


def run_timestamp(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every account of the last run stamped with one clock reading for the run."""
    from tablesmith.functions import run_timestamp as clock

    extracts = _extracts(spark, sf_dir)
    last = runs(extracts)[-1][0]
    stamp = clock()
    return extracts.where(F.col(RUN) == last).select(ACCOUNT_KEY).distinct() \
        .withColumn("stamped_at", stamp)


# Reference SQL (DuckDB dialect) for the histories, written as window functions over the
# whole extract instead of run by run. Version id text: account_no || '|' || time with six
# fraction digits.
_HASH = "upper(md5(CAST(account_no AS VARCHAR) || '|' || strftime({t}, '%Y-%m-%d %H:%M:%S.%f')))"
_PAYLOAD = ("account_no, account_name, tier, credit_limit, status, region_code, email, "
            "remarks, segment, updated_at")

# Checked history: a version opens when an account first appears or its checked columns
# differ from its previous appearance; it closes when the next version opens.
CHECK_HISTORY_SQL = f"""
WITH src AS (SELECT DISTINCT * FROM account_extracts),
seq AS (
  SELECT *, lag(run_no) OVER w AS p_run, lag(tier) OVER w AS p_tier,
         lag(credit_limit) OVER w AS p_cl, lag(status) OVER w AS p_st
  FROM src WINDOW w AS (PARTITION BY account_no ORDER BY run_no)),
v AS (
  SELECT * FROM seq
  WHERE p_run IS NULL OR tier IS DISTINCT FROM p_tier OR credit_limit IS DISTINCT FROM p_cl
     OR status IS DISTINCT FROM p_st)
SELECT {_PAYLOAD}, {_HASH.format(t='run_at')} AS scd_id, run_at AS scd_updated_at,
       run_at AS scd_valid_from,
       lead(run_at) OVER (PARTITION BY account_no ORDER BY run_no) AS scd_valid_to
FROM v
"""

# Checked history closing missing accounts: an absence in the run right after a presence
# closes the version at that run's time; a return opens a new version.
CHECK_HARD_DELETES_HISTORY_SQL = f"""
WITH src AS (SELECT DISTINCT * FROM account_extracts),
r AS (SELECT run_no, min(run_at) AS run_at, dense_rank() OVER (ORDER BY run_no) AS idx
      FROM account_extracts GROUP BY run_no),
lastrun AS (SELECT max(idx) AS last_idx FROM r),
seq AS (
  SELECT s.*, r.idx, lag(r.idx) OVER w AS p_idx, lead(r.idx) OVER w AS n_idx,
         lag(tier) OVER w AS p_tier, lag(credit_limit) OVER w AS p_cl, lag(status) OVER w AS p_st
  FROM src s JOIN r USING (run_no)
  WINDOW w AS (PARTITION BY account_no ORDER BY s.run_no)),
marked AS (
  SELECT *, CASE WHEN p_idx IS NULL OR p_idx < idx - 1 OR tier IS DISTINCT FROM p_tier
                   OR credit_limit IS DISTINCT FROM p_cl OR status IS DISTINCT FROM p_st
            THEN 1 ELSE 0 END AS starts
  FROM seq),
grp AS (SELECT *, sum(starts) OVER (PARTITION BY account_no ORDER BY idx) AS g FROM marked),
seg AS (
  SELECT account_no, g, min(idx) AS first_idx, max(idx) AS last_seg_idx FROM grp GROUP BY account_no, g),
ends AS (
  SELECT seg.*, lead(first_idx) OVER (PARTITION BY account_no ORDER BY g) AS next_first FROM seg)
SELECT {', '.join('v.' + c.strip() for c in _PAYLOAD.split(','))},
       {_HASH.format(t='v.run_at').replace('account_no AS', 'v.account_no AS')} AS scd_id,
       v.run_at AS scd_updated_at, v.run_at AS scd_valid_from,
       CASE WHEN e.next_first = e.last_seg_idx + 1 THEN rn.run_at
            WHEN e.last_seg_idx < (SELECT last_idx FROM lastrun) THEN rc.run_at
            END AS scd_valid_to
FROM ends e
JOIN grp v ON v.account_no = e.account_no AND v.g = e.g AND v.idx = e.first_idx
LEFT JOIN r rn ON rn.idx = e.next_first
LEFT JOIN r rc ON rc.idx = e.last_seg_idx + 1
"""

# Timestamp history: a version opens when updated_at exceeds every earlier updated_at of
# the account (the open version starts at the running maximum); it closes at the next one.
TIMESTAMP_HISTORY_SQL = f"""
WITH src AS (SELECT DISTINCT * FROM account_extracts),
seq AS (
  SELECT *, max(updated_at) OVER (PARTITION BY account_no ORDER BY run_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p_max
  FROM src),
v AS (SELECT * FROM seq WHERE p_max IS NULL OR updated_at > p_max)
SELECT {_PAYLOAD}, {_HASH.format(t='updated_at')} AS scd_id, updated_at AS scd_updated_at,
       updated_at AS scd_valid_from,
       lead(updated_at) OVER (PARTITION BY account_no ORDER BY run_no) AS scd_valid_to
FROM v
"""

CURRENT_ACCOUNTS_SQL = f"""
SELECT account_no, account_name, tier, credit_limit, status, region_code, scd_valid_from
FROM ({CHECK_HARD_DELETES_HISTORY_SQL}) WHERE scd_valid_to IS NULL
"""

ACCOUNT_CHANGE_COUNTS_SQL = f"""
WITH h AS ({CHECK_HARD_DELETES_HISTORY_SQL}),
r AS (SELECT run_no, min(run_at) AS run_at FROM account_extracts GROUP BY run_no)
SELECT r.run_no, r.run_at,
  (SELECT count(*) FROM h WHERE h.scd_valid_from = r.run_at) AS opened,
  (SELECT count(*) FROM h WHERE h.scd_valid_to = r.run_at) AS closed,
  (SELECT count(*) FROM (SELECT account_no, min(scd_valid_from) AS f FROM h GROUP BY account_no)
     WHERE f = r.run_at) AS new_accounts,
  (SELECT count(*) FROM h c WHERE c.scd_valid_to = r.run_at AND NOT EXISTS
     (SELECT 1 FROM h o WHERE o.account_no = c.account_no AND o.scd_valid_from = r.run_at))
     AS deleted
FROM r
"""

TIER_AS_OF_SQL = f"""
WITH h AS ({TIMESTAMP_HISTORY_SQL}),
o AS (SELECT DISTINCT c.order_no, c.account_no, c.order_date FROM order_headers c
      JOIN (SELECT order_no, max(batch_no) AS b FROM order_headers GROUP BY order_no) m
        ON c.order_no = m.order_no AND c.batch_no = m.b)
SELECT o.order_no, o.account_no, o.order_date, h.tier, h.scd_id
FROM o LEFT JOIN h ON h.account_no = o.account_no
  AND h.scd_valid_from <= CAST(o.order_date AS TIMESTAMP)
  AND (h.scd_valid_to IS NULL OR CAST(o.order_date AS TIMESTAMP) < h.scd_valid_to)
"""

ACCOUNT_TIER_REVENUE_SQL = f"""
SELECT t.tier, count(*) AS orders, sum(o.order_total) AS revenue
FROM ({TIER_AS_OF_SQL}) t
JOIN (SELECT DISTINCT c.order_no, c.order_total FROM order_headers c
      JOIN (SELECT order_no, max(batch_no) AS b FROM order_headers GROUP BY order_no) m
        ON c.order_no = m.order_no AND c.batch_no = m.b) o ON o.order_no = t.order_no
GROUP BY t.tier
"""

VERSION_HASH_SQL = f"""
SELECT DISTINCT account_no, updated_at, {_HASH.format(t='updated_at')} AS version_id
FROM account_extracts
"""

HISTORY_INTEGRITY_TESTS_SQL = f"""
WITH h AS ({CHECK_HARD_DELETES_HISTORY_SQL}),
f AS (
  SELECT 'one_open_version' AS test_name, (SELECT count(*) FROM (SELECT account_no FROM h
      WHERE scd_valid_to IS NULL GROUP BY account_no HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'no_overlap', (SELECT count(*) FROM h a JOIN h b
      ON a.account_no = b.account_no AND a.scd_id < b.scd_id
      AND a.scd_valid_from < coalesce(b.scd_valid_to, TIMESTAMP '9999-12-31')
      AND b.scd_valid_from < coalesce(a.scd_valid_to, TIMESTAMP '9999-12-31'))
  UNION ALL SELECT 'positive_interval', (SELECT count(*) FROM h
      WHERE scd_valid_to IS NOT NULL AND scd_valid_to <= scd_valid_from)
  UNION ALL SELECT 'unique_scd_id', (SELECT count(*) FROM (SELECT scd_id FROM h
      GROUP BY scd_id HAVING count(*) > 1)))
SELECT test_name, failures, CASE WHEN failures > 0 THEN 1 END AS should_warn,
       CASE WHEN failures > 0 THEN 1 END AS should_error FROM f
"""

# Every-column history with a column that appears at the run that first fills it: that run
# opens a new version for every account already present; other runs compare every column.
CHECK_ALL_HISTORY_SQL = f"""
WITH src AS (SELECT DISTINCT * FROM account_extracts),
ff AS (SELECT min(run_no) AS first_fill FROM account_extracts WHERE segment IS NOT NULL),
seq AS (
  SELECT *, lag(run_no) OVER w AS p_run,
         lag(ROW(account_name, tier, credit_limit, status, region_code, email, remarks,
                 updated_at, segment)) OVER w AS p_row
  FROM src WINDOW w AS (PARTITION BY account_no ORDER BY run_no)),
v AS (
  SELECT * FROM seq
  WHERE p_run IS NULL OR run_no = (SELECT first_fill FROM ff)
     OR ROW(account_name, tier, credit_limit, status, region_code, email, remarks, updated_at,
            segment) IS DISTINCT FROM p_row)
SELECT {_PAYLOAD}, {_HASH.format(t='run_at')} AS scd_id, run_at AS scd_updated_at,
       run_at AS scd_valid_from,
       lead(run_at) OVER (PARTITION BY account_no ORDER BY run_no) AS scd_valid_to
FROM v
"""
