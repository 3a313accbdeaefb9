"""Type-2 history on a hand-built three-run feed (five keys, NULLs, absences, returns)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablesmith.functions import version_hash
from tablesmith.operators import snapshot as scd
from tablesmith.session import job_warehouse
from tablesmith.warehouse import Warehouse

SCHEMA = "id int, tier string, updated_at timestamp_ntz"


def d(m, day):
    return dt.datetime(2024, m, day)


RUNS = [
    (d(1, 10), [(1, "gold", d(1, 1)), (2, None, d(1, 1)), (3, "iron", d(1, 1)),
                (4, "tin", d(1, 1))]),
    (d(2, 10), [(1, "gold", d(2, 1)), (2, "iron", d(2, 1)), (4, "zinc", d(1, 1)),
                (5, "tin", d(2, 1))]),
    (d(3, 10), [(1, "gold", d(2, 1)), (2, None, d(3, 1)), (3, "iron", d(1, 1)),
                (4, "zinc", d(1, 1)), (5, "tin", d(2, 1))]),
]


def history(spark, wh: Warehouse, strategy, hard_deletes=False, runs=RUNS):
    for now, rows in runs:
        wh.snapshot("h", spark.createDataFrame(rows, SCHEMA), strategy, now=now,
                    hard_deletes=hard_deletes)
    return wh.read("h")


def versions(h):
    return sorted(((r["id"], r["tier"], r["scd_valid_from"], r["scd_valid_to"])
                   for r in h.collect()), key=repr)


def by_repr(rows):
    return sorted(rows, key=repr)


CHECK = scd.Check("id", ["tier"])
STAMP = scd.Timestamp("id", "updated_at")


def test_check_strategy(spark, wh):
    assert versions(history(spark, wh, CHECK)) == by_repr([
        (1, "gold", d(1, 10), None),
        (2, None, d(1, 10), d(2, 10)), (2, "iron", d(2, 10), d(3, 10)), (2, None, d(3, 10), None),
        (3, "iron", d(1, 10), None),
        (4, "tin", d(1, 10), d(2, 10)), (4, "zinc", d(2, 10), None),
        (5, "tin", d(2, 10), None),
    ])


def test_a_run_computes_its_changes_once(spark, wh):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(tier):
        computed.add(1)
        return tier

    for now, rows in RUNS:
        source = spark.createDataFrame(rows, SCHEMA).withColumn("tier", counted("tier"))
        wh.snapshot("h", source, CHECK, now=now)
    assert computed.value == sum(len(rows) for _, rows in RUNS)


def test_a_run_broadcasts_no_versions(spark):
    source = spark.range(9).selectExpr("int(id) AS id", "'tin' AS tier", "timestamp_ntz'2024-02-01' AS updated_at")
    stored = scd.initial(source.withColumn("updated_at", F.lit(d(1, 1)).cast("timestamp_ntz")), STAMP)
    change_set = scd.changes(stored, source, STAMP, d(2, 10))
    for rows in (change_set, *scd.apply_to_open(stored, change_set, stored)):
        assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()


def test_check_strategy_with_hard_deletes(spark, wh):
    got = [v for v in versions(history(spark, wh, CHECK, hard_deletes=True)) if v[0] == 3]
    assert got == [(3, "iron", d(1, 10), d(2, 10)), (3, "iron", d(3, 10), None)]


def test_timestamp_strategy(spark, wh):
    assert versions(history(spark, wh, STAMP)) == by_repr([
        (1, "gold", d(1, 1), d(2, 1)), (1, "gold", d(2, 1), None),
        (2, None, d(1, 1), d(2, 1)), (2, "iron", d(2, 1), d(3, 1)), (2, None, d(3, 1), None),
        (3, "iron", d(1, 1), None),
        (4, "tin", d(1, 1), None),
        (5, "tin", d(2, 1), None),
    ])


def test_timestamp_hard_delete_with_same_updated_at_stays_closed(spark, wh):
    got = [v for v in versions(history(spark, wh, STAMP, hard_deletes=True)) if v[0] == 3]
    assert got == [(3, "iron", d(1, 1), d(2, 10))]


def test_reapplying_a_run_changes_nothing(spark, wh):
    h1 = versions(history(spark, wh, CHECK, hard_deletes=True))
    now, rows = RUNS[-1]
    wh.snapshot("h", spark.createDataFrame(rows, SCHEMA), CHECK, now=now, hard_deletes=True)
    assert versions(wh.read("h")) == h1


def test_change_not_later_than_open_version_raises(spark, wh):
    history(spark, wh, CHECK)
    with pytest.raises(Exception, match="not later"):
        wh.snapshot("h", spark.createDataFrame([(4, "lead", d(1, 1))], SCHEMA), CHECK,
                    now=d(1, 10))


def test_new_column_with_check_all_opens_versions(spark, wh):
    history(spark, wh, scd.Check("id", "all"))
    now, rows = d(4, 10), [r + ("north",) for r in RUNS[-1][1]]
    src = spark.createDataFrame(rows, SCHEMA + ", region string")
    h = wh.snapshot("h", src, scd.Check("id", "all"), now=now)
    opened = h.where(F.col("scd_valid_from") == now)
    assert opened.count() == 5 and "region" in h.columns


def test_new_column_with_listed_columns_opens_nothing(spark, wh):
    before = history(spark, wh, CHECK).count()
    now, rows = d(4, 10), [r + ("north",) for r in RUNS[-1][1]]
    src = spark.createDataFrame(rows, SCHEMA + ", region string")
    h = wh.snapshot("h", src, CHECK, now=now)
    assert h.count() == before
    assert h.where(F.col("region").isNotNull()).count() == 0


def test_version_hash_matches_known_value(spark):
    from pyspark.sql import types as T

    df = spark.createDataFrame([(1, d(1, 1))], "k int, t timestamp_ntz")
    got = df.select(version_hash(F.col("k"), (F.col("t"), T.TimestampNTZType()))).first()[0]
    assert got == "B2AC00D60FB95F4DD100B804C845CA64"


def test_changes_tags_insert_update_delete(spark, wh):
    history(spark, wh, CHECK, hard_deletes=True, runs=RUNS[:2])
    now, rows = RUNS[2]
    cs = scd.changes(wh.read("h"), spark.createDataFrame(rows, SCHEMA), CHECK, now=now,
                     hard_deletes=True)
    tags = sorted((r["scd_change_type"], r["id"]) for r in cs.collect())
    assert tags == [("insert", 2), ("insert", 3), ("update", 2)]


def _partition_files(spark, wh, name):
    import os

    loc = spark.sql(f"DESCRIBE TABLE EXTENDED {wh.qualified(name)}").where(
        "col_name = 'Location'").first()["data_type"].replace("file:", "")
    return {d: sorted(os.listdir(os.path.join(loc, d))) for d in os.listdir(loc)
            if d.startswith("scd_partition=")}


def test_later_runs_leave_closed_partitions_untouched(spark, wh):
    history(spark, wh, CHECK, runs=RUNS[:2])
    before = _partition_files(spark, wh, "h")
    closed = [p for p in before if p.startswith("scd_partition=closed")]
    assert closed, "the second run closed versions"
    history(spark, wh, CHECK, runs=RUNS[2:])
    after = _partition_files(spark, wh, "h")
    assert all(after[p] == before[p] for p in closed)
    assert "scd_partition" not in wh.read_history("h").columns


@pytest.mark.parametrize("at", ["run_written", "run_published"])
def test_stopped_run_leaves_whole_history_then_restarts(spark, wh, at):
    class Stop(RuntimeError):
        pass

    def stop(step, name):
        if step == at:
            raise Stop()

    history(spark, wh, CHECK, runs=RUNS[:2])
    before = versions(wh.read_history("h"))
    full = versions(history(spark, job_warehouse(spark, "uninterrupted"), CHECK))
    wh.hook = stop
    now, rows = RUNS[2]
    with pytest.raises(Stop):
        wh.snapshot("h", spark.createDataFrame(rows, SCHEMA), CHECK, now=now)
    assert versions(wh.read_history("h")) == (before if at == "run_written" else full)
    wh.hook = None
    wh.snapshot("h", spark.createDataFrame(rows, SCHEMA), CHECK, now=now)
    assert versions(wh.read_history("h")) == full


def test_failed_run_leaves_whole_history(spark, wh):
    history(spark, wh, CHECK, runs=RUNS[:2])
    before = versions(wh.read_history("h"))
    now, rows = RUNS[2]
    bad = spark.createDataFrame(rows, SCHEMA).withColumn("id", F.when(F.col("id") != 2, F.col("id")))
    with pytest.raises(Exception, match="NULL key"):
        wh.snapshot("h", bad, CHECK, now=now)
    assert versions(wh.read_history("h")) == before


def test_recorded_runs_change_nothing_when_applied_again(spark, wh):
    run = lambda no, tier: wh.snapshot("h", spark.createDataFrame([(1, tier, None)], SCHEMA), CHECK, now=dt.datetime(2024, no, 1), run_no=no)
    for no, tier in ((1, "a"), (2, "b"), (3, "c")):
        run(no, tier)
    before = sorted(map(tuple, wh.read_history("h").collect()), key=repr)
    for no, tier in ((3, "c"), (1, "a"), (2, "b")):
        assert sorted(map(tuple, run(no, tier).collect()), key=repr) == before
