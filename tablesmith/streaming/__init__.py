"""Keeping tables current from streams of extract rows.

Each job is a Structured Streaming query whose ``foreachBatch`` applies a micro-batch to a
stored table through :class:`~tablesmith.warehouse.Warehouse`. The stream's checkpoint records
the consumed input; the table records the last micro-batch (epoch) it published and the stream
it came from, in the same swap as the data. A restarted query replays at most the last
uncommitted epoch, and an epoch already published is skipped, so no input row is applied twice
or lost. A new checkpoint is a new stream: its epochs start anew and all its rows are applied.

Micro-batches may cut the input anywhere, so each job works on what a micro-batch can hold:

* :func:`merge_stream`: the newest image per key within the micro-batch is merged;
* :func:`replace_stream`: an order's stored lines are replaced only by a *newer* image, and
  lines of the same image arriving in a later micro-batch are added to it;
* :func:`history_stream`: rows wait in a buffer table until their run is complete (a later
  run has started, or the caller says that the input has ended), then the run is applied.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.operators import snapshot as scd
from tablesmith.operators.incremental import as_key, distinct_by_key
from tablesmith.operators.latest import latest_row, latest_rows
from tablesmith.warehouse import APPLIED_PROPERTY, Warehouse, encode_applied

EPOCH_PROPERTY = "tablesmith.stream_epoch"


def _stamp(batch: DataFrame, epoch: int) -> str:
    """What a table records about a micro-batch: the stream, by the id its checkpoint keeps, and
    the epoch."""
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}:{epoch}"


def _is_published(wh: Warehouse, name: str, batch: DataFrame, epoch: int) -> bool:
    """Whether ``name`` holds this micro-batch already, after repairing a stopped swap."""
    wh.recover(name)
    if wh.kind(name) != "table":
        return False
    stream, _, last = wh.properties(name).get(EPOCH_PROPERTY, "").rpartition(":")
    return stream == _stamp(batch, epoch).rpartition(":")[0] and epoch <= int(last)


def _run(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]):
    """Run ``handle`` on every micro-batch of what is available now, then return."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def merge_stream(
    stream: DataFrame,
    wh: Warehouse,
    name: str,
    key: str | list[str],
    order_by: str,
    checkpoint: str,
    buckets: int | None = None,
) -> DataFrame:
    """Merge every micro-batch of ``stream`` into ``name`` on ``key``; returns the table.

    Rows arrive in ``order_by`` order. Within a micro-batch only the row with the highest
    ``order_by`` per key counts (identical copies collapse); it overwrites the stored row.
    With ``buckets`` the table is stored bucketed on the key, so a large micro-batch's
    merge shuffles only the micro-batch.
    """
    keys = as_key(key)

    def handle(batch: DataFrame, epoch: int) -> None:
        if _is_published(wh, name, batch, epoch):
            return
        newest = latest_row(batch, keys, order_by)
        wh.incremental(name, newest, unique_key=keys, strategy="merge", unique_source=True,
                       bucket_by=(buckets, keys) if buckets else None,
                       properties={EPOCH_PROPERTY: _stamp(batch, epoch)})

    _run(stream, checkpoint, handle)
    return wh.read(name)


def replace_stream(
    stream: DataFrame,
    wh: Warehouse,
    name: str,
    key: str,
    order_by: str,
    checkpoint: str,
    buckets: int | None = None,
) -> DataFrame:
    """Replace each key's stored rows by its newest image as the image arrives.

    Within a micro-batch, only the rows of a key's highest ``order_by`` count. Stored rows of
    that key from an older image are deleted; stored rows of the same image (the image was
    split across micro-batches) stay, and the new rows join them. Repeats are kept. With
    ``buckets`` the table is stored bucketed on the key.
    """
    bucket_by = (buckets, [key]) if buckets else None

    def handle(batch: DataFrame, epoch: int) -> None:
        if _is_published(wh, name, batch, epoch):
            return
        incoming = latest_rows(batch, key, order_by)
        if wh.kind(name) != "table":
            wh.table(name, incoming, properties={EPOCH_PROPERTY: _stamp(batch, epoch)},
                     bucket_by=bucket_by)
            return
        stored = wh.read(name)
        newest = incoming.groupBy(key).agg(F.max(order_by).alias("__ts_newest"))
        older = stored.join(newest, key, "left").where(
            F.col("__ts_newest").isNull() | (F.col(order_by) >= F.col("__ts_newest"))
        ).select(*stored.columns)
        wh.table(name, older.unionByName(incoming.select(*stored.columns)),
                 properties={EPOCH_PROPERTY: _stamp(batch, epoch)}, bucket_by=bucket_by)

    _run(stream, checkpoint, handle)
    return wh.read(name)


def history_stream(
    stream: DataFrame,
    wh: Warehouse,
    name: str,
    strategy: scd.Strategy,
    run_column: str,
    run_time_column: str,
    checkpoint: str,
    hard_deletes: bool = False,
    ended: bool = False,
) -> DataFrame | None:
    """Maintain a type-2 history from extract rows streamed run by run.

    A run is applied (``now`` = its run time) once it is complete: when a row of a later run
    has arrived, or when the input has ``ended``, which only the caller can know. Rows of the
    run still arriving wait in a buffer table published with the epoch, so neither a restart
    nor input that runs dry for a while loses any of them. Returns the history, or None before
    its first run is complete.
    """
    buffer = name + "__ts_pending"
    keys = as_key(strategy.key)

    def apply_runs(rows: DataFrame, upto_exclusive: int | None) -> None:
        applied = wh.applied(name)
        stamps = rows.groupBy(run_column).agg(F.min(run_time_column).alias("t"))
        if upto_exclusive is not None:
            stamps = stamps.where(F.col(run_column) < upto_exclusive)
        for r in stamps.orderBy(run_column).collect():
            run_no, run_at = r[0], r[1]
            if run_no in applied:
                continue
            source = distinct_by_key(
                rows.where(F.col(run_column) == run_no).drop(run_column, run_time_column), keys)
            wh.snapshot(name, source, strategy, now=run_at, hard_deletes=hard_deletes,
                        properties={APPLIED_PROPERTY: encode_applied(applied | {run_no})})
            applied.add(run_no)

    def handle(batch: DataFrame, epoch: int) -> None:
        if _is_published(wh, buffer, batch, epoch):
            return
        pending = batch if wh.kind(buffer) != "table" else wh.read(buffer).unionByName(batch)
        last = pending.agg(F.max(run_column)).first()[0]
        if last is None:
            return
        apply_runs(pending, last)
        wh.table(buffer, pending.where(F.col(run_column) >= last),
                 properties={EPOCH_PROPERTY: _stamp(batch, epoch)})

    _run(stream, checkpoint, handle)
    if ended and wh.kind(buffer) == "table":
        apply_runs(wh.read(buffer), None)
    return wh.read_history(name) if wh.kind(name) else None
