"""Publishing query results as tables and views, and keeping them up to date.

``Warehouse`` owns one catalog database. It is the only part of the library that writes: the
operators build lazy plans, and the warehouse runs them into a staging table, then swaps the
staging table in for the target. A build that fails leaves the previous table and its rows in
place, and a run stopped between the renames is repaired by the next run (:meth:`recover`).

Swap order (safe for partitioned tables, whose partition entries keep pointing at the old
folder after a rename):

1. write the staging table completely;
2. rename the target to the backup name and re-register its partitions;
3. rename the staging table to the target name and re-register its partitions;
4. drop the backup and refresh the target.

Spark's file tables reject row-level ``MERGE``/``UPDATE``/``DELETE``, so each incremental run
is a rewrite. A partitioned target is rewritten only in the partitions a run touches, through
a dynamic partition overwrite from the staging table. If a run stops within that overwrite, the
next one finishes it from the staging table; until then readers may see both old and new partitions.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablesmith.operators import incremental as inc
from tablesmith.operators import schema as sch
from tablesmith.operators import snapshot as scd

STRATEGIES = ("merge", "delete+insert", "insert_overwrite", "append")
STAGE_SUFFIX = "__ts_stage"
BACKUP_SUFFIX = "__ts_backup"
# Rows of later loads whose deletes the table has yet to carry out, partitioned by load.
PENDING_SUFFIX = "__ts_loads"
LOAD_PARTITION = "ts_load"
# The loads that count, and their key. Setting it is what publishes a load.
PENDING_PROPERTY = "tablesmith.loads"
APPLIED_PROPERTY = "tablesmith.applied"
# On a staging table: it is complete, and its rows replace partitions of the target.
REPLACES_PROPERTY = "tablesmith.replaces"
# On a table: an append that may have stopped before its batch was recorded.
APPENDING_PROPERTY = "tablesmith.appending"
# Storage partition of history tables: "open" or "closed", and the number of the run that wrote it.
HISTORY_PARTITION = "scd_partition"
# How many runs have lengthened each sized text column.
WIDENED_PROPERTY = "tablesmith.widened"
# The last run whose partitions count. Setting it is what publishes a run.
HISTORY_RUN_PROPERTY = "tablesmith.history_run"


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` unchanged."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def encode_applied(batches: Iterable[int]) -> str:
    """Compact text for a set of batch numbers: ``1-12,14``."""
    nums = sorted(set(int(b) for b in batches))
    parts, i = [], 0
    while i < len(nums):
        j = i
        while j + 1 < len(nums) and nums[j + 1] == nums[j] + 1:
            j += 1
        parts.append(str(nums[i]) if i == j else f"{nums[i]}-{nums[j]}")
        i = j + 1
    return ",".join(parts)


def decode_applied(text: str | None) -> set[int]:
    """The batch numbers written by :func:`encode_applied`."""
    out: set[int] = set()
    for part in (text or "").split(","):
        if not part:
            continue
        lo, _, hi = part.partition("-")
        out.update(range(int(lo), int(hi or lo) + 1))
    return out


class Warehouse:
    """Tables and views of one database, built from DataFrames.

    ``hook`` is called with a step name (``"staged"``, ``"target_moved"``, ``"swapped"``)
    during each publish; a hook that raises stops the run at that point, which is how
    resumable jobs are exercised.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        hook: Callable[[str, str], None] | None = None,
    ):
        self.spark = spark
        self.database = database
        self.hook = hook
        self._parts: dict[str, list[str]] = {}
        self._buckets: dict[str, tuple[int, list[str]] | None] = {}
        self._described: dict[str, tuple[str | None, dict[str, str]]] = {}
        where = f" LOCATION {sql_string(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")

    # -- names and lookups -------------------------------------------------------------

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def kind(self, name: str) -> str | None:
        """``"table"``, ``"view"`` or ``None`` when nothing of that name exists."""
        full = f"{self.database}.{name}"
        try:
            t = self.spark.catalog.getTable(full)
        except AnalysisException:
            return None
        return "view" if (t.tableType or "").upper() == "VIEW" else "table"

    def exists(self, name: str) -> bool:
        return self.kind(name) is not None

    def read(self, name: str) -> DataFrame:
        """A fresh read of the stored relation (never a plan taken before a swap).

        Of a history, only the partitions of published runs are read. Loads that wait to be carried
        out (see :meth:`incremental`) are applied as the rows are read.
        """
        df = self.spark.table(self.qualified(name))
        if HISTORY_PARTITION not in df.columns:
            pending = self._pending(name)
            if pending:
                loads = self.spark.table(self.qualified(name + PENDING_SUFFIX)).where(F.col(LOAD_PARTITION) <= pending["loads"])
                apply = inc.merge_loads if pending.get("strategy") == "merge" else inc.delete_insert_loads
                return apply(df, loads, pending["key"], LOAD_PARTITION)
            return df
        run = self._history_run(name)
        part = F.col(HISTORY_PARTITION)
        return df.where((part == _run_partition("open", run)) | part.between("closed_", _run_partition("closed", run)))

    def _pending(self, name: str) -> dict | None:
        text = self.properties(name).get(PENDING_PROPERTY)
        return json.loads(text) if text else None

    def _history_run(self, name: str) -> int:
        return int(self.properties(name).get(HISTORY_RUN_PROPERTY, "0"))

    def refresh(self, name: str) -> None:
        """Forget cached file listings of ``name`` after its files changed."""
        self.spark.catalog.refreshTable(f"{self.database}.{name}")

    def properties(self, name: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        return {r["key"]: r["value"] for r in rows}

    def partition_columns(self, name: str) -> list[str]:
        """Partition columns of a stored table (remembered for tables published here)."""
        if name not in self._parts:
            cols = self.spark.catalog.listColumns(f"{self.database}.{name}")
            self._parts[name] = [c.name for c in cols if c.isPartition]
        return list(self._parts[name])

    def bucket_spec(self, name: str) -> tuple[int, list[str]] | None:
        """``(buckets, columns)`` of a bucketed stored table, else None."""
        if name not in self._buckets:
            info = {r["col_name"]: r["data_type"] for r in
                    self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}").collect()}
            if "Num Buckets" in info and info.get("Bucket Columns"):
                cols = [c.strip().strip("`") for c in info["Bucket Columns"].strip("[]").split(",")]
                self._buckets[name] = (int(info["Num Buckets"]), cols)
            else:
                self._buckets[name] = None
        return self._buckets[name]

    def _partition_values(self, name: str, part_cols: list[str]) -> list[tuple]:
        """Partition values of a stored table, from the catalog (no data is read).

        Values come back as text, as stored in partition paths; a NULL value reads as None.
        """
        from urllib.parse import unquote

        out = []
        for r in self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect():
            spec = dict(p.split("=", 1) for p in r[0].split("/"))
            vals = tuple(unquote(spec[c]) for c in part_cols)
            out.append(tuple(None if v == DEFAULT_PARTITION else v for v in vals))
        return out

    def applied(self, name: str) -> set[int]:
        """Batch numbers recorded as applied with the stored table (after any repair)."""
        self.recover(name)
        if self.kind(name) != "table":
            return set()
        return decode_applied(self.properties(name).get(APPLIED_PROPERTY))

    def _step(self, step: str, name: str) -> None:
        if self.hook is not None:
            self.hook(step, name)

    def _drop(self, name: str) -> None:
        self._parts.pop(name, None)
        self._buckets.pop(name, None)
        kind = self.kind(name)
        if kind == "view":
            self.spark.sql(f"DROP VIEW {self.qualified(name)}")
        elif kind == "table":
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")

    def _rename(self, old: str, new: str, partitioned: bool) -> None:
        what = "VIEW" if self.kind(old) == "view" else "TABLE"
        self.spark.sql(f"ALTER {what} {self.qualified(old)} RENAME TO {self.qualified(new)}")
        if old in self._parts:
            self._parts[new] = self._parts.pop(old)
        if old in self._buckets:
            self._buckets[new] = self._buckets.pop(old)
        if partitioned:
            self.spark.catalog.recoverPartitions(f"{self.database}.{new}")

    def _set_properties(self, name: str, properties: dict[str, str] | None, comment: str | None):
        props = dict(properties or {})
        if comment is not None:
            props["comment"] = comment
        if props:
            body = ", ".join(f"{sql_string(k)} = {sql_string(v)}" for k, v in props.items())
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ({body})")

    # -- descriptions ------------------------------------------------------------------

    def descriptions(self, name: str) -> tuple[str | None, dict[str, str]]:
        """The stored description of a relation, and those of its columns by lower-case name."""
        if not self.exists(name):
            return None, {}
        fields = self.spark.table(self.qualified(name)).schema.fields
        columns = {f.name.lower(): f.metadata["comment"] for f in fields if f.metadata.get("comment")}
        return self.spark.catalog.getTable(f"{self.database}.{name}").description, columns

    def describe(self, name: str, comment: str | None = None, columns: dict[str, str] | None = None) -> None:
        """Describe a relation and its columns, for this and all later runs.

        A stored table takes the descriptions at once; a view, and a relation that does not exist
        yet, when it is next built. Runs keep the descriptions they find, so one call is enough.
        """
        columns = {k.lower(): v for k, v in (columns or {}).items()}
        self._described[name] = (comment, columns)
        if self.kind(name) != "table":
            return
        self._set_properties(name, None, comment)
        stored = self.descriptions(name)[1]
        for c in self.spark.table(self.qualified(name)).columns:
            text = columns.get(c.lower())
            if text is not None and text != stored.get(c.lower()):
                self.spark.sql(f"ALTER TABLE {self.qualified(name)} ALTER COLUMN `{c}` COMMENT {sql_string(text)}")

    def _next_descriptions(self, name, comment, columns) -> tuple[str | None, dict[str, str]]:
        """Descriptions for a new build: those given, else declared, else stored."""
        stored, stored_columns = self.descriptions(name)
        declared, declared_columns = self._described.get(name, (None, {}))
        given = {k.lower(): v for k, v in (columns or {}).items()}
        comment = next((c for c in (comment, declared, stored) if c is not None), None)
        return comment, {**stored_columns, **declared_columns, **given}

    # -- recovery ----------------------------------------------------------------------

    def recover(self, name: str) -> bool:
        """Repair what a stopped publish left behind; True if a backup was restored.

        A backup with no target means the run stopped after moving the target aside: the
        backup is the only copy and becomes the target again. A backup beside a target is a
        leftover of a finished swap. A staging table is an unfinished build, unless it is marked as
        replacing partitions: then the replacement is carried out to its end. An append that was
        not recorded is recorded if its rows are there.
        """
        backup, stage = name + BACKUP_SUFFIX, name + STAGE_SUFFIX
        restored = False
        if self.exists(backup):
            if self.exists(name):
                self._drop(backup)
            else:
                part = bool(self.partition_columns(backup))
                self._rename(backup, name, part)
                restored = True
        if self.exists(stage):
            if REPLACES_PROPERTY in self.properties(stage):
                self._replace_partitions(name)
            else:
                self._drop(stage)
        if self.kind(name) == "table":
            self._settle_append(name)
        if self.exists(name + PENDING_SUFFIX) and not (self.exists(name) and self._pending(name)):
            self._drop(name + PENDING_SUFFIX)
        return restored

    def _settle_append(self, name: str) -> None:
        pending = self.properties(name).get(APPENDING_PROPERTY)
        if not pending:
            return
        pending = json.loads(pending)
        self.refresh(name)
        rows = self.read(name).count()
        if rows == pending["rows_after"]:
            self._set_properties(name, {**pending["properties"], APPENDING_PROPERTY: ""}, None)
        elif rows == pending["rows_before"]:
            self._set_properties(name, {APPENDING_PROPERTY: ""}, None)
        else:
            raise RuntimeError(
                f"{name} has {rows} rows after a stopped append; {pending['rows_before']} (not appended) "
                f"or {pending['rows_after']} (appended) were expected")

    # -- table, view, inline -----------------------------------------------------------

    def table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] | None = None,
        comment: str | None = None,
        column_comments: dict[str, str] | None = None,
        properties: dict[str, str] | None = None,
        bucket_by: tuple[int, Sequence[str]] | None = None,
    ) -> DataFrame:
        """Build ``df`` under a staging name and swap it in for ``name`` (table or view).

        ``bucket_by = (n, columns)`` stores the table hash-bucketed on ``columns``, so later
        joins and aggregates on those columns read it co-partitioned instead of shuffling it.
        """
        self.recover(name)
        return self._publish(name, df, partition_by, comment, column_comments, properties,
                             bucket_by)

    def _publish(self, name, df, partition_by=None, comment=None, column_comments=None,
                 properties=None, bucket_by=None) -> DataFrame:
        """Stage and swap, for callers that have already repaired ``name``."""
        stage = name + STAGE_SUFFIX
        comment, column_comments = self._next_descriptions(name, comment, column_comments)
        if column_comments:
            df = df.select(*[
                F.col(f"`{f.name}`").alias(f.name, metadata={**f.metadata, "comment": column_comments[f.name.lower()]})
                if f.name.lower() in column_comments else F.col(f"`{f.name}`")
                for f in df.schema.fields
            ])
        if bucket_by:  # one task writes each bucket, so there are no more files than buckets
            df = df.repartition(int(bucket_by[0]), *[F.col(f"`{c}`") for c in bucket_by[1]])
        writer = df.write.format("parquet").mode("error")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            writer = writer.bucketBy(int(bucket_by[0]), *bucket_by[1])
        try:
            writer.saveAsTable(f"{self.database}.{stage}")
            self._parts[stage] = list(partition_by or [])
            self._buckets[stage] = (int(bucket_by[0]), list(bucket_by[1])) if bucket_by else None
            self._set_properties(stage, properties, comment)
        except Exception:
            self._drop(stage)
            raise
        self._step("staged", name)
        self._swap(name, stage, bool(partition_by))
        return self.read(name)

    def _swap(self, name: str, stage: str, partitioned: bool) -> None:
        backup = name + BACKUP_SUFFIX
        kind = self.kind(name)
        if kind:
            self._rename(name, backup, kind == "table" and bool(self.partition_columns(name)))
            self._step("target_moved", name)
        self._rename(stage, name, partitioned)
        self._step("swapped", name)
        if kind:
            self._drop(backup)
        self.refresh(name)

    def view(self, name: str, sql: str) -> DataFrame:
        """Store ``sql`` as a view named ``name``, replacing a view or a table.

        The query is analysed before anything is dropped, so an invalid query leaves the old
        relation. A stored view reads catalog tables by name, so it follows later swaps. It takes
        the descriptions declared by :meth:`describe`, or keeps those of the relation it replaces.
        Columns without one have the description of the column that they select.
        """
        names = self.spark.sql(sql).columns
        self.recover(name)
        comment, comments = self._next_descriptions(name, None, None)
        columns = ", ".join(
            f"`{c}`" + (f" COMMENT {sql_string(comments[c.lower()])}" if c.lower() in comments else "") for c in names)
        about = f" COMMENT {sql_string(comment)}" if comment is not None else ""
        backup = name + BACKUP_SUFFIX
        moved = False
        if self.kind(name) == "table":
            part = bool(self.partition_columns(name))
            self._rename(name, backup, part)
            moved = True
        try:
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} ({columns}){about} AS {sql}")
        except Exception:
            if moved:
                self._rename(backup, name, bool(self.partition_columns(backup)))
            raise
        if moved:
            self._drop(backup)
        return self.spark.table(self.qualified(name))

    @staticmethod
    def inline(df: DataFrame) -> DataFrame:
        """An inline model stores nothing: consumers read its plan directly."""
        return df

    def append(self, name: str, df: DataFrame, by_position: bool = True) -> DataFrame:
        """Append rows to a stored table without rewriting it.

        By position, as ``INSERT INTO ... SELECT`` does: the n-th column of ``df`` fills the
        n-th column of the table whatever its name. Otherwise columns match by name.
        """
        self.recover(name)
        self.carry_out_loads(name)
        return self._append(name, df, by_position)

    def _append(self, name: str, df: DataFrame, by_position: bool) -> DataFrame:
        if self.kind(name) != "table":
            raise ValueError(f"{name} is not a stored table")
        target_cols = self.read(name).columns
        if not by_position:
            df = df.select(*target_cols)
        elif len(df.columns) != len(target_cols):
            raise ValueError(f"{name} has {len(target_cols)} columns, the rows have {len(df.columns)}")
        df.write.insertInto(f"{self.database}.{name}")
        self.refresh(name)
        return self.read(name)

    def _append_recorded(self, name: str, df: DataFrame, properties: dict[str, str]) -> DataFrame:
        """Appends ``df`` and sets ``properties``, which tell later runs that it was applied.

        Row counts noted beforehand let :meth:`recover` tell whether a stopped run got as far as
        appending, so that its rows are neither lost nor doubled.
        """
        before = self.read(name).count()
        pending = {"rows_before": before, "rows_after": before + df.count(), "properties": properties}
        self._set_properties(name, {APPENDING_PROPERTY: json.dumps(pending)}, None)
        self._step("append_noted", name)
        self._append(name, df, by_position=False)
        self._step("appended", name)
        self._set_properties(name, {**properties, APPENDING_PROPERTY: ""}, None)
        return self.read(name)

    # -- incremental -------------------------------------------------------------------

    def incremental(
        self,
        name: str,
        df: DataFrame,
        unique_key: str | Sequence[str] | None = None,
        strategy: str | None = None,
        update_columns: Sequence[str] | None = None,
        predicates: str | Column | Sequence[str | Column] | None = None,
        on_schema_change: str = "ignore",
        full_refresh: bool = False,
        partition_by: Sequence[str] | None = None,
        properties: dict[str, str] | None = None,
        unique_source: bool = False,
        bucket_by: tuple[int, Sequence[str]] | None = None,
        defer: bool = False,
    ) -> DataFrame:
        """Apply one batch to the table ``name`` and return the stored result.

        No table (or a view, or ``full_refresh``): build the batch as the table. Otherwise
        reconcile schemas under ``on_schema_change``, apply ``strategy`` (``merge`` by
        default) and publish. ``unique_source`` rejects a batch that holds one key in two
        rows, before anything is written. ``append`` and keyless merges add files without rewriting the
        stored rows. A partitioned table is rewritten only in the partitions the batch
        touches. ``bucket_by`` buckets a table this run creates; a bucketed table keeps its
        buckets across rewrites, so each run's join on the key shuffles only the batch.

        Text columns stored with a length (see :func:`tablesmith.operators.schema.with_text_lengths`)
        keep it, and take the batch's if that is longer: the one it declares, or else one measured.

        With ``defer``, a ``delete+insert`` writes only the batch, and so does a ``merge`` of a
        ``unique_source`` that updates all columns without predicates. :meth:`read` leaves out the rows it
        replaces, and :meth:`carry_out_loads` removes those of all deferred batches in one rewrite, so
        a row of batches to catch up on does not rewrite the table for each. Any other change carries
        them out first.
        """
        strategy = strategy or "merge"
        keys = inc.as_key(unique_key)
        lengths = sch.text_lengths(df.schema)
        if unique_source and keys:
            df = inc.distinct_by_key(df, keys)
        if strategy not in STRATEGIES:
            raise ValueError(f"unknown incremental strategy {strategy!r}; use one of {STRATEGIES}")
        if strategy == "delete+insert" and predicates is not None:
            raise ValueError("delete+insert takes no predicates")
        if update_columns is not None and strategy != "merge":
            raise ValueError("update_columns applies to merge only")
        self.recover(name)
        kind = self.kind(name)
        whole_rows = strategy == "merge" and unique_source and update_columns is None and predicates is None
        defer = defer and bool(keys) and (strategy == "delete+insert" or whole_rows)
        if kind == "table" and not full_refresh:
            pending = self._pending(name)
            if pending and not (defer and pending["key"] == keys and pending.get("strategy", "delete+insert") == strategy):
                self.carry_out_loads(name)
        if kind != "table" or full_refresh:
            return self._publish(name, sch.with_text_lengths(df, lengths), partition_by=partition_by,
                                 properties=properties, bucket_by=bucket_by)

        stored = self.read(name)
        part_cols = self.partition_columns(name)
        target, source = sch.reconcile(stored, df, on_schema_change)
        schema_changed = [(f.name, f.dataType) for f in target.schema] != [(f.name, f.dataType) for f in stored.schema]
        before = sch.text_lengths(stored.schema)
        lengths = {**sch.measured_lengths(source, [c for c in before if c not in lengths]), **lengths} if before else lengths
        longer = {c: n for c, n in lengths.items() if c in before and n > before[c]}
        lengths = {**lengths, **before, **longer}
        if longer:
            schema_changed = True
            runs = json.loads(self.properties(name).get(WIDENED_PROPERTY, "{}"))
            runs.update({c: runs.get(c, 0) + 1 for c in longer})
            properties = {**(properties or {}), WIDENED_PROPERTY: json.dumps(runs)}
        elif before and WIDENED_PROPERTY in (kept := self.properties(name)):
            properties = {**(properties or {}), WIDENED_PROPERTY: kept[WIDENED_PROPERTY]}

        if (strategy == "append" or (strategy in ("merge", "delete+insert") and not keys)) \
                and not schema_changed:
            if properties:
                return self._append_recorded(name, source, properties)
            return self._append(name, source, by_position=False)

        if defer and not schema_changed:
            return self._defer_load(name, source.select(*stored.columns), keys, strategy, properties)

        def apply(t: DataFrame) -> DataFrame:
            if strategy == "merge":
                return inc.merge(t, source, keys, update_columns, predicates,
                                 check=not unique_source)
            if strategy == "delete+insert":
                return inc.delete_insert(t, source, keys)
            if strategy == "insert_overwrite":
                return inc.insert_overwrite(t, source, predicates)
            return inc.append(t, source)

        if part_cols and not schema_changed and strategy != "insert_overwrite":
            return self._rewrite_partitions(name, target, source, keys, part_cols, apply,
                                            properties)
        return self._publish(name, sch.with_text_lengths(apply(target), lengths), partition_by=part_cols or None,
                             properties=properties, bucket_by=self.bucket_spec(name))

    def _defer_load(
        self, name: str, rows: DataFrame, keys: list[str], strategy: str, properties: dict[str, str] | None
    ) -> DataFrame:
        """Writes a batch beside the table; one property change then makes it count."""
        loads, number = name + PENDING_SUFFIX, (self._pending(name) or {"loads": 0})["loads"] + 1
        rows = rows.withColumn(LOAD_PARTITION, F.lit(number))
        if number == 1:
            rows.write.format("parquet").mode("error").partitionBy(LOAD_PARTITION).saveAsTable(f"{self.database}.{loads}")
        else:
            # What a stopped run may have left of this load.
            self.spark.sql(f"ALTER TABLE {self.qualified(loads)} DROP IF EXISTS PARTITION ({LOAD_PARTITION} = {number})")
            with _session_setting(self.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
                rows.write.insertInto(f"{self.database}.{loads}", overwrite=True)
            self.refresh(loads)
        self._step("load_written", name)
        pending = json.dumps({"loads": number, "key": keys, "strategy": strategy})
        self._set_properties(name, {**(properties or {}), PENDING_PROPERTY: pending}, None)
        self._step("load_published", name)
        return self.read(name)

    def carry_out_loads(self, name: str) -> DataFrame:
        """Rewrites the table once without the rows that deferred batches replace, and with theirs."""
        if self.kind(name) != "table" or not self._pending(name):
            return self.read(name)
        kept = {k: v for k, v in self.properties(name).items() if k.startswith("tablesmith.") and k != PENDING_PROPERTY}
        lengths = sch.text_lengths(self.spark.table(self.qualified(name)).schema)
        self._publish(name, sch.with_text_lengths(self.read(name), lengths), partition_by=self.partition_columns(name) or None,
                      properties=kept, bucket_by=self.bucket_spec(name))
        self._drop(name + PENDING_SUFFIX)
        return self.read(name)

    def _rewrite_partitions(
        self,
        name: str,
        target: DataFrame,
        source: DataFrame,
        keys: list[str],
        part_cols: list[str],
        apply: Callable[[DataFrame], DataFrame],
        properties: dict[str, str] | None,
    ) -> DataFrame:
        """Rewrite only the partitions that hold a replaced row or receive a batch row.

        The touched partition values are partition metadata (bounded by the number of
        partitions), so they are collected and turned into a static filter that prunes the
        target scan. The new contents go to a staging table first; a dynamic partition
        overwrite then replaces exactly those partitions, and a touched partition left with
        no rows is dropped.
        """
        hit = source.select(*part_cols)
        if keys:
            stored, names = inc.with_keys(target, keys)
            changed = inc.with_keys(source, keys)[0].select(*names).distinct()
            hit = hit.unionByName(stored.join(changed.hint(inc.GROWING_JOIN), names, "left_semi").select(*part_cols))
        touched = [tuple(r) for r in hit.distinct().collect()]
        if not touched:
            self._set_properties(name, properties, None)
            return self.read(name)
        new_rows = apply(target.where(_partition_filter(part_cols, touched)))
        stage = name + STAGE_SUFFIX
        try:
            new_rows.write.format("parquet").mode("error").partitionBy(*part_cols) \
                .saveAsTable(f"{self.database}.{stage}")
            self._parts[stage] = list(part_cols)
        except Exception:
            self._drop(stage)
            raise
        self._step("staged", name)
        kept = set(self._partition_values(stage, part_cols))
        emptied = {tuple(_as_text(v) for v in t) for t in touched} - kept
        todo = {"emptied": [list(v) for v in emptied], "properties": properties or {}}
        self._set_properties(stage, {REPLACES_PROPERTY: json.dumps(todo)}, None)
        self._step("replacing", name)
        self._replace_partitions(name)
        return self.read(name)

    def _replace_partitions(self, name: str) -> None:
        """Puts the staged partitions in place of the target's; may be repeated after a stop."""
        stage = name + STAGE_SUFFIX
        todo = json.loads(self.properties(stage)[REPLACES_PROPERTY])
        part_cols = self.partition_columns(stage)
        cols = ", ".join(f"`{c}`" for c in self.read(stage).columns)
        parts = ", ".join(f"`{c}`" for c in part_cols)
        with _session_setting(self.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {self.qualified(name)} PARTITION ({parts}) "
                f"SELECT {cols} FROM {self.qualified(stage)}"
            )
        self._step("partitions_written", name)
        for values in todo["emptied"]:
            spec = ", ".join(
                f"`{c}` = {sql_string(DEFAULT_PARTITION if v is None else v)}"
                for c, v in zip(part_cols, values)
            )
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS PARTITION ({spec})")
        self._set_properties(name, todo["properties"], None)
        self._step("partitions_recorded", name)
        self._drop(stage)
        self.refresh(name)

    # -- snapshot --------------------------------------------------------------------------

    def read_history(self, name: str) -> DataFrame:
        """The stored history without its storage partition column."""
        df = self.read(name)
        return df.drop(HISTORY_PARTITION) if HISTORY_PARTITION in df.columns else df

    def snapshot(
        self,
        name: str,
        source: DataFrame,
        strategy: scd.Strategy,
        now: _dt.datetime,
        hard_deletes: bool | str = False,
        properties: dict[str, str] | None = None,
        run_no: int | None = None,
    ) -> DataFrame:
        """Apply one run of ``source`` to the history table ``name``; returns the history.

        A run with a number is recorded with the history. Applying a recorded run again, the latest
        or an older one, changes nothing.

        The history is stored partitioned by ``scd_partition``: one partition holds the open
        versions, and each run that closes versions writes them to a partition of its own. A run
        reads the open partition (pruned scan) and the version ids, and writes only new open and
        closed partitions, so its writes follow the open versions and the batch, not the length
        of the history.

        New partitions are written beside those in use. One change of a table property, which
        also records the run, then makes them count; the old open partition is dropped last. A
        run that stops or fails before that change leaves the history as it was, and its files
        are overwritten by the next run.
        A run that adds or widens columns rewrites the whole history once, by a swap.
        """
        self.recover(name)
        kind = self.kind(name)
        if kind == "view":
            raise scd.SnapshotError(f"{name} is a view, not a history table")
        if run_no is not None:
            done = decode_applied(self.properties(name).get(APPLIED_PROPERTY)) if kind else set()
            if run_no in done:
                return self.read_history(name)
            properties = {**(properties or {}), APPLIED_PROPERTY: encode_applied(done | {run_no})}
        # Copies of a row collapse; two different rows for one key fail the run.
        rows, by = scd.keyed(source, strategy)
        source = inc.distinct_by_key(rows, inc.as_key(by.key)).select(source.columns)
        if kind is None:
            first = scd.initial(source, strategy, now).withColumn(
                HISTORY_PARTITION, F.lit(_run_partition("open", 0)))
            self._publish(name, first, partition_by=[HISTORY_PARTITION],
                          properties={**(properties or {}), HISTORY_RUN_PROPERTY: "0"})
            return self.read_history(name)
        stored = self.read(name)
        run = self._history_run(name) + 1
        properties = {**(properties or {}), HISTORY_RUN_PROPERTY: str(run)}
        if HISTORY_PARTITION not in stored.columns:
            history = stored
            open_versions = stored.where(F.col(scd.SCD_VALID_TO).isNull())
        else:
            history = stored.drop(HISTORY_PARTITION)
            open_versions = stored.where(
                F.col(HISTORY_PARTITION) == _run_partition("open", run - 1)).drop(HISTORY_PARTITION)
            # What a stopped run may have left. Dropped now, since that makes Spark forget what it cached of the table.
            for kind in ("open", "closed"):
                self._drop_history_partition(name, kind, run)
        change_set = scd.changes(open_versions, source, strategy, now, hard_deletes)
        change_set = change_set.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if HISTORY_PARTITION not in stored.columns or scd.evolves(history, change_set):
                whole = scd.apply(history, change_set)
                if HISTORY_PARTITION in stored.columns:
                    whole = whole.join(
                        stored.select(scd.SCD_ID, F.col(HISTORY_PARTITION).alias("__ts_part")),
                        scd.SCD_ID, "left")
                else:
                    whole = whole.withColumn("__ts_part", F.lit(None).cast("string"))
                whole = whole.withColumn(
                    HISTORY_PARTITION,
                    F.when(F.col(scd.SCD_VALID_TO).isNull(), F.lit(_run_partition("open", run)))
                    .when(F.col("__ts_part").startswith("closed_"), F.col("__ts_part"))
                    .otherwise(F.lit(_run_partition("closed", run))),
                ).drop("__ts_part")
                payload = [c for c in whole.columns
                           if c not in scd.SCD_COLUMNS and c != HISTORY_PARTITION]
                self._publish(name, whole.select(*payload, *scd.SCD_COLUMNS, HISTORY_PARTITION),
                              partition_by=[HISTORY_PARTITION], properties=properties)
                return self.read_history(name)
            times = change_set.agg(*[f(scd.SCD_VALID_FROM).cast("string") for f in (F.min, F.max)]).first()
            times = [F.lit(t).cast("timestamp_ntz") for t in times]
            same_time = history.where(F.col(scd.SCD_VALID_FROM).between(*times))
            still_open, closed = scd.apply_to_open(open_versions, change_set, same_time)
            self._publish_run(name, still_open, closed, run, properties)
            return self.read_history(name)
        finally:
            change_set.unpersist()

    def _publish_run(self, name, still_open, closed, run, properties):
        rows = still_open.withColumn(HISTORY_PARTITION, F.lit(_run_partition("open", run))).unionByName(
            closed.withColumn(HISTORY_PARTITION, F.lit(_run_partition("closed", run))))
        with _session_setting(self.spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
            rows.write.insertInto(f"{self.database}.{name}", overwrite=True)
        self._step("run_written", name)
        self._set_properties(name, properties, None)
        self._step("run_published", name)
        self._drop_history_partition(name, "open", run - 1)
        self.refresh(name)

    def _drop_history_partition(self, name, kind, run):
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS PARTITION "
                       f"(`{HISTORY_PARTITION}` = {sql_string(_run_partition(kind, run))})")


def _run_partition(kind: str, run: int) -> str:
    return f"{kind}_{run:010d}"


DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _partition_filter(part_cols: list[str], values: list[tuple]) -> Column:
    """A static filter selecting exactly the given partitions (prunes the scan)."""
    if len(part_cols) == 1:
        present = [v[0] for v in values if v[0] is not None]
        cond = F.col(part_cols[0]).isin(present)
        if len(present) < len(values):
            cond = cond | F.col(part_cols[0]).isNull()
        return cond
    cond = None
    for vals in values:
        c = None
        for col, v in zip(part_cols, vals):
            e = F.col(col).isNull() if v is None else (F.col(col) == F.lit(v))
            c = e if c is None else c & e
        cond = c if cond is None else cond | c
    return cond


def _as_text(value) -> str | None:
    """A partition value as it is written in a partition path."""
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


@contextlib.contextmanager
def _session_setting(spark: SparkSession, key: str, value: str):
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)
