"""Schema evolution between runs: widening, column-change policies and retyping.

All of it is a projection (``select`` of casts, ``lit(None)`` fillers and drops) that rides in
the same rewrite as the merge, so evolving a schema never costs an extra pass over the data.
Column names compare case-insensitively, as Spark resolves them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

POLICIES = ("ignore", "fail", "append_new_columns", "sync_all_columns")

_INT_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


class SchemaChangeError(ValueError):
    """The batch's columns differ from the stored table's under a policy that forbids it."""


def _fields(schema: T.StructType) -> dict[str, T.StructField]:
    return {f.name.lower(): f for f in schema.fields}


#: Decimal digits that hold every value of each integer type.
_INT_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}


def _digits(t: T.DataType) -> tuple[int, int] | None:
    """Digits before and after the point of an exact number type."""
    if isinstance(t, T.DecimalType):
        return t.precision - t.scale, t.scale
    return (_INT_DIGITS[type(t)], 0) if type(t) in _INT_DIGITS else None


def wider_type(stored: T.DataType, incoming: T.DataType) -> T.DataType:
    """The narrowest type holding all values of both, when ``incoming`` may hold others.

    Integers widen by size; integers and decimals to a decimal with the larger integer and
    fraction parts; float, and integers that meet floating-point values, to double. If no type
    holds the values of both, such as decimals that need over 38 digits, an error says so.
    Anything else keeps the stored type: widening never narrows or truncates, and text stays text.
    """
    if type(stored) in _INT_RANK and type(incoming) in _INT_RANK:
        return incoming if _INT_RANK[type(incoming)] > _INT_RANK[type(stored)] else stored
    a, b = _digits(stored), _digits(incoming)
    if a and b:
        whole, scale = max(a[0], b[0]), max(a[1], b[1])
        if (whole, scale) == a:
            return stored
        if whole + scale > 38:
            raise SchemaChangeError(
                f"no type holds the values of both {stored.simpleString()} and {incoming.simpleString()}")
        return T.DecimalType(whole + scale, scale)
    if isinstance(stored, T.FloatType) and isinstance(incoming, T.DoubleType):
        return incoming
    if type(stored) in _INT_RANK and isinstance(incoming, (T.FloatType, T.DoubleType)):
        if isinstance(stored, T.LongType):
            raise SchemaChangeError(f"no type holds the values of both bigint and {incoming.simpleString()}")
        return T.DoubleType()
    if isinstance(stored, T.VarcharType) and isinstance(incoming, T.VarcharType):
        return incoming if incoming.length > stored.length else stored
    if isinstance(stored, T.VarcharType) and isinstance(incoming, T.StringType):
        return incoming
    return stored


#: Where Spark keeps the declared length of a text column, whose type is plain text in a plan.
_SIZED = "__CHAR_VARCHAR_TYPE_STRING"


def text_lengths(schema: T.StructType) -> dict[str, int]:
    """The declared length of each text column that has one, by lower-case name."""
    sized = {f.name.lower(): f.metadata.get(_SIZED, "") for f in schema.fields}
    return {c: int(t.split("(")[1].rstrip(")")) for c, t in sized.items() if t.startswith(("varchar(", "char("))}


def with_text_lengths(df: DataFrame, lengths: dict[str, int]) -> DataFrame:
    """``df`` with text columns, by lower-case name, to be stored as ``varchar`` of these lengths."""
    if not lengths or text_lengths(df.schema) == lengths:
        return df
    return df.select(*[
        F.col(f"`{f.name}`").alias(f.name, metadata={**f.metadata, _SIZED: f"varchar({lengths[f.name.lower()]})"})
        if f.name.lower() in lengths else F.col(f"`{f.name}`") for f in df.schema.fields
    ])


def measured_lengths(df: DataFrame, columns: list[str]) -> dict[str, int]:
    """Lengths that hold the text columns' values: their longest one in UTF-8 bytes, but at least 16;
    64 for a column without values."""
    if not columns:
        return {}
    longest = df.agg(*[F.max(F.octet_length(F.col(f"`{c}`"))).alias(c) for c in columns]).first()
    return {c.lower(): 64 if n is None else max(16, n) for c, n in zip(columns, longest)}


def widen_plan(target: T.StructType, source: T.StructType) -> dict[str, T.DataType]:
    """Target columns (by target name) whose type must widen to take the batch's values."""
    src = _fields(source)
    changes = {}
    for f in target.fields:
        s = src.get(f.name.lower())
        if s is None:
            continue
        w = wider_type(f.dataType, s.dataType)
        if w != f.dataType:
            changes[f.name] = w
    return changes


def cast_columns(df: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """Cast the named columns in place, keeping column order."""
    if not types:
        return df
    lowered = {k.lower(): v for k, v in types.items()}
    return df.select(*[
        F.col(f"`{c}`").cast(lowered[c.lower()]).alias(c) if c.lower() in lowered else F.col(f"`{c}`")
        for c in df.columns
    ])


def widen(target: DataFrame, source: DataFrame) -> tuple[DataFrame, dict[str, T.DataType]]:
    """Widen the target's columns to fit the batch; returns the widened rows and the changes."""
    changes = widen_plan(target.schema, source.schema)
    return cast_columns(target, changes), changes


def column_changes(target: T.StructType, source: T.StructType) -> tuple[list[str], list[str]]:
    """Columns only in the batch, and columns only in the target, in their own order."""
    t, s = _fields(target), _fields(source)
    added = [f.name for f in source.fields if f.name.lower() not in t]
    removed = [f.name for f in target.fields if f.name.lower() not in s]
    return added, removed


def reconcile(
    target: DataFrame, source: DataFrame, policy: str = "ignore"
) -> tuple[DataFrame, DataFrame]:
    """Align the stored rows and the batch to one schema under ``policy``.

    * ``ignore``: the target's columns; extra batch columns are dropped, and a target column
      missing from the batch is an error.
    * ``fail``: any difference in column names is an error naming the columns.
    * ``append_new_columns``: the target gains the batch's new columns at the end (NULL in
      stored rows); a target column missing from the batch is NULL in new rows.
    * ``sync_all_columns``: the target drops columns the batch lacks and gains the new ones.

    Types are widened first in every case. Returns ``(target, source)`` with equal columns.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown on_schema_change policy {policy!r}; use one of {POLICIES}")
    t_fields = [(f.name.lower(), f.dataType) for f in target.schema.fields]
    s_fields = {f.name.lower(): f.dataType for f in source.schema.fields}
    if len(t_fields) == len(s_fields) and all(s_fields.get(n) == t for n, t in t_fields):
        return target, source.select(*[F.col(f"`{c}`") for c in target.columns])
    target, _ = widen(target, source)
    added, removed = column_changes(target.schema, source.schema)
    if policy == "fail" and (added or removed):
        raise SchemaChangeError(
            f"the batch's columns differ from the stored table: new {added}, missing {removed}"
        )
    if policy in ("ignore", "fail"):
        if removed:
            raise SchemaChangeError(f"the batch lacks the table's columns {removed}")
        cols = target.schema.fields
    elif policy == "append_new_columns":
        src = _fields(source.schema)
        cols = target.schema.fields + [src[c.lower()] for c in added]
    else:
        src = _fields(source.schema)
        gone = {c.lower() for c in removed}
        cols = [f for f in target.schema.fields if f.name.lower() not in gone] + [
            src[c.lower()] for c in added
        ]
    return _project(target, cols), _project(source, cols)


def _project(df: DataFrame, fields: list[T.StructField]) -> DataFrame:
    have = _fields(df.schema)
    out = []
    for f in fields:
        h = have.get(f.name.lower())
        if h is None:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif h.dataType == f.dataType:
            out.append(F.col(f"`{h.name}`").alias(f.name))
        else:
            out.append(F.col(f"`{h.name}`").cast(f.dataType).alias(f.name))
    return df.select(*out)


def retype(df: DataFrame, column: str, new_type: str | T.DataType) -> DataFrame:
    """Convert one column's values to ``new_type``, keeping its position."""
    names = [c for c in df.columns if c.lower() == column.lower()]
    if not names:
        raise ValueError(f"no column {column!r}")
    return df.withColumn(names[0], F.col(f"`{names[0]}`").cast(new_type))
