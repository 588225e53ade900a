"""Typed scans of stored tables and conforming of older snapshots."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.columns import ntz
from pyspark.sql import types as T

from pricetide.schemas import ADDED_COLUMNS, DEFAULT_AS_OF, TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored file does not carry the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.MapType) and isinstance(found, T.MapType):
        return (_compatible(found.keyType, declared.keyType)
                and _compatible(found.valueType, declared.valueType))
    return found == declared


def check_schema(name: str, found: T.StructType, declared: T.StructType | None = None) -> None:
    """Raise :class:`SchemaMismatch` naming the table and column that differ."""
    declared = declared or TABLE_SCHEMAS[name]
    found_types = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in found_types:
            raise SchemaMismatch(f"table {name}: required column {field.name} is missing")
        if not _compatible(found_types[field.name], field.dataType):
            raise SchemaMismatch(
                f"table {name}: column {field.name} has type {found_types[field.name].simpleString()},"
                f" declared {field.dataType.simpleString()}")


def load_table(spark: SparkSession, tables_dir: str, name: str, check: bool = True) -> DataFrame:
    """Scan one table with its declared schema.

    The file footer is checked first (a metadata read, no data scan) so a file
    with a column of another type fails with the table and column named,
    instead of failing deep inside a task.  Columns come back in declared order.
    """
    schema = TABLE_SCHEMAS[name]
    path = table_path(tables_dir, name)
    if check:
        check_schema(name, spark.read.parquet(path).schema, schema)
    return spark.read.schema(schema).parquet(path)


def load_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, tables_dir, n) for n in names]


def _ts(value: _dt.datetime) -> Column:
    return ntz(value)


def conform_table(df: DataFrame, name: str, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Bring an older snapshot up to the current schema.

    Columns that later versions added are filled with the historical defaults
    (``notify`` false, ``expired_at`` = as_of + 7 days, the rest NULL); present
    columns stay unchanged; the result has the declared column order and types.
    """
    schema = TABLE_SCHEMAS[name]
    present = set(df.columns)
    fills: dict[str, Column] = {}
    for field in schema.fields:
        if field.name in present:
            continue
        if field.name not in ADDED_COLUMNS.get(name, ()):
            raise SchemaMismatch(f"table {name}: required column {field.name} is missing")
        if name == "watchlist" and field.name == "notify":
            fills[field.name] = F.lit(False)
        elif name == "user_session" and field.name == "expired_at":
            fills[field.name] = _ts(as_of) + F.expr("INTERVAL 7 DAYS")
        else:
            fills[field.name] = F.lit(None).cast(field.dataType)
    if fills:
        df = df.withColumns(fills)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
