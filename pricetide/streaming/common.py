"""Stream sources, run folders and idempotent micro-batch writes.

Paths may be on any file system Spark reads (local, HDFS, object stores):
folders are found and listed through Spark reads, never through the local
``os`` module.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.schemas import TABLE_SCHEMAS
from pricetide.session import ensure_checkpoint_dir


def read_table_stream(spark: SparkSession, location: str, name: str,
                      max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Stream a table's Parquet files with its declared schema.

    By default ``location`` is a tables folder and only ``<name>.parquet`` is
    read; pass ``file_glob`` (for example ``"*.parquet"``) for a folder of part
    files landing over time.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reader = reader.option("pathGlobFilter", file_glob or f"{name}.parquet")
    return reader.parquet(location)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's checkpoint and sinks, inside the shared checkpoint folder."""
    return os.path.join(ensure_checkpoint_dir(spark), "streams", f"{job}-{uuid.uuid4().hex[:12]}")


def read_parquet_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data under ``path``, or None when nothing has been written there."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return None
    return df


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder; a replayed batch overwrites itself, never doubles."""
    df.write.mode("overwrite").parquet(os.path.join(sink, f"batch={batch_id}"))


def read_sink(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """All committed micro-batches of a sink (empty when nothing was written)."""
    df = read_parquet_if_present(spark, sink)
    if df is None:
        return spark.createDataFrame([], schema)
    return df.select(*[f.name for f in schema.fields])


def run_available(query_writer) -> None:
    """Start a writer with ``availableNow`` and wait until the available input is consumed."""
    query = query_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------ keyed sinks

COMPACT_EVERY = 20


def write_keyed_batch(df: DataFrame, sink: str, batch_id: int, schema: T.StructType,
                      key: list[str], compact_every: int | None = None) -> None:
    """Write the rows a micro-batch produced for some keys; every few batches compact the sink.

    The newest rows per key replace older ones.  A compaction writes the
    newest rows of every key up to this batch under ``<sink>_compact/upto=<id>``,
    so readers never need more than one compaction plus a few batches.
    """
    spark = df.sparkSession
    compact_every = compact_every or COMPACT_EVERY
    write_batch(df.withColumn("batch_id", F.lit(batch_id).cast("long")), sink, batch_id)
    if batch_id % compact_every == compact_every - 1:
        latest = latest_per_key(spark, sink, schema, key, upto=batch_id)
        latest.write.mode("overwrite").parquet(os.path.join(f"{sink}_compact", f"upto={batch_id}"))


def latest_per_key(spark: SparkSession, sink: str, schema: T.StructType, key: list[str],
                   upto: int | None = None) -> DataFrame:
    """For every key, the rows of the newest batch that wrote it (up to batch ``upto``)."""
    with_batch = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    compacts = read_parquet_if_present(spark, f"{sink}_compact")
    base, since = None, -1
    if compacts is not None:
        marks = compacts.select("upto").distinct()
        if upto is not None:
            marks = marks.filter(F.col("upto") <= upto)
        newest = marks.agg(F.max("upto")).first()[0]
        if newest is not None:
            since = newest
            base = spark.read.parquet(os.path.join(f"{sink}_compact", f"upto={newest}")) \
                .select(*[f.name for f in with_batch.fields])
    batches = read_parquet_if_present(spark, sink)
    if batches is None:
        batches = spark.createDataFrame([], with_batch)
    else:  # ``batch`` names the folders, so older ones aren't opened
        wanted = (F.col("batch") > since) & (F.col("batch") <= upto if upto is not None else F.lit(True))
        batches = batches.filter(wanted).select(*[f.name for f in with_batch.fields])
    rows = batches if base is None else base.unionByName(batches)
    newest_batch = Window.partitionBy(*key)
    return rows.withColumn("_newest", F.max("batch_id").over(newest_batch)).filter(
        F.col("batch_id") == F.col("_newest")).drop("_newest")
