"""Row numbering within groups that stays parallel when one group is huge.

``row_number().over(Window.partitionBy(g).orderBy(o))`` sends every row of a
group to one task.  Here the rows are range-partitioned on (group, order), so
a large group is split across many partitions by the sampled range bounds;
each row's number is its position inside its partition plus the number of
rows of the same group in earlier partitions.  Only a small table of
(partition, group) run lengths is aggregated and windowed.  The placed rows
are checkpointed, so partition ids and positions cannot change between the
two places that read them, even if a task is retried elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.session import reliable_checkpoint


def _column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_number_within(df: DataFrame, group: list[str], order: list[Column], name: str = "rank",
                      partitions: int | None = None, number_type: str = "int") -> DataFrame:
    """Add ``name`` = 1, 2, ... per ``group`` in ``order`` (which must be a total order).

    ``order`` lists sort expressions (with their direction and NULL placement);
    the result equals ``row_number`` over that window.  Groups that may exceed
    two billion rows need ``number_type="bigint"``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(g).asc_nulls_first() for g in group] + [_column(o) for o in order]
    # Partition ids and positions must be identical in both uses below, so the
    # placed rows are materialised once (a reliable checkpoint in the shared
    # checkpoint folder) instead of being recomputed per branch.
    placed = reliable_checkpoint(df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
                                 .withColumn("_pid", F.spark_partition_id())
                                 .withColumn("_pos", F.monotonically_increasing_id()))
    keys = [f"_g{i}" for i in range(len(group))]
    runs = placed.groupBy(F.col("_pid").alias("_rpid"), *[F.col(g).alias(k) for g, k in zip(group, keys)]) \
        .agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_len"))
    earlier = Window.partitionBy(*keys).orderBy("_rpid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_len").over(earlier), F.lit(0))).drop("_len")
    cond = [F.col("_pid") == F.col("_rpid")] + [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(group, keys)]
    joined = placed.join(runs, cond)
    numbered = (F.col("_pos") - F.col("_start") + F.col("_before") + 1).cast(number_type)
    return joined.select(*df.columns, numbered.alias(name))
