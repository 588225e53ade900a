"""Splitting large comparison groups into pairs of blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_block_pairs(df: DataFrame, key: str, row_id: str, limit: int) -> DataFrame:
    """Deal the rows of each ``key`` into groups of at most about ``2 * limit`` rows.

    A key with up to ``limit`` rows stays one group.  A larger one is cut into
    blocks of about ``limit`` rows by a hash of ``row_id``, and each row goes to
    the pair of its own block with every block, so any two rows of the key meet
    in a group.  Adds ``block`` (the row's own), ``first`` and ``second`` (the
    pair that names the group).  Two rows of different blocks meet once; two of
    one block also meet where the other block is a guest, so whoever counts
    pairs counts those of one block only where ``first = second``.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > limit)
    n_blocks = F.coalesce(F.ceil(F.col("_n") / limit), F.lit(1)).cast("int")
    return df.join(sizes, key, "left") \
        .withColumn("_blocks", n_blocks) \
        .withColumn("block", F.pmod(F.xxhash64(row_id), F.col("_blocks")).cast("int")) \
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))) \
        .withColumn("first", F.least("block", "_other")) \
        .withColumn("second", F.greatest("block", "_other")) \
        .drop("_n", "_blocks", "_other")
