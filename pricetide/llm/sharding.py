"""A uniform shuffle of stored rows into shards of exact size.

The rows of a stored table are split into equal source ranges.  A communication
matrix says how many rows each range sends to each shard; its counts are drawn
from the hypergeometric distribution, as a uniform shuffle of all rows would give
them.  Each range permutes its rows, deals them out by those counts, and each
shard permutes what arrives.

Both permutations are computed for each row on its own, as keyed bijections of
its position, so the text of a row crosses the network once and a task that runs
again sends every row to the same place.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.session import stored

#: Source ranges: rows of the communication matrix, whatever the size of the table.
SOURCES = 64
ROUNDS = 3


def hypergeometric(rng: random.Random, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` balls, taken from ``good`` and ``bad`` ones, are good.

    Walks outwards from the most likely count, so it takes about as many steps as
    the standard deviation, for numbers of any size.
    """
    low, high = max(0, draws - bad), min(draws, good)
    mode = min(max((draws + 1) * (good + 1) // (good + bad + 2), low), high)
    ways = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    up = down = mode
    p_up = p_down = math.exp(ways(good, mode) + ways(bad, draws - mode) - ways(good + bad, draws))
    left = rng.random() - p_up
    while left > 0 and p_up + p_down > 1e-18:
        p_up *= (good - up) * (draws - up) / ((up + 1) * (bad - draws + up + 1)) if up < high else 0
        up += up < high
        left -= p_up
        if left <= 0:
            return up
        p_down *= down * (bad - draws + down) / ((good - down + 1) * (draws - down + 1)) if down > low else 0
        down -= down > low
        left -= p_down
        if left <= 0:
            return down
    return mode


def communication_matrix(sources: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each source sends to each shard; sums match both sizes exactly."""
    rng, room, matrix = random.Random(seed), list(shards), []
    for rows in sources:
        line, free = [], sum(room)
        for j, size in enumerate(room):
            free -= size
            line.append(hypergeometric(rng, size, free, rows))
            rows -= line[-1]
        room = [size - sent for size, sent in zip(room, line)]
        matrix.append(line)
    return matrix


def permuted(position: Column, size: Column, key: Column) -> Column:
    """A keyed bijection of the positions 0 to ``size - 1``.

    Positions are cells of a grid that is nearly square; each round shifts the row
    by a hash of the column, then the column by a hash of the row.  A cell beyond
    ``size`` is moved on until it lies within; there are fewer such cells than grid
    rows, so 32 moves always suffice for small sizes and never run out in practice
    for large ones.
    """
    rows = F.ceil(F.sqrt(size.cast("double"))).cast("bigint")
    columns = F.ceil(size / rows).cast("bigint")

    def turn(cell: Column, round_: Column) -> Column:
        row = (cell["r"] + F.pmod(F.xxhash64(cell["c"], round_, key), rows)) % rows
        column = (cell["c"] + F.pmod(F.xxhash64(row, round_, key), columns)) % columns
        return F.struct(row.alias("r"), column.alias("c"))

    def move(at: Column) -> Column:
        start = F.struct(F.floor(at / columns).cast("bigint").alias("r"), (at % columns).cast("bigint").alias("c"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda cell: cell["r"] * columns + cell["c"])

    return F.aggregate(F.sequence(F.lit(1), F.lit(32)), move(position),
                       lambda at, _: F.when(at < size, at).otherwise(move(at)))


def uniform_shards(table: DataFrame, n_shards: int, seed: int = 0, sources: int = SOURCES) -> DataFrame:
    """``table`` with ``shard`` and ``slot``, in that order within each partition.

    ``table`` must be read straight from Parquet files, whose hidden ``_metadata``
    names every row's file and place in it; store derived rows first.  Numbers of
    rows differ by one at most between shards; ``slot`` counts from 0 in each.
    Columns named ``shard`` and ``slot`` are replaced.  What rows hold has no
    influence, so NULLs, repeated rows and long texts need no care.  An empty
    table gives an empty result.
    """
    own = [c for c in table.columns if c not in ("shard", "slot")]
    placed = table.select(F.struct(*own).alias("_row"), F.col("_metadata.file_path").alias("_file"),
                          F.col("_metadata.row_index").alias("_index"))
    # One row for each file, no more than the file list that the session holds anyway.
    files = stored(placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_n")))
    total = files.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    step = max(1, -(-total // sources))
    sizes = [min(step, total - at) for at in range(0, total, step)] or [0]
    shards = [total // n_shards + (j < total % n_shards) for j in range(n_shards)]
    matrix = communication_matrix(sizes, shards, seed)
    ends = [[sum(line[:j + 1]) for j in range(n_shards)] for line in matrix]
    before = [[sum(line[j] for line in matrix[:i]) for j in range(n_shards)] for i in range(len(matrix))]
    first = [sum(shards[:j]) for j in range(n_shards)]
    table_of = lambda rows: F.lit(rows).cast("array<array<bigint>>")
    numbers = lambda row: F.lit(row).cast("array<bigint>")

    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("_file", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    dealt = placed.join(F.broadcast(starts), "_file") \
        .withColumn("_at", F.col("_start") + F.col("_index")) \
        .withColumn("_source", F.floor(F.col("_at") / step).cast("int")) \
        .withColumn("_local", permuted(F.col("_at") % step, F.element_at(numbers(sizes), F.col("_source") + 1),
                                       F.concat_ws("/", F.lit(seed), F.lit("source"), "_source"))) \
        .withColumn("_ends", F.element_at(table_of(ends), F.col("_source") + 1)) \
        .withColumn("shard", F.size(F.filter("_ends", lambda end: end <= F.col("_local")))) \
        .withColumn("_arrival", F.col("_local") - F.when(F.col("shard") > 0, F.get("_ends", F.col("shard") - 1)).otherwise(0)
                    + F.get(F.element_at(table_of(before), F.col("_source") + 1), F.col("shard"))) \
        .withColumn("slot", permuted(F.col("_arrival"), F.get(numbers(shards), F.col("shard")),
                                     F.concat_ws("/", F.lit(seed), F.lit("shard"), "shard")))
    parts = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = (F.get(numbers(first), F.col("shard")) + F.col("slot")) * parts / max(total, 1)
    return dealt.select("_row", "shard", "slot", F.floor(place).cast("int").alias("_part")) \
        .repartitionById(parts, F.col("_part")).sortWithinPartitions("shard", "slot").select("_row.*", "shard", "slot")


def document_shards(spark, tables_dir: str, n_shards: int = 24) -> DataFrame:
    """Shard and slot of every document after a uniform shuffle into ``n_shards`` shards."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return uniform_shards(docs, n_shards).select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
