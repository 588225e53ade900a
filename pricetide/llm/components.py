"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.session import stored


def _nearest_minimum(arcs: DataFrame) -> DataFrame:
    """Each node ``u`` with the smaller of itself and its least neighbour ``v``."""
    return arcs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _state(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                     F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has two BIGINT columns; direction, repeats and self-links don't
    matter, and links with a NULL end are ignored.  Returns ``node`` and
    ``component`` for every node that has a link to another node.

    Each round hangs a node's larger neighbours on its smallest neighbour
    (large star), then its smaller ones (small star).  Minima are aggregated
    before any join, so a node with very many links is never gathered in one
    task.  Rounds end when the edges no longer change: each component is then
    a star around its smallest node.
    """
    edges = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_nearest_minimum(both), "u").where("v > u") \
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .unionByName(least.withColumnRenamed("m", "v")).distinct()
        edges = stored(small)
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
