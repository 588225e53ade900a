"""Near-duplicate vectors by an exact metric range join.

On unit vectors a cosine of ``c`` is a distance of ``sqrt(2 - 2c)``, so "cosine
at least c" is a range join in a metric space.  Pivots partition each label's
vectors: a vector's home is the cell of its nearest pivot.  The points as near to
pivot p as to pivot q form a plane between the two cells.  If x (home p) and y
(home q) are within distance r, the way from x to y crosses that plane, so both
are within r of it.  A pair of cells is therefore joined on the vectors near the
plane between them alone, and every pair of vectors meets in one place only.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.blocks import in_block_pairs
from pricetide.llm.components import connected_components
from pricetide.session import stored

MIN_COSINE = 0.98
#: Vectors a pivot should have on average.  Smaller cells save comparisons and cost copies.
CELL_ROWS = 12_000
#: Pivots of all labels together, which bounds what each task gets of them.
MAX_PIVOTS = 4_096
#: Vectors of one group; larger pairs of cells are cut into pairs of blocks.
GROUP_ROWS = 30_000
#: Cosines that a task holds at once.
AT_ONCE = 4_000_000
#: Error that a cosine in single precision may have; closer ones are computed in double precision.
SINGLE = 1e-5
#: Room for rounding when cells are chosen; the cosine decides on its own.
SLACK = 1e-9


def _unit(vectors: pd.Series) -> np.ndarray:
    table = np.stack([np.asarray(v, np.float64) for v in vectors])
    table = table / np.abs(table).max(axis=1, keepdims=True)  # so that no square over- or underflows
    return table / np.sqrt((table * table).sum(axis=1, keepdims=True))


def usable(vector: str, label: str):
    """True where a vector can link: a label, and only finite components, not all zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(label).isNotNull() & finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _pivots(vectors: DataFrame) -> dict:
    """Pivots by label and length: a sample by hash, in proportion to the group's size."""
    total = vectors.count()
    every = max(CELL_ROWS, -(-2 * total // MAX_PIVOTS))
    rows = vectors.where(F.pmod(F.xxhash64("vec_id", F.lit("pivot")), F.lit(every)) == 0) \
        .select("label", "vector").limit(MAX_PIVOTS).collect()
    found: dict = {}
    for row in rows:
        found.setdefault((row["label"], len(row["vector"])), []).append(row["vector"])
    return {key: _unit(pd.Series(group)) for key, group in found.items()}


def _cells(pivots, reach: float):
    """Column function: a vector's home cell, then the cells whose vectors may be within ``reach`` of it."""
    @F.pandas_udf("array<int>")
    def of(labels: pd.Series, vectors: pd.Series) -> pd.Series:
        out = pd.Series([[0]] * len(vectors), dtype=object)
        sizes = vectors.map(len)
        for (label, size), at in labels.groupby([labels, sizes]).indices.items():
            centres = pivots.value.get((label, size))
            if centres is None:
                continue
            between = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
            cosines = _unit(vectors.iloc[at]) @ centres.T
            homes = cosines.argmax(axis=1)
            near = cosines.max(axis=1, keepdims=True) - cosines <= reach * between[homes] + SLACK
            near[np.arange(len(at)), homes] = False
            for i, home, row in zip(at, homes, near):
                out.iloc[i] = [int(home), *np.flatnonzero(row).tolist()]
        return out

    return of


def _near_pairs(units: np.ndarray, left: np.ndarray, right: np.ndarray, min_cosine: float):
    """Positions of the linked pairs between two sets of rows, a part of ``left`` at a time."""
    single = units.astype(np.float32)
    others, step = single[right].T, max(1, AT_ONCE // max(1, len(right)))
    for start in range(0, len(left), step):
        part = left[start:start + step]
        cosines = single[part] @ others
        i, j = np.divmod(np.flatnonzero(cosines >= min_cosine - SINGLE), max(1, len(right)))
        unsure = np.flatnonzero(cosines[i, j] < min_cosine + SINGLE)
        i, j = part[i], right[j]
        wrong = [at[np.einsum("ij,ij->i", units[i[at]], units[j[at]]) < min_cosine]
                 for at in np.array_split(unsure, len(unsure) // 100_000 + 1)]
        linked = np.ones(len(i), bool)
        linked[np.concatenate(wrong)] = False
        yield i[linked], j[linked]


def _connect(parent: np.ndarray, one: np.ndarray, two: np.ndarray):
    """Joins trees that the pairs connect; returns the trees and the pairs that were needed."""
    used = []
    while len(apart := np.flatnonzero(parent[one] != parent[two])):
        one, two = one[apart], two[apart]
        roots, at = np.unique(np.maximum(parent[one], parent[two]), return_index=True)
        parent[roots] = np.minimum(parent[one], parent[two])[at]
        used.append((one[at], two[at]))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent, used


def _join_cells(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Partner counts between two cells or within one, and links that connect what is connected.

    ``n`` is the number of vectors that the row's vector links to (with ``other``
    NULL); rows with ``other`` are links.
    """
    ids, weight = rows["vec_id"].to_numpy(), rows["copies"].to_numpy()
    block, home = rows["block"].to_numpy(), rows["home"].to_numpy()
    first, second = rows["first"].iat[0], rows["second"].iat[0]
    low, high = rows["low"].iat[0], rows["high"].iat[0]
    sides = {((low, first), (high, second)), ((low, second), (high, first))} if low != high else {((low, first), (low, second))}
    units, partners, parent, used = _unit(rows["vector"]), np.zeros(len(rows)), np.arange(len(rows)), []
    for one, two in sides:
        left, right = (np.flatnonzero((home == cell) & (block == part)) for cell, part in (one, two))
        for i, j in _near_pairs(units, left, right, min_cosine):
            if one == two:  # here each pair comes up in both orders, and each row with itself
                i, j = i[i < j], j[i < j]
            partners += np.bincount(i, weight[j], len(rows)) + np.bincount(j, weight[i], len(rows))
            parent, more = _connect(parent, i, j)
            used += more
    hit = partners > 0
    ends = [np.concatenate([ids[:0], *(ids[pair[k]] for pair in used)]) for k in (0, 1)]
    return pd.DataFrame({"vec_id": np.r_[ids[hit], ends[0]],
                         "other": pd.array([None] * int(hit.sum()) + ends[1].tolist(), "Int64"),
                         "n": np.r_[partners[hit], np.zeros(len(ends[0]))].astype(np.int64)})


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``min_cosine``.

    ``vectors`` has ``vec_id`` (unique), ``embedding`` (an array of numbers) and
    ``label``; other columns are not read.  Returns for each row ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    ``vec_id`` that links lead to, itself included) and ``kept``.

    Vectors that are NULL, zero, or have a NULL or non-finite component, and those
    without a label, link with nothing.  Vectors of different lengths aren't
    compared.  Equal vectors are compared once and counted in full.
    """
    spark = vectors.sparkSession
    # Numbers in single precision stay so until they are compared, which halves what is moved.
    kind = "array<float>" if dict(vectors.dtypes)["embedding"] == "array<float>" else "array<double>"
    rows = vectors.select("vec_id", "label", F.col("embedding").cast(kind).alias("vector"))
    rows = rows.withColumn("usable", usable("vector", "label"))
    distinct = stored(rows.where("usable").groupBy("label", "vector")
                      .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")))
    reach = float(np.sqrt(2 - 2 * min_cosine))
    cells = _cells(spark.sparkContext.broadcast(_pivots(distinct)), reach)
    placed = distinct.withColumn("cells", cells("label", "vector")).withColumn("home", F.get("cells", F.lit(0))) \
        .select("vec_id", "label", "vector", "copies", "home", F.explode("cells").alias("_with")) \
        .withColumns({"low": F.least("home", "_with"), "high": F.greatest("home", "_with")}) \
        .withColumn("pair", F.concat_ws("/", F.col("label").cast("string"), F.size("vector"), "low", "high"))
    groups = in_block_pairs(placed, "pair", "vec_id", GROUP_ROWS) \
        .select("pair", "low", "high", "first", "second", "block", "vec_id", "vector", "copies", "home")
    found = stored(groups.groupBy("pair", "first", "second").applyInPandas(
        lambda group: _join_cells(group, min_cosine), "vec_id bigint, other bigint, n bigint"))
    counts = found.where("other IS NULL").groupBy("vec_id").agg(F.sum("n").alias("n"))
    reachable = connected_components(found.where("other IS NOT NULL"), "vec_id", "other")
    groups = distinct.join(counts, "vec_id", "left") \
        .join(reachable.withColumnRenamed("node", "vec_id"), "vec_id", "left") \
        .select("label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
                F.coalesce("component", "vec_id").alias("component"))
    return rows.join(groups, ["label", "vector"], "left") \
        .select("vec_id", F.when(F.col("usable"), F.col("n")).otherwise(0).cast("bigint").alias("n_links"),
                F.when(F.col("usable"), F.col("component")).otherwise(F.col("vec_id")).alias("component_id")) \
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_groups(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
