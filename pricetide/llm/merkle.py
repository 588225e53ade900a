"""A dataset manifest: a Merkle tree over all rows, climbed by a recursive query.

Every row is a leaf.  The leaves of a source form a tree whose nodes have up to
``FAN`` children, and the roots of the sources are the leaves of the tree above
them.  Each built level is stored as node rows that name their parent and hold
the hashes of their siblings.  To check a row, its present hash is folded with
its siblings, level by level: only the row as it was written leads to the root.

Leaves of one run of siblings share everything above the run.  So they climb in
one row of the query, which appends the common siblings once and folds the hash
of each leaf on its own.  Near the root, very many runs meet in one node; there are
as many copies of it as it takes to spread them over tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.operators.ranking import row_number_within
from pricetide.session import stored

FAN = 16
#: Runs that look up the same copy of a node at most.
RUNS_PER_COPY = 1024
#: Name of the tree above the sources; those of the sources are numbered from 0.
TOP = "top"

#: Runs of leaves climb from node to parent until no parent is left.  Hashes travel as bytes, half as long as their text.
#: LIMIT ALL lifts the row limit of recursion.
CLIMB = """
WITH RECURSIVE climb (tree, run, node, copy, folded, siblings) AS (
    SELECT tree, position, node, 0L, folded, unhex('') FROM {runs}
    UNION ALL
    SELECT tree, run, parent, pmod(run, parent_copies), transform(folded, hash -> unhex(sha2(concat(before, lower(hex(hash)), after), 256))),
           concat(siblings, unhex(concat(before, after)))
    FROM climb JOIN {nodes} USING (node, copy)
)
SELECT tree, run AS position, folded, lower(hex(siblings)) AS siblings FROM climb WHERE node = :top LIMIT ALL
"""


@dataclass
class Manifest:
    """The stored tree.

    ``runs`` holds the leaves, ``nodes`` every node above them that has a parent,
    ``sources`` the number and root hash of each source.  ``top`` names the root
    and ``root`` is its hash; both are None without a leaf.
    """

    runs: DataFrame
    nodes: DataFrame
    sources: DataFrame
    top: str | None
    root: str | None


def row_hash(*values: str | Column) -> Column:
    """Lowercase hex SHA-256 of the values: each as its length in bytes, a colon and its text, or ``-`` for NULL."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _before(hashes: Column, at: Column) -> Column:
    return F.array_join(F.slice(hashes, F.lit(1), at), "")


def _after(hashes: Column, at: Column) -> Column:
    return F.array_join(F.slice(hashes, at + 2, F.lit(FAN)), "")


def _runs(level: DataFrame, members: list[str], number: int) -> DataFrame:
    """Each run of up to ``FAN`` neighbours of a tree as one row, which is a node of level ``number``.

    ``level`` has ``tree``, ``position``, ``size``, the number of nodes that the tree has
    on its level, and ``below``, the number of runs of leaves below a node.  The last
    node of a tree bears the tree's name.
    """
    return level.groupBy("tree", F.floor(F.col("position") / FAN).alias("position"), F.ceil(F.col("size") / FAN).alias("size")) \
        .agg(F.array_sort(F.collect_list(F.struct(F.col("position").alias("at"), *members))).alias("members"), F.sum("below").alias("below")) \
        .withColumn("node", F.when(F.col("size") == 1, F.col("tree")).otherwise(F.concat_ws(".", "tree", F.lit(number), "position")))


def _grow(level: DataFrame, number: int) -> tuple[DataFrame, DataFrame]:
    """``(nodes, roots)`` of the trees above a level of ``(tree, position, size, below, node, hash)``.

    Each round stores the next level, which has a ``FAN``-th of the nodes.
    """
    nodes, roots = [], []
    while True:
        level = stored(level)
        roots.append(level.where("size = 1").select("tree", "below", "hash"))
        runs = _runs(level.where("size > 1"), ["node", "hash", "below"], number + 1)
        hashes, at = F.col("hashes"), F.col("child.at") % FAN
        copies = lambda below: F.ceil(F.col(below) / RUNS_PER_COPY)
        nodes.append(runs.select(F.col("node").alias("parent"), copies("below").alias("parent_copies"), F.col("members.hash").alias("hashes"), F.explode("members").alias("child"))
                     .select("child.node", F.explode(F.sequence(F.lit(0).cast("bigint"), copies("child.below") - 1)).alias("copy"), "parent", "parent_copies",
                             _before(hashes, at).alias("before"), _after(hashes, at).alias("after")))
        if level.where("size > 1").isEmpty():
            return reduce(DataFrame.unionByName, nodes), reduce(DataFrame.unionByName, roots)
        level, number = runs.select("tree", "position", "size", "below", "node", F.sha2(F.array_join("members.hash", ""), 256).alias("hash")), number + 1


def build(leaves: DataFrame) -> Manifest:
    """The manifest of ``leaves``, which have ``source``, ``doc_id``, ``leaf`` (a hash) and whatever shall stay with them.

    Leaves ascend by ``doc_id`` within their source, NULL first, and by their hash
    where ids repeat.  Sources ascend bytewise; NULL is a source and comes first.
    Every ``FAN`` neighbours become one node, until each source has one left; a
    lone leaf stays as it is.
    """
    order = [F.col("doc_id").asc_nulls_first(), F.col("leaf").asc()]
    wrapped = leaves.select("source", "doc_id", "leaf", F.struct(*leaves.columns).alias("row"))
    ordered = row_number_within(wrapped, ["source"], order, "_number", number_type="bigint")
    counts = leaves.groupBy("source").agg(F.count(F.lit(1)).alias("size"))
    sources = stored(row_number_within(counts.withColumn("_all", F.lit(0)), ["_all"], [F.col("source").asc_nulls_first()], "_source", number_type="bigint")
                     .select(F.col("source").alias("name"), (F.col("_source") - 1).alias("number"), "size"))
    placed = ordered.join(sources, F.col("source").eqNullSafe(F.col("name"))) \
        .withColumn("tree", F.col("number").cast("string")).withColumn("position", F.col("_number") - 1).withColumn("below", F.lit(0))
    runs = stored(_runs(placed, ["leaf", "row"], 1)
                  .withColumn("alone", (F.col("size") == 1) & (F.size("members") == 1)))
    joined = F.array_join("members.leaf", "")
    nodes, roots = _grow(runs.select("tree", "position", "size", F.lit(1).cast("bigint").alias("below"), "node", F.when(F.col("alone"), joined).otherwise(F.sha2(joined, 256)).alias("hash")), 1)
    roots = stored(roots)
    n_sources = roots.count()
    above, root = _grow(roots.select(F.lit(TOP).alias("tree"), F.col("tree").cast("bigint").alias("position"),
                                     F.lit(n_sources).cast("bigint").alias("size"), "below", F.col("tree").alias("node"), "hash"), 0)
    found = root.first()
    return Manifest(runs, stored(nodes.unionByName(above)), roots, TOP if n_sources > 1 else "0", found.hash if found else None)


def verified(manifest: Manifest, present: str) -> DataFrame:
    """Every leaf with its proof, and whether its hash in column ``present`` still leads to the root.

    A NULL hash leads nowhere.  Adds ``subroot`` (of its source), ``root``, ``proof_sha256`` (SHA-256 of all
    siblings from the leaf to the root), ``folded_root`` and ``verified``, in place
    of columns with these names.
    """
    spark, runs = manifest.runs.sparkSession, manifest.runs
    hashes = F.col("members.leaf")
    now = lambda m: F.when(F.col("alone"), m["row"][present]).otherwise(
        F.sha2(F.concat(_before(hashes, m["at"] % FAN), m["row"][present], _after(hashes, m["at"] % FAN)), 256))
    start = runs.select("tree", "position", "node", F.transform("members", lambda m: F.unhex(now(m))).alias("folded"))
    climbed = spark.sql(CLIMB, runs=start, nodes=manifest.nodes, args={"top": manifest.top})
    at, hashes = F.col("leaf.at") % FAN, F.col("hashes")
    folded = F.lower(F.hex(F.get("folded", at.cast("int"))))
    added = {"subroot": F.col("subroot"), "root": F.lit(manifest.root),
             "proof_sha256": F.sha2(F.concat(_before(hashes, at), _after(hashes, at), "siblings"), 256),
             "folded_root": folded, "verified": F.coalesce(folded == F.lit(manifest.root), F.lit(False))}
    kept = [c for c in runs.select(F.explode("members.row").alias("row")).select("row.*").columns if c not in added]
    return runs.join(climbed, ["tree", "position"]).join(manifest.sources.select("tree", F.col("hash").alias("subroot")), "tree") \
        .select("subroot", "siblings", "folded", F.col("members.leaf").alias("hashes"), F.explode("members").alias("leaf")) \
        .select(*[F.col("leaf.row")[c].alias(c) for c in kept], *[value.alias(name) for name, value in added.items()])
