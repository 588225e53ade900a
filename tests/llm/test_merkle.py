"""The dataset manifest against a tree built by hand."""

import hashlib

import pytest
from pyspark.sql import functions as F

from pricetide.llm import merkle


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(hashes):
    """Root of ``hashes`` and, for each, its siblings before and after it on every level."""
    paths, owners = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(a, min(a + 16, len(hashes))) for a in range(0, len(hashes), 16)]
        for run in runs:
            for node in run:
                for leaf in owners[node]:
                    paths[leaf].append(("".join(hashes[i] for i in run if i < node), "".join(hashes[i] for i in run if i > node)))
        hashes, owners = ["".join(hashes[i] for i in run) for run in runs], [sum((owners[i] for i in run), []) for run in runs]
        hashes = [digest(h) for h in hashes]
    return hashes[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 300, None: 17, "B": 16, "é": 1, "": 2}, {s: 1 for s in "abcdefghijklmnopqrst"}])
def test_proofs_equal_those_of_a_tree_built_by_hand(spark, monkeypatch, sizes):
    """Every third row has changed since; one id occurs twice, and a column has the name of a result.  Nodes have copies."""
    monkeypatch.setattr(merkle, "RUNS_PER_COPY", 3)
    rows = [(source, i // 2 if i < 2 else i, f"{source} {i}", "x") for source, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "source string, doc_id bigint, text string, root string") \
        .withColumn("leaf", merkle.row_hash("source", "doc_id", "text")) \
        .withColumn("now", F.when(F.col("doc_id") % 3 == 0, F.sha2("text", 256)).otherwise(F.col("leaf")))
    got = merkle.verified(merkle.build(leaves), "now").collect()
    names = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in got if r.source == name), key=lambda r: (r.doc_id, r.leaf)) for name in names]
    trees = [climb([r.leaf for r in group]) for group in groups]
    root, above = climb([subroot for subroot, _ in trees])
    assert len(got) == len(rows)
    for group, (subroot, paths), rest in zip(groups, trees, above):
        for row, path in zip(group, paths):
            folded = row.now
            for before, after in path + rest:
                folded = digest(before + folded + after)
            assert (row.subroot, row.root, row.folded_root, row.verified) == (subroot, root, folded, row.doc_id % 3 != 0)
            assert row.proof_sha256 == digest("".join(b + a for b, a in path + rest))


def test_row_hash_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("a", None), ("a", ""), (None, "a"), ("é1", "2"), ("é", "12")], "x string, y string")
    hashes = [r.h for r in rows.select(merkle.row_hash("x", "y").alias("h")).collect()]
    assert len(set(hashes)) == 5 and hashes[0] == digest("1:a-") and hashes[3] == digest("3:é11:2")


def test_manifest_of_no_rows(spark):
    none = spark.createDataFrame([], "source string, doc_id bigint, leaf string")
    manifest = merkle.build(none)
    assert manifest.root is None and merkle.verified(manifest, "leaf").count() == 0
