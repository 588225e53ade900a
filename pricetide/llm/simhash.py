"""Near-duplicate texts by SimHash fingerprints that meet at anchor points.

A fingerprint has 64 bits; two texts are linked when theirs differ in at most
three.  Of three differing bits, one half of the fingerprint holds at most one,
so each half is searched for partners at distance one.

The anchors of a half are the words of a covering code: the perfect Hamming
code over 31 bits (every value lies within distance 1 of exactly one code word)
times the 32nd bit.  A fingerprint's home anchor is the nearest; a partner at
distance one from the fingerprint lies within 1 + 1 = 2 of that anchor.  So each
fingerprint is copied to every anchor within distance 2, 17 a half, and partners
always meet at an anchor.  There the full 64 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.blocks import in_block_pairs
from pricetide.llm.components import connected_components
from pricetide.session import stored

MAX_BITS = 3
SHINGLE_WORDS = 3
HASH_SEED = 42
#: Fingerprints compared in one group; larger groups are cut into pairs of blocks.
GROUP_ROWS = 20_000
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
CHUNK = 200_000


def fingerprint_text(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of one text; 0 for NULL or a text without a word.

    Words are separated by ASCII white space and only A-Z are lower-cased.  A bit
    is set when more than half of the shingles' XXH64 values have it; a shorter
    text is one shingle.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        part = words[at:at + CHUNK + width - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
        digests = b"".join([xxhash.xxh64_digest(gram, HASH_SEED) for gram in grams])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """Column form of :func:`fingerprint_text`."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, width) for t in texts], dtype="int64")

    return of(text)


def _near_words() -> list[list[int]]:
    """For each syndrome of the 31-bit Hamming code, the flips that lead to code words within distance 2.

    The syndrome is the XOR of the positions (1-31) of the set bits; it names the
    one bit to flip.  At distance 2 lie the pairs of positions whose XOR it is.
    """
    bit = lambda position: 1 << (position - 1)
    flips = [[0]]
    for s in range(1, 32):
        flips.append([bit(s)] + [bit(i) | bit(i ^ s) for i in range(1, 32) if i < i ^ s and i != s])
    return flips


def anchors(half: Column, tag: int) -> Column:
    """All anchors within distance 2 of a 32-bit ``half`` (a BIGINT from 0), marked by ``tag``.

    The first is the home anchor, the last the home anchor with the 32nd bit flipped.
    """
    value = half.bitwiseAND(F.lit(0x7FFFFFFF))
    checks = [sum(1 << (p - 1) for p in range(1, 32) if p >> k & 1) for k in range(5)]
    syndrome = sum((F.bit_count(value.bitwiseAND(F.lit(c))) % 2 * (1 << k) for k, c in enumerate(checks)), F.lit(0))
    flips = F.lit([[f for f in row] for row in _near_words()]).cast("array<array<bigint>>")
    near = F.element_at(flips, syndrome.cast("int") + 1)
    own = F.transform(near, lambda flip: half.bitwiseXOR(flip))
    other = half.bitwiseXOR(F.element_at(near, 1)).bitwiseXOR(F.lit(1 << 31))
    return F.transform(F.concat(own, F.array(other)), lambda a: a + F.lit(tag << 32))


def _spanning_links(prints: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Positions of links that connect what is connected, found without listing all pairs.

    A fingerprint that has been reached leaves the rest, so a group of many near
    copies costs about one pass for each, not one comparison for each pair.
    """
    left, one, two = np.arange(len(prints)), [], []
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
            hits = left[near].tolist()
            if hits:
                one += [at] * len(hits)
                two += hits
                front += hits
                left = left[~near]
    return one, two


def _compare(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links inside the groups of a partition that is sorted by group."""
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["fp"].to_numpy().view(np.uint64)  # bits of signed numbers would be counted without the sign
        starts = np.flatnonzero(np.r_[True, (rows["anchor"].to_numpy()[1:] != rows["anchor"].to_numpy()[:-1])
                                      | (rows["first"].to_numpy()[1:] != rows["first"].to_numpy()[:-1])
                                      | (rows["second"].to_numpy()[1:] != rows["second"].to_numpy()[:-1])])
        ends = np.r_[starts[1:], len(prints)]
        pair = starts[ends - starts == 2]
        pair = pair[np.bitwise_count(prints[pair] ^ prints[pair + 1]) <= max_bits]
        one, two = [prints[pair]], [prints[pair + 1]]
        for start, end in zip(*(x[ends - starts > 2].tolist() for x in (starts, ends))):
            a, b = _spanning_links(prints[start:end], max_bits)
            one.append(prints[start:end][a])
            two.append(prints[start:end][b])
        one, two = np.concatenate(one).view(np.int64), np.concatenate(two).view(np.int64)
        return pd.DataFrame({"a": np.minimum(one, two), "b": np.maximum(one, two)}).drop_duplicates()

    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = rows[["anchor", "first", "second"]].iloc[-1]
        open_from = int((rows[["anchor", "first", "second"]] != last).any(axis=1).to_numpy().nonzero()[0].max(initial=-1)) + 1
        rest = rows.iloc[open_from:]
        if open_from:
            yield links(rows.iloc[:open_from])
    if rest is not None and len(rest):
        yield links(rest)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of column ``fp`` within ``max_bits`` bits.

    Not every pair is listed: where many fingerprints are near one another, a
    spanning set is.  ``max_bits`` may be 0 to 3.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("anchors at distance 2 find partners that differ in 3 bits at most")
    low = F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fp", 32)
    placed = prints.select("fp").where("fp IS NOT NULL").distinct() \
        .select("fp", F.explode(F.concat(anchors(low, 0), anchors(high, 1))).alias("anchor"))
    groups = in_block_pairs(placed, "anchor", "fp", GROUP_ROWS).select("anchor", "first", "second", "fp")
    return groups.repartition("anchor", "first", "second").sortWithinPartitions("anchor", "first", "second") \
        .mapInPandas(lambda batches: _compare(batches, max_bits), "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS, width: int = SHINGLE_WORDS) -> DataFrame:
    """Each document's fingerprint and near-duplicate group.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  Returns
    ``doc_id``, ``fp`` and ``component_id``, the smallest ``doc_id`` that links
    lead to, the document itself included; one row for each input row.

    A NULL text, an empty one and one of white space have fingerprint 0 and are
    linked like any other.  Repeated rows share a group.  A NULL ``doc_id`` never
    names a group unless no member has an id.
    """
    marked = stored(docs.select("doc_id", fingerprint(F.col("text"), width).alias("fp")))
    least = marked.groupBy("fp").agg(F.min("doc_id").alias("least"))
    reach = connected_components(near_links(least, max_bits), "a", "b")
    members = least.join(reach, least["fp"] == reach["node"], "left") \
        .select("fp", "least", F.coalesce("component", "fp").alias("component"))
    named = members.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = members.join(named, "component").select("fp", "component_id")
    return marked.join(groups, "fp").select("doc_id", "fp", "component_id")


def keep_one(docs: DataFrame, max_bits: int = MAX_BITS, width: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    Keeps all columns.  Rows that repeat both ``doc_id`` and ``text`` become one.
    A ``doc_id`` with several texts goes only if each of them is a copy of an
    earlier document.  Rows without a ``doc_id`` are only reduced by exact
    repetition, because nothing names them among near copies.
    """
    groups = near_duplicates(docs, max_bits, width)
    extra = groups.groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("copy")) \
        .where("copy").select("doc_id")
    return docs.withColumn("_text_hash", F.xxhash64("text")).join(extra, "doc_id", "left_anti") \
        .dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash").select(*docs.columns)


def fingerprint_groups(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as 16 hexadecimal digits."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
