"""Document fingerprints: the smallest hashes of a text's shingles.

A sketch keeps the ``SIZE`` smallest distinct 64-bit hashes of all word shingles
of a text, in ascending order.  Since these are a uniform sample of the shingles,
two sketches estimate how much of their texts is common, and the largest hash
kept estimates the number of shingles.  The sketch of several parts is the
smallest hashes of their sketches, so parts may be read anywhere and merged later.

All steps are built-in functions over arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIDTH = 5
SIZE = 128
WHITE = r"[ \t-\r]+"


def _smallest(hashes: Column, size: int) -> Column:
    return F.slice(F.sort_array(hashes), 1, size)


def sketch(text: Column, size: int = SIZE, width: int = WIDTH) -> Column:
    """The ``size`` smallest distinct hashes of the shingles of ``width`` words.

    Words lie between ASCII white space, and case doesn't matter.  A text with
    fewer words is one shingle; NULL and texts without a word have an empty sketch.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), WHITE), "")
    hashed = F.transform(words, lambda word: F.xxhash64(word))
    # Bound to a lambda, so that the word hashes are computed once and not for each shingle.
    shingles = F.transform(F.array(hashed), lambda of: F.when(
        F.size(of) > width, F.transform(F.sequence(F.lit(0), F.size(of) - width), lambda at: F.xxhash64(*[F.get(of, at + i) for i in range(width)])))
        .when(F.size(of) > 0, F.array(F.xxhash64(of))).otherwise(F.array().cast("array<bigint>")))
    return _smallest(F.array_distinct(F.get(shingles, F.lit(0))), size)


def merged(parts: DataFrame, key: str | list[str], sketches: str, size: int = SIZE) -> DataFrame:
    """One sketch for all rows of each ``key``: the same as that of their shingles together.

    Equal hashes are dropped before the shuffle and only ``size`` of a task's rows
    per key pass it, so a key with very many parts stays small.
    """
    keys = [key] if isinstance(key, str) else key
    hashes = parts.select(*keys, F.explode(sketches).alias("_hash")).distinct()
    least = hashes.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy("_hash"))).where(F.col("_rank") <= size)
    return least.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(sketches))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Number of distinct shingles: exact below ``size``, else estimated from how dense the smallest hashes lie."""
    share = (F.element_at(a, -1).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among those of both texts, 0 to 1.

    Exact while both together have no more than ``size``.  Two empty sketches are alike (1).
    """
    both = _smallest(F.array_union(a, b), size)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), both))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(shared / F.greatest(F.size(both), F.lit(1)))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, 0 to 1; 1 if ``a`` has none.

    Hashes are compared up to where both sketches are complete.
    """
    known = lambda x: F.when(F.size(x) < size, F.lit(2 ** 63 - 1)).otherwise(F.element_at(x, -1))
    limit = F.least(known(a), known(b))
    own = F.filter(a, lambda h: h <= limit)
    return F.when(F.size(own) == 0, F.when(F.size(a) == 0, 1.0).otherwise(0.0)).otherwise(F.size(F.array_intersect(own, b)) / F.size(own))


def as_text(a: Column) -> Column:
    """The hashes of a sketch as 16 hex digits each."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
