"""Counts over one text that the quality operators share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
WINDOW = 8

FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_bytes",
          "n_upper", "n_digits", "n_distinct_words", "n_echo_words", "n_exclaim")


def repeated_window_words(ids: np.ndarray, width: int = WINDOW) -> int:
    """Words that lie in a window of ``width`` (a power of two) words found twice or more.

    ``ids`` numbers the words of a text from 0.  Windows get exact ranks by
    doubling: a window's rank comes from the ranks of its two halves.
    """
    n, step = len(ids), 1
    if n <= width:
        return 0
    ranks = ids.astype(np.int64)
    while step < width:
        values, ranks = np.unique(ranks[:-step] * n + ranks[step:], return_inverse=True)
        if len(values) == len(ranks):
            return 0
        step *= 2
    repeated = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    edges = np.zeros(n + 1, np.int64)
    edges[repeated] += 1
    edges[repeated + width] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measure_text(text: str | None) -> tuple[int, ...]:
    """The counts named in ``FIELDS``; all 0 for NULL.

    Words are separated by ASCII white space.  ``word_chars`` counts code points
    in words, ``n_dup_lines`` lines with a word that equal an earlier line,
    ``n_echo_words`` words that equal the one before them.
    """
    if not text:
        return (0,) * len(FIELDS)
    raw = text.encode()
    found = lambda chars: len(raw) - len(raw.translate(None, chars))
    words = raw.split()
    ids = pd.factorize(np.array(words, dtype=object))[0] if words else np.zeros(0, np.int64)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(text) - found(WHITE), found(SYMBOLS), len(lines) - len(set(lines)),
            repeated_window_words(ids), len(lines), len(raw), found(UPPER), found(DIGITS),
            int(ids.max(initial=-1)) + 1, int((ids[1:] == ids[:-1]).sum()), raw.count(b"!"))


def measures(text: Column) -> Column:
    """A struct of BIGINT counts for each text (see :func:`measure_text`)."""
    @F.pandas_udf(", ".join(f"{name} bigint" for name in FIELDS))
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure_text(t) for t in texts], columns=FIELDS, dtype="int64")

    return of(text)
