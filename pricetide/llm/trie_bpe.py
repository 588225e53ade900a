"""Byte-level BPE by a depth-first walk over a prefix trie of distinct words.

The encoding of a prefix is the encoding of a shorter prefix plus one last token.
So a trie node needs one value: the last token of the encoding of the path to it.
It is the one vocabulary entry that ends there and stays unmerged next to the last
token of the path before it.  Words with a common prefix share the nodes of that
prefix, and its encoding is computed once.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache
from itertools import chain, islice

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How the text is cut before merging: contractions, letters, digits, other signs, white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                       r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Distinct words that a Python worker remembers between texts.
REMEMBERED = 1_000_000
#: Texts encoded at a time, which bounds the lists of their words.
SLICE = 500


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable Latin-1 as itself, others from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def common_length(a: bytes, b: bytes) -> int:
    """Length of the common prefix, found at the highest bit that differs."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7 >> 3)


def forget_oldest(memory: dict, limit: int) -> None:
    """Drop the half of the entries that came first once there are more than ``limit``."""
    if len(memory) > limit:
        kept = list(islice(memory.items(), len(memory) // 2, None))
        memory.clear()
        memory.update(kept)


class TrieEncoder:
    """Encodes distinct words of a byte-level BPE vocabulary given as tokenizer JSON."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        ids = spec["model"]["vocab"]
        raw = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: raw(token) for token, i in ids.items() if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.merged: dict[tuple[int, int], int] = {}  # pair -> rank of its merge
        self.parts: dict[int, tuple[int, int, int]] = {}  # token -> rank of its merge, left and right part
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = ids[left], ids[right]
            self.merged[pair] = rank
            self.parts.setdefault(ids[left + right], (rank, *pair))
        self.ids = {raw(token): i for token, i in ids.items() if i in self.parts or len(raw(token)) == 1}
        self.longest = max(map(len, self.ids))
        self.apart: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.cut_at = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _stay_apart(self, left: int, right: int) -> bool:
        """True if the text of two tokens encodes to just these two.

        Merges are undone from the last to the first.  At each time, the tokens on
        both sides of the border must not have had a merge that came before the
        next one of either side.
        """
        key, before = (left, right), float("inf")
        if (found := self.apart.get(key)) is not None:
            return found
        while True:
            rank = self.merged.get((left, right))
            if rank is not None and rank < before:
                fits = False
                break
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                fits = True
                break
            if b is None or (a is not None and a[0] > b[0]):
                before, left = a[0], a[2]
            else:  # of two equal merges the left one comes first, so it could also have taken the border
                before, right = b[0] + 1, b[1]
        self.apart[key] = fits
        return fits

    def encode_words(self, words: set[str]) -> None:
        """Add the encodings of distinct ``words`` to ``known``.

        In sorted order the words are the leaves of their trie in depth-first
        order; ``tokens`` and ``starts`` hold the path from the root to the current
        node, of which the next word keeps what both have in common.
        """
        path, tokens, starts = b"", [0], [0]
        token_of, longest, fitting, stay_apart = self.ids.get, self.longest, self.apart.get, self._stay_apart
        add_token, add_start = tokens.append, starts.append
        for raw, word in sorted([(word.encode(), word) for word in words]):
            depth = common_length(path, raw)
            del tokens[depth + 1:], starts[depth + 1:]
            for end in range(depth + 1, len(raw) + 1):
                # Only one token fits, so the order is free: most often the last one grows by a byte.
                start = starts[-1]
                token = token_of(raw[start:end])
                if token is not None and (not start or fitting((tokens[start], token))):
                    add_token(token)
                    add_start(start)
                    continue
                for start in range(end - 1, max(0, end - longest) - 1, -1):
                    token = token_of(raw[start:end])
                    if token is None:
                        continue
                    if start:
                        pair = tokens[start], token
                        fits = fitting(pair)
                        if not (stay_apart(*pair) if fits is None else fits):
                            continue
                    add_token(token)
                    add_start(start)
                    break
            path, at, found = raw, len(raw), []
            while at:
                found.append(tokens[at])
                at = starts[at]
            found.reverse()
            self.known[word] = array("I", found).tobytes()

    def _learn(self, pieces: set[str]) -> None:
        """Add the encodings of distinct stretches of text to ``known``."""
        several, words = [], set()
        for piece in pieces:
            if (piece[1:] if piece[:1] == " " else piece).isalpha():  # letters alone are one word, also behind a space
                words.add(piece)
            else:
                cut = PIECES.findall(piece)
                several.append((piece, cut))
                words.update(cut)
        self.encode_words(words.difference(self.known))
        known = self.known
        for piece, cut in several:
            if len(cut) != 1:
                known[piece] = b"".join([known[word] for word in cut])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers.

        A text is looked up in stretches that start at single spaces, where no word
        can reach across; one with two spaces in a row is cut into its words.
        """
        forget_oldest(self.known, REMEMBERED)
        forget_oldest(self.apart, REMEMBERED)
        parts = [self.cut_at.split(text) if text and self.cut_at and "<" in text else [text or ""] for text in texts]
        plain = [[self._stretches(part) for part in row[::2]] for row in parts]
        self._learn(set().union(*chain.from_iterable(plain)).difference(self.known))
        look_up, out = self.known.__getitem__, []
        for row, pieces in zip(parts, plain):
            ids = list(map(look_up, pieces[0]))
            for special, following in zip(row[1::2], pieces[1:]):
                ids.append(array("I", [self.special[special]]).tobytes())
                ids += map(look_up, following)
            out.append(b"".join(ids))
        return out

    @staticmethod
    def _stretches(text: str) -> list[str]:
        if "  " in text:
            return PIECES.findall(text)
        first, *others = text.split(" ")
        return [first, *[" " + piece for piece in others]]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _encoder(definition: str) -> TrieEncoder:
    return TrieEncoder(definition)


def encode(text: Column, definition) -> Column:
    """The ids of each text, as BINARY of little-endian unsigned 32-bit integers.

    ``definition`` is a broadcast tokenizer JSON.  NULL is encoded like an empty
    text, to no ids.  Special tokens written in a text get their own ids.
    """
    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        encoder = _encoder(definition.value)
        return pd.Series([ids for at in range(0, len(texts), SLICE) for ids in encoder.encode(texts[at:at + SLICE].tolist())],
                         dtype=object)

    return of(text)


def decode(ids: Column, definition) -> Column:
    """The text of each BINARY of ids, as made by :func:`encode`; NULL for NULL."""
    @F.pandas_udf("string")
    def of(rows: pd.Series) -> pd.Series:
        encoder = _encoder(definition.value)
        return pd.Series([None if row is None else encoder.decode(row) for row in rows], dtype=object)

    return of(ids)


def read_definition(spark, tokenizer_file: str):
    """The tokenizer JSON of ``tokenizer_file``, broadcast to the executors (a few MB whatever the data)."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def token_digests(spark, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    import os

    definition = read_definition(spark, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return docs.select("doc_id", encode(F.col("text"), definition).alias("ids")) \
        .withColumn("decoded", decode(F.col("ids"), definition)) \
        .select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
