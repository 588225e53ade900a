"""Packing documents into training windows of several lengths.

Window lengths (tiers) are powers of two.  A document first fills whole windows
of the longest tier.  What remains is routed to the shortest tier that holds it
and opens a window there; the gap is filled with whole remainders of shorter
tiers, the longest that fit first, and where none fits, with the start of one
that is cut.  Windows end up full, so next to nothing is padded.

Each scan partition packs its own documents, so nothing crosses the network.
Once all windows of a partition are known, those of each tier are spread evenly
over its step groups, which gives every group the same tokens and mix of lengths.
"""

from __future__ import annotations

import os
import pickle
import tempfile
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricetide.llm.trie_bpe import byte_letters, read_definition

TIERS = (256, 512, 1024, 2048, 4096)
#: The id that ends every document.
END = 2
#: Tokens of a step group.
STEP_TOKENS = 64 * 4096
#: Remainders held for packing at a time (their tokens), which bounds a task's memory.
POOL_TOKENS = 8_000_000
REMEMBERED = 400_000
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\p{White_Space}\p{L}\p{N}]+")
#: Stretches whose letters have one form and one lower case each, and no special token.
LATIN = regex.compile(r"[\x00-;=-\u012F\u0131-\u024F]*").fullmatch

SCHEMA = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, window int, step_group bigint")


class WordEncoder:
    """Ids of whole texts from remembered ids of their words.

    White space only separates words in the vocabularies this is for, so a text's
    ids are those of its stretches between blanks, one after another.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        """Latin stretches are put together from their words, others are encoded as they are."""
        plain = {p: WORDS.findall(p.lower()) for p in pieces if LATIN(p)}
        other = [p for p in pieces if p not in plain]
        merge = self.tokenizer.model.tokenize
        for word in set().union(*plain.values()).difference(self.words):
            letters = word.encode().decode("latin-1").translate(self.letters)
            self.words[word] = array("I", [token.id for token in merge(letters)]).tobytes()
        for piece, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.known[piece] = array("I", found.ids).tobytes()
        for piece, words in plain.items():
            self.known[piece] = b"".join([self.words[w] for w in words])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        for memory in (self.known, self.words):
            if len(memory) > REMEMBERED:
                memory.clear()
        rows = [(text or "").replace("\n", " ").split(" ") for text in texts]
        self._learn(set().union(*rows).difference(self.known))
        return [b"".join(map(self.known.__getitem__, row)) for row in rows]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


class _Packer:
    """Fills the windows of one partition."""

    def __init__(self, tiers: tuple[int, ...], number_from: int, step_tokens: int):
        self.tiers, self.next_id, self.step_tokens = sorted(tiers), number_from, step_tokens
        self.first_id, self.dealt = number_from, dict.fromkeys(self.tiers, 0)
        self.rows: list[tuple] = []
        self.rest: list[list[tuple]] = []  # remainders by number of tokens
        self.sizes: list[int] = []  # their distinct numbers of tokens, ascending
        self.held = 0

    def _window(self, pieces: list[tuple], length: int) -> None:
        """Write the pieces (doc_id, start, ids, doc_tokens) of one window."""
        place = self.dealt[length]  # within its tier, until all windows are known
        self.dealt[length] += 1
        offset = 0
        for doc_id, start, ids, total in pieces:
            n = len(ids) // 4
            self.rows.append((doc_id, start, n, ids, total, self.next_id, offset, length, place))
            offset += n
        self.next_id += 1

    def step_groups(self, windows: pd.Series, places: pd.Series) -> pd.Series:
        """The step group of each window, from its length and its place within its tier."""
        groups = max(1, -(-sum(length * n for length, n in self.dealt.items()) // self.step_tokens))
        return self.first_id + places * groups // windows.map(self.dealt)

    def _hold(self, piece: tuple) -> None:
        n = len(piece[2]) // 4
        at = bisect_right(self.sizes, n)
        if at and self.sizes[at - 1] == n:
            self.rest[at - 1].append(piece)
        else:
            self.sizes.insert(at, n)
            self.rest.insert(at, [piece])
        self.held += n

    def _take(self, most: int) -> tuple | None:
        """The longest held remainder of at most ``most`` tokens."""
        at = bisect_right(self.sizes, most) - 1
        if at < 0:
            return None
        piece = self.rest[at].pop()
        self.held -= self.sizes[at]
        if not self.rest[at]:
            del self.rest[at], self.sizes[at]
        return piece

    def add(self, doc_id, ids: bytes) -> None:
        total, longest = len(ids) // 4, self.tiers[-1]
        whole = total - total % longest
        for start in range(0, whole, longest):
            self._window([(doc_id, start, ids[4 * start:4 * (start + longest)], total)], longest)
        if whole < total:
            self._hold((doc_id, whole, ids[4 * whole:], total))

    def pack(self) -> None:
        """Fill windows from the held remainders, the longest first."""
        while self.sizes:
            piece = self._take(self.tiers[-1])
            n = len(piece[2]) // 4
            length = next(t for t in self.tiers if t >= n)
            if self.held < length - n:  # the last ones: the longest full window they can fill, then the next
                length = max((t for t in self.tiers if t <= n + self.held), default=self.tiers[0])
            pieces, gap = [], length
            while piece is not None:
                doc_id, start, ids, total = piece
                n = min(gap, len(ids) // 4)
                pieces.append((doc_id, start, ids[:4 * n], total))
                if 4 * n < len(ids):
                    self._hold((doc_id, start + n, ids[4 * n:], total))
                gap -= n
                piece = (self._take(gap) or self._take(self.tiers[-1])) if gap else None
            self._window(pieces, length)


def pack(docs: DataFrame, definition, tiers: tuple[int, ...] = TIERS, end: int = END,
         step_tokens: int = STEP_TOKENS) -> DataFrame:
    """All tokens of ``docs`` (``doc_id``, ``text``) in windows, one row for each piece of a document.

    ``definition`` is a broadcast tokenizer JSON whose words are separated by
    white space.  Every document ends with id ``end``; a NULL or empty text is
    that id alone.  Returns ``doc_id``, ``start`` and ``length`` (the piece's
    tokens within the document), ``ids`` (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id``, ``offset`` (within the window), ``window``
    (its length) and ``step_group`` (about ``step_tokens`` tokens).  Each token lies in exactly one piece.  Only
    a partition's last window may be partly empty, and it is of the shortest tier.

    Repeated rows are packed as documents of their own.  Read ``docs`` from a
    stored table, so that a task that runs again packs the same rows.  A task keeps
    its windows in a temporary file until it knows how many there are.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(definition.value)
        packer = _Packer(tiers, TaskContext.get().partitionId() << 36, step_tokens)
        columns = [field.split()[0] for field in SCHEMA.split(", ")]

        def write(file) -> None:
            rows, packer.rows = packer.rows, []
            for at in range(0, len(rows), 2000):
                pickle.dump(rows[at:at + 2000], file, pickle.HIGHEST_PROTOCOL)

        with tempfile.TemporaryFile() as held:
            for batch in batches:
                tail = array("I", [end]).tobytes()
                ids = batch["doc_id"].astype("Int64").astype(object).where(batch["doc_id"].notna(), None)
                for at in range(0, len(batch), 500):
                    for doc_id, tokens in zip(ids[at:at + 500], encoder.encode(batch["text"][at:at + 500].tolist())):
                        packer.add(doc_id, tokens + tail)
                    if packer.held > POOL_TOKENS:
                        packer.pack()
                    write(held)
            packer.pack()
            write(held)
            size = held.tell()
            held.seek(0)
            while held.tell() < size:
                out = pd.DataFrame(pickle.load(held), columns=columns)
                out["step_group"] = packer.step_groups(out["window"], out["step_group"])
                yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(run, SCHEMA)


def packed_documents(spark, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every token of all documents lies in windows of up to 4096 tokens."""
    definition = read_definition(spark, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack(docs, definition).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "window", "step_group")
