"""Packing tokenised documents into training sequences by bounded-space best fit.

A document is its token ids and an end mark.  Only documents longer than a
sequence are cut: the first piece takes the odd tokens, all others fill a
sequence and are not moved.  Each task packs its share of the other pieces,
longest first, into a fixed number of open sequences.  A bit set keyed by free space finds the fullest
sequence that a piece fits into; when no more may be opened, the fullest closes.
"""

from __future__ import annotations

import json
import os
import zlib

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgelog.llm.rows import map_rows
from badgelog.llm.store import saved

SEQUENCE = 1024
END = 2
OPEN = 1 << 16
#: Tokens that one task packs, about 8000 sequences.
TASK_TOKENS = 1 << 23
#: Rows handed back to Spark at once: with token ids, a row takes 4 kB.
ROWS = 500
#: Added to the numbers of sequences that one piece fills.
FULL = 1 << 62
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_encoding(path: str):
    """A byte-level BPE tokenizer file as a tiktoken encoding, which gives the same ids faster."""
    import tiktoken
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    # Such files write each byte as one printable character: printable Latin-1
    # bytes as themselves, the others, in order, as the characters from U+0100.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _cut(path: str, length: int, end: int, with_ids: bool):
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids + ["sequence_id"]

    def pieces(batches):
        encoding = load_encoding(path)
        full = FULL | TaskContext.get().partitionId() << 40          # the next full sequence
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                if len(out) >= ROWS:
                    yield _table(out, columns)
                    out = []
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), end)
                ids = ids.astype("<u4")
                start, stop = 0, len(ids) % length or length
                n = 0
                while start < len(ids):
                    piece = ids[start:stop]
                    row = (doc_id, n, start, stop - start, zlib.crc32(piece.tobytes()))
                    row += (piece.view("<i4"),) * with_ids
                    out.append((*row, full if stop - start == length else None))
                    full += stop - start == length
                    start, stop, n = stop, stop + length, n + 1
            yield _table(out, columns)
    return pieces


def _table(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    numbers = pd.array([row[-1] for row in rows], dtype="Int64")       # beside a null, numpy would round them
    return pd.DataFrame([row[:-1] for row in rows], columns=columns[:-1]).assign(sequence_id=numbers)


class OpenSequences:
    """At most ``most`` sequences with room left, found by free space."""

    def __init__(self, length: int, most: int):
        self.length, self.most = length, most
        self.room = 0                                    # bit f: a sequence has f tokens free
        self.by_free: list[list[int]] = [[] for _ in range(length)]
        self.open = self.made = 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.room ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """The sequence number and the offset at which a piece of ``size`` tokens goes."""
        fits = self.room >> size << size
        if fits:
            free = (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.length, self.made
            self.made += 1
        left = free - size
        if left:
            if self.open == self.most:
                self._take((self.room & -self.room).bit_length() - 1)   # the fullest closes
            self.by_free[left].append(sequence)
            self.room |= 1 << left
            self.open += 1
        return sequence, self.length - free


def _pack(length: int, most: int):
    def packed(batches):
        sequences = OpenSequences(length, most)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            for i in range(0, len(batch), ROWS):
                rows = batch.iloc[i:i + ROWS]
                at = [sequences.place(n) for n in rows["length"]]
                yield rows.assign(sequence_id=[first + s for s, _ in at], offset=[o for _, o in at])
    return packed


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE,
                   end: int = END, most_open: int = OPEN, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents (doc_id, text) and their places in sequences of ``length`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, with ``with_ids`` also the
    token ids, and sequence_id and offset.  A null or empty text is the end mark
    alone.  Equal rows are packed as documents of their own.  ``tokenizer`` is a
    byte-level BPE file that every worker can read.
    """
    schema = "piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    pieces = saved(map_rows(docs.select("doc_id", "text"), _cut(tokenizer or tokenizer_file(), length, end, with_ids),
                            schema + ", sequence_id long"), "pieces")
    whole, parts = pieces.where("sequence_id is not null"), pieces.where("sequence_id is null").drop("sequence_id")
    tasks = -(-(parts.agg(F.sum("length")).first()[0] or 0) // TASK_TOKENS) or 1
    dealt = (parts.repartition(tasks, F.xxhash64("doc_id", "piece", "ids_crc32"))
             .sortWithinPartitions(F.desc("length"), "doc_id", "piece", "ids_crc32"))
    packed = map_rows(dealt, _pack(length, most_open), schema + ", sequence_id long, offset long")
    return packed.unionByName(whole.withColumn("offset", F.lit(0).cast("long")))
