"""Which tokens of two tokenizers cover the same text, and how often over a corpus.

Both tokenizers cut the same bytes, so the places where a token of each ends cut
a text into groups, and two tokens are linked where their bytes overlap.  Most
groups hold one token of each with equal bytes.  A table made once gives the
second tokenizer's token for each of the first's, so such links are counted in a
vector as long as the vocabulary.  Only the other links are counted by a shuffle
of token pairs.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from badgelog.llm.packing import load_encoding, tokenizer_file
from badgelog.llm.rows import map_rows
from badgelog.llm.store import saved


#: Texts encoded and handed back to Spark at once.
ROWS = 100


def piece_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class TokenPair:
    """A byte-level BPE tokenizer (A) and a SentencePiece one (B), with the bytes of their tokens."""

    def __init__(self, bpe_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor
        self.a, self.b = load_encoding(bpe_path), SentencePieceProcessor(model_file=piece_path)
        a_bytes = [self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        b_bytes = [bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                   for i in range(len(self.b)) for piece in [self.b.id_to_piece(i)]]
        table = lambda values: np.array([*values, None], dtype=object)[:-1]
        self.a_bytes, self.b_bytes = a_bytes, b_bytes
        self.a_length, self.b_length = (np.array([len(t) for t in v]) for v in (a_bytes, b_bytes))
        # Where a byte has a piece of its own, that piece is used and not the byte token.
        with_bytes = {t: i for i, t in enumerate(b_bytes) if self.b.is_byte(i)}
        with_bytes |= {t: i for i, t in enumerate(b_bytes) if not self.b.is_byte(i)}
        self.same = np.array([with_bytes.get(t, -1) for t in a_bytes])
        # Ids as text, first as they stand within a group's side and then as they end it.
        written = lambda n, ends: table(f"{i}{end}" for end in ends for i in range(n))
        self.a_text, self.b_text = written(len(a_bytes), ",|"), written(len(b_bytes), ",;")

    def encode(self, texts: list[str]):
        """Ids of both for each text after a space; none where SentencePiece changes the text."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            whole = f" {text}"
            if text and b"".join([self.b_bytes[i] for i in b]) == whole.encode():
                yield self.a.encode_to_numpy(whole, disallowed_special=()).astype(np.int64), np.array(b, np.int64)
            else:
                yield np.zeros(0, np.int64), np.zeros(0, np.int64)

    def links(self, a: np.ndarray, b: np.ndarray):
        """Linked ids of A and B in order, and the groups as text, for example ``17,4|9;5|6,7``."""
        if not len(a):
            return a, b, ""
        a_ends, b_ends = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        ending = np.zeros(a_ends[-1] + 1, np.uint8)                # 1: a token of A ends here, 2: one of B, 3: both
        ending[a_ends] = 1
        ending[b_ends] += 2
        a_last, b_last = ending[a_ends] == 3, ending[b_ends] == 3
        # Between two neighbouring ends, of whichever tokenizer, lies the overlap of one link.
        kinds = ending[ending > 0]
        a_here, b_here = kinds & 1, kinds >> 1
        first, second = a[np.cumsum(a_here, dtype=np.int64) - a_here], b[np.cumsum(b_here, dtype=np.int64) - b_here]
        a_until, b_until = np.flatnonzero(a_last) + 1, np.append(0, np.flatnonzero(b_last) + 1)
        out = np.empty(len(a) + len(b), dtype=object)
        out[np.arange(len(a)) + b_until[np.cumsum(a_last) - a_last]] = self.a_text[a + a_last * len(self.a_bytes)]
        out[np.arange(len(b)) + a_until[np.cumsum(b_last) - b_last]] = self.b_text[b + b_last * len(self.b_bytes)]
        return first, second, "".join(out.tolist())[:-1]


def _align(bpe_path: str, piece_path: str, with_groups: bool):
    def aligned(batches):
        tokenizers = TokenPair(bpe_path, piece_path)
        row = TaskContext.get().partitionId() << 40
        columns = ["row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "same", "same_links", "pairs", "links"]
        for batch in batches:
            for i in range(0, len(batch), ROWS):
                part, out = batch.iloc[i:i + ROWS], []
                for a, b in tokenizers.encode([t or "" for t in part["text"]]):
                    first, second, groups = tokenizers.links(a, b)
                    regular = tokenizers.same[first] == second
                    same, same_links = np.unique(first[regular], return_counts=True)
                    pairs, links = np.unique(first[~regular] << 32 | second[~regular], return_counts=True)
                    digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                    out.append((row, len(a), len(b), len(a) + len(b) - len(first), len(first), digest, same, same_links,
                                pairs, links) + ((groups,) if with_groups else ()))
                    row += 1
                yield pd.DataFrame(out, columns=columns + ["groups"] * with_groups).assign(
                    doc_id=part["doc_id"].to_numpy())
    return aligned


def aligned(docs: DataFrame, bpe_path: str | None = None, piece_path: str | None = None,
            with_groups: bool = False) -> DataFrame:
    """Token counts, groups and links of each text, before any corpus counts.

    A regular link is an id in ``same`` with its number of links in ``same_links``; the
    others are in ``pairs`` (first id << 32 | second id) and ``links``.  ``row`` tells
    repeated rows apart in one stored result.  With ``with_groups``, ``groups`` lists each
    group's ids of both tokenizers.
    """
    schema = ("row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "same array<long>, same_links array<long>, pairs array<long>, links array<long>")
    return map_rows(docs.select("doc_id", "text"),
                    _align(bpe_path or tokenizer_file(), piece_path or piece_file(), with_groups),
                    schema + ", groups string" * with_groups)


def _count_same(batches):
    """Texts that hold each regular link, in one vector a task."""
    counts = np.zeros(0, np.int64)
    for batch in batches:
        ids = np.concatenate([*batch["same"], np.zeros(0, np.int64)]).astype(np.int64)
        more = np.bincount(ids, minlength=len(counts))
        more[:len(counts)] += counts
        counts = more
    found = np.flatnonzero(counts)
    yield pd.DataFrame({"a": found, "documents": counts[found]})


def _score_same(counts: np.ndarray, best: np.ndarray):
    def scored(batches):
        for batch in batches:
            n_best, count_sum = [], []
            for ids, links in zip(batch["same"], batch["same_links"]):
                n_best.append(int(links[counts[ids] == best[ids]].sum()))
                count_sum.append(int((links * counts[ids]).sum()))
            yield batch.drop(columns=["same", "same_links"]).assign(n_best=n_best, count_sum=count_sum)
    return scored


def alignment_counts(docs: DataFrame, bpe_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """How well the tokens of two tokenizers match in each text (doc_id, text).

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links to the partner that most
    texts of the corpus link the first token to, ties included), count_sum (over links,
    the number of texts that hold the same link) and groups_sha256.  Null and empty texts,
    and texts that a tokenizer normalises, have no tokens.  Equal rows count each.
    """
    stored = saved(aligned(docs, bpe_path, piece_path), "aligned")
    same = stored.select("same").mapInPandas(_count_same, "a long, documents long").groupBy("a").agg(
        F.sum("documents").alias("documents"))
    high, low = F.shiftright("pair", 32), F.col("pair").bitwiseAND(0xFFFFFFFF)
    pairs = saved(stored.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")),
                  "pair-counts")
    # One row for each token of the vocabulary, whatever the corpus.
    by_token = same.select("a", "documents", F.lit(True).alias("same")).unionByName(
        pairs.select(high.alias("a"), "documents", F.lit(False).alias("same"))).groupBy("a").agg(
        F.max("documents").alias("best"), F.max(F.when(F.col("same"), F.col("documents"))).alias("same")).toPandas()
    counts, best = np.zeros((2, int(by_token["a"].max()) + 1 if len(by_token) else 1), np.int64)
    counts[by_token["a"]], best[by_token["a"]] = by_token["same"].fillna(0), by_token["best"]
    most = stored.sparkSession.createDataFrame(by_token[["a", "best"]].astype("int64"), "a long, best long")
    rated = pairs.withColumn("a", high).join(F.broadcast(most), "a").select(
        "pair", "documents", (F.col("documents") == F.col("best")).alias("is_best"))
    irregular = (stored.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("links").alias("n"))))
                 .join(rated, "pair").groupBy("row")
                 .agg(F.sum(F.when(F.col("is_best"), F.col("n")).otherwise(0)).alias("more_best"),
                      F.sum(F.col("n") * F.col("documents")).alias("more_sum")))
    sizes = "row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    regular = map_rows(stored.drop("pairs", "links"), _score_same(counts, best), sizes + ", n_best long, count_sum long")
    plus = lambda one, more: (F.col(one) + F.coalesce(more, F.lit(0))).alias(one)
    return regular.join(irregular, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", plus("n_best", "more_best"), plus("count_sum", "more_sum"),
        "groups_sha256")
