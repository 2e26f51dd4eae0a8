"""Token counts that follow edits without encoding the whole text again.

A text is cut into leaves at single spaces between words, where a byte-level BPE
tokenizer always starts a new pre-token; so a text's tokens are the sum of its
leaves'.  A binary tree over the leaves holds the characters and tokens of every
subtree.  An edit is found by its place through the character sums.  Only the
leaves that it touches, with one character of context on either side, are
encoded again, and only the sums above them change.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from badgelog.llm.packing import load_encoding, tokenizer_file
from badgelog.llm.rows import map_rows

LEAF_CHARS = 256
CUT = re.compile(r"(?<=[\w!-~]) (?=[\w!-~])")

Edit = tuple[int, int, str]


def leaves(text: str) -> list[str]:
    out, at = [], 0
    while at < len(text):
        cut = CUT.search(text, at + LEAF_CHARS)
        end = cut.start() if cut else len(text)
        out.append(text[at:end])
        at = end
    return out


def count(text: str, encoding) -> int:
    """Tokens of a text, in which special tokens count as such."""
    return len(encoding.encode(text, allowed_special="all"))


class TokenTree:
    """Characters and tokens of every subtree; the root is node 1, node i has 2i and 2i + 1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens
        self.first_leaf = len(chars) // 2

    @classmethod
    def of(cls, text: str, encoding) -> TokenTree:
        parts = leaves(text)
        size = 1 << max(0, len(parts) - 1).bit_length()
        sums = np.zeros((2, 2 * size), dtype=np.int64)
        sums[0, size:size + len(parts)] = [len(p) for p in parts]
        sums[1, size:size + len(parts)] = [count(p, encoding) for p in parts]
        while size > 1:
            sums[:, size // 2:size] = sums[:, size:2 * size:2] + sums[:, size + 1:2 * size:2]
            size //= 2
        return cls(*sums)

    @property
    def total(self) -> int:
        return int(self.tokens[1])

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where that leaf starts."""
        node, start = 1, 0
        while node < self.first_leaf:
            node *= 2
            if place >= start + self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def _set(self, node: int, chars: int, tokens: int) -> None:
        more = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more[0]
            self.tokens[node] += more[1]
            node //= 2

    def texts(self, text: str) -> list[str]:
        """The text of every leaf."""
        ends = np.cumsum(self.chars[self.first_leaf:]).tolist()
        return [text[a:b] for a, b in zip([0, *ends], ends)]

    def edit(self, parts: list[str], change: Edit, encoding) -> int:
        """Apply ``change`` (start, end, new text) to the leaves' texts; returns how many characters were encoded."""
        start, end, new = change
        length = int(self.chars[1])
        # A cut depends on the characters beside it, so the leaves of both neighbours count as touched.
        first, low = self.leaf_at(max(0, start - 1)) if length else (self.first_leaf, 0)
        last = self.leaf_at(min(length - 1, end + 1))[0] if length else first
        places = slice(first - self.first_leaf, last - self.first_leaf + 1)
        part = "".join(parts[places])
        part = part[:start - low] + new + part[end - low:]
        parts[places] = [part] + [""] * (last - first)
        self._set(first, len(part), count(part, encoding))
        for node in range(first + 1, last + 1):
            if self.chars[node]:
                self._set(node, 0, 0)
        return len(part)


def token_trees(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of ``docs`` with the tree of each text: tree_chars and tree_tokens.

    A null text is empty.
    """
    path = tokenizer or tokenizer_file()

    def trees(batches):
        encoding = load_encoding(path)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            made = [TokenTree.of(t, encoding) for t in texts]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": texts, "tree_chars": [t.chars for t in made],
                                "tree_tokens": [t.tokens for t in made]})

    return map_rows(docs.select("doc_id", "text"), trees,
                    "text string, tree_chars array<long>, tree_tokens array<long>")


def repeated_lines(text: str) -> list[Edit]:
    """Edits that remove each line equal to an earlier one, last line first."""
    seen, out, at = set(), [], 0
    for line in text.split("\n"):
        if line in seen and line.strip():
            out.append((at - 1, at + len(line), ""))
        seen.add(line)
        at += len(line) + 1
    return out[::-1]


def counts_after(trees: DataFrame, edits=repeated_lines, tokenizer: str | None = None) -> DataFrame:
    """Token counts before and after editing each text, from its stored tree.

    ``edits`` gives a text's edits in the order in which they apply.  Returns
    doc_id, n_tokens, n_edits, n_tokens_after, n_chars and encoded_chars (the
    characters encoded again).  Equal rows are counted each on its own.
    """
    path = tokenizer or tokenizer_file()

    def counted(batches):
        encoding = load_encoding(path)
        for batch in batches:
            out = []
            for doc_id, text, chars, tokens in batch[["doc_id", "text", "tree_chars", "tree_tokens"]].itertuples(index=False):
                tree, changes, encoded = TokenTree(chars.copy(), tokens.copy()), edits(text), 0
                before, length, parts = tree.total, len(text), tree.texts(text)
                for change in changes:
                    encoded += tree.edit(parts, change, encoding)
                out.append((doc_id, before, len(changes), tree.total, length, encoded))
            yield pd.DataFrame(out, columns=["doc_id", "n_tokens", "n_edits", "n_tokens_after", "n_chars", "encoded_chars"])

    return map_rows(trees, counted, "n_tokens long, n_edits long, n_tokens_after long, n_chars long, encoded_chars long")
