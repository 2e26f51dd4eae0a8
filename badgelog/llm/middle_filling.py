"""Documents rearranged for fill-in-the-middle training, and back.

A text is cut at two places between its words into prefix, middle and suffix,
and written in another order with a marker before each part.  All texts of a
batch are moved at once.  The cuts are found by a scan over the bytes; an array
of differences holds, where each part begins, how much its shift differs from
that of the bytes before, and its running sum tells every byte where it goes.
The way back reads the parts off the markers and gathers the bytes again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
#: Share of the texts that are rearranged, and share of those whose suffix comes first, in percent.
REARRANGED = 50
SUFFIX_FIRST = 80
#: Bytes of text moved at once, but always at least one text.
CHUNK = 1 << 22

#: The order of the parts (0 prefix, 1 middle, 2 suffix) and the marker before each.
ORDERS = {"spm": ((2, SUFFIX), (0, PREFIX), (1, MIDDLE)),
          "psm": ((0, PREFIX), (2, SUFFIX), (1, MIDDLE))}


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text starts; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
    return data, at - at[0]


def _text_array(data: np.ndarray, at: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)]
    return pa.LargeStringArray.from_buffers(len(at) - 1, *buffers[1:]).cast(pa.string())


def token_ends(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where tokens end: a word with the white space before it, or white space at a text's end."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    last = np.zeros(len(data), bool)
    last[at[1:][np.diff(at) > 0] - 1] = True
    ends = last.copy()
    ends[:-1] |= ~space[:-1] & space[1:]
    return np.flatnonzero(ends) + 1


def markers(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the texts hold a marker, and which text each is in."""
    letter = np.isin(data[1:-1], np.frombuffer(b"PSM", np.uint8))
    found = np.flatnonzero((data[:-2] == ord("<")) & letter & (data[2:] == ord(">")))
    owner = np.searchsorted(at, found, "right") - 1
    whole = found + MARK <= at[owner + 1]
    return found[whole], owner[whole]


def shifts(size: int, starts: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """For every byte, how far it moves, when the part from each start goes to its target.

    ``starts`` do not fall.  Of parts that start at the same byte, all but the last are empty.
    """
    step = np.zeros(size + 1, np.int64)
    np.add.at(step, starts, np.diff(targets - starts, prepend=0))
    return np.cumsum(step[:-1])


def _moved(data, at, cuts, forms):
    """The texts in their forms: bytes, and where each text starts."""
    sizes = np.diff(np.concatenate([at[:-1, None], cuts, at[1:, None]], axis=1), axis=1)
    before = np.zeros((len(forms), 3), np.int64)          # what stands before each part in its text
    marks = []
    for form, order in ORDERS.items():
        rows, place = np.flatnonzero(forms == form), 0
        for part, mark in order:
            marks.append((rows, place, mark))
            place = place + MARK
            before[rows, part] = place
            place = place + sizes[rows, part]
    plain = forms == "plain"
    before[plain, 1], before[plain, 2] = sizes[plain, 0], sizes[plain, 0] + sizes[plain, 1]
    to = np.concatenate([[0], np.cumsum(np.diff(at) + np.where(plain, 0, 3 * MARK))])
    starts = np.concatenate([at[:-1, None], cuts], axis=1).ravel()
    shift = shifts(len(data), starts, (to[:-1, None] + before).ravel())
    out = np.empty(to[-1], np.uint8)
    out[np.arange(len(data)) + shift] = data
    for rows, place, mark in marks:
        for i, byte in enumerate(mark):
            out[to[rows] + place + i] = byte
    return out, to


def _chunks(batches, column: str):
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(sizes), 0
        while start < len(batch):
            done = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, done + CHUNK, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _rearrange(batches):
    for batch in _chunks(batches, "text"):
        data, at = _bytes_of(batch["text"])
        ends = token_ends(data, at)
        first = np.searchsorted(ends, at[:-1], "right")                  # of each text's tokens
        n = np.searchsorted(ends, at[1:], "right") - first
        draws = np.stack([batch[f"h{i}"].to_numpy() for i in (1, 2, 3, 4)], axis=1)
        units = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
        known = np.concatenate([ends, [0]])
        cuts = np.where(units == 0, at[:-1, None], known[np.where(units == 0, 0, first[:, None] + units - 1)])
        marked = np.zeros(len(n), bool)
        marked[markers(data, at)[1]] = True
        plain = (n == 0) | marked | (draws[:, 2] % 100 >= REARRANGED)
        forms = np.where(plain, "plain", np.where(draws[:, 3] % 100 < SUFFIX_FIRST, "spm", "psm")).astype(object)
        out, to = _moved(data, at, cuts, forms)
        letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])      # code points before each byte
        chars = np.diff(letters[np.concatenate([at[:-1, None], cuts], axis=1)], axis=1)
        count = lambda part: pa.array(chars[:, part], pa.int64(), mask=plain)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n, pa.int64()), pa.array(forms, pa.string()), count(0), count(1), _text_array(out, to)],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def _restore(batches):
    for batch in _chunks(batches, "output"):
        data, at = _bytes_of(batch["output"])
        forms = np.array(batch["form"].to_pylist(), dtype=object)
        plain = forms == "plain"
        found, owner = markers(data, at)
        found = found[~plain[owner]].reshape(-1, 3)                        # three in each rearranged text
        rows = np.flatnonzero(~plain)
        begins, stops = found + MARK, np.concatenate([found[:, 1:], at[1:][rows, None]], axis=1)
        source = np.tile(at[:-1, None], (1, 3))                            # where prefix, middle and suffix stand
        sizes = np.zeros((len(forms), 3), np.int64)
        sizes[plain, 0] = np.diff(at)[plain]
        source[plain, 1:] = at[1:][plain, None]
        for form, order in ORDERS.items():
            chosen = forms[rows] == form
            for i, (part, _) in enumerate(order):
                source[rows[chosen], part] = begins[chosen, i]
                sizes[rows[chosen], part] = (stops - begins)[chosen, i]
        starts = np.concatenate([[0], np.cumsum(sizes.ravel())])
        shift = shifts(starts[-1], starts[:-1], source.ravel())
        yield batch.drop_columns(["output"]).append_column(
            "restored", _text_array(data[np.arange(starts[-1]) + shift], starts[::3]))


def rearranged(docs: DataFrame, seed: int = 42) -> DataFrame:
    """Each text (doc_id, text) as it stands in training: doc_id, n (tokens), form, prefix_chars, middle_chars, output.

    ``form`` is spm (suffix, prefix, middle), psm (prefix, suffix, middle) or plain.  The
    seed and doc_id alone decide on it and on the cuts, so equal rows give equal results.  Null texts
    count as empty; empty texts and those that hold a marker stay plain.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", *draws).mapInArrow(
        _rearrange, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(outputs: DataFrame) -> DataFrame:
    """``outputs`` with ``restored``, the text rebuilt from ``output`` and ``form`` alone, in place of ``output``."""
    schema = outputs.drop("output").withColumn("restored", F.lit("")).schema
    return outputs.mapInArrow(_restore, schema)
