"""Near duplicates by Order MinHash, verified by banded alignment.

A text is its sequence of five-word shingles.  Each of ``SKETCHES`` hash orders
picks the ``PICKED`` smallest shingles, where a repeated shingle counts as
another one each time, and keeps them in text order.  Texts agree in such a
sketch only if they share the shingles and their order, so the chance falls
with the edits between them.

Exact copies are one text from the start.  Texts that share a sketch are
compared with a leader of theirs, so a group of any size gives as many pairs as
it has members.  The leader is the text whose sketches most others share: of an
original and its edited copies, the original.  In small groups, texts unlike
their leader are compared with all others.  In large ones they are grouped anew,
by shingles that they do not share with their leader: similar texts also differ
from a third one in similar ways, while texts that only fill in the same form or
hold the same passage have nothing else in common.  This goes on, with new
leaders, until no large group is left.

All this works on a sample of each text's shingles, which also rules out pairs
that cannot be similar.  The texts of the other pairs are then brought together
once.  A pair is a link if its shingles are similar and its words align within a
band of edits.  Links make classes.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from badgelog.llm.bit_filter import maybe_in
from badgelog.llm.store import saved

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 20
PICKED = 4
#: Groups of up to so many texts are compared pair by pair where the leader does not link them.
SMALL = 8
#: Shingles in the sample of a text: those with the smallest hashes.
SAMPLE = 64
#: Least similarity of two samples whose texts may be similar.  Of 64 shingles of two texts with a
#: similarity of 0.8, fewer than 37 agree once in 100,000 pairs.
MAY_LINK = 37 / 64
#: From this similarity of the samples on, a text counts as like its leader.
LIKE = 0.95
#: Hash orders that pick shingles from those that a text does not share with its leader.
MARKS = 16


def text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def word_hashes(text: str | None) -> np.ndarray:
    words = np.array((text or "").split(), dtype=object)
    return pd.util.hash_array(words, categorize=False) if len(words) else np.zeros(0, np.uint64)


def _mixed(values: np.ndarray, by: int) -> np.ndarray:
    values = (values ^ np.uint64(by)) * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def shingles(words: np.ndarray) -> np.ndarray:
    """A hash of each run of five words; a shorter text is one run."""
    size = min(SHINGLE, len(words))
    count = len(words) - size + 1 if size else 0
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = _mixed(out + words[i:i + count], 2 * i + 1)
    return out


def labelled(runs: np.ndarray) -> np.ndarray:
    """Shingles made distinct by how often they have occurred before."""
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    starts = np.flatnonzero(new)
    before = np.arange(len(runs)) - np.repeat(starts, np.diff(np.append(starts, len(runs))))
    out = np.empty_like(runs)
    out[order] = ordered + before.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return out


def labelled_shingles(text: str | None) -> np.ndarray:
    runs = shingles(word_hashes(text))
    return labelled(runs) if len(runs) else runs


def sketch(runs: np.ndarray) -> np.ndarray:
    """One number for each hash order: the smallest labelled shingles, in text order."""
    if not len(runs):
        return np.zeros(SKETCHES, np.int64)
    picked = np.empty((SKETCHES, min(PICKED, len(runs))), np.uint64)
    for k in range(SKETCHES):
        mixed = _mixed(runs, 0x51ED270B * (k + 1))
        picked[k] = mixed[np.sort(np.argpartition(mixed, PICKED - 1)[:PICKED])] if len(runs) > PICKED else mixed
    out = np.arange(SKETCHES, dtype=np.uint64)
    for column in picked.T:
        out = _mixed(out + column, 7)
    return out.view(np.int64)


def sample(runs: np.ndarray) -> np.ndarray:
    """The ``SAMPLE`` smallest hashes of the labelled shingles, in order."""
    mixed = _mixed(runs, 0x2545F491)
    return np.sort(np.partition(mixed, SAMPLE - 1)[:SAMPLE] if len(mixed) > SAMPLE else mixed)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Similarity of two texts by their samples; exact if both together have no more shingles than a sample."""
    both = np.union1d(a, b)[:SAMPLE]
    if not len(both):
        return 1.0
    return (np.isin(both, a, assume_unique=True) & np.isin(both, b, assume_unique=True)).sum() / len(both)


def marks(rest: np.ndarray) -> np.ndarray:
    """The smallest of some shingles in each of ``MARKS`` hash orders, each shingle once."""
    return np.unique([rest[np.argmin(_mixed(rest, 0x6C62272E * (k + 1)))] for k in range(MARKS)]) if len(rest) else rest


def edits(a: np.ndarray, b: np.ndarray, most: int) -> int | None:
    """Word edits (insert, delete, replace) between two texts; None if over ``most``.

    Walks the diagonals within the band that ``most`` edits can reach and keeps
    the furthest place on each.
    """
    if abs(len(a) - len(b)) > most:
        return None
    left, right, size = a.tobytes(), b.tobytes(), a.itemsize

    def run(i: int, j: int) -> int:
        """How far the texts stay equal from places i and j."""
        done, step, end = 0, 1, min(len(a) - i, len(b) - j)
        while step and done < end:
            step = min(step, end - done)
            x, y = (i + done) * size, (j + done) * size
            if left[x:x + step * size] == right[y:y + step * size]:
                done, step = done + step, step * 2
            else:
                step //= 2
        return done

    furthest = {0: run(0, 0)}
    goal = len(b) - len(a)
    for edit in range(most + 1):
        if furthest.get(goal, -1) >= len(a):
            return edit
        reached = {}
        for d in range(-edit - 1, edit + 2):
            i = max(furthest.get(d, -2) + 1, furthest.get(d - 1, -2), furthest.get(d + 1, -2) + 1)
            i = min(i, len(a), len(b) - d)
            if i >= 0 and i + d >= 0:
                reached[d] = i + run(i, i + d)
        furthest = reached
    return None


def similar(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> bool:
    """Whether two texts, as word hashes, are near duplicates.

    They share ``least`` of all their shingles, and the edits between them are at
    most the rest of the longer one's words.
    """
    if np.array_equal(a, b):
        return True
    if min(len(a), len(b)) < least * max(len(a), len(b)) - SHINGLE:
        return False
    one, two = labelled(shingles(a)) if len(a) else a, labelled(shingles(b)) if len(b) else b
    shared = len(np.intersect1d(one, two, assume_unique=True))
    if shared < least * (len(one) + len(two) - shared):
        return False
    return edits(a, b, int((1 - least) * max(len(a), len(b)))) is not None


def _sketches(batches):
    for batch in batches:
        runs = [labelled_shingles(t) for t in batch["text"]]
        yield pd.DataFrame({"key": batch["key"], "sketches": [sketch(r) for r in runs],
                            "sample": [sample(r).view(np.int64) for r in runs]})


def _compared(batches):
    """Likeness of each text and its leader by their samples, and marks of what the leader does not have."""
    for batch in batches:
        out = []
        for own, rest, leading in zip(batch["sample"], batch["rest"], batch["leading"]):
            own, rest, leading = (np.asarray(v, np.int64).view(np.uint64) for v in (own, rest, leading))
            alike = likeness(own, leading)
            rest = np.setdiff1d(rest, leading, assume_unique=True)
            out.append((alike, rest.view(np.int64), marks(rest).view(np.int64)))
        alike, rest, marked = zip(*out) if out else ((), (), ())
        yield batch[["key", "leader", "trail", "popular", "n", "sample"]].assign(alike=alike, rest=rest, marks=marked)


def _may_link(batches):
    for batch in batches:
        pairs = zip(batch["sample_a"], batch["sample_b"])
        unsigned = lambda v: np.asarray(v, np.int64).view(np.uint64)
        yield batch.loc[[likeness(unsigned(a), unsigned(b)) >= MAY_LINK for a, b in pairs], ["a", "b"]]


def _verified(batches):
    for batch in batches:
        known: dict[str, np.ndarray] = {}
        for key, text in (*zip(batch["a"], batch["text_a"]), *zip(batch["b"], batch["text_b"])):
            if key not in known:
                known[key] = word_hashes(text)
        yield pd.DataFrame({"a": batch["a"], "b": batch["b"],
                            "linked": [similar(known[a], known[b]) for a, b in zip(batch["a"], batch["b"])]})


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(text_key(F.col("text")).alias("key"), "text")


def _checked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Each pair (a, b) of text keys and whether it is a link."""
    side = lambda name: texts.select(F.col("key").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(
        _verified, "a binary, b binary, linked boolean")


def _pair(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _led(groups: DataFrame) -> DataFrame:
    """``groups`` (value, trail, key, popular, unlike) of two or more texts, with their leader and size n.

    Groups in which every text was like its last leader have nothing new to find.
    """
    leaders = (groups.groupBy("value")
               .agg(F.max(F.struct("popular", F.col("key").alias("leader"))).alias("first"), F.count("*").alias("n"),
                    F.max("unlike").alias("some"))
               .where("n > 1 and some").select("value", "first.leader", "n"))
    return groups.join(leaders, "value")


def _small_pairs(led: DataFrame, alike: DataFrame) -> DataFrame:
    """All pairs within small groups, but those of two texts like their leader."""
    small = led.where(F.col("n") <= SMALL).join(alike, ["trail", "leader"], "left").select(
        "value", "key", (~F.coalesce("like", F.lit(True))).alias("unlike"))
    some = small.join(small.where("unlike").select("value").distinct(), "value", "left_semi")
    other = some.select("value", F.col("key").alias("other"), F.col("unlike").alias("other_unlike"))
    return some.join(other, "value").where("key < other and (unlike or other_unlike)").select(*_pair("key", "other"))


def likely_pairs(sketched: DataFrame) -> DataFrame:
    """Pairs (a, b) of text keys that may be links, enough to connect every class.

    A text that goes on has a trail: one row with the shingles of its sample
    that none of its leaders so far has.
    """
    members = sketched.select("key", F.explode(F.array_distinct("sketches")).alias("value"))
    sizes = members.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    shared = saved(members.join(sizes, "value"), "shared")
    popular = shared.groupBy("key").agg(F.sum("n").alias("popular"))
    trails = saved(sketched.join(popular, "key").select(
        F.xxhash64("key").alias("trail"), "key", "popular", "sample", F.col("sample").alias("rest")), "samples")
    samples = trails.select("key", "sample")
    groups = shared.select("value", "key").join(
        trails.select("trail", "key", "popular", F.lit(True).alias("unlike")), "key")
    pairs, further = [], []
    while True:
        led = saved(_led(groups), "led")
        met = led.where("key <> leader").groupBy("trail", "leader").agg(F.max("n").alias("n"))
        compared = saved(met.join(trails.select("trail", "key", "popular", "sample", "rest"), "trail").join(
            samples.select(F.col("key").alias("leader"), F.col("sample").alias("leading")), "leader").mapInPandas(
            _compared, "key binary, leader binary, trail long, popular long, n long, sample array<long>, "
                       "alike double, rest array<long>, marks array<long>"), "compared")
        pairs.append(compared.where(F.col("alike") >= MAY_LINK).select(*_pair("key", "leader")))
        further.append(saved(_small_pairs(
            led, compared.select("trail", "leader", (F.col("alike") >= LIKE).alias("like"))), "small-pairs"))
        trails = compared.where((F.col("n") > SMALL) & (F.size("marks") > 0)).withColumn(
            "trail", F.xxhash64("trail", "leader"))
        if trails.isEmpty():
            break
        groups = (trails.select("trail", "key", "popular", (F.col("alike") < LIKE).alias("unlike"),
                                F.explode("marks").alias("value"))
                  .groupBy("value", "key").agg(F.min("trail").alias("trail"), F.max("popular").alias("popular"),
                                               F.max("unlike").alias("unlike")))
    side = lambda name: samples.select(F.col("key").alias(name), F.col("sample").alias(f"sample_{name}"))
    others = reduce(DataFrame.unionByName, further).distinct()
    others = others.join(side("a"), "a").join(side("b"), "b").mapInPandas(_may_link, "a binary, b binary")
    return reduce(DataFrame.unionByName, pairs).unionByName(others).distinct()


def text_links(docs: DataFrame) -> DataFrame:
    """Links (a, b) between the keys of different texts, enough to connect every class."""
    sketched = saved(_texts(docs).mapInPandas(_sketches, "key binary, sketches array<long>, sample array<long>")
                     .dropDuplicates(["key"]), "sketches")
    pairs = saved(likely_pairs(sketched), "likely-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    # An inner join: a semi join would be moved below the filter and shuffle all texts.
    texts = saved(maybe_in(_texts(docs), wanted, "key").dropDuplicates(["key"]).join(wanted, "key"),
                  "candidate-texts")
    return saved(_checked(pairs, texts), "checked").where("linked").select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """The smallest key that each linked key is connected to: key, root.

    Alternates two steps, each of which ties the neighbours of a key to the
    smallest of them, until nothing changes: first the larger ones, then the
    smaller ones and the key itself.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.where("u <> v").distinct()
        down = larger.groupBy("u").agg(F.min("v").alias("m"))
        edges = saved(larger.join(down, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
                      .where("u <> v").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("key"), F.col("v").alias("root"))
        before = now


def _rooted(docs: DataFrame) -> DataFrame:
    """doc_id, key and root (the key that stands for the class) of every row."""
    roots = components(text_links(docs))
    keys = docs.select("doc_id", text_key(F.col("text")).alias("key"))
    return keys.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id, class_id (the smallest doc_id of the near duplicates) and class_size of every row.

    Null texts count as empty, and texts with the same words are copies of one
    another, also those without words.  Texts of fewer than five words have no other
    near duplicates.  Equal rows are in one class.
    """
    rows = saved(_rooted(docs), "rooted")
    classes = rows.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(classes, "root").select("doc_id", "class_id", "class_size")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near duplicates: the one with the smallest doc_id.

    A null text counts as empty; of equal rows, one stays.  A row without a doc_id
    stays only if its class has no other.
    """
    rows = _rooted(docs).groupBy("root", "doc_id", "key").agg(F.count("*").alias("rows"))
    chosen = saved(rows.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("_none"), F.col("doc_id").alias("_id"),
                       F.col("key").alias("_key"), F.col("rows").alias("_rows"))).alias("c")).select("c.*"), "chosen")
    same = docs["doc_id"].eqNullSafe(chosen["_id"]) & (text_key(docs["text"]) == chosen["_key"])
    single = docs.join(chosen.where("_rows = 1"), same, "left_semi")
    if chosen.where("_rows > 1").isEmpty():
        return single
    several = docs.join(chosen.where("_rows > 1"), same, "left_semi")
    return single.unionByName(several.dropDuplicates(["doc_id", "text"]))
