"""Mixing sources to target weights by Sainte-Lague apportionment.

A source's documents are dealt over shards and put in a seeded order; each
shard's words are cut into blocks of (almost) equal length.  The mix has a
number of blocks to give away.  Each next block goes to the source with the
highest quotient ``target / (2 * blocks so far + 1)``, and a source's blocks go
to its shards by the same rule.  A shard then serves its quota: whole passes
over all of its blocks, and a run of blocks from a seeded start for the rest.
Only the two documents at the ends of a run are cut.

Only counts per source and shard reach the Spark driver: at most ``MAX_SHARDS``
rows for each source.
"""

from __future__ import annotations

import heapq
import random
from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 8
SHARD_WORDS = 250_000
MAX_SHARDS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(votes: Mapping[Hashable, float], seats: int,
              most: Mapping[Hashable, int]) -> dict[Hashable, int]:
    """Sainte-Lague: ``seats`` seats by highest quotient, at most ``most[k]`` to k.

    Everyone starts with the seats that the highest-quotient rule is certain to
    give, so the number of steps depends on the parties, not on the seats.
    """
    total = sum(votes.values())
    seats = min(seats, sum(most[k] for k in votes if votes[k] > 0))
    given = {k: 0 for k in votes}
    if total <= 0:
        return given
    certain = max(0, seats - len(votes))
    for k, v in votes.items():
        given[k] = min(most[k], max(0, int(v * certain / total - 0.5)))
    heap = [(-v / (2 * given[k] + 1), i, k) for i, (k, v) in enumerate(votes.items())
            if v > 0 and given[k] < most[k]]
    heapq.heapify(heap)
    for _ in range(seats - sum(given.values())):
        _, i, k = heapq.heappop(heap)
        given[k] += 1
        if given[k] < most[k]:
            heapq.heappush(heap, (-votes[k] / (2 * given[k] + 1), i, k))
    return given


def source_targets(sizes: Mapping[str | None, int], weights: Sequence[float] = WEIGHTS,
                   share: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Words wanted from each source.

    Sources in code point order (null last) weigh ``weights``, repeating, and
    share ``share`` times all words.  A target stops at ``most`` times its
    source's size; what is over is shared again by weight among the rest.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target: dict[str | None, float] = {}
    left, open_ = share * sum(sizes.values()), set(names)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        for s in full or open_:
            target[s] = float(most * sizes[s] if full else unit * weight[s])
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    return target


def _plan(counts, seed: int, weights, share, most, block_words):
    """Source and shard numbers -> what each shard serves, from counts by fine shard."""
    sizes: dict[str | None, int] = {}
    for source, _, words in counts:
        sizes[source] = sizes.get(source, 0) + words
    targets = source_targets(sizes, weights, share, most)
    shards = {s: 1 << min(MAX_SHARDS.bit_length() - 1, (n // SHARD_WORDS).bit_length())
              for s, n in sizes.items()}
    words_of: dict[str | None, dict[int, int]] = {s: {} for s in sizes}
    for source, fine, words in counts:
        own = words_of[source]
        own[fine % shards[source]] = own.get(fine % shards[source], 0) + words
    blocks = {s: {k: -(-n // block_words) for k, n in own.items()} for s, own in words_of.items()}
    quota = apportion(targets, round(sum(targets.values()) / block_words),
                      {s: int(most * sum(b.values())) for s, b in blocks.items()})
    rows = []
    for source, own in words_of.items():
        given = apportion(own, quota[source], {k: int(most * n) for k, n in blocks[source].items()})
        for shard, words in own.items():
            n = blocks[source][shard]
            start = random.Random(f"{seed}/{source}/{shard}").randrange(n) if n else 0
            full, rest = divmod(given[shard], n) if n else (0, 0)
            edge = lambda block: block * words // n if n else 0
            rows.append((source, shards[source], shard, sizes[source], targets[source], full,
                         edge(start), edge(min(start + rest, n)), edge(max(0, start + rest - n))))
    return rows


def mix(rows: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
        most: float = 2.0, block_words: int = BLOCK_WORDS, seed: int = 7) -> DataFrame:
    """What the mix takes of each row of ``rows`` (doc_id, source, size, ...).

    Keeps all columns and adds source_size, target, taken (words, repeats
    counted), passes (times that the whole document is taken) and the further
    word ranges ``[run_from, run_to)`` and ``[wrap_from, wrap_to)``.  ``most``
    must be a whole number.  A null source is a source of its own; rows of size
    0 are taken 0 times.  Equal rows are documents of their own.  The order
    depends on seed, doc_id and size only, so reruns agree.
    """
    spark = rows.sparkSession
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("size"))
    fine = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.col("size")), F.lit(MAX_SHARDS))
    counts = rows.groupBy("source", fine.alias("fine")).agg(F.sum("size").alias("words")).collect()
    plan = spark.createDataFrame(
        _plan([tuple(r) for r in counts], seed, weights, share, most, block_words),
        "_source string, _shards int, _shard long, source_size long, target double, passes long,"
        " _from long, _to long, _wrap long")
    dealt = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source"))
                      & (F.pmod(fine, F.col("_shards")) == F.col("_shard")))
    before = (Window.partitionBy("_source", "_shard").orderBy(order, "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    at = F.coalesce(F.sum("size").over(before), F.lit(0))
    clip = lambda edge: F.least(F.greatest(F.col(edge) - F.col("_at"), F.lit(0)), F.col("size"))
    return (dealt.withColumn("_at", at)
            .withColumns({"run_from": clip("_from"), "run_to": clip("_to"),
                          "wrap_from": F.lit(0).cast("long"), "wrap_to": clip("_wrap")})
            .withColumn("wrap_from", F.least("wrap_from", "wrap_to"))
            .withColumn("taken", F.col("passes") * F.col("size") + F.col("run_to") - F.col("run_from")
                        + F.col("wrap_to") - F.col("wrap_from"))
            .drop("_source", "_shards", "_shard", "_from", "_to", "_wrap", "_at"))


def mix_sizes(docs: DataFrame, **options) -> DataFrame:
    """Words that the mix takes of each document: doc_id, source, size, target, taken, ...

    A null text has size 0.
    """
    return mix(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), **options)


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``.

    A document appears once for each whole pass and once for each further range
    of its words; in a cut document single spaces stand between the words, and
    n_chars, if there is such a column, is the length of the new text.  Documents
    without words are in no mix.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       F.struct(*docs.columns).alias("doc"))
    span = lambda a, b: F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
    whole = F.struct(F.lit(0).cast("long").alias("a"), F.col("size").alias("b"))
    spans = F.concat(F.array_repeat(whole, F.col("passes").cast("int")),
                     F.array(span("run_from", "run_to"), span("wrap_from", "wrap_to")))
    taken = (mix(rows, **options).where("taken > 0")
             .select("doc", "size", F.explode(spans).alias("span")).where("span.b > span.a"))
    cut = F.array_join(F.slice(F.regexp_extract_all(F.col("doc.text"), F.lit(WORD), F.lit(0)),
                               (F.col("span.a") + 1).cast("int"),
                               (F.col("span.b") - F.col("span.a")).cast("int")), " ")
    text = F.when(F.col("span.b") - F.col("span.a") == F.col("size"), F.col("doc.text")).otherwise(cut)
    own = {"text": text}
    if "n_chars" in docs.columns:
        own["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return taken.select(*[own.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
