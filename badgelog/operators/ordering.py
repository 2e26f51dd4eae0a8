"""Total orders, exact positions and top-k.

Positions (1, 2, 3, ... in a total order) are computed without pulling all
rows into one task: rows are range-partitioned on the sort key (Spark samples
the key to place the boundaries, so a popular key value does not make one
partition huge), sorted inside each partition, numbered locally, and offset by
the row counts of the preceding partitions.  Only that per-partition count
table -- one row per partition -- is broadcast.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from badgelog.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def newest_first() -> list[Column]:
    """Log order of the history and export views: time descending with NULL first, then id."""
    return [F.col("scanned_at").desc_nulls_first(), F.col("id").desc()]


def with_position(df: DataFrame, order: list[Column], name: str = "position",
                  partitions: int | None = None) -> DataFrame:
    """Add the exact 1-based rank of every row in ``order``, which must be total.

    The numbered rows are checkpointed before the partition counts are taken:
    both must read the same partitions, and recomputing a range partitioning
    could place its boundaries differently.  A lost executor therefore never
    changes a position.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    tagged = (numbered.withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
              .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: the broadcast side is bounded by the partition count.
    out = tagged.join(F.broadcast(offsets), "_part")
    return (out.withColumn(name, (F.col("_offset") + F.col("_idx") + 1).cast("bigint"))
            .drop("_mid", "_part", "_idx", "_offset"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows of ``order`` with their positions.

    Spark plans ``orderBy().limit(k)`` as a per-partition top-k followed by a
    merge of at most ``k`` rows per partition, so only ``k`` rows per task
    travel.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(name, F.row_number().over(w).cast("bigint"))


def hours_of_page(rows: DataFrame, first: int, last: int) -> tuple[DataFrame, int]:
    """The log rows of the hours that hold positions ``first`` to ``last``, newest first, and how many rows come before.

    The rows are counted by hour, which gives a short list whatever the log's size.
    A page far back then needs no rows but those of its own hours.
    """
    hour = F.date_trunc("hour", "scanned_at").cast("timestamp_ntz")
    counts = {r["hour"]: r["count"] for r in rows.groupBy(hour.alias("hour")).count().collect()}
    undated, dated = counts.pop(None, 0), sorted(counts, reverse=True)
    ends = list(accumulate([undated, *(counts[h] for h in dated)]))
    start, stop = bisect_left(ends, first), min(bisect_left(ends, last), len(dated))      # 0 stands for the undated rows
    if start > len(dated):
        return rows.limit(0), first - 1
    newest, oldest = (F.lit(dated[max(i, 1) - 1]).cast("timestamp_ntz") if dated else None for i in (start, stop))
    wanted = F.lit(False)
    if stop > 0:
        wanted = (F.col("scanned_at") >= oldest) & (F.col("scanned_at") < newest + F.expr("INTERVAL 1 HOUR"))
    if start == 0:
        wanted = F.col("scanned_at").isNull() | wanted
    return rows.where(wanted), ends[start - 1] if start else 0


def rows_in_range(df: DataFrame, order: list[Column], first: int, last: int,
                  name: str = "position", before: int = 0) -> DataFrame:
    """Rows whose position in ``order`` lies in ``[first, last]``.

    Only the page itself is numbered.  ``before`` rows with smaller positions are
    already left out of ``df``; the cost grows with the others.
    """
    page = df.orderBy(*order).offset(first - 1 - before).limit(max(0, last - first + 1))
    return page.withColumn(name, (F.row_number().over(Window.orderBy(*order)) + first - 1).cast("bigint"))
