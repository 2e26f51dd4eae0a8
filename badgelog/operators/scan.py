"""Running computations per key that stay balanced when one key is hot.

A plain window ``partitionBy(key).orderBy(t)`` sends every row of a key to
one task; one badge or one terminal holding a third of all rows would then
stall the job.  ``keyed_running`` splits each key's rows into ordered buckets
(for example hours of the arrival time), computes the running values inside
each (key, bucket) with a window, and carries the totals of earlier buckets
in through a small per-(key, bucket) summary.  The results equal those of the
plain window exactly.

Supported running values, in (key, order) order:

* ``count``  -- the row's 1-based rank within its key (``_n``);
* ``maxes``  -- running maximum of a column, over earlier rows only when
  ``exclusive`` (``_max_<col>``);
* ``lasts``  -- the last non-NULL value of a column at or before the row
  (``_last_<col>``) and that row's rank (``_lastpos_<col>``);
* ``previous`` -- a struct of the given columns of the row just before
  (``_prev``), NULL for the first row of a key.

The summary has a row for each bucket, so buckets should hold many rows each: for
keys with a few rows a day, weeks serve better than hours.  ``recent_previous``
needs no summary, as it looks back over a short time only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
NO_TIME = "0001-01-01 00:00:00"


def keyed_running(df: DataFrame, keys: list[str], bucket: Column, order: list[str],
                  count: bool = False, maxes: tuple[str, ...] = (), lasts: tuple[str, ...] = (),
                  previous: tuple[str, ...] = (), exclusive_max: bool = False,
                  weight: str | None = None, per_key: DataFrame | None = None,
                  sparse: bool = False) -> DataFrame:
    """Add running values per ``keys`` in ``order``; ``bucket`` must not decrease along it.

    With ``weight`` (a 0/1 column), ``_n`` and the ``_lastpos_*`` ranks count
    only the rows of weight 1, so rows that take no part in the sequence can
    travel along without changing it.

    The columns of ``per_key``, a table by ``keys``, are added as by a left join.  They travel
    with the totals of earlier buckets, so the rows are not shuffled by key alone for
    them.  No ``bucket`` may be NULL then.

    ``sparse`` is for ``lasts`` alone, of columns that few rows fill: their totals are formed
    before any shuffle, and there are no ranks.
    """
    part = keys + ["_bucket"]
    bucketed = df.withColumn("_bucket", bucket)
    # Rows that a join has dealt out by key alone are dealt out again, by key and bucket.
    d = bucketed.repartition(*part)
    w = Window.partitionBy(*part).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    if weight is None:
        d = d.withColumn("_ln", F.row_number().over(w))
        unit = F.lit(1)
    else:
        d = d.withColumn("_ln", F.sum(F.col(weight).cast("long")).over(upto))
        unit = F.col(weight).cast("long")
    for m in maxes:
        d = d.withColumn(f"_lmax_{m}", F.max(m).over(before if exclusive_max else upto))
    for c in lasts:
        d = d.withColumn(f"_llast_{c}", F.last(c, ignorenulls=True).over(upto))
        d = d.withColumn(f"_llastpos_{c}",
                         F.last(F.when(F.col(c).isNotNull(), F.col("_ln")), ignorenulls=True).over(upto))
    if previous:
        d = d.withColumn("_lprev", F.lag(F.struct(*previous), 1).over(w))

    # Per (key, bucket) totals, then the totals of all earlier buckets of the key.
    aggs = [F.sum(unit).alias("_bn")]
    aggs += [F.max(m).alias(f"_bmax_{m}") for m in maxes]
    place = F.struct(*order) if sparse else F.col("_ln")
    aggs += [F.max(F.when(F.col(c).isNotNull(), F.struct(place.alias("p"), F.col(c).alias("v"))))
             .alias(f"_blast_{c}") for c in lasts]
    if previous:
        aggs.append(F.max_by(F.struct(*previous), F.col("_ln")).alias("_bprev"))
    summary = (bucketed if sparse else d).groupBy(*part).agg(*aggs)
    wk = Window.partitionBy(*keys).orderBy("_bucket")
    wk_before = wk.rowsBetween(Window.unboundedPreceding, -1)
    rank = lambda c: F.col(f"_blast_{c}.p") + F.coalesce(F.sum("_bn").over(wk_before), F.lit(0))
    carry = summary.select(
        *part,
        F.coalesce(F.sum("_bn").over(wk_before), F.lit(0)).alias("_cn"),
        *[F.max(f"_bmax_{m}").over(wk_before).alias(f"_cmax_{m}") for m in maxes],
        *[F.struct((F.col(f"_blast_{c}.p") if sparse else rank(c)).alias("p"),
                   F.col(f"_blast_{c}.v").alias("v")).alias(f"_g_{c}") for c in lasts],
        *([F.lag("_bprev", 1).over(wk).alias("_cprev")] if previous else []),
    )
    for c in lasts:
        carry = carry.withColumn(
            f"_clast_{c}",
            F.last(F.when(F.col(f"_g_{c}.v").isNotNull(), F.col(f"_g_{c}")), ignorenulls=True)
            .over(wk_before)).drop(f"_g_{c}")
    if per_key is not None:
        carry = carry.join(per_key, keys, "left")
    out = d.join(carry, part, "left")

    if count:
        out = out.withColumn("_n", F.col("_cn") + F.col("_ln"))
    for m in maxes:
        out = out.withColumn(f"_max_{m}", F.greatest(F.col(f"_cmax_{m}"), F.col(f"_lmax_{m}")))
    for c in lasts:
        out = out.withColumn(f"_last_{c}", F.coalesce(F.col(f"_llast_{c}"), F.col(f"_clast_{c}.v")))
        if not sparse:
            out = out.withColumn(f"_lastpos_{c}", F.coalesce(F.col("_cn") + F.col(f"_llastpos_{c}"),
                                                             F.col(f"_clast_{c}.p")))
    if previous:
        out = out.withColumn("_prev", F.coalesce(F.col("_lprev"), F.col("_cprev")))
    internal = ["_ln", "_cn", "_lprev", "_cprev"]
    internal += [f"_{p}_{m}" for m in maxes for p in ("lmax", "cmax")]
    internal += [f"_{p}_{c}" for c in lasts for p in ("llast", "llastpos", "clast")]
    return out.drop(*internal, "_bucket")


def recent_previous(df: DataFrame, keys: list[str], time: str, order: list[str], previous: tuple[str, ...],
                    within_us: int) -> DataFrame:
    """Add ``_prev``, a struct of the given columns of the row just before, if it is at most ``within_us`` earlier.

    ``order`` begins with ``time``.  A row close to the end of an hour is also dealt to the next one, where
    the rows after it can see it.  So each row is shuffled and sorted once, and no totals are carried.
    """
    width = max(within_us, HOUR_US)
    t = F.unix_micros(F.col(time).cast("timestamp"))
    hour = lambda at: F.floor(at / F.lit(width))
    dealt = df.withColumn("_bucket", F.explode(F.array_distinct(F.array(hour(t), hour(t + F.lit(within_us))))))
    before = F.lag(F.struct(F.col(time).alias("_at"), F.struct(*previous).alias("_row")), 1).over(
        Window.partitionBy(*keys, "_bucket").orderBy(*order))
    near = F.timestamp_diff("MICROSECOND", F.col("_before._at"), F.col(time)) <= F.lit(within_us)
    return (dealt.repartition(*keys, "_bucket").withColumn("_before", before).where(F.col("_bucket") == hour(t))
            .withColumn("_prev", F.when(near, F.col("_before._row"))).drop("_before", "_bucket"))


def hour_bucket(ts: str) -> Column:
    """Default bucket for time-ordered scans: the hour of the timestamp."""
    return F.date_trunc("hour", F.col(ts))


def filled_hour_bucket(ts: str) -> Column:
    """The hour of the timestamp, or for rows without one a bucket before all others."""
    return F.coalesce(hour_bucket(ts), F.lit(NO_TIME).cast("timestamp"))


def week_bucket(ts: str) -> Column:
    """Bucket for keys with a few rows a day, such as cards."""
    return F.date_trunc("week", F.col(ts))
