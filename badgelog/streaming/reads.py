"""Continuous double-read suppression on the live reader stream.

Per terminal, the state holds the time and id of the last read seen and the
time of the last kept read; a read is kept when it is at least the gap after
the last kept read.  A read that arrives behind its terminal's stored
position is flagged ``late``, and ``repair`` re-runs the batch debounce for
exactly those terminals over all of their reads, so the kept set equals the
batch answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from badgelog.operators.reads import GAP_MS, READ_COLUMNS, debounce
from badgelog.sources.tables import read_stream
from badgelog.streaming.common import read_sink, run_folder, run_to_end, start

STATE_SCHEMA = "last_t long, last_event long, last_kept long"
OUT_SCHEMA = ("event_id long, received_at timestamp_ntz, uid binary, reader string, serial string, "
              "ip string, fw string, kept boolean, late boolean")


def _fold(gap_us: int):
    """The per-terminal state function, built as a closure so that it ships to workers by value."""
    columns = list(READ_COLUMNS)

    def fold(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(pdfs), ignore_index=True).sort_values(["received_at", "event_id"], kind="mergesort")
        have = state.exists
        last_t, last_event, last_kept = state.get if have else (None, None, None)
        t = pdf["received_at"].astype("datetime64[us]").astype("int64").tolist()
        ids = pdf["event_id"].tolist()
        kept, late = [], []
        for i in range(len(t)):
            if have and (t[i], ids[i]) <= (last_t, last_event):
                kept.append(False)
                late.append(True)
                continue
            k = (not have) or t[i] - last_kept >= gap_us
            if k:
                last_kept = t[i]
            have, last_t, last_event = True, t[i], ids[i]
            kept.append(k)
            late.append(False)
        if have:
            state.update((last_t, last_event, last_kept))
        out = pdf[columns].copy()
        out["kept"] = kept
        out["late"] = late
        yield out
    return fold


def debounced_stream(reads: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    return (reads.dropDuplicates(["event_id"]).groupBy("serial")
            .applyInPandasWithState(_fold(gap_ms * 1000), OUT_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.NoTimeout))


def repair(decided: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """All reads with their final ``kept`` flag; terminals with late reads are recomputed.

    Decisions before a terminal's earliest late read are final.  The batch
    debounce is re-run from the last read kept before that point (it is kept
    again as the first read of the subset, and every later decision follows
    from it), so only the tail of each affected terminal is recomputed.
    """
    order = F.struct("received_at", "event_id")
    d = decided.withColumn("_ord", order)
    first_late = d.where(F.col("late")).groupBy("serial").agg(F.min("_ord").alias("_from"))
    scoped = d.join(first_late, "serial", "inner")
    anchor = (scoped.where(F.col("kept") & (F.col("_ord") < F.col("_from"))).groupBy("serial")
              .agg(F.max("_ord").alias("_anchor")))
    tail = (scoped.join(anchor, "serial", "left")
            .where(F.col("_anchor").isNull() | (F.col("_ord") >= F.col("_anchor")))
            .select(*READ_COLUMNS))
    fixed = debounce(tail, gap_ms)
    kept = decided.join(fixed.select("event_id"), "event_id", "left_anti").select(*READ_COLUMNS, "kept")
    return kept.unionByName(fixed)


def run_debounce_stream(spark: SparkSession, tables_dir: str, out_dir: str, once: bool = True,
                        max_files_per_trigger: int | None = None, gap_ms: int = GAP_MS):
    stream = read_stream(spark, "raw_reads", tables_dir, max_files_per_trigger)
    writer = debounced_stream(stream, gap_ms).writeStream.format("parquet").option("path", f"{out_dir}/reads")
    q = start(writer, f"{out_dir}/_checkpoint", once)
    if once:
        run_to_end(q)
    return q


def debounce_reads_stream_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "debounce-stream")
    run_debounce_stream(spark, tables_dir, out)
    decided = read_sink(spark, f"{out}/reads", OUT_SCHEMA)
    return repair(decided).where(F.col("kept")).select(*READ_COLUMNS)
