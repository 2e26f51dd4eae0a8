"""Helpers shared by the streaming jobs: run modes, versioned tables, paths.

Micro-batch outputs are never written over.  Each micro-batch writes
``<table>/batch=<id>/attempt=<uuid>``; a micro-batch replayed after a
failure adds another attempt with the same content.  Readers of a
versioned table take one complete attempt (one with ``_SUCCESS``) of the
newest batch; readers of an event log read every attempt and drop repeated
event ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from badgelog.session import scratch_dir
from badgelog.sources.files import exists, names_in


def start(writer, checkpoint: str, once: bool, interval: str = "5 seconds") -> StreamingQuery:
    """Start a stream: drain what is available and stop (``once``), or run on an interval."""
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime=interval)
    return w.start()


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_version(df: DataFrame, root: str, batch_id: int, *partition_by: str) -> str:
    """Write one micro-batch's version of a table; returns the folder written."""
    path = f"{root}/batch={batch_id}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return path


def _complete_attempt(spark: SparkSession, root: str, batch: int) -> str | None:
    """One complete attempt folder of a micro-batch."""
    folder = f"{root}/batch={batch}"
    return next((f"{folder}/{a}" for a in names_in(spark, folder)
                 if a.startswith("attempt=") and exists(spark, f"{folder}/{a}/_SUCCESS")), None)


def _batches(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(name.split("=", 1)[1]) for name in names_in(spark, root) if name.startswith("batch="))


def latest_version(spark: SparkSession, root: str, schema, before: int | None = None) -> DataFrame:
    """The newest complete version of a versioned table (empty when none exists).

    ``before`` limits the search to versions older than a micro-batch, which
    is what a micro-batch reads as its previous state -- also when it is
    replayed after a failure and its own version already exists.  That version
    is nearly always the micro-batch just before, so it is looked up directly.
    """
    batches = reversed(_batches(spark, root)) if before is None else range(before - 1, -1, -1)
    path = next(filter(None, (_complete_attempt(spark, root, b) for b in batches)), None)
    if path is None:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def complete_batches(spark: SparkSession, root: str, after: int = -1, upto: int | None = None) -> Iterator[tuple[int, str]]:
    """Each micro-batch in a range with one complete attempt folder of it, newest first."""
    for batch in reversed(_batches(spark, root)):
        if after < batch and (upto is None or batch <= upto):
            path = _complete_attempt(spark, root, batch)
            if path:
                yield batch, path


def complete_versions(spark: SparkSession, root: str, upto: int | None = None) -> list[str]:
    """One complete attempt folder of each micro-batch (up to one), oldest first."""
    return [path for _, path in complete_batches(spark, root, upto=upto)][::-1]


def read_log(spark: SparkSession, root: str, schema, upto: int | None = None) -> DataFrame:
    """All complete attempts of an event log (up to a batch), each event once."""
    paths = complete_versions(spark, root, upto)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths).dropDuplicates(["event_id"])


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a streaming job under the checkpoint root."""
    return scratch_dir(spark, job)
