"""Exact duplicates found while documents stream in.

Each text is known by its digest.  The stream's state holds, for every digest
ever seen, how many rows have it, the row that stays and where that row's text is
stored.  It lies on the executors' disks, is saved with the stream's checkpoint and
never expires, so a copy is found however late it comes.  Rows are combined
before the shuffle, so one text may make up a third of the corpus.

A digest seen before is only a hit.  The full bytes of all texts with such a
digest are then compared; texts that only share a digest count as different.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from badgelog.llm.bit_filter import maybe_in
from badgelog.llm.store import saved
from badgelog.sources.tables import read_stream, table_path
from badgelog.streaming.common import complete_versions, run_to_end, start, write_version

#: State lies on disk, and a partition's store is closed once its task has committed: an open one
#: reserves several megabytes, however little it holds.
STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _documents(docs: DataFrame, digest) -> DataFrame:
    """doc_id, text and digest of every row, and its place: the file and the row within it."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id"), text.alias("text"), digest(text).alias("digest"),
                       F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))


def _kept() -> Column:
    """The row that stays: the one with the largest doc_id, and of equal ones the last."""
    return F.max(F.struct("doc_id", "file", "at")).alias("kept")


def run_dedup_stream(spark: SparkSession, location: str, out_dir: str, once: bool = True,
                     max_files_per_trigger: int | None = None, digest=sha256):
    """Take the new files of ``documents`` at ``location`` into the state under ``out_dir``.

    Each micro-batch stores the digests it has changed.  A stopped run goes on
    from its checkpoint, and later runs read only files that have come since.
    """
    schema = spark.read.parquet(table_path(location, "documents")).schema
    docs = read_stream(spark, "documents", location, max_files_per_trigger, schema)
    seen = _documents(docs, digest).groupBy("digest").agg(F.count("*").alias("size"), _kept())
    before = {name: spark.conf.get(name) for name in STATE}
    for name, value in STATE.items():
        spark.conf.set(name, value)
    try:
        query = start(seen.writeStream.outputMode("update").foreachBatch(
            lambda changed, batch: write_version(changed, f"{out_dir}/digests", batch)), f"{out_dir}/_checkpoint", once)
        if once:
            run_to_end(query)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return query


def seen_digests(spark: SparkSession, out_dir: str) -> DataFrame:
    """digest, size and kept (doc_id, file, at) of every text seen so far."""
    changed = spark.read.parquet(*complete_versions(spark, f"{out_dir}/digests"))
    return changed.groupBy("digest").agg(F.max(F.struct("size", "kept")).alias("last")).select(
        "digest", "last.size", "last.kept")


def duplicates(spark: SparkSession, location: str, out_dir: str, digest=sha256) -> DataFrame:
    """Every document and the row that stays for its text: doc_id, keep_id, group_size, kept, digest.

    Null texts count as empty.  Of equal rows, or rows that share a doc_id, one stays.
    A row without a doc_id stays only if no other row has its text.  All files must have
    gone through ``run_dedup_stream`` before.
    """
    docs = _documents(spark.read.parquet(table_path(location, "documents")), digest)
    seen = saved(seen_digests(spark, out_dir), "digests")
    # Grouping compares whole texts; equal ones are combined before the shuffle.
    hits = maybe_in(docs.select("digest", "text"), seen.where("size > 1"), "digest").distinct()
    unequal = saved(hits.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest"), "unequal")
    rows = docs.drop("text").join(seen, "digest")
    if not unequal.isEmpty():
        # Different texts under one digest: group these by the texts themselves.
        apart = docs.join(unequal, "digest", "left_semi")
        groups = saved(apart.groupBy("digest", "text").agg(F.count("*").alias("size"), _kept()), "apart")
        rows = rows.join(unequal, "digest", "left_anti").unionByName(
            apart.join(groups, ["digest", "text"]).drop("text"))
    stays = (F.col("file") == F.col("kept.file")) & (F.col("at") == F.col("kept.at"))
    return rows.select("doc_id", F.col("kept.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
                       stays.alias("kept"), "digest")
