"""Reading the stored tables and feeds with explicit schemas.

Each table is Parquet under ``<location>/<name>.parquet`` (a file or a folder
of part files).  Schemas are fixed, never inferred, so a feed with an odd file
cannot change the types a job sees.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from badgelog import schemas
from badgelog.session import configure
from badgelog.sources.files import is_file


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Batch read of one stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(location, name))


def read_stream(spark: SparkSession, name: str, location: str,
                max_files_per_trigger: int | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Streaming read of one feed; new part files become new micro-batches.

    ``schema`` is needed for tables that have no declared one.
    """
    reader = spark.readStream.schema(schema or schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(location, name)
    if is_file(spark, path):
        # The file source watches folders; a table stored as one file is read
        # through a pattern that matches exactly that file.
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


class Tables:
    """Lazy access to every table of one dataset folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = configure(spark)
        self.location = location

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self.location)

    @cached_property
    def workers(self) -> DataFrame:
        return self._read("workers")

    @cached_property
    def attendance_logs(self) -> DataFrame:
        return self._read("attendance_logs")

    @cached_property
    def scan_requests(self) -> DataFrame:
        return self._read("scan_requests")

    @cached_property
    def manual_punches(self) -> DataFrame:
        return self._read("manual_punches")

    @cached_property
    def worker_commands(self) -> DataFrame:
        return self._read("worker_commands")

    @cached_property
    def dismissals(self) -> DataFrame:
        return self._read("dismissals")

    @cached_property
    def raw_reads(self) -> DataFrame:
        return self._read("raw_reads")
