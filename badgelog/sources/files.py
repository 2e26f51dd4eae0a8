"""Looking up files and folders through Spark's own file systems.

A path without a scheme belongs to the cluster's default file system, which
need not be this machine's disk.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    files, place = _open(spark, path)
    return files.exists(place)


def is_file(spark: SparkSession, path: str) -> bool:
    files, place = _open(spark, path)
    return files.exists(place) and files.getFileStatus(place).isFile()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of a folder's entries; none if there is no such folder."""
    files, place = _open(spark, folder)
    if not files.exists(place):
        return []
    return sorted(entry.getPath().getName() for entry in files.listStatus(place))
