"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from badgelog.session import checkpoint_root


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return the stored rows.

    Later jobs read the files instead of repeating the work, and a lost
    executor costs only the tasks it was running.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
