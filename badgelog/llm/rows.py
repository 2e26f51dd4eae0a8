"""Rows on their way through pandas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_rows(rows: DataFrame, function, schema: str, key: str = "doc_id") -> DataFrame:
    """``rows.mapInPandas``, with results of column ``key`` and the columns of ``schema``.

    Ids travel as text: beside a null, pandas would turn whole numbers into
    floating-point ones and round large ids.
    """
    kind = rows.schema[key].dataType
    mapped = rows.withColumn(key, F.col(key).cast("string")).mapInPandas(function, f"{key} string, {schema}")
    return mapped.withColumn(key, F.col(key).cast(kind))
