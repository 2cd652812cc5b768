"""Keyed tables maintained by merging batches of rows.

Parquet files cannot be updated in place, so a keyed table is a folder of
versions ``<root>/version=<n>-<id>``, each a complete copy of the table.  A
merge reads the newest version, combines it with the incoming rows through a
reduction the caller supplies, and writes the result as a new version;
readers take the newest one.  Versions become visible only when their write
job commits, so a failed merge leaves nothing a reader can see, and a new
version never reuses the folder of an earlier attempt.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sinks.fs import parquet_exists

COLUMN = "version"


def _newest(spark: SparkSession, root: str) -> tuple[DataFrame | None, int]:
    if not parquet_exists(spark, root):
        return None, 0
    table = spark.read.parquet(root)
    versions = [r[COLUMN] for r in table.select(COLUMN).distinct().collect()]
    if not versions:
        return None, 0
    newest = max(versions, key=lambda v: int(v.split("-", 1)[0]))
    return table.where(F.col(COLUMN) == newest).drop(COLUMN), int(newest.split("-", 1)[0])


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest version, or None when the table is empty."""
    return _newest(spark, root)[0]


def merge(
    spark: SparkSession,
    root: str,
    incoming: DataFrame,
    combine: Callable[[DataFrame | None, DataFrame], DataFrame],
) -> DataFrame:
    """Write ``combine(current, incoming)`` as the next version and return it."""
    current, number = _newest(spark, root)
    name = f"{number + 1:010d}-{uuid.uuid4().hex[:12]}"
    path, merged = f"{root}/{COLUMN}={name}", combine(current, incoming)
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.schema(merged.schema).parquet(path)
