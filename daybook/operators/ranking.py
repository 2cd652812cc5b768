"""Ranking inside large groups without sending a group to one task.

A window partitioned by the batch day alone would sort a whole day in one
task.  :func:`within_group_position` ranks by an integral column in two
steps instead: rows are cut into fixed-width buckets of the ordering value,
a small table of bucket counts gives each bucket its offset, and only the
rows of one bucket are sorted together.  :func:`top_per_group` relies on
Spark's window group limit, which keeps only the leading ``k`` rows of each
group on the map side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.session import materialize

# Width of an ordering bucket: at most this many rows are sorted together
# when the ordering value is unique within a group.
BUCKET_WIDTH = 1 << 20


def within_group_position(
    df: DataFrame, group: Sequence[str], order_col: str, name: str, bucket_width: int = BUCKET_WIDTH
) -> DataFrame:
    """Add ``name``: 1, 2, ... by ascending ``order_col`` within each group.

    ``order_col`` must be integral; ties get consecutive positions in an
    arbitrary order.
    """
    bucket = F.floor(F.col(order_col) / F.lit(bucket_width)).cast("bigint")
    return _position_by_bucket(df.withColumn("_bucket", bucket), list(group), order_col, name)


def within_group_text_position(df: DataFrame, group: Sequence[str], order_col: str, name: str) -> DataFrame:
    """As :func:`within_group_position` for a text column, in binary order.

    Buckets are the ranges that Spark samples for a global sort; they are
    written once, since another sample would cut them elsewhere.
    """
    ranged = df.repartitionByRange(*group, order_col).withColumn("_bucket", F.spark_partition_id())
    return _position_by_bucket(materialize(ranged), list(group), order_col, name)


def _position_by_bucket(keyed: DataFrame, group: list[str], order_col: str, name: str) -> DataFrame:
    counts = keyed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = Window.partitionBy(*group, "_bucket").orderBy(order_col)
    return (
        keyed.join(offsets, [*group, "_bucket"], "inner")
        .withColumn(name, (F.col("_offset") + F.row_number().over(inside)).cast("bigint"))
        .drop("_bucket", "_offset")
    )


def top_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``, numbered in ``name``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
