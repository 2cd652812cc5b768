"""Customer history across batch days.

Every customers file is a snapshot of all customers known that day.  The
reports here start from one row per day and reference (the last line of the
day, see :func:`daybook.operators.relations.last_row_per_key`) and follow a
reference over days.  A reference appears at most once per batch day, so a
per-reference window holds at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = "batch_date"


def status_history(last_rows: DataFrame) -> DataFrame:
    """One version per run of consecutive listed days with the same status.

    Columns: ``customer_reference, valid_from, status, valid_to,
    is_current``.  Statuses compare as exact text, null equal to null.
    """
    by_day = Window.partitionBy("customer_reference").orderBy(DAY)
    starts = (
        last_rows.select("customer_reference", DAY, "status")
        .withColumn("_prev", F.lag(F.struct("status")).over(by_day))
        .where(F.col("_prev").isNull() | ~F.col("_prev.status").eqNullSafe(F.col("status")))
    )
    by_start = Window.partitionBy("customer_reference").orderBy(DAY)
    return starts.select(
        "customer_reference",
        F.col(DAY).alias("valid_from"),
        "status",
        F.lead(DAY).over(by_start).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def latest_customers(last_rows: DataFrame) -> DataFrame:
    """One row per reference from its latest batch day, with first and last day."""
    newest = F.max_by(F.struct("first_name", "last_name", "status"), F.col(DAY))
    return last_rows.groupBy("customer_reference").agg(
        newest.alias("c"), F.min(DAY).alias("first_seen"), F.max(DAY).alias("last_seen")
    ).select(
        "customer_reference",
        F.col("c.first_name").alias("first_name"),
        F.col("c.last_name").alias("last_name"),
        F.col("c.status").alias("status"),
        "first_seen",
        "last_seen",
    )


def merge_latest_customers(current: DataFrame | None, last_rows: DataFrame) -> DataFrame:
    """Upsert a batch of per-day customer rows into a latest-customer table.

    ``current`` has the columns of :func:`latest_customers` (or is None for
    an empty table).  A row from an older day never replaces a newer one and
    merging the same day twice changes nothing, because the merge is the
    same latest-day reduction over the union of both sides.
    """
    incoming = latest_customers(last_rows)
    if current is None:
        return incoming
    both = current.unionByName(incoming)
    newest = F.max_by(F.struct("first_name", "last_name", "status"), F.col("last_seen"))
    return both.groupBy("customer_reference").agg(
        newest.alias("c"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    ).select(
        "customer_reference",
        F.col("c.first_name").alias("first_name"),
        F.col("c.last_name").alias("last_name"),
        F.col("c.status").alias("status"),
        "first_seen",
        "last_seen",
    )
