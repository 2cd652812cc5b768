"""Why a reference check failed: the likely cause of each integrity error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.records import UNKNOWN_CUSTOMER, UNKNOWN_ORDER
from daybook.operators.relations import items_without_order, orders_without_customer
from daybook.sources.tables import DailyTables

DAY = "batch_date"


def explained(found: DataFrame, listed: DataFrame) -> DataFrame:
    """Add ``cause``, ``suggestion`` and ``found_on`` to rows (batch_date, reference, ...).

    ``listed`` holds the references (batch_date, reference) of every valid
    batch day.  Causes are looked up once per distinct reference and day, so
    a reference that thousands of rows repeat costs one lookup.
    """
    spelling = F.lower(F.trim("reference"))
    listed = listed.where("reference IS NOT NULL").distinct()
    alike = listed.groupBy(DAY, spelling.alias("spelling")).agg(F.min("reference").alias("suggestion"))
    days = listed.groupBy("reference").agg(F.collect_list(DAY).alias("days"))  # at most one entry per batch day
    earlier = F.array_max(F.filter("days", lambda d: d < F.col(DAY)))
    later = F.array_min(F.filter("days", lambda d: d > F.col(DAY)))
    causes = (
        found.where(F.trim("reference") != "")
        .select(DAY, "reference", spelling.alias("spelling"))
        .distinct()
        .join(alike, [DAY, "spelling"], "left")
        .join(days, "reference", "left")
        .select(DAY, "reference", "suggestion", F.when(F.col("suggestion").isNull(), F.coalesce(earlier, later)).alias("found_on"))
    )
    cause = (
        F.when(F.trim("reference") == "", "blank")
        .when(F.col("suggestion").isNotNull(), "spelling")
        .when(F.col("found_on").isNotNull(), "other_day")
        .otherwise("unknown")
    )
    return found.join(causes, [DAY, "reference"], "left").withColumn("cause", cause)


def integrity_error_causes(tables: DailyTables) -> DataFrame:
    """One row per integrity error of the complete days of ``tables``, with its cause.

    A reference is ``blank``; or the day's file has it in another
    ``spelling`` (case, or spaces around it); or the file of an ``other_day``
    has it; or it is ``unknown``.
    """
    whole, valid = tables.complete(), tables.valid()
    orders = explained(
        orders_without_customer(whole.orders, whole.customers).select(DAY, "id", F.col("customer_reference").alias("reference")),
        valid.customers.select(DAY, F.col("customer_reference").alias("reference")),
    ).withColumn("message", F.lit(UNKNOWN_CUSTOMER))
    items = explained(
        items_without_order(whole.items, whole.orders).select(DAY, "id", F.col("order_reference").alias("reference")),
        valid.orders.select(DAY, F.col("order_reference").alias("reference")),
    ).withColumn("message", F.lit(UNKNOWN_ORDER))
    return orders.unionByName(items).select(DAY, "message", "id", "reference", "cause", "suggestion", "found_on")
