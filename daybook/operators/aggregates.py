"""Per-customer counts and sums of a batch day.

Each is one ``groupBy`` keyed by the day and the customer reference; partial
aggregation runs map-side, so the wholesale customer's rows collapse to one
row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.keys import exact_key

DAY = "batch_date"


def count_orders(orders: DataFrame) -> DataFrame:
    """Order rows per day and customer reference (null read as ''), known or not."""
    return orders.groupBy(DAY, exact_key("customer_reference").alias("customer_reference")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders")
    )


def count_distinct_orders(orders: DataFrame) -> DataFrame:
    """Exact distinct non-null order references per day and non-null customer reference."""
    return (
        orders.where(F.col("customer_reference").isNotNull())
        .groupBy(DAY, "customer_reference")
        .agg(F.count_distinct("order_reference").cast("bigint").alias("distinct_orders"))
    )
