"""Ledger of orders: one current record per order over the whole history.

What each batch day says about orders, their items and customers is stored per
day, and the ledger is made from these small tables.  A day that is run again
replaces what it said before, and a day that arrives late adds to the record
without hiding newer values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.keys import is_missing
from daybook.functions.prices import strict_price, strict_valid
from daybook.operators.history import status_history
from daybook.operators.relations import last_row_per_key
from daybook.sinks.day_results import DAY, DayRun, read_days
from daybook.sinks.keyed_table import merge
from daybook.sources.tables import DailyTables


def orders_of_day(orders: DataFrame) -> DataFrame:
    """Per day and order reference, the order's last row."""
    last = F.max_by(F.struct("customer_reference", "order_status", "order_timestamp"), F.col("id"))
    return orders.where(~is_missing("order_reference")).groupBy(DAY, "order_reference").agg(last.alias("o")).select(DAY, "order_reference", "o.*")


def items_of_day(items: DataFrame) -> DataFrame:
    """Per day and order reference, its lines, their spend and their invalid prices; copies of a line count once."""
    lines = items.where(~is_missing("order_reference")).select(DAY, "order_reference", "id", "total_price").distinct()
    return lines.groupBy(DAY, "order_reference").agg(
        F.count("*").alias("lines"),
        F.coalesce(F.sum(strict_price("total_price")), F.lit(0.0)).alias("spend"),
        F.count_if(~strict_valid("total_price")).alias("bad_prices"),
    )


def ledger(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order, from what each day says.

    Order, customer and status are those of the order's latest day; the
    customer's status is the newest one known by then.
    """
    last = F.max_by(F.struct("customer_reference", "order_status", "order_timestamp"), F.col(DAY))
    current = orders.groupBy("order_reference").agg(F.min(DAY).alias("first_day"), F.max(DAY).alias("last_day"), last.alias("o"))
    current = current.select("order_reference", "first_day", "last_day", "o.*")
    totals = items.groupBy("order_reference").agg(*[F.sum(c).alias(c) for c in ("lines", "spend", "bad_prices")])
    # a customer's statuses are at most one a day, and only changes are kept
    known = status_history(customers).groupBy("customer_reference").agg(F.collect_list(F.struct("valid_from", "status")).alias("known"))
    by_then = F.array_max(F.filter("known", lambda s: s.valid_from <= F.col("last_day"))).status
    return (
        current.join(totals, "order_reference", "left")
        .join(known, "customer_reference", "left")
        .select(
            "order_reference",
            "first_day",
            "last_day",
            "customer_reference",
            "order_status",
            "order_timestamp",
            by_then.alias("customer_status"),
            F.coalesce("lines", F.lit(0)).alias("lines"),
            F.coalesce("spend", F.lit(0.0)).alias("spend"),
            F.coalesce("bad_prices", F.lit(0)).alias("bad_prices"),
        )
    )


def update_ledger(spark: SparkSession, tables: DailyTables, store: str) -> DataFrame:
    """Bring the ledger under ``store`` up to date with the batch days in ``tables``, complete or not."""
    run = DayRun(spark, f"{store}/days")
    # by ranges of days, so that each task writes files of few days
    run.write("orders", orders_of_day(tables.orders).repartitionByRange(DAY, "order_reference"))
    run.write("items", items_of_day(tables.items).repartitionByRange(DAY, "order_reference"))
    customers = tables.customers.where(~is_missing("customer_reference"))
    run.write("customers", last_row_per_key(customers).select(DAY, "customer_reference", "status").repartitionByRange(DAY, "customer_reference"))
    run.commit({day: None for found in tables.names.values() for day in found.values()})
    said = [read_days(spark, f"{store}/days", name) for name in ("orders", "items", "customers")]
    return merge(spark, f"{store}/ledger", ledger(*said), lambda before, now: now)
