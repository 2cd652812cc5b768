"""Error records: broken references and suspicious prices.

Each error is a row ``batch_date, type, customer_reference, order_reference,
message`` with ``type`` always ``error_message``; repeated input lines give
repeated errors.

* :func:`integrity_errors` -- the deployed checks: order rows naming a
  customer missing from the day's customers file, then item rows naming an
  order reference missing from the day's orders file (all order rows count,
  including those of unknown customers).  Keys compare exactly, null as ''.
* :func:`integrity_errors_matched` -- the same checks where null and '' are
  one missing value that is found when the other side also has it.
* :func:`item_errors` -- the item-led checks: negative lenient prices, and
  items whose first order has no customer (or that have no order at all).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.keys import exact_key, is_missing
from daybook.functions.prices import lenient_price
from daybook.functions.records import (
    ERROR_MESSAGE,
    NEGATIVE_PRICE,
    UNDEFINED_CUSTOMER,
    UNKNOWN_CUSTOMER,
    UNKNOWN_ORDER,
)
from daybook.operators.quality import expand_counts
from daybook.operators.relations import first_orders, items_without_order, orders_without_customer
from daybook.plans.summaries import missing_as_empty
from daybook.sources.tables import DailyTables

DAY = "batch_date"
ERROR_COLUMNS = (DAY, "type", "customer_reference", "order_reference", "message")


def error_records(rows: DataFrame, message: str, customer_reference: F.Column | None) -> DataFrame:
    """Shape rows as error records with a constant message.

    ``customer_reference`` is the column to report, or None for a null.
    """
    ck = F.lit(None).cast("string") if customer_reference is None else customer_reference.cast("string")
    return rows.select(
        DAY,
        F.lit(ERROR_MESSAGE).alias("type"),
        ck.alias("customer_reference"),
        F.col("order_reference").cast("string").alias("order_reference"),
        F.lit(message).alias("message"),
    )


def integrity_errors(tables: DailyTables) -> DataFrame:
    """Unknown customers, then unknown orders (deployed profile)."""
    unknown_customers = error_records(
        orders_without_customer(tables.orders, tables.customers), UNKNOWN_CUSTOMER, F.col("customer_reference")
    )
    unknown_orders = error_records(items_without_order(tables.items, tables.orders), UNKNOWN_ORDER, None)
    return unknown_customers.unionByName(unknown_orders)


def integrity_errors_of(orders: DataFrame, unknown: DataFrame, lost: DataFrame) -> DataFrame:
    """The rows of :func:`integrity_errors` where broken references have been found.

    ``unknown`` has a row per day and customer reference that is not in the
    day's file, ``lost`` one per day and order reference without an order, with
    the number of its item lines, ``lost_items``.
    """
    orders = orders.select(DAY, *[exact_key(c).alias(c) for c in ("customer_reference", "order_reference")])
    naming = orders.join(unknown.select(DAY, "customer_reference"), [DAY, "customer_reference"], "left_semi")
    lines = expand_counts(lost.select(DAY, "order_reference", "lost_items"), "lost_items")
    return error_records(naming, UNKNOWN_CUSTOMER, F.col("customer_reference")).unionByName(error_records(lines, UNKNOWN_ORDER, None))


def integrity_errors_matched(tables: DailyTables) -> DataFrame:
    """Unknown customers, then unknown orders, with null and '' as missing."""
    known = tables.customers.select(DAY, missing_as_empty("customer_reference").alias("_ck")).distinct()
    orders = tables.orders.select(
        DAY,
        missing_as_empty("customer_reference").alias("_ck"),
        F.when(~is_missing("customer_reference"), F.col("customer_reference")).alias("customer_reference"),
        F.when(~is_missing("order_reference"), F.col("order_reference")).alias("order_reference"),
    )
    unknown_customers = error_records(
        orders.join(known, [DAY, "_ck"], "left_anti"), UNKNOWN_CUSTOMER, F.col("customer_reference")
    )
    refs = tables.orders.select(DAY, missing_as_empty("order_reference").alias("_ok")).distinct()
    items = tables.items.select(
        DAY,
        missing_as_empty("order_reference").alias("_ok"),
        F.when(~is_missing("order_reference"), F.col("order_reference")).alias("order_reference"),
    )
    unknown_orders = error_records(items.join(refs, [DAY, "_ok"], "left_anti"), UNKNOWN_ORDER, None)
    return unknown_customers.unionByName(unknown_orders)


def item_errors(tables: DailyTables) -> DataFrame:
    """Negative lenient prices, then items without a defined customer."""
    items = tables.items.select(
        DAY, exact_key("order_reference").alias("order_reference"), lenient_price("total_price").alias("price")
    )
    negative = error_records(items.where(F.col("price") < 0), NEGATIVE_PRICE, None)
    owners = first_orders(tables.orders).select(DAY, "order_reference", "customer_reference")
    undefined = items.join(owners, [DAY, "order_reference"], "left").where(is_missing("customer_reference"))
    return negative.unionByName(error_records(undefined, UNDEFINED_CUSTOMER, None))


def error_counts_by_day(tables: DailyTables) -> DataFrame:
    """Errors per day, profile and message, with distinct order references."""
    tagged = (
        integrity_errors(tables)
        .withColumn("profile", F.lit("all_orders"))
        .unionByName(integrity_errors_matched(tables).withColumn("profile", F.lit("matched")))
        .unionByName(item_errors(tables).withColumn("profile", F.lit("item_led")))
    )
    per_ref = tagged.groupBy(DAY, "profile", "message", "order_reference").agg(F.count(F.lit(1)).alias("n"))
    return per_ref.groupBy(DAY, "profile", "message").agg(
        F.sum("n").cast("bigint").alias("errors"), F.count(F.lit(1)).cast("bigint").alias("orders")
    )


def orphan_item_spend(tables: DailyTables) -> DataFrame:
    """Per complete day: item lines whose order is missing, and their spend.

    Columns: ``batch_date, orphan_lines, orphan_orders`` (distinct order
    references), ``strict_spend`` (valid strict prices) and ``lenient_spend``.
    """
    from daybook.functions.prices import strict_price

    orphans = items_without_order(tables.items, tables.orders)
    per_ref = orphans.groupBy(DAY, "order_reference").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(strict_price("total_price")).alias("strict"),
        F.sum(lenient_price("total_price")).alias("lenient"),
    )
    return per_ref.groupBy(DAY).agg(
        F.sum("n").cast("bigint").alias("orphan_lines"),
        F.count(F.lit(1)).cast("bigint").alias("orphan_orders"),
        F.coalesce(F.sum("strict"), F.lit(0.0)).cast("double").alias("strict_spend"),
        F.sum("lenient").cast("double").alias("lenient_spend"),
    )
