"""Relations between customers, orders and items of the same batch day.

Every join key starts with ``batch_date``: a row only ever matches rows of its
own day.  Keys compare exactly, with null read as '' (see
:mod:`daybook.functions.keys`).

Scale notes.  One order reference can hold a large share of a day's items
and one customer a large share of its orders.  Wherever the result allows it,
the many side is aggregated per key *before* it is joined (partial
aggregation runs map-side, so a hot key collapses to one row per task), and
the one side is reduced to one row per key with ``min_by``/``max_by``, which
also aggregate partially.  Joins that must keep every row (lookups, anti
joins, pairs) have the rows on the left and few rows per key on the right, a
form in which adaptive execution splits the partition of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.keys import exact_key, is_missing
from daybook.functions.prices import strict_price, strict_valid

DAY = "batch_date"


# --- one row per key -------------------------------------------------------


def customer_refs(customers: DataFrame) -> DataFrame:
    """Distinct ``(batch_date, customer_reference)`` of the customers rows."""
    return customers.select(DAY, exact_key("customer_reference").alias("customer_reference")).distinct()


def order_refs(orders: DataFrame) -> DataFrame:
    """Distinct ``(batch_date, order_reference)`` of the orders rows."""
    return orders.select(DAY, exact_key("order_reference").alias("order_reference")).distinct()


def item_refs(items: DataFrame) -> DataFrame:
    """Distinct ``(batch_date, order_reference)`` of the item rows."""
    return items.select(DAY, exact_key("order_reference").alias("order_reference")).distinct()


def item_totals(items: DataFrame) -> DataFrame:
    """Per day and order reference: item rows, strict total, invalid prices.

    Columns: ``batch_date, order_reference, items, item_total, bad_prices,
    first_bad_id``.  ``item_total`` sums the valid strict prices.
    """
    valid = strict_valid("total_price")
    return items.groupBy(DAY, exact_key("order_reference").alias("order_reference")).agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum(strict_price("total_price")), F.lit(0.0)).alias("item_total"),
        F.count_if(~valid).alias("bad_prices"),
        F.min(F.when(~valid, F.col("id"))).alias("first_bad_id"),
    )


def first_orders(orders: DataFrame) -> DataFrame:
    """The first order row (smallest id) of each day and order reference.

    Columns: ``batch_date, order_reference, order_id, customer_reference,
    order_status, order_timestamp``; ``customer_reference`` is the row's raw
    value.
    """
    first = F.min_by(F.struct("id", "customer_reference", "order_status", "order_timestamp"), F.col("id"))
    return (
        orders.groupBy(DAY, exact_key("order_reference").alias("order_reference"))
        .agg(first.alias("o"))
        .select(
            DAY,
            "order_reference",
            F.col("o.id").alias("order_id"),
            F.col("o.customer_reference").alias("customer_reference"),
            F.col("o.order_status").alias("order_status"),
            F.col("o.order_timestamp").alias("order_timestamp"),
        )
    )


def first_customers(customers: DataFrame) -> DataFrame:
    """The first customer row (smallest id) of each day and reference."""
    first = F.min_by(F.struct("id", "status"), F.col("id"))
    return (
        customers.groupBy(DAY, exact_key("customer_reference").alias("customer_reference"))
        .agg(first.alias("c"))
        .select(DAY, "customer_reference", F.col("c.id").alias("customer_id"), F.col("c.status").alias("status"))
    )


def last_row_per_key(customers: DataFrame) -> DataFrame:
    """One customer row per day and reference: the largest id wins.

    Exact repeats share an id and are identical, so the choice among them
    does not matter.  ``max_by`` aggregates map-side, so a reference listed
    many times never gathers in one task.
    """
    last = F.max_by(F.struct("id", "first_name", "last_name", "status"), F.col("id"))
    return (
        customers.groupBy(DAY, exact_key("customer_reference").alias("customer_reference"))
        .agg(last.alias("c"))
        .select(
            DAY,
            "customer_reference",
            F.col("c.id").alias("id"),
            F.col("c.first_name").alias("first_name"),
            F.col("c.last_name").alias("last_name"),
            F.col("c.status").alias("status"),
        )
    )


# --- row-level relations ---------------------------------------------------


def _orders_keyed(orders: DataFrame) -> DataFrame:
    return orders.select(
        DAY,
        "id",
        exact_key("customer_reference").alias("customer_reference"),
        exact_key("order_reference").alias("order_reference"),
    )


def orders_without_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order rows whose customer reference is not in the day's customers."""
    keyed = _orders_keyed(orders).join(customer_refs(customers), [DAY, "customer_reference"], "left_anti")
    return keyed.select(DAY, "id", "customer_reference", "order_reference")


def orders_with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order rows whose customer is known; repeated customers never multiply."""
    keyed = _orders_keyed(orders).join(customer_refs(customers), [DAY, "customer_reference"], "left_semi")
    return keyed.select(DAY, "id", "customer_reference", "order_reference")


def items_without_order(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item rows whose order reference is on none of the day's order rows."""
    keyed = items.select(DAY, "id", exact_key("order_reference").alias("order_reference"), "total_price")
    return keyed.join(order_refs(orders), [DAY, "order_reference"], "left_anti").select(
        DAY, "id", "order_reference", "total_price"
    )


def order_item_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every order row with the count and strict total of its items."""
    totals = item_totals(items)
    return (
        _orders_keyed(orders)
        .join(totals, [DAY, "order_reference"], "left")
        .select(
            DAY,
            "id",
            "order_reference",
            F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
            F.coalesce("item_total", F.lit(0.0)).alias("item_total"),
            F.coalesce("bad_prices", F.lit(0)).cast("bigint").alias("bad_prices"),
        )
    )


def orders_inner_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of order and item rows with equal, non-missing order reference."""
    o = orders.where(~is_missing("order_reference")).select(
        DAY, F.col("id").alias("order_id"), "order_reference", "customer_reference"
    )
    i = items.where(~is_missing("order_reference")).select(
        DAY, F.col("id").alias("item_id"), "order_reference", "total_price"
    )
    return i.join(o, [DAY, "order_reference"], "inner").select(
        DAY, "order_id", "item_id", "order_reference", "customer_reference", "total_price"
    )


def lines_inner_customers(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Order-item pairs matched to every customer row of their customer."""
    pairs = orders_inner_items(orders, items).where(~is_missing("customer_reference"))
    c = customers.where(~is_missing("customer_reference")).select(
        DAY, F.col("id").alias("customer_id"), "customer_reference"
    )
    return pairs.join(c, [DAY, "customer_reference"], "inner").select(
        DAY, "order_id", "item_id", "customer_id", "customer_reference"
    )


def lookup_first_order(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each item row with the first order row of its reference, if any."""
    keyed = items.select(DAY, F.col("id").alias("item_id"), exact_key("order_reference").alias("order_reference"))
    first = first_orders(orders).select(
        DAY, "order_reference", "order_id", exact_key("customer_reference").alias("customer_reference")
    )
    return keyed.join(first, [DAY, "order_reference"], "left").select(
        DAY, "item_id", "order_reference", "order_id", "customer_reference"
    )


def lookup_first_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each order row with the first customer row of its reference, if any."""
    keyed = orders.select(DAY, F.col("id").alias("order_id"), exact_key("customer_reference").alias("customer_reference"))
    return keyed.join(first_customers(customers), [DAY, "customer_reference"], "left").select(
        DAY, "order_id", "customer_reference", "customer_id", "status"
    )


def merge_records(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Each item row combined with its first order row; item fields win."""
    keyed = items.select(
        DAY, "id", exact_key("order_reference").alias("order_reference"), "item_name", "quantity", "total_price"
    )
    first = first_orders(orders).drop("order_id")
    return keyed.join(first, [DAY, "order_reference"], "left").select(
        DAY,
        "id",
        "order_reference",
        "item_name",
        "quantity",
        "total_price",
        "customer_reference",
        "order_status",
        "order_timestamp",
    )


def split_by_customer_presence(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Merged item records flagged by whether they carry a customer reference."""
    return merge_records(items, orders).select(
        DAY, "id", "order_reference", "customer_reference", (~is_missing("customer_reference")).alias("has_customer")
    )


def itemless_orders(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Order rows with no item row of their reference, flagged by known customer."""
    without = _orders_keyed(orders).join(item_refs(items), [DAY, "order_reference"], "left_anti")
    known = customer_refs(customers).withColumn("known_customer", F.lit(True))
    return without.join(known, [DAY, "customer_reference"], "left").select(
        DAY, "id", "customer_reference", "order_reference", F.coalesce("known_customer", F.lit(False)).alias("known_customer")
    )


def items_per_order(items: DataFrame) -> DataFrame:
    """Item rows gathered into one list per day and order reference, by id.

    The list is the result itself, so a reference's lines meet in one row;
    ``collect_list`` still merges partial lists built map-side.
    """
    line = F.struct(
        F.col("id").cast("bigint").alias("id"),
        F.col("item_name").alias("item_name"),
        F.col("quantity").cast("int").alias("quantity"),
        F.col("total_price").alias("total_price"),
    )
    return (
        items.groupBy(DAY, exact_key("order_reference").alias("order_reference"))
        .agg(F.array_sort(F.collect_list(line)).alias("lines"))
        .withColumn("line_count", F.size("lines").cast("bigint"))
    )
