"""Customer summaries under the three counting profiles.

``all_orders`` (deployed)
    Per day and known customer: the number of order rows naming it, and the
    strict spend of all items of those orders.  An order without items counts
    and adds 0; a day where an invalid price reaches a spend sum aborts.
``matched``
    Orders matched to items and then to customer rows, with null and '' as
    one missing value: distinct orders that have items, spend multiplied by
    repeated customer or order rows.
``item_led``
    Every item row counts under its first order's customer ('undefined' when
    no order matches), with lenient prices; customers are not consulted.

All three take tables restricted to complete days (see
:meth:`daybook.sources.tables.DailyTables.complete`) and aggregate the item
side per order reference before any join, so the hottest order reference
reaches the join as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.keys import exact_key, is_missing
from daybook.functions.prices import is_blank, lenient_price, strict_cents, strict_price, strict_valid
from daybook.operators.days import join_day_table
from daybook.operators.ranking import top_per_group, within_group_position
from daybook.operators.relations import customer_refs, first_orders, item_totals
from daybook.session import materialize
from daybook.sources.tables import DailyTables

DAY = "batch_date"


def _n_days(tables: DailyTables) -> int | None:
    return None if tables.days is None else len(tables.days)


def day_outcomes(per_customer: DataFrame) -> DataFrame:
    """Per day with rows: whether it aborts and the first bad item id."""
    first = F.col("first_bad_id") if "first_bad_id" in per_customer.columns else F.lit(None)
    return per_customer.groupBy(DAY).agg(
        (F.sum("bad") > 0).alias("aborts"), F.min(first).cast("bigint").alias("first_bad_id")
    )


def _drop_aborting(per_customer: DataFrame, tables: DailyTables) -> DataFrame:
    """Remove every row of a day whose ``bad`` total is above zero."""
    aborting = day_outcomes(per_customer).where("aborts").select(DAY)
    return join_day_table(per_customer, aborting, "left_anti", _n_days(tables)).drop("bad", "first_bad_id")


def all_orders_per_customer(tables: DailyTables, money: str = "double", totals: DataFrame | None = None) -> DataFrame:
    """Deployed counts and spend per day and customer reference, with ``bad``.

    ``totals`` replaces the item totals per day and order reference.

    ``bad`` counts invalid strict prices among the summed items; plans drop
    days where it is positive.  ``money`` is ``double`` or ``decimal`` (strict
    prices rounded to cents and summed exactly).
    """
    items = tables.items
    if money == "decimal":
        valid = strict_valid("total_price")
        totals = items.groupBy(DAY, exact_key("order_reference").alias("order_reference")).agg(
            F.coalesce(F.sum(strict_cents("total_price")), F.lit(0).cast("decimal(38,2)")).alias("item_total"),
            F.count_if(~valid).alias("bad_prices"),
            F.min(F.when(~valid, F.col("id"))).alias("first_bad_id"),
        )
        zero = F.lit(0).cast("decimal(38,2)")
    else:
        totals = item_totals(items) if totals is None else totals
        totals = totals.select(DAY, "order_reference", "item_total", "bad_prices", "first_bad_id")
        zero = F.lit(0.0)
    orders = tables.orders.select(
        DAY,
        exact_key("customer_reference").alias("customer_reference"),
        exact_key("order_reference").alias("order_reference"),
    )
    per_customer = (
        orders.join(totals, [DAY, "order_reference"], "left")
        .groupBy(DAY, "customer_reference")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum(F.coalesce("item_total", zero)), zero).alias("total_price"),
            F.sum(F.coalesce("bad_prices", F.lit(0))).alias("bad"),
            F.min("first_bad_id").alias("first_bad_id"),
        )
    )
    return per_customer


def customers_and_lost_items(tables: DailyTables) -> DataFrame:
    """The rows of :func:`all_orders_per_customer` and the item lines without an order, from one join.

    A customer's row also says whether the day's file lists it (``known``).
    Items without an order have a row per day and order reference, with the
    number of their lines in ``lost_items``, which is null for customers.
    """
    totals = item_totals(tables.items)
    orders = tables.orders.select(
        DAY,
        exact_key("customer_reference").alias("customer_reference"),
        exact_key("order_reference").alias("order_reference"),
        F.lit(1).alias("order"),
    )
    lost = F.col("order").isNull()
    rows = (
        orders.join(totals, [DAY, "order_reference"], "full")
        .groupBy(DAY, "customer_reference", F.when(lost, F.col("order_reference")).alias("order_reference"))
        .agg(
            F.count("order").alias("orders"),
            F.sum(F.coalesce("item_total", F.lit(0.0))).alias("total_price"),
            F.sum(F.coalesce("bad_prices", F.lit(0))).alias("bad"),
            F.min("first_bad_id").alias("first_bad_id"),
            F.sum(F.when(lost, F.col("items"))).alias("lost_items"),
        )
    )
    listed = customer_refs(tables.customers).withColumn("known", F.lit(True))
    return rows.join(listed, [DAY, "customer_reference"], "left").withColumn("known", F.coalesce("known", F.lit(False)))


def known_per_customer(per_customer: DataFrame, tables: DailyTables) -> DataFrame:
    """Keep the per-customer rows of customers listed in the day's file.

    Both sides hold one row per day and customer.  Applied to a
    materialized aggregate, the semi join cannot be pushed below the
    aggregation, where it would become a row-level join on the hot customer.
    """
    return per_customer.join(customer_refs(tables.customers), [DAY, "customer_reference"], "left_semi")


def summary_all_orders(tables: DailyTables) -> DataFrame:
    """Deployed summary: ``batch_date, customer_reference, orders, total_price``."""
    return summary_from(known_per_customer(materialize(all_orders_per_customer(tables)), tables), tables)


def summary_from(per_customer: DataFrame, tables: DailyTables) -> DataFrame:
    """The deployed summary from per-customer rows with ``bad`` flags."""
    return _drop_aborting(per_customer, tables).select(
        DAY, "customer_reference", F.col("orders").cast("bigint").alias("orders"), F.col("total_price").cast("double").alias("total_price")
    )


def summary_all_orders_decimal(tables: DailyTables) -> DataFrame:
    """Deployed summary with money rounded to cents and summed as decimals."""
    per_customer = known_per_customer(materialize(all_orders_per_customer(tables, money="decimal")), tables)
    return _drop_aborting(per_customer, tables).select(
        DAY,
        "customer_reference",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("total_price").cast("decimal(38,2)").alias("total_price"),
    )


def strict_price_outcome(tables: DailyTables, days: DataFrame) -> DataFrame:
    """Per complete day: invalid strict prices reaching the deployed spend sum.

    ``days`` holds the complete days (one row each).  Columns:
    ``batch_date, bad_prices, aborts, first_bad_id``.
    """
    totals = item_totals(tables.items).select(DAY, "order_reference", "bad_prices", "first_bad_id")
    known = customer_refs(tables.customers)
    reaching = (
        tables.orders.select(
            DAY,
            exact_key("customer_reference").alias("customer_reference"),
            exact_key("order_reference").alias("order_reference"),
        )
        .join(known, [DAY, "customer_reference"], "left_semi")
        .select(DAY, "order_reference")
        .distinct()
    )
    per_day = (
        totals.join(reaching, [DAY, "order_reference"], "left_semi")
        .groupBy(DAY)
        .agg(F.sum("bad_prices").alias("bad_prices"), F.min("first_bad_id").alias("first_bad_id"))
    )
    return join_day_table(days, per_day, "left", _n_days(tables)).select(
        DAY,
        F.coalesce("bad_prices", F.lit(0)).cast("bigint").alias("bad_prices"),
        (F.coalesce("bad_prices", F.lit(0)) > 0).alias("aborts"),
        F.col("first_bad_id").cast("bigint").alias("first_bad_id"),
    )


def missing_as_empty(c: str) -> F.Column:
    """Null and '' as one missing value ('') that matches itself."""
    return F.when(is_missing(c), F.lit("")).otherwise(F.col(c))


def matched_per_customer(tables: DailyTables) -> DataFrame:
    """Matched counts and spend per day and customer, with ``bad``.

    Blank and null prices are skipped; ``bad`` counts any other invalid price
    among the matches.
    """
    price = F.col("total_price")
    skipped = price.isNull() | is_blank(price)
    per_ref = tables.items.groupBy(DAY, missing_as_empty("order_reference").alias("order_reference")).agg(
        F.sum(strict_price(price)).alias("spend"),
        F.count_if(~skipped & ~strict_valid(price)).alias("bad"),
    )
    customer_rows = tables.customers.groupBy(DAY, missing_as_empty("customer_reference").alias("customer_reference")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    orders = tables.orders.select(
        DAY,
        missing_as_empty("customer_reference").alias("customer_reference"),
        missing_as_empty("order_reference").alias("order_reference"),
    )
    # Aggregate per customer first; repeated customer rows multiply the sums
    # afterwards, so the customer join sees one row per customer.
    per_order = (
        orders.join(per_ref, [DAY, "order_reference"], "inner")
        .where(F.col("customer_reference") != "")
        .groupBy(DAY, "customer_reference", "order_reference")
        .agg(F.sum("spend").alias("spend"), F.sum("bad").alias("bad"))
    )
    return (
        per_order.groupBy(DAY, "customer_reference")
        .agg(
            F.count_if(F.col("order_reference") != "").alias("order_reference"),
            F.sum("spend").alias("spend"),
            F.sum("bad").alias("bad"),
        )
        .join(customer_rows, [DAY, "customer_reference"], "inner")
        .select(
            DAY,
            "customer_reference",
            "order_reference",
            F.coalesce(F.col("spend") * F.col("copies"), F.lit(0.0)).alias("total_price"),
            (F.col("bad") * F.col("copies")).alias("bad"),
        )
    )


def summary_matched(tables: DailyTables) -> DataFrame:
    """Matched summary: ``batch_date, customer_reference, order_reference, total_price``.

    ``order_reference`` is the count of distinct non-missing order references
    (the name the matched profile gives it).  A day with an invalid price
    among its matches gives no rows.
    """
    return matched_summary_from(materialize(matched_per_customer(tables)), tables)


def matched_summary_from(per_customer: DataFrame, tables: DailyTables) -> DataFrame:
    """The matched summary from per-customer rows with ``bad`` counts."""
    return _drop_aborting(per_customer, tables).select(
        DAY,
        "customer_reference",
        F.col("order_reference").cast("bigint").alias("order_reference"),
        F.col("total_price").cast("double").alias("total_price"),
    )


def summary_item_led(tables: DailyTables) -> DataFrame:
    """Item-led summary: ``batch_date, customer_reference, order_count, total_price``."""
    return item_led_per_customer(tables).drop("first_item")


def item_led_per_customer(tables: DailyTables) -> DataFrame:
    """The item-led summary with the smallest item id of each customer, ``first_item``."""
    per_ref = tables.items.groupBy(DAY, exact_key("order_reference").alias("order_reference")).agg(
        F.sum(lenient_price("total_price")).alias("spend"), F.min("id").alias("first_item")
    )
    owners = first_orders(tables.orders).select(DAY, "order_reference", exact_key("customer_reference").alias("owner"))
    return (
        per_ref.join(owners, [DAY, "order_reference"], "left")
        .withColumn("customer_reference", F.coalesce("owner", F.lit("undefined")))
        .groupBy(DAY, "customer_reference")
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("spend").alias("total_price"), F.min("first_item").alias("first_item"))
        .select(
            DAY,
            "customer_reference",
            F.col("order_count").cast("bigint").alias("order_count"),
            F.col("total_price").cast("double").alias("total_price"),
            "first_item",
        )
    )


def ordered_output(tables: DailyTables) -> DataFrame:
    """Deployed summary with each customer's position of first appearance.

    Columns: ``batch_date, position, customer_reference, orders,
    total_price``, sorted by day and position.
    """
    first_seen = tables.orders.groupBy(DAY, exact_key("customer_reference").alias("customer_reference")).agg(
        F.min("id").alias("first_id")
    )
    summary = summary_all_orders(tables).join(first_seen, [DAY, "customer_reference"], "inner")
    ranked = within_group_position(summary, [DAY], "first_id", "position")
    return ranked.select(DAY, "position", "customer_reference", "orders", "total_price").orderBy(DAY, "position")


def top_spenders_per_day(tables: DailyTables, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest deployed spend per day."""
    summary = summary_all_orders(tables)
    ranked = top_per_group(summary, [DAY], [F.col("total_price").desc(), F.col("customer_reference").asc()], k, "rank")
    return ranked.select(DAY, "rank", "customer_reference", "orders", "total_price")


def profile_comparison(tables: DailyTables) -> DataFrame:
    """Count and spend of the three profiles side by side per day and customer."""
    a = summary_all_orders(tables).select(
        DAY, "customer_reference", F.col("orders").alias("all_orders_count"), F.col("total_price").alias("all_orders_spend")
    )
    m = summary_matched(tables).select(
        DAY, "customer_reference", F.col("order_reference").alias("matched_count"), F.col("total_price").alias("matched_spend")
    )
    i = summary_item_led(tables).select(
        DAY, "customer_reference", F.col("order_count").alias("item_led_count"), F.col("total_price").alias("item_led_spend")
    )
    joined = a.join(m, [DAY, "customer_reference"], "full").join(i, [DAY, "customer_reference"], "full")

    def close(x: str, y: str) -> F.Column:
        return F.abs(F.col(x) - F.col(y)) <= F.lit(1e-9) * F.greatest(F.abs(F.col(x)), F.abs(F.col(y)))

    agree = (
        F.col("all_orders_count").isNotNull()
        & F.col("matched_count").isNotNull()
        & F.col("item_led_count").isNotNull()
        & (F.col("all_orders_count") == F.col("matched_count"))
        & (F.col("matched_count") == F.col("item_led_count"))
        & close("all_orders_spend", "matched_spend")
        & close("matched_spend", "item_led_spend")
        & close("all_orders_spend", "item_led_spend")
    )
    return joined.select(
        DAY,
        "customer_reference",
        "all_orders_count",
        "all_orders_spend",
        "matched_count",
        "matched_spend",
        "item_led_count",
        "item_led_spend",
        F.coalesce(agree, F.lit(False)).alias("agree"),
    )


def customer_lifetime_summary(summary: DataFrame) -> DataFrame:
    """Each customer's deployed summary summed over all batch days."""
    return summary.groupBy("customer_reference").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("total_price").cast("double").alias("total_price"),
        F.min(DAY).alias("first_day"),
        F.max(DAY).alias("last_day"),
    )


__all__ = [
    "all_orders_per_customer",
    "customer_lifetime_summary",
    "ordered_output",
    "profile_comparison",
    "strict_price_outcome",
    "summary_all_orders",
    "summary_all_orders_decimal",
    "summary_item_led",
    "summary_matched",
    "top_spenders_per_day",
]


def summary_day_over_day(summary: DataFrame) -> DataFrame:
    """Change of each customer's deployed count and spend between listed days.

    One row per customer and batch day with a summary row, against the
    customer's previous batch day with one (null on its first day).  A
    customer has at most one row per day, so each window partition holds at
    most one row per batch day.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("customer_reference").orderBy(DAY)
    prev = F.lag(F.struct(DAY, "orders", "total_price")).over(w)
    return (
        summary.withColumn("_prev", prev)
        .select(
            DAY,
            "customer_reference",
            "orders",
            "total_price",
            F.col(f"_prev.{DAY}").alias("previous_day"),
            (F.col("orders") - F.col("_prev.orders")).alias("orders_change"),
            (F.col("total_price") - F.col("_prev.total_price")).alias("spend_change"),
        )
    )


def spend_by_order_status(tables: DailyTables) -> DataFrame:
    """Deployed counts and spend per day, known customer and order status.

    The deployed summary counts every status; this splits its rows by the
    order row's status text (null read as '') so that cancelled or returned
    orders can be told apart.  Days that abort give no rows.
    """
    totals = item_totals(tables.items).select(DAY, "order_reference", "item_total", "bad_prices")
    orders = tables.orders.select(
        DAY,
        exact_key("customer_reference").alias("customer_reference"),
        exact_key("order_reference").alias("order_reference"),
        exact_key("order_status").alias("order_status"),
    )
    per_status = (
        orders.join(totals, [DAY, "order_reference"], "left")
        .groupBy(DAY, "customer_reference", "order_status")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.coalesce("item_total", F.lit(0.0))).alias("total_price"),
            F.sum(F.coalesce("bad_prices", F.lit(0))).alias("bad"),
        )
    )
    known = known_per_customer(materialize(per_status), tables)
    return _drop_aborting(known, tables).select(
        DAY,
        "customer_reference",
        "order_status",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("total_price").cast("double").alias("total_price"),
    )


def restated_summary(tables: DailyTables) -> DataFrame:
    """Deployed summary after mending what went wrong between days.

    An order row that equals a row of an earlier complete day is a replay and
    is dropped.  Items whose order is not on their own day, but on an earlier
    complete one, count on the latest such day.  Items are summed per day and
    reference before they move, so a hot order moves as one row.
    """
    valid, complete = tables.valid(), tables.complete_days()
    same = ["customer_reference", "order_status", "order_reference", "order_timestamp"]
    first = valid.orders.where(F.col(DAY).isin(complete) & ~is_missing("order_reference")).groupBy(*same).agg(F.min(DAY).alias("first_day"))
    rows = valid.orders.alias("o").join(first.alias("f"), [F.col(f"o.{c}").eqNullSafe(F.col(f"f.{c}")) for c in same], "left")
    orders = materialize(rows.where(f"first_day IS NULL OR first_day >= {DAY}").select("o.*"))

    refs = orders.where(~is_missing("order_reference")).select("order_reference", DAY).distinct()
    days = refs.groupBy("order_reference").agg(F.collect_list(DAY).alias("days"))  # at most one entry per batch day
    whole = F.array(*[F.lit(d) for d in complete]).cast("array<date>")
    earlier = F.array_max(F.filter(F.array_intersect("days", whole), lambda d: d < F.col(DAY)))
    on_day = F.when(F.array_contains("days", F.col(DAY)), F.col(DAY)).otherwise(F.coalesce(earlier, F.col(DAY)))
    totals = (
        item_totals(valid.items)
        .join(days, "order_reference", "left")
        .withColumn(DAY, F.when(F.col("days").isNull(), F.col(DAY)).otherwise(on_day))
        .groupBy(DAY, "order_reference")
        .agg(F.sum("item_total").alias("item_total"), F.sum("bad_prices").alias("bad_prices"), F.min("first_bad_id").alias("first_bad_id"))
    )
    kept = DailyTables(tables.complete().customers, orders.where(F.col(DAY).isin(complete)), valid.items, tables.names, tuple(complete))
    return summary_from(known_per_customer(materialize(all_orders_per_customer(kept, totals=totals)), kept), kept)
