"""Data-quality profiles of the landed daily tables.

Repeated lines, duplicate keys, timestamp anomalies, price text classes and
the quarantine step.  Groups of identical lines can be very large, so lines
are always counted with ``groupBy`` over all columns (partial aggregation
collapses copies map-side) and never numbered with a window over a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.keys import exact_key, is_blank_key, is_missing
from daybook.functions.names import name_date
from daybook.functions.prices import price_class, strict_price, strict_valid
from daybook.session import materialize

DAY = "batch_date"

# Rows emitted per task when a count is expanded back into rows.
EXPAND_CHUNK = 1 << 20


def expand_counts(df: DataFrame, count_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Turn each row with count ``n`` into ``n`` rows, spread over tasks.

    A first step emits one row per chunk of at most ``chunk`` copies and
    shuffles the chunks; a second step emits the copies of each chunk.  No
    task emits more than ``chunk`` copies of one row, however large ``n``.
    """
    n = F.col(count_col)
    chunks = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), ((n - 1) / chunk).cast("bigint")))
    )
    size = F.least(F.lit(chunk).cast("bigint"), n - F.col("_chunk") * chunk)
    keys = [c for c in df.columns if c != count_col]
    spread = chunks.withColumn("_size", size).repartition(*keys, "_chunk")
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_size")))).drop(
        "_chunk", "_size", "_copy", count_col
    )


def exact_repeated_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and file name: lines and surplus copies of identical lines."""
    parts = []
    for name, df in tables.items():
        cols = [c for c in df.columns if c != DAY]
        per_line = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_line.groupBy("file_name")
            .agg(F.sum("n").alias("lines"), (F.sum("n") - F.count(F.lit(1))).alias("surplus"))
            .where("surplus > 0")
            .select(F.lit(name).alias("table"), "file_name", F.col("lines").cast("bigint"), F.col("surplus").cast("bigint"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_customer_rows(customers: DataFrame) -> DataFrame:
    """Customer references listed more than once in one day's file."""
    keyed = customers.where(~is_missing("customer_reference"))
    variants = keyed.groupBy(DAY, "customer_reference", "first_name", "last_name", "status", "id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        variants.groupBy(DAY, "customer_reference")
        .agg(
            F.sum("n").alias("rows"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_distinct(F.struct("first_name", "last_name", "status")).alias("_variants"),
        )
        .where("rows >= 2")
        .select(
            DAY,
            "customer_reference",
            F.col("rows").cast("bigint"),
            F.col("distinct_ids").cast("bigint"),
            (F.col("_variants") > 1).alias("conflicting"),
        )
    )


def duplicate_order_references(orders: DataFrame) -> DataFrame:
    """Order references held by two or more distinct lines of one day."""
    lines = orders.where(~is_missing("order_reference")).select(
        DAY, "order_reference", "id", exact_key("customer_reference").alias("customer_reference")
    ).distinct()
    return (
        lines.groupBy(DAY, "order_reference")
        .agg(
            F.count_distinct("id").alias("lines"),
            F.count_distinct("customer_reference").alias("customers"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .where("lines >= 2")
        .select(
            DAY,
            "order_reference",
            F.col("lines").cast("bigint"),
            F.col("customers").cast("bigint"),
            F.col("first_id").cast("bigint"),
            F.col("last_id").cast("bigint"),
        )
    )


def orders_across_days(orders: DataFrame) -> DataFrame:
    """Order references present on two or more batch days."""
    per_day = orders.where(~is_missing("order_reference")).groupBy("order_reference", DAY).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_day.groupBy("order_reference")
        .agg(F.array_sort(F.collect_list(DAY)).alias("days"), F.sum("n").cast("bigint").alias("lines"))
        .where(F.size("days") >= 2)
    )


def late_item_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Orphan item rows whose order appeared in an earlier day's orders file.

    The order days of a reference form a short list (one entry per batch
    day), so each orphan row joins one row holding that list.
    """
    order_days = (
        orders.where(~is_missing("order_reference"))
        .select("order_reference", DAY)
        .distinct()
        .groupBy("order_reference")
        .agg(F.collect_list(DAY).alias("order_days"))
    )
    same_day = orders.where(~is_missing("order_reference")).select(DAY, "order_reference").distinct()
    orphans = (
        items.where(~is_missing("order_reference"))
        .select(DAY, "id", "order_reference")
        .join(same_day, [DAY, "order_reference"], "left_anti")
    )
    earlier = F.array_max(F.filter("order_days", lambda d: d < F.col(DAY)))
    return (
        orphans.join(order_days, ["order_reference"], "inner")
        .select(DAY, "id", "order_reference", earlier.alias("order_day"))
        .where("order_day IS NOT NULL")
    )


def order_timestamp_anomalies(orders: DataFrame, stale_days: int = 2) -> DataFrame:
    """Order rows whose timestamp is missing, mis-scaled, stale or in the future."""
    ts = F.col("order_timestamp")
    midnight = F.unix_date(F.col(DAY)).cast("bigint") * 86400
    anomaly = (
        F.when(ts.isNull(), F.lit("missing"))
        .when(ts < 1_000_000_000, F.lit("nine_digits"))
        .when(ts >= 1_000_000_000_000, F.lit("milliseconds"))
        .when(ts < midnight - F.lit(stale_days * 86400), F.lit("stale"))
        .when(ts >= midnight + F.lit(86400), F.lit("future"))
    )
    return orders.select(DAY, "id", "order_timestamp", anomaly.alias("anomaly")).where("anomaly IS NOT NULL")


def price_text_classes(items: DataFrame) -> DataFrame:
    """Item rows per day and price text class."""
    return items.groupBy(DAY, price_class("total_price").alias("class")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows")
    )


def quarantine(df: DataFrame, entity: str) -> tuple[DataFrame, DataFrame]:
    """Split one raw daily table into clean rows and quarantined rows.

    Rules, first match wins: ``bad_file_name``, ``blank_key``, ``bad_price``
    (items) and ``repeated_line`` (a copy of an earlier identical row; one
    copy stays clean).  Returns ``(clean, quarantined)``; the quarantine has
    ``table, id, file_name, reason``.  The table is read once: both results
    come from its distinct lines with their number of copies.
    """
    keys = {"customers": ["customer_reference"], "orders": ["customer_reference", "order_reference"], "items": ["order_reference"]}
    blank = F.lit(False)
    for key in keys[entity]:
        blank |= is_blank_key(key)
    reason = F.when(name_date(F.col("file_name"), entity).isNull(), "bad_file_name").when(blank, "blank_key")
    if entity == "items":
        reason = reason.when(~strict_valid("total_price"), "bad_price")
    lines = materialize(df.groupBy(*df.columns).agg(F.count("*").alias("_n")).withColumn("_reason", reason))
    aside = lines.select(
        F.lit(f"daily_{entity}").alias("table"),
        F.col("id").cast("bigint").alias("id"),
        "file_name",
        F.coalesce("_reason", F.lit("repeated_line")).alias("reason"),
        (F.col("_n") - F.col("_reason").isNull().cast("long")).alias("_n"),
    )
    return lines.where("_reason IS NULL").select(df.columns), expand_counts(aside, "_n")


def daily_batch_stats(customers: DataFrame, orders: DataFrame, items: DataFrame, days: DataFrame) -> DataFrame:
    """Volume figures per batch day with rows in any table."""
    c = customers.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("customer_lines"),
        F.count_distinct(F.when(~is_missing("customer_reference"), F.col("customer_reference"))).alias("customers"),
        F.max("landed_at").alias("_c_landed"),
    )
    o = orders.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.count_distinct(F.when(~is_missing("order_reference"), F.col("order_reference"))).alias("orders"),
        F.max("landed_at").alias("_o_landed"),
    )
    i = items.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.coalesce(F.sum(strict_price("total_price")), F.lit(0.0)).alias("item_spend"),
        F.max("landed_at").alias("_i_landed"),
    )
    joined = days.join(c, DAY, "left").join(o, DAY, "left").join(i, DAY, "left")
    return joined.select(
        DAY,
        F.coalesce("customer_lines", F.lit(0)).cast("bigint").alias("customer_lines"),
        F.coalesce("order_lines", F.lit(0)).cast("bigint").alias("order_lines"),
        F.coalesce("item_lines", F.lit(0)).cast("bigint").alias("item_lines"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("item_spend", F.lit(0.0)).cast("double").alias("item_spend"),
        F.greatest("_c_landed", "_o_landed", "_i_landed").alias("landed_last"),
    )

