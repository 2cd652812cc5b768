"""Products that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.keys import is_blank_key, is_missing
from daybook.session import materialize


def items_bought_together(items: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Pairs of item names that share at least ``min_support`` of all baskets.

    A basket is the set of item names under one order reference; lines
    without a reference or name are left out.  A name below the support on its
    own is in no such pair and is dropped before pairs are formed, which
    bounds every basket by the number of frequent names, whatever its size.
    """
    lines = materialize(
        items.where(~is_missing("order_reference") & ~is_blank_key("item_name")).select("order_reference", "item_name").distinct()
    )
    total = lines.select("order_reference").distinct().count()
    share = lambda n: F.col(n) / F.lit(float(max(total, 1)))
    names = lines.groupBy("item_name").agg(F.count("*").alias("n")).where(share("n") >= min_support)
    names = materialize(names)
    baskets = lines.join(names, "item_name", "left_semi").groupBy("order_reference").agg(F.array_sort(F.collect_list("item_name")).alias("names"))
    first = baskets.select("names", F.posexplode("names").alias("at", "item_a"))
    pairs = (
        first.select("item_a", F.explode(F.expr("slice(names, at + 2, size(names))")).alias("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("baskets"))
        .where(share("baskets") >= min_support)
    )
    return (
        pairs.join(names.select(F.col("item_name").alias("item_a"), F.col("n").alias("n_a")), "item_a")
        .join(names.select(F.col("item_name").alias("item_b"), F.col("n").alias("n_b")), "item_b")
        .select(
            "item_a",
            "item_b",
            "baskets",
            share("baskets").alias("support"),
            (F.col("baskets") / F.col("n_a")).alias("confidence_a"),
            (F.col("baskets") / F.col("n_b")).alias("confidence_b"),
            (share("baskets") / (share("n_a") * share("n_b"))).alias("lift"),
        )
    )


def recommend_items(customers: DataFrame, orders: DataFrame, items: DataFrame, top: int = 10, min_support: float = 0.001) -> DataFrame:
    """Up to ``top`` products per listed customer that go with what they bought.

    Two products that are bought together recommend each other, as strongly as
    baskets with the one hold the other.  A product's score is that of its
    strongest link from a product the customer has bought, which ``because``
    names.  Purchases are reduced to distinct linked products first, so neither
    a customer nor an order with very many lines makes a large group.
    """
    pairs = materialize(items_bought_together(items, min_support))
    one_way = lambda a, b, c: pairs.select(F.col(a).alias("because"), F.col(b).alias("item_name"), F.col(c).alias("score"))
    links = one_way("item_a", "item_b", "confidence_a").unionByName(one_way("item_b", "item_a", "confidence_b"))

    # a linked product is in at least min_support of all baskets, so there are at most 1 / min_support times as many as in a mean basket
    linked = F.broadcast(links.select("item_name").distinct())
    baskets = items.where(~is_missing("order_reference")).select("order_reference", "item_name").join(linked, "item_name", "left_semi").distinct()
    placed = orders.where(~is_missing("customer_reference") & ~is_missing("order_reference")).select("customer_reference", "order_reference")
    placed = placed.distinct().join(customers.select("customer_reference").distinct(), "customer_reference", "left_semi")
    bought = materialize(placed.join(baskets, "order_reference").select("customer_reference", "item_name").distinct())

    best = F.min(F.struct((-F.col("score")).alias("order"), "because")).alias("best")
    found = bought.withColumnRenamed("item_name", "because").join(links, "because").groupBy("customer_reference", "item_name").agg(best)
    new = found.join(bought, ["customer_reference", "item_name"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_reference").orderBy("best.order", "item_name"))
    return new.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "customer_reference", "rank", "item_name", (-F.col("best.order")).alias("score"), "best.because"
    )
