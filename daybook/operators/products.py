"""Reports per product: prices that look mistyped, and expected demand.

Item names compare exactly; lines whose name is null, empty or only spaces
belong to no product.  Lines with one id are copies of one line.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.keys import is_blank_key
from daybook.functions.prices import strict_price, strict_text
from daybook.session import materialize

DAY = "batch_date"
#: Prices are compared with 12 decimal places, which leaves room for exact products.
PRICE = "decimal(26,12)"


def item_price_outliers(items: DataFrame, factor: float = 10, min_lines: int = 10) -> DataFrame:
    """Lines priced at least ``factor`` times above or below their product's median.

    Only valid prices above zero count, and only products with ``min_lines``
    such lines.  The median comes from the number of lines per distinct price,
    in price order, so what one task sorts grows with a product's distinct
    prices and not with its lines.
    """
    priced = items.where(~is_blank_key("item_name") & (strict_price("total_price") > 0)).select(
        "id", DAY, "item_name", strict_price("total_price").alias("price"), strict_text("total_price").try_cast(PRICE).alias("exact")
    )
    # a price too large for the decimal type is above any median
    priced = priced.withColumn("exact", F.coalesce("exact", F.lit(Decimal(10) ** 14 - 1).cast(PRICE)))
    counts = materialize(priced.select("id", "item_name", "exact").distinct().groupBy("item_name", "exact").agg(F.count("*").alias("n")))
    lines = counts.groupBy("item_name").agg(F.sum("n").alias("lines")).where(F.col("lines") >= min_lines)
    upto = F.sum("n").over(Window.partitionBy("item_name").orderBy("exact").rowsBetween(Window.unboundedPreceding, 0))
    middle = lambda at: F.min(F.when(F.col("upto") >= F.floor(at), F.col("exact")))
    usual = (
        counts.join(lines, "item_name")
        .withColumn("upto", upto)
        .groupBy("item_name")
        .agg((middle((F.col("lines") + 1) / 2) + middle(F.col("lines") / 2 + 1)).alias("twice"))
    )
    times = F.lit(Decimal(str(factor))).cast("decimal(8,4)")
    twice_price = F.col("exact") + F.col("exact")
    far = (twice_price >= F.col("twice") * times) | (twice_price * times <= F.col("twice"))
    return (
        priced.join(usual, "item_name")
        .where(far)
        .select("id", DAY, "item_name", "price", (F.col("twice").cast("double") / 2).alias("usual_price"))
        .dropDuplicates(["id"])
    )


def forecast_item_demand(items: DataFrame, cutoff: dt.date | None = None, days: int = 7, half_life: float = 28) -> DataFrame:
    """Units of each product expected on each of the ``days`` after ``cutoff``.

    A product's level is its mean daily demand, recent days weighing more: a
    day's weight halves every ``half_life`` days.  All products share one weekly
    pattern, taken from total demand, since most sell too rarely to show their
    own.  Days without any item line count as not recorded, not as days without
    demand.  ``cutoff`` is by default ``days`` days before the last batch day;
    later lines have no influence.
    """
    lines = items.select("id", DAY, "item_name", "quantity")
    if cutoff is None:
        last = lines.agg(F.max(DAY)).first()[0] or dt.date(1970, 1, 1)  # any day will do without lines
        cutoff = last - dt.timedelta(days)
    units = F.sum(F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0)).cast("double")).alias("units")
    known = lines.where((F.col(DAY) <= F.lit(cutoff)) & ~is_blank_key("item_name")).distinct()
    daily = materialize(known.groupBy("item_name", DAY).agg(units))

    weight = F.pow(F.lit(0.5), F.datediff(F.lit(cutoff), F.col(DAY)) / F.lit(half_life))
    totals = daily.groupBy(DAY).agg(F.sum("units").alias("units")).withColumn("weekday", F.weekday(DAY)).withColumn("weight", weight)
    week = totals.groupBy("weekday").agg(F.sum(F.col("units") * F.col("weight")).alias("units"), F.sum("weight").alias("weight"))
    shape = {r.weekday: r.units / r.weight for r in week.collect() if r.weight}  # seven rows at most
    mean = sum(shape.values()) / max(len(shape), 1)
    pattern = [shape.get(d, mean) / mean if mean else 1.0 for d in range(7)]
    expected = F.element_at(F.array(*map(F.lit, pattern)), F.weekday(DAY) + 1)
    recorded = totals.agg(F.sum(F.col("weight") * expected)).first()[0] or 1.0

    level = daily.groupBy("item_name").agg((F.sum(F.col("units") * weight) / F.lit(recorded)).alias("level"))
    ahead = [cutoff + dt.timedelta(n + 1) for n in range(days)]
    each = F.explode(F.array(*[F.struct(F.lit(d).alias(DAY), F.lit(pattern[d.weekday()]).alias("share")) for d in ahead]))
    return level.select("item_name", "level", each.alias("d")).select("item_name", f"d.{DAY}", (F.col("level") * F.col("d.share")).alias("forecast"))
