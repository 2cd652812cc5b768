"""Operators checked against brute-force versions on small invented rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from daybook.operators import quality, relations
from daybook.operators.history import latest_customers, merge_latest_customers, status_history
from daybook.operators.ranking import top_per_group, within_group_position
from daybook.sinks.keyed_table import merge, read_latest

from batches import LANDED, frames, golden_rows


def test_within_group_position_matches_row_number(spark):
    rng = random.Random(7)
    rows = [(g, i * 3 + rng.randint(0, 2)) for g in range(3) for i in rng.sample(range(500), 200)]
    df = spark.createDataFrame(rows, "g int, v bigint")
    got = within_group_position(df, ["g"], "v", "pos", bucket_width=16)
    brute = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("v")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, brute.collect()))


def test_top_per_group_keeps_ties_order(spark):
    df = spark.createDataFrame([("d", "b", 5.0), ("d", "a", 5.0), ("d", "c", 1.0), ("e", "x", 2.0)], "g string, k string, v double")
    got = top_per_group(df, ["g"], [F.col("v").desc(), F.col("k").asc()], 2, "rank").collect()
    assert sorted((r.g, r.rank, r.k) for r in got) == [("d", 1, "a"), ("d", 2, "b"), ("e", 1, "x")]


def test_expand_counts_is_exact(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 7), ("d", 23)], "k string, n bigint")
    got = quality.expand_counts(df, "n", chunk=5).groupBy("k").count().collect()
    assert sorted((r.k, r["count"]) for r in got) == [("b", 1), ("c", 7), ("d", 23)]


def test_quarantine_splits_input_exactly(spark):
    c, o, i = golden_rows()
    # repeated lines, a blank key, a bad price and a misnamed file, all made up
    i = i + [i[0], i[0], (20, " ", "thing", 1, "1", "items_15042023.csv", LANDED), (21, "O1", "thing", 1, "abc", "items_15042023.csv", LANDED)]
    i = i + [(22, "O1", "thing", 1, "1", "items_2023-04-15.csv", LANDED)]
    _, _, items = frames(spark, c, o, i)
    clean, rejected = quality.quarantine(items, "items")
    reasons = sorted((r.id, r.reason) for r in rejected.collect())
    assert reasons == [(1, "repeated_line"), (1, "repeated_line"), (20, "blank_key"), (21, "bad_price"), (22, "bad_file_name")]
    assert clean.count() + rejected.count() == items.count()
    assert clean.select("id").distinct().count() == clean.count()


def test_orders_with_and_without_customer_partition_the_orders(spark):
    c, o, i = golden_rows()
    customers, orders, items = frames(spark, c, o + [o[0]], i)
    from daybook.sources.tables import DailyTables

    t = DailyTables.of(customers, orders, items).complete()
    with_c = relations.orders_with_customer(t.orders, t.customers).count()
    without = relations.orders_without_customer(t.orders, t.customers).count()
    assert with_c + without == t.orders.count() == 9


def test_status_history_versions(spark):
    days = [dt.date(2023, 4, d) for d in range(1, 7)]
    statuses = ["Active", "Active", None, None, "Active", "Closed"]
    rows = [("C1", d, s) for d, s in zip(days, statuses)]
    df = spark.createDataFrame(rows, "customer_reference string, batch_date date, status string")
    got = [(r.valid_from.day, r.status, r.valid_to.day if r.valid_to else None, r.is_current) for r in status_history(df).collect()]
    assert sorted(got) == [(1, "Active", 3, False), (3, None, 5, False), (5, "Active", 6, False), (6, "Closed", None, True)]


def test_customer_upsert_is_order_independent_and_idempotent(spark, scratch):
    schema = "batch_date date, customer_reference string, first_name string, last_name string, status string"
    d1 = spark.createDataFrame([(dt.date(2023, 4, 1), "C1", "A", "X", "Active")], schema)
    d2 = spark.createDataFrame([(dt.date(2023, 4, 2), "C1", "A", "X", "Closed")], schema)
    merge(spark, f"{scratch}/t", d2, merge_latest_customers)
    merge(spark, f"{scratch}/t", d1, merge_latest_customers)
    merge(spark, f"{scratch}/t", d2, merge_latest_customers)
    got = read_latest(spark, f"{scratch}/t").collect()
    assert [(r.status, r.first_seen.day, r.last_seen.day) for r in got] == [("Closed", 1, 2)]
    assert [tuple(r) for r in latest_customers(d1.unionByName(d2)).collect()] == [tuple(r) for r in got]


def test_row_level_joins_start_no_job_and_split_skew(spark):
    """A hot order reference is split by adaptive execution, with equal results."""
    from daybook.operators.relations import lookup_first_order

    day = dt.date(2023, 4, 1)
    items = spark.range(60_000).select(F.lit(day).alias("batch_date"), "id", F.when(F.col("id") % 10 < 9, "HOT").otherwise(F.concat(F.lit("k"), F.col("id") % 500)).alias("order_reference"))
    orders = spark.createDataFrame([(day, i, "c", k, "Delivered", 1) for i, k in enumerate(["HOT", *(f"k{n}" for n in range(0, 500, 2))])], "batch_date date, id long, customer_reference string, order_reference string, order_status string, order_timestamp long")
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in low}
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("build", "building only")
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        joined = lookup_first_order(items.repartition(8), orders)
        assert not tracker.getJobIdsForGroup("build")
        assert joined.where("order_id IS NOT NULL").count() == 54_000 + 6_000 * sum(n % 2 == 0 for n in range(9, 500, 10)) // 50
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
