"""Ledger, erasure, demand, prices and delivery alarms on small made-up rows and on the test tables."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from daybook import jobs
from daybook.operators.products import forecast_item_demand, item_price_outliers
from daybook.plans.erasure import rows_naming
from daybook.plans.order_ledger import update_ledger
from daybook.sources.tables import DailyTables, ddl, read_daily_tables
from daybook.streaming.alarms import read_alarms, start_alarms

DAY = dt.date(2024, 5, 6)  # a Monday
ITEM = "id bigint, batch_date date, item_name string, quantity int, total_price string"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _day(spark, number, customers, orders, items):
    """The three files of one day; the rows come without their file name."""
    frames = []
    for entity, rows in (("customers", customers), ("orders", orders), ("items", items)):
        frames.append(spark.createDataFrame(rows, ddl(entity)).withColumn("file_name", F.lit(f"{entity}_{number:02d}052024.csv")))
    return DailyTables.of(*frames).valid()


def test_ledger_takes_late_days_and_repeats(spark, scratch):
    first = _day(spark, 6, [(1, "A", "B", "c1", "Active")], [(1, "c1", "Pending", "o1", 5)], [(1, "o1", "tea", 1, "2.5"), (1, "o1", "tea", 1, "2.5")])
    second = _day(spark, 7, [(9, "A", "B", "c1", "Closed")], [(9, "c1", "Shipped", "o1", 6), (8, "c2", None, "o2", None)], [(9, "o1", "tea", 1, "x")])
    want = [
        ("o1", dt.date(2024, 5, 6), dt.date(2024, 5, 7), "c1", "Shipped", 6, "Closed", 2, 2.5, 1),
        ("o2", dt.date(2024, 5, 7), dt.date(2024, 5, 7), "c2", None, None, None, 0, 0.0, 0),
    ]
    for n, order in enumerate([(first, second), (second, first), (first, second, first, second)]):
        for tables in order:
            result = update_ledger(spark, tables, f"{scratch}/{n}")
        assert _rows(result) == want


def test_ledger_day_with_corrected_files_replaces_what_it_said(spark, scratch):
    update_ledger(spark, _day(spark, 6, [], [(1, "c1", "Pending", "o1", 5), (2, "c1", "Pending", "o2", 5)], [(1, "o1", "tea", 1, "2")]), scratch)
    result = update_ledger(spark, _day(spark, 6, [], [(1, "c1", "Pending", "o1", 5)], [(1, "o1", "tea", 1, "3")]), scratch)
    assert [(r.order_reference, r.spend) for r in result.collect()] == [("o1", 3.0)]


def test_erasure_splits_every_table_and_leaves_nothing_for_a_second_run(spark, data_dir, scratch):
    root, out = str(data_dir / "sf0.001"), f"{scratch}/erased"
    erased = jobs.erase_customers(spark, root, out=out)
    ids = {"daily_customers": "id", "daily_orders": "id", "daily_items": "id", "queue_messages": "message_id", "outbox_sends": "send_id"}
    for name, row_id in ids.items():
        before, after = spark.read.parquet(f"{root}/{name}.parquet"), spark.read.parquet(f"{out}/{name}.parquet")
        assert after.columns == before.columns
        assert after.exceptAll(before).isEmpty()
        assert _rows(before.exceptAll(after).select(F.col(row_id).cast("string"))) == _rows(erased.where(F.col("table") == name).select("row_id"))
    assert erased.count() > 0
    assert jobs.erase_customers(spark, out, out=f"{scratch}/again").isEmpty()


def test_references_are_found_between_quotes_only(spark):
    texts = ['{"a": "c-1"}', '"{\\"a\\": \\"c-1\\"}"', 'cut "c-1\\\\\\"', '"x"c-1"', "c-1", '"c-1', 'c-1"', '"c-1 "', '"cc-1"', "", None, '"C-1"']
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    refs = spark.createDataFrame([("c-1",), ("unused",)], "customer_reference string")
    assert _rows(rows_naming(rows, "text", ["n"], refs)) == [(0,), (1,), (2,), (3,)]
    assert rows_naming(rows, "text", ["n"], refs.where("false")).isEmpty()


def test_price_outliers_compare_exactly(spark):
    prices = ["1.1"] * 5 + ["1.3"] * 5 + ["12", "0.12", "11.999999999999", "0.120000000001", "1e30", "-50", "abc", None]
    rows = [(n, DAY, "tea", 1, p) for n, p in enumerate(prices)] + [(0, DAY, "tea", 1, "1.1")]
    rows += [(100 + n, DAY, name, 1, p) for n, (name, p) in enumerate([("rare", "1"), ("rare", "500"), (" ", "9"), (None, "9")])]
    found = item_price_outliers(spark.createDataFrame(rows, ITEM))
    # fifteen valid prices: four below 1.1 or at it and more, so the median is 1.3
    assert _rows(found.select("id", "price", "usual_price")) == [(11, 0.12, 1.3), (13, 0.120000000001, 1.3), (14, 1e30, 1.3)]
    even = item_price_outliers(spark.createDataFrame([r for r in rows if r[0] != 14], ITEM))
    assert _rows(even.select("id", "price", "usual_price")) == [(10, 12.0, 1.2), (11, 0.12, 1.2)]


def test_forecast_beats_repeating_last_week(spark, data_dir):
    root = str(data_dir / "sf0.01")
    items = read_daily_tables(spark, root).valid().items.dropDuplicates(["id"])
    units = F.sum(F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0))).alias("units")
    real = items.groupBy("item_name", "batch_date").agg(units)
    recorded = [r[0] for r in items.select("batch_date").distinct().collect()]
    for cutoff in (None, dt.date(2023, 4, 12), dt.date(2023, 4, 19)):
        made = jobs.forecast_item_demand(spark, root, cutoff).where(F.col("batch_date").isin(recorded))
        earlier = real.select("item_name", F.date_add("batch_date", 7).alias("batch_date"), F.col("units").alias("week_ago"))
        both = made.join(real, ["item_name", "batch_date"], "left").join(earlier, ["item_name", "batch_date"], "left").na.fill(0)
        error = lambda c: F.sqrt(F.avg(F.pow(F.col(c) - F.col("units"), F.lit(2))))
        ours, naive, lowest = both.agg(error("forecast"), error("week_ago"), F.min("forecast")).first()
        assert ours < naive and lowest >= 0


def test_forecast_ignores_later_lines_copies_and_nameless_lines(spark):
    known = [(n, DAY + dt.timedelta(n), "tea", 2, "1") for n in range(10)] + [(20, DAY, "salt", None, "1"), (21, DAY, "salt", -4, "1")]
    later = [(50, DAY + dt.timedelta(12), "tea", 900, "1"), (51, DAY + dt.timedelta(12), "new", 9, "1"), (52, DAY, " ", 9, "1"), known[0]]
    cutoff = DAY + dt.timedelta(9)
    made = _rows(forecast_item_demand(spark.createDataFrame(known, ITEM), cutoff))
    assert made == _rows(forecast_item_demand(spark.createDataFrame(known + later, ITEM), cutoff))
    assert {(name, round(units, 9)) for name, _, units in made} == {("tea", 2.0), ("salt", 0.0)} and len(made) == 14
    assert forecast_item_demand(spark.createDataFrame([], ITEM)).isEmpty()


def test_alarms_are_the_same_in_any_order_of_reading(spark, scratch):
    at = lambda s: dt.datetime(2024, 5, 6) + dt.timedelta(seconds=s)
    sends = "send_id bigint, outbox_id bigint, run_id string, queue_name string, sent_at timestamp, message_id string, payload string"
    sent = [(1, "a", 0), (2, "b", 0), (3, None, 5), (4, "d", 10), (5, "e", 900), (6, "a", 400)]
    received = [("a", 300), ("b", 301), ("b", 301), ("d", 9), ("x", 1000)]
    parts = [
        ("sends", spark.createDataFrame([(i, i, "r", "q", at(s), m, "{}") for i, m, s in sent[:3]], sends)),
        ("sends", spark.createDataFrame([(i, i, "r", "q", at(s), m, "{}") for i, m, s in sent[3:]], sends)),
        ("messages", spark.createDataFrame([(m, at(s)) for m, s in received[:2]], "message_id string, received_at timestamp")),
        ("messages", spark.createDataFrame([(m, at(s)) for m, s in received[2:]], "message_id string, received_at timestamp")),
    ]
    for order in list(itertools.permutations(range(4)))[::7]:
        root = f"{scratch}/{''.join(map(str, order))}"
        for name, frame in parts:
            frame.limit(0).write.mode("append").parquet(f"{root}/{name}")
        for n in (*order, None):  # the last start finds no new rows
            if n is not None:
                parts[n][1].write.mode("append").parquet(f"{root}/{parts[n][0]}")
            streams = [spark.readStream.schema(parts[i][1].schema).parquet(f"{root}/{parts[i][0]}") for i in (0, 2)]
            start_alarms(*streams, f"{root}/out", f"{root}/checkpoint").awaitTermination()
        assert sorted(r.send_id for r in read_alarms(spark, f"{root}/out").collect()) == [2, 3, 4, 6]


def test_alarms_forget_what_can_no_longer_matter(spark, scratch):
    at = lambda s: dt.datetime(2024, 5, 6) + dt.timedelta(seconds=s)
    schema = "send_id bigint, outbox_id bigint, run_id string, queue_name string, sent_at timestamp, message_id string"
    for n in range(3):
        spark.createDataFrame([(n, n, "r", "q", at(1000 * n), f"m{n}")], schema).write.mode("append").parquet(f"{scratch}/sends")
        spark.createDataFrame([("x", at(1000 * n + 400))], "message_id string, received_at timestamp").write.mode("append").parquet(f"{scratch}/messages")
        streams = [spark.readStream.schema(spark.read.parquet(f"{scratch}/{t}").schema).parquet(f"{scratch}/{t}") for t in ("sends", "messages")]
        start_alarms(*streams, f"{scratch}/out", f"{scratch}/checkpoint", late=500).awaitTermination()
    assert sorted(r.send_id for r in read_alarms(spark, f"{scratch}/out").collect()) == [0, 1, 2]
    newest = max(r.epoch for r in spark.read.parquet(f"{scratch}/out/open").select("epoch").collect())
    assert [spark.read.parquet(f"{scratch}/out/{t}/epoch={newest}").count() for t in ("open", "receipts")] == [1, 1]
