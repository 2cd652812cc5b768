"""The three profiles and the error checks on the invented golden day."""

from __future__ import annotations

import datetime as dt

import pytest

from daybook.plans import errors, summaries
from daybook.plans.daily_job import backfill, deployed_results
from daybook.sinks.day_results import read_days
from daybook.sources.tables import DailyTables

from batches import DAY, LANDED, frames, golden_rows, golden_tables


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_all_orders_summary(spark):
    t = golden_tables(spark).complete()
    got = _rows(summaries.summary_all_orders(t), "customer_reference", "orders", "total_price")
    assert got == [("C1", 3, 106.0), ("C2", 2, 107.5), ("C3", 1, 0.0)]


def test_matched_summary(spark):
    t = golden_tables(spark).complete()
    got = _rows(summaries.summary_matched(t), "customer_reference", "order_reference", "total_price")
    assert got == [("C1", 2, 106.0), ("C2", 2, 215.0)]


def test_item_led_summary(spark):
    t = golden_tables(spark).complete()
    got = _rows(summaries.summary_item_led(t), "customer_reference", "order_count", "total_price")
    assert got == [("", 1, 2.0), ("C1", 2, 106.0), ("C2", 1, 7.5), ("CX", 1, 3.0), ("undefined", 1, 4.0)]


def test_deployed_errors(spark):
    t = golden_tables(spark).complete()
    got = sorted(_rows(errors.integrity_errors(t), "customer_reference", "order_reference", "message"), key=repr)
    assert got == sorted(
        [
            ("CX", "O5", "Customer reference not found in customers."),
            ("", "O6", "Customer reference not found in customers."),
            (None, "OX", "Order reference not found in orders."),
            (None, "OX", "Order reference not found in orders."),
        ],
        key=repr,
    )


def test_matched_errors(spark):
    t = golden_tables(spark).complete()
    got = sorted(_rows(errors.integrity_errors_matched(t), "customer_reference", "order_reference"), key=repr)
    assert got == sorted([("CX", "O5"), (None, "O6"), (None, "OX"), (None, "OX")], key=repr)


def test_item_led_errors(spark):
    t = golden_tables(spark).complete()
    got = sorted(_rows(errors.item_errors(t), "order_reference", "message"))
    assert got == sorted(
        [
            ("O1", "Total price should not be negative."),
            ("OX", "Total price should not be negative."),
            ("O6", "Customer reference is undefined."),
            ("OX", "Customer reference is undefined."),
            ("OX", "Customer reference is undefined."),
        ]
    )


def test_profiles_agree_on_clean_unique_data(spark):
    c, o, i = golden_rows()
    clean_c = [r for r in c if r[0] != 3]
    clean_o = [r for r in o if r[3] in ("O1", "O3")]
    clean_i = [r for r in i if r[1] in ("O1", "O3")]
    t = DailyTables.of(*frames(spark, clean_c, clean_o, clean_i)).complete()
    a = _rows(summaries.summary_all_orders(t), "customer_reference", "orders", "total_price")
    m = _rows(summaries.summary_matched(t), "customer_reference", "order_reference", "total_price")
    led = _rows(summaries.summary_item_led(t), "customer_reference", "order_count", "total_price")
    assert a == m == led


def _two_days(spark, bad_on_known: bool, bad_on_orphan: bool):
    c, o, i = golden_rows()
    day2 = dt.date(2023, 4, 16)
    c2, o2, i2 = golden_rows(day2)
    if bad_on_known:
        i2 = i2 + [(9, "O3", "thing", 1, "12abc", "items_16042023.csv", LANDED)]
    if bad_on_orphan:
        i = i + [(9, "OX", "thing", 1, "abc", "items_15042023.csv", LANDED)]
    # a third day with customers and orders but no items file
    c3, o3, _ = golden_rows(dt.date(2023, 4, 17))
    return DailyTables.of(*frames(spark, c + c2 + c3, o + o2 + o3, i + i2))


def test_bad_price_reaching_the_sum_aborts_only_its_day(spark):
    t = _two_days(spark, bad_on_known=True, bad_on_orphan=True).complete()
    got = _rows(summaries.summary_all_orders(t), "batch_date")
    assert {d for (d,) in got} == {DAY}
    outcome = {r.batch_date: (r.bad_prices, r.aborts, r.first_bad_id) for r in summaries.strict_price_outcome(
        t, spark.createDataFrame([(d,) for d in t.days], "batch_date date")).collect()}
    assert outcome == {DAY: (0, False, None), dt.date(2023, 4, 16): (1, True, 9)}


def test_backfill_statuses_and_idempotent_rerun(spark, scratch):
    t = _two_days(spark, bad_on_known=True, bad_on_orphan=False)
    first = {r.batch_date: (r.status, r.missing, r.summary_rows, r.error_rows) for r in backfill(t, scratch).collect()}
    assert first == {
        DAY: ("done", [], 3, 4),
        dt.date(2023, 4, 16): ("failed", [], 0, 0),
        dt.date(2023, 4, 17): ("incomplete", ["items"], 0, 0),
    }
    written = read_days(spark, scratch, "summary")
    before = sorted(map(tuple, written.collect()))
    second = {r.batch_date: (r.status, r.missing, r.summary_rows, r.error_rows) for r in backfill(t, scratch).collect()}
    assert second == first
    assert sorted(map(tuple, read_days(spark, scratch, "summary").collect())) == before


def test_outbox_envelopes(spark):
    import json

    results = deployed_results(golden_tables(spark).complete())
    rows = results.outbox("sqs").collect()
    assert len(rows) == 3 + 4
    for r in rows:
        env = json.loads(r.payload)
        record = json.loads(env["MessageBody"])
        key = record["customer_reference"] if record["type"] == "customer_message" else record["order_reference"]
        assert env["Id"] == ("None" if key is None else str(key)) == (r.key if r.key is not None else "None")
    with pytest.raises(ValueError):
        results.outbox("carrier-pigeon")


def test_daily_results_read_items_once(spark, scratch):
    from daybook.plans.errors import integrity_errors
    from daybook.sources.tables import DailyTables

    golden = golden_tables(spark)
    frames = []
    for e in ("customers", "orders", "items"):
        golden.entity(e).write.parquet(f"{scratch}/{e}")
        frames.append(spark.read.parquet(f"{scratch}/{e}"))
    tables = DailyTables.of(*frames).complete()
    results = deployed_results(tables)
    assert sorted(map(repr, results.errors.collect())) == sorted(map(repr, integrity_errors(tables).collect()))
    assert not any(f"{scratch}/items" in f for f in results.errors.inputFiles() + results.summary.inputFiles())
