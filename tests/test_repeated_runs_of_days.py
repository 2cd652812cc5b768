"""Runs that fail halfway, are repeated, or meet files uploaded again.

Batches, messages and failures are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from batches import DAY, frames, golden_rows, golden_tables
from daybook import jobs
from daybook.plans import summaries
from daybook.plans.daily_job import run_daily_batch
from daybook.plans.profile_runs import matched_results, run_profile, send_rest
from daybook.plans.stored_summaries import read_summaries, refresh
from daybook.sinks.day_results import DayRun, newest_commits, read_days
from daybook.sinks.json_files import read_json_records, write_json_records
from daybook.sinks.publish import FolderClient, publish_outbox, read_accepted, read_delivered
from daybook.sources.day_index import DayIndex
from daybook.streaming.arrival import read_errors, read_summary, start_notification_stream
from daybook.streaming.consumer import read_deduped, read_newest_epoch, start_dedupe, start_error_counts
from test_sinks_and_streams import _write_day_csv

NEXT = DAY + dt.timedelta(days=1)


def clients(folder, batches=-1):
    """Clients that write to a folder and lose their connection after ``batches`` batches."""

    class BreakingClient(FolderClient):
        left = batches

        def send(self, destination, bodies, ids):
            if not self.left:
                raise ConnectionError("connection lost")
            self.left -= 1
            super().send(destination, bodies, ids)

    return lambda partition_id, attempt: BreakingClient(folder, partition_id, attempt)


# --- delivery ---------------------------------------------------------------


@pytest.mark.parametrize("connections", [1, 3])
def test_repeated_delivery_sends_only_what_is_missing(spark, scratch, connections):
    outbox = spark.range(100).selectExpr("'q' destination", "concat('body ', id) payload", "concat('m', id) message_id").repartition(2)
    send = lambda to: publish_outbox(outbox, to, 10, connections_per_task=connections, log=f"{scratch}/accepted")
    with pytest.raises(Exception, match="connection lost"):
        send(clients(f"{scratch}/sent", 1))
    accepted = read_accepted(spark, f"{scratch}/accepted").count()
    assert 0 < accepted < 100
    assert send(clients(f"{scratch}/sent")) == {"q": 100 - accepted}
    assert send(clients(f"{scratch}/sent")) == {}
    assert Counter(r.message_id for r in read_delivered(spark, f"{scratch}/sent").collect()) == Counter(f"m{i}" for i in range(100))


def test_daily_run_is_finished_by_repeating_it(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    _write_day_csv(f"{scratch}/landing", DAY)
    run = lambda to: [tuple(r) for r in run_daily_batch(spark, f"{scratch}/landing", f"{scratch}/out", [DAY], "amqp", to).collect()]
    with pytest.raises(Exception, match="connection lost"):
        run(clients(f"{scratch}/sent", 0))
    assert run(None) == []  # nothing was accepted
    computed = newest_commits(spark, f"{scratch}/out")
    want = [(DAY, "amqp", "data_queue", 3), (DAY, "amqp", "data_queue_error", 4)]
    assert sorted(run(clients(f"{scratch}/sent"))) == sorted(run(clients(f"{scratch}/sent"))) == want
    assert read_delivered(spark, f"{scratch}/sent").count() == 7
    assert newest_commits(spark, f"{scratch}/out") == computed


def test_rest_of_a_profile_run(spark, scratch):
    with pytest.raises(Exception, match="connection lost"):
        run_profile(matched_results(golden_tables(spark)), scratch, clients(f"{scratch}/sent", 0), "q", "q")
    assert send_rest(spark, scratch, clients(f"{scratch}/sent"), "q", "q") == {"q": 6}


def test_resending_after_complete_delivery_returns_nothing(spark, scratch):
    sends = [(1, 1, "run-20230416", "q", dt.datetime(2023, 4, 16), "m1", "{}")]
    spark.createDataFrame(sends, "send_id long, outbox_id long, run_id string, queue_name string, sent_at timestamp, message_id string, payload string").write.parquet(f"{scratch}/outbox_sends.parquet")
    spark.createDataFrame([("m1", "{}")], "message_id string, body string").write.parquet(f"{scratch}/queue_messages.parquet")
    assert jobs.resend_undelivered_messages(spark, scratch).collect() == []


# --- results of a day -------------------------------------------------------


def test_readers_see_a_day_as_one_run_left_it(spark, scratch):
    def run(text, days, fails=False):
        run = DayRun(spark, scratch)
        for name in ("summary", "errors"):
            run.write(name, spark.createDataFrame([(d, text) for d in days if text], "batch_date date, text string"))
            if fails:
                raise OSError("disk gone")
        run.commit(dict.fromkeys(days))

    seen = lambda: [sorted(map(tuple, read_days(spark, scratch, name).select("batch_date", "text").collect())) for name in ("summary", "errors")]
    run("old", [DAY, NEXT])
    with pytest.raises(OSError):
        run("new", [DAY], fails=True)
    assert seen() == [[(DAY, "old"), (NEXT, "old")]] * 2
    run("new", [DAY])
    assert seen() == [[(DAY, "new"), (NEXT, "old")]] * 2
    run("", [NEXT])
    assert seen() == [[(DAY, "new")]] * 2
    assert read_days(spark, scratch, "summary", [NEXT]).count() == 0
    with pytest.raises(ValueError, match="no results"):
        read_days(spark, scratch, "other")


def test_json_day_without_records_is_emptied(spark, scratch):
    summary = spark.createDataFrame([(DAY, "C1", 1, 2.0), (NEXT, "C1", 1, 2.0)], "batch_date date, customer_reference string, orders long, total_price double")
    errors = spark.createDataFrame([], "batch_date date, customer_reference string, order_reference string, message string")
    write_json_records(summary, errors, f"{scratch}/records", [DAY, NEXT])
    write_json_records(summary.limit(0), errors, f"{scratch}/records", [DAY])
    assert [r.batch_date for r in read_json_records(spark, f"{scratch}/records").collect()] == [NEXT]


# --- stored summaries -------------------------------------------------------


def _land(spark, root, day, part, rows=None):
    """Add one data file per table with the lines of a day."""
    for name, df in zip(("customers", "orders", "items"), frames(spark, *(rows or golden_rows(day))), strict=True):
        df.coalesce(1).write.mode("append").parquet(f"{root}/daily_{name}.parquet/{part}")


def test_only_new_and_changed_days_are_computed(spark, scratch):
    index = DayIndex(spark, f"{scratch}/tables", f"{scratch}/index")
    _land(spark, index.root, DAY, "a")
    assert refresh(index, f"{scratch}/store") == [DAY]
    assert refresh(index, f"{scratch}/store") == []
    for folder in ("customers", "orders", "items"):  # the first day's data can't be read any more
        for name in os.listdir(path := f"{index.root}/daily_{folder}.parquet/a"):
            if name.endswith(".parquet"):
                stat = os.stat(f"{path}/{name}")
                with open(f"{path}/{name}", "r+b") as file:
                    file.write(b"\0" * stat.st_size)
                os.utime(f"{path}/{name}", ns=(stat.st_atime_ns, stat.st_mtime_ns))
    _land(spark, index.root, NEXT, "b")
    assert refresh(index, f"{scratch}/store") == [NEXT]
    stored = read_summaries(spark, f"{scratch}/store").collect()
    for profile, (summary, count) in {"all_orders": (summaries.summary_all_orders, "orders"), "item_led": (summaries.summary_item_led, "order_count")}.items():
        for day in (DAY, NEXT):
            want = summary(golden_tables(spark).complete()).select("customer_reference", count, "total_price").collect()
            got = [(r.customer_reference, r.orders, r.total_price) for r in stored if (r.profile, r.batch_date) == (profile, day)]
            assert sorted(got) == sorted(map(tuple, want))
    customers, orders, items = golden_rows(NEXT)
    _land(spark, index.root, NEXT, "c", (customers[:1], orders[:1], [(9, "O1", "thing", 1, "1000", *items[0][5:])]))
    assert refresh(index, f"{scratch}/store") == [NEXT]
    assert read_summaries(spark, f"{scratch}/store", [NEXT]).where("profile = 'all_orders' AND total_price > 1000").count() == 1


# --- streams ----------------------------------------------------------------


def test_corrected_upload_replaces_its_day(spark, scratch):
    landing, out, schema = f"{scratch}/landing", f"{scratch}/out", "object_key string, event_name string, sequencer string"
    os.makedirs(landing)
    os.makedirs(f"{scratch}/events")
    items = f"items_{DAY:%d%m%Y}.csv"

    def notify(*events):
        spark.createDataFrame(events, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/events")
        start_notification_stream(spark.readStream.schema(schema).parquet(f"{scratch}/events"), landing, out, f"{scratch}/ck").awaitTermination()
        return {r.customer_reference: r.total_price for r in read_summary(spark, out).collect()}

    _write_day_csv(landing, DAY)
    put, first = "ObjectCreated:Put", [f"{e}_{DAY:%d%m%Y}.csv" for e in ("customers", "orders")]
    assert notify(*[(name, put, "0A") for name in first], ("items.csv", put, "0A"), (items, "ObjectRemoved:Delete", "0A")) == {}
    assert notify((items, put, "0B"))["C1"] == 106.0
    ran = newest_commits(spark, out)
    with open(f"{landing}/{items}", "a", encoding="utf-8") as file:
        file.write("99,O1,thing,1,1000\n")
    assert notify((items, put, "0B"), (items, put, "0A5"))["C1"] == 106.0  # delivered again, and an older one
    assert newest_commits(spark, out) == ran
    assert notify((items, put, "0B01"))["C1"] == 1106.0
    assert read_errors(spark, out).count() == 4


def test_stream_state_covers_only_what_a_queue_retains(spark, scratch):
    # made-up error messages, each received twice within an hour, over 60 days
    schema = "message_id string, queue_name string, sent_at timestamp, received_at timestamp, receive_count int, body string"
    held = {}
    for day in range(0, 60, 15):
        at = dt.datetime(2023, 1, 1) + dt.timedelta(days=day)
        rows = [(f"{day}-{i}", "q", at, at + dt.timedelta(minutes=n), n, '{"type":"error_message","message":"m"}') for i in range(20) for n in (1, 2)]
        for n in (0, 1):  # the second receipts come in a run of their own
            spark.createDataFrame(rows[n::2], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/messages")
            for name, start in (("firsts", start_dedupe), ("counts", start_error_counts)):
                query = start(spark.readStream.schema(schema).parquet(f"{scratch}/messages"), f"{scratch}/{name}", f"{scratch}/ck-{name}")
                query.awaitTermination()
                held[name] = max(o["numRowsTotal"] for o in query.lastProgress["stateOperators"])
    assert all(n <= 40 for n in held.values()), held
    assert [tuple(r)[:2] for r in read_newest_epoch(spark, f"{scratch}/counts").collect()] == [("m", 80)]
    firsts = read_deduped(spark, f"{scratch}/firsts").collect()
    assert len(firsts) == 80 and all(r.received_at.minute == 1 for r in firsts)
