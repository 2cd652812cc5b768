"""Deliveries report what was accepted; runs of the matched and item-led profiles.

The queue clients here are small stand-ins, and all messages are made up.
"""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from batches import DAY, frames, golden_rows, golden_tables
from daybook.jobs import quarantine_invalid_rows
from daybook.plans.daily_job import backfill, rerun_reuploaded
from daybook.plans.profile_runs import item_led_results, matched_results, read_outbox, received_records, run_profile
from daybook.sinks.day_results import read_days
from daybook.sinks.publish import Connections, DeliveryFailed, FolderClientFactory, SqsClient, publish_outbox, read_delivered
from daybook.sources.tables import DailyTables


class FlakySqs:
    """Rejects the first message of each batch ``times`` times."""

    def __init__(self, times):
        self.times, self.accepted = times, []

    def send_message_batch(self, QueueUrl, Entries):
        bad = Entries[:1] if self.times > 0 else []
        self.times -= 1
        self.accepted += [e["MessageBody"] for e in Entries if e not in bad]
        return {"Failed": [{"Id": e["Id"], "Code": "busy"} for e in bad]}


def test_rejected_entries_are_sent_again():
    sqs = FlakySqs(2)
    SqsClient({"q": "url"}, sqs=sqs).send("q", [str(n) for n in range(12)], [None] * 12)
    assert sorted(map(int, sqs.accepted)) == list(range(12))


def test_entries_rejected_for_good_fail_the_send():
    with pytest.raises(DeliveryFailed):
        SqsClient({"q": "url"}, sqs=FlakySqs(99)).send("q", ["a"], [None])


def test_undeclared_queue_fails_the_delivery(spark, scratch):
    outbox = spark.createDataFrame([("a", "x"), ("b", "y")], "destination string, payload string")
    with pytest.raises(Exception, match="no queue 'b'"):
        publish_outbox(outbox, FolderClientFactory(f"{scratch}/sent"), queues=("a",))


def _run(spark, results, folder, *queues):
    sent = run_profile(results, folder, FolderClientFactory(f"{folder}/sent"), *queues)
    rows = received_records(read_delivered(spark, f"{folder}/sent"), read_outbox(spark, folder)).collect()
    customers = sorted((r.position, r.destination, r.customer_reference, r.order_count, r.total_price) for r in rows if r.position)
    errors = sorted((r.destination, r.customer_reference or "", r.order_reference or "", r.message.split()[0]) for r in rows if not r.position)
    return sent, customers, errors


def test_matched_run(spark, scratch):
    sent, customers, errors = _run(spark, matched_results(golden_tables(spark)), scratch, "q", "q")
    assert customers == [(1, "q", "C1", 2, 106.0), (2, "q", "C2", 2, 215.0)]
    assert errors == [("q", "", "O6", "Customer"), ("q", "", "OX", "Order"), ("q", "", "OX", "Order"), ("q", "CX", "O5", "Customer")]
    assert sent == {"q": 6}


def test_item_led_run(spark, scratch):
    sent, customers, errors = _run(spark, item_led_results(golden_tables(spark)), scratch, "c", "e")
    assert customers == [(1, "c", "C1", 2, 106.0), (2, "c", "C2", 1, 7.5), (3, "c", "CX", 1, 3.0), (4, "c", "", 1, 2.0), (5, "c", "undefined", 1, 4.0)]
    assert errors == [("e", "", "O1", "Total"), ("e", "", "O6", "Customer"), ("e", "", "OX", "Customer"), ("e", "", "OX", "Customer"), ("e", "", "OX", "Total")]
    assert sent == {"c": 5, "e": 5}


def test_matched_run_leaves_out_a_day_with_a_bad_price(spark, scratch):
    good, bad = golden_rows(), golden_rows(DAY + dt.timedelta(days=1))
    bad[2][0] = (*bad[2][0][:4], "ten", *bad[2][0][5:])
    results = matched_results(DailyTables.of(*frames(spark, *(a + b for a, b in zip(good, bad, strict=True)))))
    assert (results.days, results.failed) == ((DAY,), (DAY + dt.timedelta(days=1),))
    assert _run(spark, results, scratch, "q", "q")[0] == {"q": 6}


def test_runs_of_empty_tables(spark, scratch):
    tables = DailyTables.of(*frames(spark, [], [], []))
    assert _run(spark, matched_results(tables), f"{scratch}/m", "q", "q") == ({}, [], [])
    assert _run(spark, item_led_results(tables), f"{scratch}/i", "c", "e") == ({}, [], [])


def test_reuploaded_day_replaces_its_results(spark, scratch):
    customers, orders, items = golden_rows()
    backfill(DailyTables.of(*frames(spark, customers[3:], orders, items[:6])), scratch)
    at = dt.datetime(2023, 4, 16)
    uploads = [("intake", f"e{n}", "ObjectCreated:Put", at + dt.timedelta(hours=n), f"customers_{DAY:%d%m%Y}.csv", f"{n:02d}", 10) for n in (1, 2)]
    events = spark.createDataFrame(uploads, "bucket string, event_id string, event_name string, event_time timestamp, object_key string, sequencer string, size_bytes long")
    [row] = rerun_reuploaded(golden_tables(spark), events, scratch).collect()
    assert (row.status, row.summary_rows_before, row.summary_rows, row.error_rows_before, row.error_rows) == ("done", 1, 3, 7, 4)
    assert read_days(spark, scratch, "summary").count() == 3


def test_validation_writes_every_row_once(spark, scratch):
    customers, orders, items = golden_rows()
    items += [items[0], items[0], (9, "O1", "thing", 1, "ten", *items[0][5:]), (10, " ", "thing", 1, "1", *items[0][5:])]
    for name, df in zip(("customers", "orders", "items"), frames(spark, customers, orders, items), strict=True):
        df.write.parquet(f"{scratch}/daily_{name}.parquet")
    aside = quarantine_invalid_rows(spark, scratch, f"{scratch}/out")
    assert sorted((r.table[6:], r.id, r.reason) for r in aside.collect()) == [
        ("items", 1, "repeated_line"), ("items", 1, "repeated_line"), ("items", 9, "bad_price"), ("items", 10, "blank_key"), ("orders", 6, "blank_key"),
    ]
    assert [spark.read.parquet(f"{scratch}/out/daily_{e}.parquet").count() for e in ("customers", "orders", "items")] == [5, 7, 8]


def test_rate_limited_outbox_in_one_partition_is_shared_by_all_tasks(spark, scratch):
    rows = [("a", f"body {i}", str(i)) for i in range(4000)]
    outbox = spark.createDataFrame(rows, "destination string, payload string, message_id string").coalesce(1)
    sent = publish_outbox(outbox, FolderClientFactory(f"{scratch}/sent"), 10, 10.0, 256, log=f"{scratch}/accepted")
    got = read_delivered(spark, f"{scratch}/sent").select("body", "message_id", F.col("_metadata.file_name").alias("file")).collect()
    assert sent == {"a": 4000} and sorted((r.body, r.message_id) for r in got) == sorted(r[1:] for r in rows)
    assert len({int(r.file.split("-")[1]) // 256 for r in got}) == spark.sparkContext.defaultParallelism


def test_another_connection_opens_only_when_all_have_to_wait():
    opened, sent = [], []

    class Recorder:
        def __init__(self, number):
            self.number = number
            opened.append(number)

        def send(self, destination, bodies, ids):
            sent.append((self.number, time.monotonic()))

        def close(self):
            opened.remove(self.number)

    client = Connections(Recorder, range(3), 20.0)
    for _ in range(9):
        client.send("a", ["body"], ["id"])
    assert opened == [0, 1, 2] and [n for n, _ in sent] == [0, 1, 2] * 3
    for k in range(3):
        times = [t for n, t in sent if n == k]
        assert all(b - a > 0.045 for a, b in zip(times, times[1:]))
    client.close()
    assert not opened
    quiet = Connections(Recorder, range(3), None)
    for _ in range(5):
        quiet.send("a", ["body"], ["id"])
    assert opened == [0]
