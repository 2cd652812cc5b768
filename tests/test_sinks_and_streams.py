"""Delivery, file sinks, keyed tables and streaming jobs on small invented input."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

from pyspark.sql import Row

from daybook.plans.consumed import merge_consumed_summaries
from daybook.plans.daily_job import deployed_results
from daybook.sinks.day_results import read_days
from daybook.sinks.json_files import read_json_records, write_json_records
from daybook.sinks.publish import FolderClientFactory, RateLimit, publish_outbox, publish_partition
from daybook.streaming.arrival import read_summary, start_arrival_stream
from daybook.streaming.consumer import read_deduped, read_quarantine, read_records, start_decoder, start_dedupe

from batches import DAY, golden_rows, golden_tables


class Recorder:
    def __init__(self):
        self.calls = []

    def send(self, destination, bodies, ids):
        self.calls.append((destination, list(bodies)))

    def close(self):
        self.calls.append("closed")


def test_publish_partition_batches_of_ten():
    rows = [Row(destination="q" if n % 3 else "e", payload=str(n)) for n in range(45)]
    client = Recorder()
    assert publish_partition(iter(rows), client, batch_size=10) == {"q": 30, "e": 15}
    sends = [c for c in client.calls if c != "closed"]
    assert all(len(bodies) <= 10 for _, bodies in sends)
    assert sorted(b for _, bodies in sends for b in bodies) == sorted(str(n) for n in range(45))


def test_rate_limit_spaces_messages():
    now = [0.0]
    slept = []

    def sleep(s):
        slept.append(s)
        now[0] += s

    limit = RateLimit(10.0, clock=lambda: now[0], sleep=sleep)
    for _ in range(21):
        limit.wait(1)
    assert abs(now[0] - 2.0) < 1e-9


def test_publish_outbox_one_file_per_connection(spark, scratch):
    outbox = deployed_results(golden_tables(spark).complete()).outbox("amqp").repartition(3)
    assert publish_outbox(outbox, FolderClientFactory(f"{scratch}/sent")) == {"data_queue": 3, "data_queue_error": 4}
    sent = spark.read.json(f"{scratch}/sent").collect()
    assert sorted((r.destination, r.body) for r in sent) == sorted((r.destination, r.payload) for r in outbox.collect())
    assert {r.destination for r in sent} == {"data_queue", "data_queue_error"}
    assert len(os.listdir(f"{scratch}/sent")) <= 3


def test_json_records_round_trip_with_nulls(spark, scratch):
    results = deployed_results(golden_tables(spark).complete())
    write_json_records(results.summary, results.done_errors(), f"{scratch}/records")
    write_json_records(results.summary, results.done_errors(), f"{scratch}/records")
    back = read_json_records(spark, f"{scratch}/records")
    assert back.count() == 3 + 4
    lines = [
        json.loads(line)
        for dp, _, fs in os.walk(f"{scratch}/records")
        for f in fs
        if f.startswith("part-")
        for line in open(os.path.join(dp, f), encoding="utf-8")
    ]
    assert len(lines) == 7
    for rec in lines:
        expected = ["type", "customer_reference", "orders", "total_price"] if rec["type"] == "customer_message" else [
            "type", "customer_reference", "order_reference", "message"]
        assert list(rec) == expected
    assert any(rec["customer_reference"] is None for rec in lines)
    errors = [r for r in back.collect() if r.type == "error_message"]
    assert all(r.orders is None and r.total_price is None for r in errors)


def _write_day_csv(folder, day, only=("customers", "orders", "items")):
    from daybook.sources.tables import COLUMNS

    c, o, i = golden_rows(day)
    tag = day.strftime("%d%m%Y")
    for entity, rows in (("customers", c), ("orders", o), ("items", i)):
        if entity not in only:
            continue
        with open(os.path.join(folder, f"{entity}_{tag}.csv"), "w", encoding="utf-8") as fh:
            fh.write(",".join(COLUMNS[entity]) + "\n")
            for r in rows:
                cells = ["" if v is None else ('""' if v == "" else str(v)) for v in r[:5]]
                fh.write(",".join(cells) + "\n")


def test_arrival_stream_waits_for_complete_days(spark, scratch):
    staged, watched, out, ck = (f"{scratch}/{n}" for n in ("staged", "watched", "out", "ck"))
    for d in (staged, watched):
        os.makedirs(d)
    later = dt.date(2023, 4, 20)
    _write_day_csv(staged, DAY)
    _write_day_csv(staged, later)
    tag, tag2 = DAY.strftime("%d%m%Y"), later.strftime("%d%m%Y")

    def release(*names):
        for n in names:
            shutil.move(f"{staged}/{n}", f"{watched}/{n}")
        start_arrival_stream(spark, watched, out, ck).awaitTermination()

    release(f"customers_{tag2}.csv", f"orders_{tag2}.csv")
    assert read_summary(spark, out).count() == 0
    with open(f"{watched}/notes_{tag}.csv", "w") as fh:
        fh.write("made,up\n")
    release(f"items_{tag2}.csv")
    assert {r.batch_date for r in read_summary(spark, out).collect()} == {later}
    release(f"customers_{tag}.csv", f"orders_{tag}.csv", f"items_{tag}.csv")
    first = sorted(map(tuple, read_summary(spark, out).collect()))
    assert {r[0] for r in first} == {DAY, later}
    start_arrival_stream(spark, watched, out, ck).awaitTermination()
    assert sorted(map(tuple, read_summary(spark, out).collect())) == first


def _messages(spark):
    # made-up queue receipts: bare, enveloped, repeated and broken bodies
    record = {"type": "customer_message", "customer_reference": "C1", "orders": 3, "total_price": 106.0}
    bare = json.dumps(record)
    env = json.dumps({"Id": "C1", "MessageBody": bare})
    t0 = dt.datetime(2023, 4, 16, 2, 0, 0)
    rows = [
        ("m1", "order-results", t0, t0, 1, bare),
        ("m2", "order-results", t0, t0 + dt.timedelta(seconds=1), 1, env),
        ("m2", "order-results", t0, t0 + dt.timedelta(seconds=9), 2, env),
        ("m3", "order-results", t0, t0, 1, '{"type": "customer_mess'),
        ("m4", "order-results", t0, t0, 1, "  "),
        ("m5", "order-results", t0, t0, 1, "{}"),
    ]
    return spark.createDataFrame(rows, "message_id string, queue_name string, sent_at timestamp, received_at timestamp, receive_count int, body string")


def test_consumer_streams_decode_and_dedupe(spark, scratch):
    src = f"{scratch}/src"
    _messages(spark).write.parquet(src)
    schema = spark.read.parquet(src).schema
    for _ in range(2):
        start_decoder(spark.readStream.schema(schema).parquet(src), f"{scratch}/dec", f"{scratch}/ck1").awaitTermination()
        start_dedupe(spark.readStream.schema(schema).parquet(src), f"{scratch}/dd", f"{scratch}/ck2").awaitTermination()
    records = read_records(spark, f"{scratch}/dec").collect()
    assert sorted(r.message_id for r in records) == ["m1", "m2", "m2"]
    assert len({(r.type, r.customer_reference, r.orders, r.total_price) for r in records}) == 1
    reasons = sorted((r.message_id, r.reason) for r in read_quarantine(spark, f"{scratch}/dec").collect())
    assert reasons == [("m3", "not_json"), ("m4", "empty"), ("m5", "not_record")]
    deduped = {r.message_id: r.received_at for r in read_deduped(spark, f"{scratch}/dd").collect()}
    assert sorted(deduped) == ["m1", "m2"]
    assert deduped["m2"].second == 1


def test_consumed_summary_merge_ignores_replays(spark, scratch):
    received = _messages(spark)
    first = sorted(map(tuple, merge_consumed_summaries(spark, f"{scratch}/kt", received).collect()))
    again = sorted(map(tuple, merge_consumed_summaries(spark, f"{scratch}/kt", received).collect()))
    assert first == again
    assert [(r[0], r[5]) for r in first] == [("C1", 2)]


def test_daily_run_failures_and_idempotent_rerun(spark, scratch):
    import pytest

    from daybook.plans.daily_job import BatchFailed, run_daily_batch
    from daybook.sinks.publish import FolderClientFactory

    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _write_day_csv(landing, DAY)
    later = dt.date(2023, 4, 21)
    _write_day_csv(landing, later, only=("customers", "orders"))
    with pytest.raises(BatchFailed, match=f"items_{later.strftime('%d%m%Y')}.csv"):
        run_daily_batch(spark, landing, f"{scratch}/out", [later])
    with pytest.raises(ValueError):
        run_daily_batch(spark, landing, f"{scratch}/out", [DAY], transport="fax")
    first = sorted(map(tuple, run_daily_batch(spark, landing, f"{scratch}/out", [DAY], "sqs", FolderClientFactory(f"{scratch}/sent")).collect()))
    summary = sorted(map(tuple, read_days(spark, f"{scratch}/out", "summary").collect()))
    again = sorted(map(tuple, run_daily_batch(spark, landing, f"{scratch}/out", [DAY], "sqs", FolderClientFactory(f"{scratch}/sent")).collect()))
    assert first == again == [(DAY, "sqs", "order-results", 7)]
    assert sorted(map(tuple, read_days(spark, f"{scratch}/out", "summary").collect())) == summary
    # a bad price on an item of a known customer's order aborts the day
    with open(f"{landing}/items_{DAY.strftime('%d%m%Y')}.csv", "a", encoding="utf-8") as fh:
        fh.write('99,O1,thing,1,12abc\n')
    with pytest.raises(BatchFailed, match="item id 99"):
        run_daily_batch(spark, landing, f"{scratch}/out", [DAY])


def test_delivery_reconciliation_lists_only_differences(spark):
    from daybook.plans.consumed import delivery_reconciliation

    results = deployed_results(golden_tables(spark).complete())
    t0 = dt.datetime(2023, 4, 16, 2, 0, 0)
    # made-up receipts: C1's summary twice (one redelivery), C2's summary once, one error
    c1 = json.dumps({"type": "customer_message", "customer_reference": "C1", "orders": 3, "total_price": 106.0})
    c2 = json.dumps({"type": "customer_message", "customer_reference": "C2", "orders": 2, "total_price": 107.5})
    err = json.dumps({"type": "error_message", "customer_reference": None, "order_reference": "OX", "message": "Order reference not found in orders."})
    received = spark.createDataFrame(
        [("a", "q", t0, t0, 1, c1), ("a", "q", t0, t0, 2, c1), ("b", "q", t0, t0, 1, json.dumps({"Id": "C2", "MessageBody": c2})), ("c", "q", t0, t0, 1, err)],
        "message_id string, queue_name string, sent_at timestamp, received_at timestamp, receive_count int, body string",
    )
    got = sorted(((r.type, r.customer_reference, r.order_reference, r.sent, r.received) for r in delivery_reconciliation(
        results.summary, results.done_errors(), received).collect()), key=repr)
    assert got == sorted([
        ("customer_message", "C3", None, 1, 0),
        ("error_message", "CX", "O5", 1, 0),
        ("error_message", "", "O6", 1, 0),
        ("error_message", None, "OX", 2, 1),
    ], key=repr)
