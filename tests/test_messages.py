"""Message payloads parse back to the rows they were built from."""

from __future__ import annotations

import json
from collections import Counter

from daybook import jobs


def test_customer_messages_match_the_summary(spark, data_dir):
    root = str(data_dir / "sf0.001")
    msgs = jobs.customer_messages(spark, root).collect()
    summary = jobs.summary_all_orders(spark, root).collect()
    assert len(msgs) == len(summary)
    for m in msgs:
        p = json.loads(m.payload)
        assert list(p) == ["type", "customer_reference", "orders", "total_price"]
        assert (p["type"], p["customer_reference"], p["orders"]) == ("customer_message", m.customer_reference, m.orders)
        assert abs(p["total_price"] - m.total_price) <= 1e-9 * max(1.0, abs(m.total_price))
    assert Counter((m.batch_date, m.customer_reference) for m in msgs) == Counter((s.batch_date, s.customer_reference) for s in summary)


def test_error_payloads_keep_null_fields(spark, data_dir):
    root = str(data_dir / "sf0.001")
    payloads = [json.loads(r.payload) for r in jobs.message_json(spark, root).collect()]
    errors = jobs.integrity_errors(spark, root).collect()
    assert Counter((p["customer_reference"], p["order_reference"], p["message"]) for p in payloads) == Counter(
        (e.customer_reference, e.order_reference, e.message) for e in errors
    )
    assert all(list(p) == ["type", "customer_reference", "order_reference", "message"] for p in payloads)


def test_outbox_covers_done_days_with_envelopes(spark, data_dir):
    root = str(data_dir / "sf0.001")
    outbox = jobs.route_messages(spark, root).collect()
    receipt = {(r.batch_date, r.kind): r.messages for r in jobs.outbox_receipt(spark, root).collect()}
    assert Counter((r.batch_date, r.kind) for r in outbox) == Counter(receipt)
    assert {r.transport for r in outbox} == {"sqs"} and len({r.destination for r in outbox}) == 1
    for r in outbox:
        env = json.loads(r.payload)
        record = json.loads(env["MessageBody"])
        assert env["Id"] == ("None" if r.key is None else r.key)
        assert record["type"] == ("customer_message" if r.kind == "customer" else "error_message")


def test_envelopes_of_bare_bodies_round_trip(spark, data_dir):
    root = str(data_dir / "sf0.001")
    rows = jobs.sqs_envelope(spark, root).collect()
    received = {(r.message_id, r.receive_count): r.body for r in spark.read.parquet(f"{root}/queue_messages.parquet").collect()}
    assert rows
    for r in rows:
        env = json.loads(r.envelope)
        body = json.loads(received[(r.message_id, r.receive_count)])
        assert json.loads(env["MessageBody"]) == body
        key = body["customer_reference"] if body["type"] == "customer_message" else body["order_reference"]
        assert env["Id"] == ("None" if key is None else str(key))


def test_published_bodies_equal_the_outbox(spark, data_dir):
    root = str(data_dir / "sf0.001")
    outbox = Counter((r.destination, r.payload) for r in jobs.route_messages(spark, root).collect())
    sent = Counter((r.destination, r.body) for r in jobs.publish_sqs(spark, root).collect())
    assert sent == outbox
    bare = jobs.publish_amqp(spark, root).collect()
    assert {r.destination for r in bare} <= {"data_queue", "data_queue_error"}
    assert len(bare) == sum(outbox.values())
