"""Inputs that change in place, corrected reruns, strict decoding and refused connections."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daybook.functions.records import decode_body
from daybook.sinks.day_results import write_day_partitions
from daybook.sinks.publish import _deliver_threaded
from daybook.sources.tables import read_daily_tables, read_table_stream

FILES = {"customers": "id long, file_name string", "orders": "id long, file_name string", "items": "id long, file_name string"}


def _write(spark, root, *days):
    for entity, schema in FILES.items():
        rows = [(i, f"{entity}_{d:%d%m%Y}.csv") for i, d in enumerate(days)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/daily_{entity}.parquet")


def test_rewritten_table_shows_its_new_day(spark, scratch):
    first, second = dt.date(2023, 4, 3), dt.date(2023, 4, 4)
    _write(spark, scratch, first)
    assert read_daily_tables(spark, scratch).complete_days() == [first]
    _write(spark, scratch, first, second)
    tables = read_daily_tables(spark, scratch)
    assert tables.complete_days() == [first, second]
    assert tables.restrict([second]).complete_days() == [second]


def test_day_without_rows_is_replaced(spark, scratch):
    first, second = dt.date(2023, 4, 3), dt.date(2023, 4, 4)
    schema = "batch_date date, message string"
    write_day_partitions(spark.createDataFrame([(first, "a"), (second, "b")], schema), f"{scratch}/errors", [first, second])
    write_day_partitions(spark.createDataFrame([], schema), f"{scratch}/errors", [second])
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/errors").select("batch_date", "message").collect()] == [(first, "a")]


@pytest.mark.parametrize("parts", [0, 1, 3])
def test_stream_reads_a_file_and_a_folder_of_files(spark, scratch, parts):
    if parts:
        spark.range(30).repartition(parts).write.parquet(f"{scratch}/t.parquet")
    else:
        pq.write_table(pa.table({"id": list(range(30))}), f"{scratch}/t.parquet")
    query = read_table_stream(spark, scratch, "t").writeStream.format("memory").queryName(f"t{parts}").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table(f"t{parts}").count() == 30


@pytest.mark.parametrize(
    ("body", "reason"),
    [
        ('{"type":"error_message","message":"m"}', None),
        (' {"Id":"1","MessageBody":"{\\"type\\":\\"error_message\\"}"} ', None),
        ('{"type":"error_message"} x', "not_json"),
        ('{"type":"error_message"}}', "not_json"),
        ('{"type":"error_message"}]', "not_json"),
        ('{"type":"error_message"},{"a":1}', "not_json"),
        ('{"type":"error_message"},"a":1', "not_json"),
        ('{"MessageBody":{"type":"error_message"}}', "not_record"),
        ("null", "not_record"),
        (" ", "empty"),
        (None, "empty"),
    ],
)
def test_only_whole_records_decode(spark, body, reason):
    got = spark.createDataFrame([(body,)], "body string").select(decode_body("body").alias("d")).first().d
    assert (got.decoded, got.reason) == (reason is None, reason)


@pytest.mark.parametrize("rows", [10, 5000])
def test_refused_connection_fails_the_task(rows):
    def refuse(index):
        raise ConnectionRefusedError(index)

    with pytest.raises(ConnectionRefusedError):
        _deliver_threaded(iter([None] * rows), refuse, 2, 10, None)


def _summaries(spark, *rows):
    """Received queue messages with invented customer records."""
    body = '{{"type":"customer_message","customer_reference":"{}","orders":{},"total_price":1.0}}'
    at = dt.datetime(2023, 4, 3)
    data = [(m, "q", at + dt.timedelta(hours=n), at + dt.timedelta(hours=n), 1, body.format(c, n)) for m, c, n in rows]
    return spark.createDataFrame(data, "message_id string, queue_name string, sent_at timestamp, received_at timestamp, receive_count int, body string")


def test_consumed_messages_survive_a_failure_between_writes(spark, scratch, monkeypatch):
    from daybook.plans import consumed

    messages, merge = _summaries(spark, ("m1", "a", 1), ("m2", "a", 2)), consumed.merge

    def fails(spark, root, *rest):
        if root.endswith("customers"):
            raise OSError("disk gone")
        return merge(spark, root, *rest)

    monkeypatch.setattr(consumed, "merge", fails)
    with pytest.raises(OSError):
        consumed.merge_consumed_summaries(spark, scratch, messages)
    monkeypatch.setattr(consumed, "merge", merge)
    for _ in range(2):
        got = consumed.merge_consumed_summaries(spark, scratch, messages)
        assert [(r.customer_reference, r.orders, r.messages) for r in got.collect()] == [("a", 2, 2)]


def test_merging_nothing_gives_an_empty_table(spark, scratch):
    from daybook.plans.consumed import merge_consumed_summaries

    assert merge_consumed_summaries(spark, scratch, _summaries(spark)).collect() == []
