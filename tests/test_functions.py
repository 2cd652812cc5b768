"""Price parsing, file names and message records."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from daybook.functions.names import batch_file_name, name_date, name_entity
from daybook.functions.prices import lenient_price, price_class, strict_cents, strict_price, strict_valid
from daybook.functions.records import decode_body, envelope, error_record, to_json_keep_nulls
from daybook.sources.tables import parse_file_name

PRICES = [
    # text, strict value (None = invalid), lenient value
    ("12.5", 12.5, 12.5),
    (".5", 0.5, 0.5),
    ("1e3", 1000.0, 1000.0),
    (" 7 ", 7.0, 7.0),
    ("-4.10", -4.1, -4.1),
    ("12.", 12.0, 12.0),
    ("12abc", None, 12.0),
    ("12d", None, 12.0),
    ("1,5", None, 1.0),
    ("-3x", None, -3.0),
    ("1.2.3", None, 1.2),
    ("", None, 0.0),
    ("   ", None, 0.0),
    ("abc", None, 0.0),
    ("NaN", None, 0.0),
    ("Infinity", None, math.inf),
    ("-Infinity", None, -math.inf),
    ("--5", None, 0.0),
    ("€12", None, 0.0),
    ("1e", None, 1.0),
    (None, None, 0.0),
]


def test_strict_and_lenient_prices(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in PRICES], "t string")
    got = df.select(
        "t", strict_price("t").alias("s"), strict_valid("t").alias("v"), lenient_price("t").alias("l")
    ).collect()
    by_text = {r.t: r for r in got}
    for text, strict, lenient in PRICES:
        row = by_text[text]
        assert row.v == (strict is not None), text
        assert (row.s is None) if strict is None else row.s == pytest.approx(strict), text
        assert row.l == lenient or (math.isinf(lenient) and row.l == lenient), text


def test_strict_cents_round_half_away_from_zero(spark):
    df = spark.createDataFrame([("1.005",), ("-1.005",), ("3.457",), ("1e-3",), ("x",)], "t string")
    got = [r.c for r in df.select(strict_cents("t").alias("c")).collect()]
    assert [None if v is None else str(v) for v in got] == ["1.01", "-1.01", "3.46", "0.00", None]


def test_price_classes(spark):
    texts = ["7", "-4.10", "", " ", None, "12abc", "Infinity", "abc", "NaN"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.c for r in df.select("t", price_class("t").alias("c")).collect()}
    assert got == {
        "7": "plain",
        "-4.10": "negative",
        "": "blank",
        " ": "blank",
        None: "null",
        "12abc": "partial",
        "Infinity": "partial",
        "abc": "junk",
        "NaN": "junk",
    }


NAMES = [
    ("orders_15042023.csv", "orders", dt.date(2023, 4, 15)),
    ("customers_29022024.csv", "customers", dt.date(2024, 2, 29)),
    ("orders_31042023.csv", None, None),
    ("items_29022023.csv", None, None),
    ("items_2023-04-15.csv", None, None),
    ("Orders_15042023.CSV", None, None),
    ("archive/orders_15042023.csv", None, None),
    ("orders_15042023 (1).csv", None, None),
    ("orders_20230415.csv", None, None),
    ("payments_15042023.csv", None, None),
]


def test_batch_file_names(spark):
    df = spark.createDataFrame([(n,) for n, _, _ in NAMES], "n string")
    got = {
        r.n: (r.e, r.d, r.c)
        for r in df.select("n", name_entity("n").alias("e"), name_date("n").alias("d"))
        .withColumn("c", F.when(F.col("d").isNotNull(), batch_file_name(F.col("e"), F.col("d"))))
        .collect()
    }
    for name, entity, day in NAMES:
        assert got[name][:2] == (entity, day), name
        assert got[name][2] == (name if day else None)
        parsed = parse_file_name(name)
        assert parsed == ((entity, day) if day else None)


def test_records_keep_nulls_and_envelope_decodes(spark):
    # made-up error record for the test
    df = spark.createDataFrame([("OX",)], "ok string")
    rec = to_json_keep_nulls(error_record(F.lit(None), F.col("ok"), F.lit("Order reference not found in orders.")))
    row = df.select(rec.alias("bare"), envelope(F.col("ok"), rec).alias("env")).first()
    bare = json.loads(row.bare)
    assert list(bare) == ["type", "customer_reference", "order_reference", "message"]
    assert bare["customer_reference"] is None
    env = json.loads(row.env)
    assert env["Id"] == "OX" and json.loads(env["MessageBody"]) == bare
    bodies = spark.createDataFrame([(row.bare,), (row.env,), ("",), ("ping",), ("null",), ("{}",), ('{"type": "customer_m',)], "body string")
    decoded = [r.d for r in bodies.select(decode_body("body").alias("d")).collect()]
    assert decoded[0].decoded and decoded[1].decoded and decoded[1].enveloped
    assert (decoded[0].order_reference, decoded[0].message) == (decoded[1].order_reference, decoded[1].message)
    assert [d.reason for d in decoded[2:]] == ["empty", "not_json", "not_record", "not_record", "not_json"]


def test_envelope_key_of_null_is_none_text(spark):
    df = spark.createDataFrame([(None,)], "k string")
    env = json.loads(df.select(envelope(F.col("k"), F.lit("{}")).alias("e")).first().e)
    assert env["Id"] == "None"
