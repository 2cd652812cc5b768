"""Message records and their JSON text.

Two record kinds leave a daily run:

* customer message: ``type, customer_reference, orders, total_price``
* error message: ``type, customer_reference, order_reference, message``

Both serialise to one JSON object with null fields written as ``null``.  The
queue sender wraps a record in an envelope ``{"Id": key, "MessageBody":
"<record JSON as a string>"}`` where the key is the customer reference of a
customer message and the order reference of an error, as text (``None`` when
null, as Python's ``str`` prints it).

Consumers receive either form; :func:`decode_body` turns a received body into
the record's fields, with a reason when it is not a readable record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CUSTOMER_MESSAGE = "customer_message"
ERROR_MESSAGE = "error_message"

# Error texts of the four reference and price checks.
UNKNOWN_CUSTOMER = "Customer reference not found in customers."
UNKNOWN_ORDER = "Order reference not found in orders."
UNDEFINED_CUSTOMER = "Customer reference is undefined."
NEGATIVE_PRICE = "Total price should not be negative."

JSON_OPTIONS = {"ignoreNullFields": "false"}

# Field order of the two record kinds.
CUSTOMER_FIELDS = ("type", "customer_reference", "orders", "total_price")
ERROR_FIELDS = ("type", "customer_reference", "order_reference", "message")


def to_json_keep_nulls(struct: Column) -> Column:
    """One JSON object per row, null fields kept."""
    return F.to_json(struct, JSON_OPTIONS)


def customer_record(customer_reference: Column, orders: Column, total_price: Column) -> Column:
    return F.struct(
        F.lit(CUSTOMER_MESSAGE).alias("type"),
        customer_reference.cast("string").alias("customer_reference"),
        orders.cast("bigint").alias("orders"),
        total_price.alias("total_price"),
    )


def error_record(customer_reference: Column, order_reference: Column, message: Column) -> Column:
    return F.struct(
        F.lit(ERROR_MESSAGE).alias("type"),
        customer_reference.cast("string").alias("customer_reference"),
        order_reference.cast("string").alias("order_reference"),
        message.alias("message"),
    )


def envelope_key(key: Column) -> Column:
    """Envelope Id: the key as text, ``None`` when null."""
    return F.coalesce(key.cast("string"), F.lit("None"))


def envelope(key: Column, record_json: Column) -> Column:
    """The queue envelope around a record's JSON text."""
    return F.to_json(
        F.struct(envelope_key(key).alias("Id"), record_json.alias("MessageBody")), JSON_OPTIONS
    )


def _is_record(v: Column) -> Column:
    kind = F.try_variant_get(v, "$.type", "string")
    return F.coalesce(kind.isin(CUSTOMER_MESSAGE, ERROR_MESSAGE), F.lit(False))


def _whole_json(text: Column) -> Column:
    """The text as one JSON value, null if anything else follows it.

    The parser stops after the first value, so the text is read once as an
    array's only element and once as an object's only field: what follows it
    breaks one of the two.
    """
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    entry = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = entry.isNotNull() & F.try_variant_get(element, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(element, "$[0]", "variant"))


def decode_body(body: Column | str) -> Column:
    """Decode a received body into a struct of the record's fields.

    Fields: ``decoded`` (boolean), ``reason`` (``empty``, ``not_json`` or
    ``not_record`` when not decoded), ``enveloped``, ``type``,
    ``customer_reference``, ``order_reference``, ``orders`` (the record's
    ``orders``, else ``order_count``), ``total_price`` and ``message``.
    A body decodes when it is a JSON object whose string field MessageBody
    parses to a record, or is itself a record; a record is a JSON object whose
    type is customer_message or error_message.
    """
    body = F.col(body) if isinstance(body, str) else body
    outer = _whole_json(body)
    wrapped = F.try_variant_get(outer, "$.MessageBody", "variant")
    inner = _whole_json(F.when(F.schema_of_variant(wrapped) == "STRING", F.try_variant_get(wrapped, "$", "string")))
    inner_ok = _is_record(inner)
    outer_ok = _is_record(outer)
    rec = F.when(inner_ok, inner).when(outer_ok, outer)

    def field(path: str, kind: str) -> Column:
        return F.try_variant_get(rec, path, kind)

    decoded = inner_ok | outer_ok
    reason = (
        F.when(decoded, F.lit(None).cast("string"))
        .when(F.coalesce(body, F.lit("")).rlike("^\\s*$"), F.lit("empty"))
        .when(outer.isNull(), F.lit("not_json"))
        .otherwise(F.lit("not_record"))
    )
    return F.struct(
        decoded.alias("decoded"),
        reason.alias("reason"),
        inner_ok.alias("enveloped"),
        field("$.type", "string").alias("type"),
        field("$.customer_reference", "string").alias("customer_reference"),
        field("$.order_reference", "string").alias("order_reference"),
        F.coalesce(field("$.orders", "bigint"), field("$.order_count", "bigint")).alias("orders"),
        field("$.total_price", "double").alias("total_price"),
        field("$.message", "string").alias("message"),
    )


RECORD_COLUMNS = ("type", "customer_reference", "order_reference", "orders", "total_price", "message")
