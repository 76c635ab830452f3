"""Schemas and fixed vocabularies of the online-shop event model.

An event is a fixed envelope (id, type, time text) with a payload that is the
union of the fields of all event types.  The same ``StructType`` drives JSON
parsing, the raw table DDL and the staged (silver) table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven event types; each is also the name of the topic it is sent to.
EVENT_TYPES = (
    "item_liked",
    "item_ordered",
    "item_clicked",
    "item_rated",
    "item_viewed",
    "item_reported",
    "item_saved",
)

# Product categories the producer draws from, in producer order.
CATEGORIES = ("electronics", "clothing", "books", "toys", "food", "sports")

# Reasons a report event may carry, in producer order.
REPORT_REASONS = ("spam", "inappropriate", "counterfeit", "defective", "misleading", "prohibited")

# Topics are subscribed by a regular expression that must match the whole name.
SUBSCRIBE_PATTERN = "item_.*"

# Validation rules in the order they are checked; the first failing one names a reject.
REJECT_REASONS = (
    "missing_id",
    "unknown_type",
    "topic_mismatch",
    "bad_timestamp",
    "missing_field",
    "bad_quantity",
    "bad_rating",
    "bad_reason",
)

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.FloatType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)

PAYLOAD_FIELDS = tuple(f.name for f in PAYLOAD_SCHEMA.fields)

# The wire format of one event message (UTF-8 JSON), every field nullable.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("payload", PAYLOAD_SCHEMA),
    ]
)

# Records as a topic source (e.g. Spark's Kafka source) delivers them.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The landed raw table: the event envelope plus the two partition columns.
RAW_SCHEMA = T.StructType(
    list(EVENT_SCHEMA.fields)
    + [T.StructField("topic", T.StringType()), T.StructField("date", T.DateType())]
)
RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)
RAW_PARTITION_COLUMNS = ("topic", "date")

# The staged table: typed, validated, one row per event id, partitioned by date.
SILVER_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("item_id", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DecimalType(12, 2)),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)

# Money: unit prices carry two decimals; sums are widened so that they cannot overflow.
PRICE_TYPE = "decimal(12,2)"
MONEY_SUM_TYPE = "decimal(22,2)"


def ddl_columns(schema: T.StructType) -> str:
    """Render a schema as the column list of a CREATE TABLE statement."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
