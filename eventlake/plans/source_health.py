"""Reports over the topic record log: subscription, decoding, parsing, lateness, load.

Each job reads the retained records of the log as a bounded DataFrame and
takes every (topic, partition, offset) once, as the ingest stream would.  The
topic filter is a whole-name regular expression with a literal-prefix test in
front of it that the Parquet scan can use to skip row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.messages import decode_value, message_fault, parse_event
from eventlake.functions.timestamps import event_instant, text_date, utc_date, utc_floor, whole_seconds
from eventlake.runtime import broadcast_if_small, read_table
from eventlake.schema import PAYLOAD_FIELDS, SUBSCRIBE_PATTERN
from eventlake.sources.topics import (
    RECORD_KEY,
    distinct_records,
    start_from_offsets,
    subscribe_topic_pattern,
    topic_matches,
)

RECORDS_TABLE = "topic_records"


def load_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The retained topic records."""
    return read_table(spark, tables_dir, RECORDS_TABLE)


def subscribed_records(spark: SparkSession, tables_dir: str, pattern: str = SUBSCRIBE_PATTERN) -> DataFrame:
    """Records of subscribed topics, each (topic, partition, offset) once."""
    return distinct_records(subscribe_topic_pattern(load_records(spark, tables_dir), pattern))


def subscribed_positions(spark: SparkSession, tables_dir: str, *columns: Column) -> DataFrame:
    """Subscribed (topic, partition, offset) positions, once each, carrying only ``columns``.

    Copies at one position are identical, so the columns are derived before the
    deduplication and the shuffle moves only what the report needs, not the
    message bytes.
    """
    records = subscribe_topic_pattern(load_records(spark, tables_dir))
    return records.select(*RECORD_KEY, *columns).dropDuplicates(list(RECORD_KEY))


SUBSCRIBE_ITEM_TOPICS_SQL = """
SELECT topic, regexp_full_match(topic, 'item_.*') AS subscribed, count(DISTINCT (partition, "offset"))::BIGINT AS records
FROM topic_records GROUP BY topic
"""


def subscribe_item_topics(spark: SparkSession, tables_dir: str, pattern: str = SUBSCRIBE_PATTERN) -> DataFrame:
    """For every topic of the log: whether the subscription takes it, and its distinct records."""
    per_topic = distinct_records(load_records(spark, tables_dir).select("topic", "partition", "offset"))
    return per_topic.groupBy("topic").agg(F.count(F.lit(1)).alias("records")).select(
        "topic", topic_matches(pattern).alias("subscribed"), "records"
    )


MESSAGES_PER_TOPIC_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset", value IS NULL AS tomb, timestamp
           FROM topic_records WHERE regexp_full_match(topic, 'item_.*'))
SELECT topic, count(*)::BIGINT AS messages, count(*) FILTER (WHERE tomb)::BIGINT AS tombstones,
       min(timestamp) AS first_arrival, max(timestamp) AS last_arrival
FROM d GROUP BY topic
"""


def messages_per_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, tombstones and arrival range of each subscribed topic."""
    records = subscribed_positions(spark, tables_dir, F.col("value").isNull().alias("tombstone"), F.col("timestamp"))
    return records.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("tombstone"), 1)).alias("tombstones"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )


def decode_message_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subscribed message's bytes as UTF-8 text, with its broker position."""
    records = subscribed_records(spark, tables_dir)
    return records.select("topic", "partition", "offset", decode_value("value").alias("text"))


def parse_event_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subscribed message parsed into flat event columns; bad input nulls fields, never drops rows."""
    records = subscribed_records(spark, tables_dir)
    parsed = records.select("topic", "partition", "offset", parse_event(decode_value("value")).alias("e"))
    return parsed.select(
        "topic", "partition", "offset",
        *[F.col(f"e.{c}").alias(c) for c in ("event_id", "event_type", "timestamp")],
        *[F.col(f"e.payload.{c}").alias(c) for c in PAYLOAD_FIELDS],
    )


def derive_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subscribed message's landing date (from its text) beside the UTC date of its instant."""
    text = parse_event(decode_value("value")).getField("timestamp").alias("timestamp")
    parsed = subscribed_positions(spark, tables_dir, text)
    return parsed.select(
        "topic", "partition", "offset", "timestamp",
        text_date("timestamp").alias("date"),
        utc_date(event_instant("timestamp")).alias("utc_date"),
    )


def apply_start_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The subscribed records a first start from saved floors reads, with their arrival time."""
    records = subscribed_positions(spark, tables_dir, F.col("timestamp"))
    floors = read_table(spark, tables_dir, "start_offsets")
    taken = start_from_offsets(records, floors)
    return taken.select("topic", "partition", "offset", F.col("timestamp").alias("arrival"))


def capture_corrupt_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original text and broker position of every subscribed message that does not parse cleanly."""
    records = subscribe_topic_pattern(load_records(spark, tables_dir))
    faulty = records.select(*RECORD_KEY, message_fault("value").alias("kind"), "value").filter(F.col("kind").isNotNull())
    # Only faulty records (a small share) are deduplicated with their text.
    return faulty.dropDuplicates(list(RECORD_KEY)).select(*RECORD_KEY, "kind", decode_value("value").alias("raw_text"))


def _arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    text = parse_event(decode_value("value")).getField("timestamp")
    records = subscribed_positions(spark, tables_dir, F.col("timestamp").alias("arrival"), event_instant(text).alias("instant"))
    return records.filter(F.col("instant").isNotNull()).select("topic", "arrival", "instant")


def late_arrival_report(spark: SparkSession, tables_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """How late events reach the broker, per topic and UTC event day."""
    rows = _arrivals(spark, tables_dir).withColumn("lateness_us", F.unix_micros("arrival") - F.unix_micros("instant"))
    return rows.groupBy("topic", utc_date("instant").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("lateness_us") > late_after_seconds * 1_000_000, 1)).alias("late"),
        F.count(F.when(F.col("lateness_us") < 0, 1)).alias("early"),
        F.max(whole_seconds("arrival", "instant")).alias("max_lateness_seconds"),
    )


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages re-sent with identical bytes under new offsets, per subscribed topic.

    Grouping by (topic, value) compares the bytes exactly; each group then
    contributes one row, with its copy count and the time between its first and
    last copy, to the per-topic summary.
    """
    records = subscribed_records(spark, tables_dir).filter(F.col("value").isNotNull())
    per_value = records.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        whole_seconds(F.max("timestamp"), F.min("timestamp")).alias("gap"),
    )
    per_topic = per_value.groupBy("topic").agg(
        F.sum("copies").cast("bigint").alias("messages"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.max(F.when(F.col("copies") > 1, F.col("gap"))).alias("max_gap_seconds"),
    )
    return per_topic.select(
        "topic", "messages", "distinct_values", (F.col("messages") - F.col("distinct_values")).alias("resent"), "max_gap_seconds"
    )


PARTITION_OFFSET_SUMMARY_SQL = """
WITH o AS (SELECT topic, partition, "offset", count(*) AS copies, min(timestamp) AS ts
           FROM topic_records GROUP BY topic, partition, "offset")
SELECT topic, partition, count(*)::BIGINT AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       (max("offset") - min("offset") + 1 - count(*))::BIGINT AS gaps, (sum(copies) - count(*))::BIGINT AS repeats,
       min(ts) AS first_arrival, max(ts) AS last_arrival
FROM o GROUP BY topic, partition
"""


def partition_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offset range, gaps, repeated records and arrival range of every topic partition of the log."""
    records = load_records(spark, tables_dir)
    per_offset = records.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )
    per_partition = per_offset.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeats"),
        F.min("first_ts").alias("first_arrival"),
        F.max("last_ts").alias("last_arrival"),
    )
    gaps = (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).cast("bigint")
    return per_partition.select(
        "topic", "partition", "records", "min_offset", "max_offset", gaps.alias("gaps"), "repeats", "first_arrival", "last_arrival"
    )


def arrival_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and bytes arriving per subscribed topic and UTC hour, with the busiest minute's count."""
    records = subscribed_positions(
        spark, tables_dir, utc_floor("timestamp", 60).alias("minute"), F.coalesce(F.octet_length("value"), F.lit(0)).alias("size")
    )
    per_minute = records.groupBy("topic", "minute").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("size").alias("bytes"),
    )
    return per_minute.groupBy("topic", utc_floor("minute", 3600).alias("hour")).agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.max("records").cast("bigint").alias("peak_minute_records"),
    )


# Ranks of the lateness quantiles reported for choosing stream watermark delays.
WATERMARK_QUANTILES = (0.5, 0.99, 0.999)


def watermark_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed lateness per subscribed topic, to choose stream watermark delays from data.

    Lateness is the broker arrival minus the event instant, over records whose
    event time parses.  The quantiles come from ``percentile_approx`` summaries
    merged map-side (rank error at most 1/10,000 of a topic's records); the
    maximum is exact.  A watermark delay at the 99.9% lateness drops about one
    event in a thousand; at the maximum, none seen so far.
    """
    rows = _arrivals(spark, tables_dir).select(
        "topic", ((F.unix_micros("arrival") - F.unix_micros("instant")) / F.lit(1_000_000)).alias("lateness")
    )
    q = F.percentile_approx("lateness", list(WATERMARK_QUANTILES), 10_000)
    per_topic = rows.groupBy("topic").agg(F.count(F.lit(1)).alias("events"), q.alias("q"), F.max("lateness").alias("max_s"))
    return per_topic.select(
        "topic",
        "events",
        F.col("q").getItem(0).alias("p50_lateness_seconds"),
        F.col("q").getItem(1).alias("p99_lateness_seconds"),
        F.col("q").getItem(2).alias("p999_lateness_seconds"),
        F.col("max_s").alias("max_lateness_seconds"),
    )


INGEST_OFFSETS_LAG_SQL = """
WITH landed AS (
  SELECT topic, partition, max(last_offset) AS landed_offset FROM ingest_batches WHERE committed_at IS NOT NULL GROUP BY ALL
),
floors AS (SELECT topic, partition, max("offset") AS first_offset FROM start_offsets GROUP BY ALL),
log AS (
  SELECT r.topic, r.partition, r."offset", r.timestamp, landed_offset,
         coalesce(r."offset" > landed_offset, r."offset" >= first_offset, true) AS waits
  FROM topic_records r LEFT JOIN landed USING (topic, partition) LEFT JOIN floors USING (topic, partition)
  WHERE regexp_full_match(r.topic, 'item_.*')
)
SELECT topic, partition, max(landed_offset)::BIGINT AS landed_offset, max("offset")::BIGINT AS log_offset,
       (count(DISTINCT "offset") FILTER (WHERE waits))::BIGINT AS waiting, min(timestamp) FILTER (WHERE waits) AS oldest_waiting
FROM log GROUP BY topic, partition
"""


def ingest_offsets_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition, how far the ingest stream has landed the log, and since when records have been waiting.

    Before its first committed batch, a partition waits from its start floor on.
    """
    keys = ["topic", "partition"]
    batches = read_table(spark, tables_dir, "ingest_batches").filter(F.col("committed_at").isNotNull())
    landed = batches.groupBy(*keys).agg(F.max("last_offset").alias("landed_offset"))
    floors = read_table(spark, tables_dir, "start_offsets").groupBy(*keys).agg(F.max("offset").alias("first_offset"))
    log = subscribe_topic_pattern(load_records(spark, tables_dir)).select(*keys, "offset", "timestamp")
    log = log.join(broadcast_if_small(landed), keys, "left").join(broadcast_if_small(floors), keys, "left")
    waits = F.coalesce(F.col("offset") > F.col("landed_offset"), F.col("offset") >= F.col("first_offset"), F.lit(True))
    return log.groupBy(*keys).agg(
        F.max("landed_offset").alias("landed_offset"),
        F.max("offset").alias("log_offset"),
        F.countDistinct(F.when(waits, F.col("offset"))).alias("waiting"),
        F.min(F.when(waits, F.col("timestamp"))).alias("oldest_waiting"),
    )
