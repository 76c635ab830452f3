"""Sources: topic record logs (batch and stream), untagged text messages, Parquet tables."""

from eventlake.runtime import read_table
from eventlake.sources.text import read_text_message_stream, read_text_messages
from eventlake.sources.topics import (
    RECORD_KEY,
    distinct_records,
    distinct_records_stream,
    kafka_stream_options,
    offset_floors,
    read_kafka_stream,
    read_topic_records,
    read_topic_stream,
    start_from_offsets,
    subscribe_topic_pattern,
    topic_matches,
)

__all__ = [
    "RECORD_KEY",
    "distinct_records",
    "distinct_records_stream",
    "kafka_stream_options",
    "offset_floors",
    "read_kafka_stream",
    "read_table",
    "read_text_message_stream",
    "read_text_messages",
    "read_topic_records",
    "read_topic_stream",
    "start_from_offsets",
    "subscribe_topic_pattern",
    "topic_matches",
]
