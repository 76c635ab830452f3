"""DataFrame operators: ingest, validation, deduplication, staging, production, catalog and sinks."""

from eventlake.operators.catalog import (
    create_event_table,
    declare_existing_events,
    create_namespace,
    create_silver_table,
    list_namespaces,
    use_namespace,
)
from eventlake.operators.ingest import (
    decode_records,
    default_event_date,
    default_topic,
    derive_event_date,
    flatten_envelope,
    flatten_payload,
    parse_event_json,
    parse_messages,
    records_to_raw,
)
from eventlake.operators.produce import (
    build_envelope,
    encode_event_json,
    publish_by_topic,
    publish_to_kafka,
    shape_payload,
    to_topic_messages,
)
from eventlake.operators.sinks import (
    append_table,
    cap_rows_per_file,
    compress_files,
    file_layout,
    partition_by_topic_date,
    replace_date_partitions,
)
from eventlake.operators.validate import reject_reason, validate_events, with_reject_reason

__all__ = [
    "append_table",
    "build_envelope",
    "cap_rows_per_file",
    "compress_files",
    "create_event_table",
    "declare_existing_events",
    "create_namespace",
    "create_silver_table",
    "decode_records",
    "default_event_date",
    "default_topic",
    "derive_event_date",
    "encode_event_json",
    "file_layout",
    "flatten_envelope",
    "flatten_payload",
    "list_namespaces",
    "parse_event_json",
    "parse_messages",
    "partition_by_topic_date",
    "publish_by_topic",
    "publish_to_kafka",
    "records_to_raw",
    "reject_reason",
    "replace_date_partitions",
    "shape_payload",
    "to_topic_messages",
    "use_namespace",
    "validate_events",
    "with_reject_reason",
]
