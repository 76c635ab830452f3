"""Ingest operators: from topic records to raw event rows.

``records -> decode -> parse -> flatten -> date -> topic`` is a single narrow
projection: no shuffle, one ``from_json`` per message, and the same code runs
on a bounded DataFrame and on a stream.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.messages import JSON_OPTIONS, decode_value, whole_text
from eventlake.functions.timestamps import text_date
from eventlake.schema import EVENT_SCHEMA, PAYLOAD_FIELDS, RAW_COLUMNS


def flatten_envelope(records: DataFrame, event_col: str = "event", keep: Sequence[str] = ()) -> DataFrame:
    """Lift the four envelope fields of a parsed event next to ``topic``.

    ``payload`` stays nested; other transport columns are dropped unless named
    in ``keep``.  When the input has no ``topic`` column none is invented here
    (see :func:`default_topic`).
    """
    cols = [F.col(f"{event_col}.{name}").alias(name) for name in ("event_id", "event_type", "timestamp", "payload")]
    if "topic" in records.columns:
        cols.append(F.col("topic"))
    return records.select(*cols, *keep)


def derive_event_date(events: DataFrame, today: dt.date | str | None = None) -> DataFrame:
    """Add ``date``: the calendar date written at the start of the ``timestamp`` text.

    No zone conversion is applied, so restaging one day never moves rows into
    another.  Unreadable text gives a null date.  If the input has no
    ``timestamp`` column at all, the processing date is used instead.
    """
    if "timestamp" in events.columns:
        return events.withColumn("date", text_date("timestamp"))
    return default_event_date(events, today)


def default_event_date(events: DataFrame, today: dt.date | str | None = None) -> DataFrame:
    """Set ``date`` to a given processing date, or to the current date."""
    value = F.current_date() if today is None else F.lit(str(today)).cast("date")
    return events.withColumn("date", value)


def default_topic(events: DataFrame, name: str = "unknown") -> DataFrame:
    """Add a constant ``topic`` when the input carries no topic column."""
    if "topic" in events.columns:
        return events
    return events.withColumn("topic", F.lit(name))


def decode_records(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Replace message bytes by their UTF-8 text, byte for byte."""
    return records.withColumn(value_col, decode_value(value_col))


def parse_event_json(records: DataFrame, value_col: str = "value", schema=EVENT_SCHEMA) -> DataFrame:
    """Parse each message (bytes or text) against the event schema into an ``event`` struct.

    Other columns are kept.  Bad input never drops a row: it only nulls the
    fields it cannot fill.
    """
    return records.withColumn("event", F.from_json(whole_text(decode_value(value_col)), schema, JSON_OPTIONS))


def parse_messages(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Decode and parse each message into an ``event`` struct, keeping the other columns."""
    return parse_event_json(records, value_col)


def records_to_raw(
    records: DataFrame, value_col: str = "value", today: dt.date | str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Turn topic records (or untagged messages) into rows of the raw event table.

    ``keep`` names input columns to carry along after the raw columns.
    """
    events = flatten_envelope(parse_messages(records, value_col), keep=keep)
    events = default_topic(derive_event_date(events, today))
    return events.select(*RAW_COLUMNS, *keep)


def flatten_payload(raw: DataFrame) -> DataFrame:
    """Replace the nested ``payload`` by its seven fields as top-level columns."""
    others = [c for c in raw.columns if c != "payload"]
    head = [c for c in others if c not in ("topic", "date")]
    tail = [c for c in others if c in ("topic", "date")]
    return raw.select(*head, *[F.col(f"payload.{f}").alias(f) for f in PAYLOAD_FIELDS], *tail)
