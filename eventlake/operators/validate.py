"""Validation of landed events against the documented event format.

Rules are checked in a fixed order and the first failing one names the reject.
A null always fails the rule that looks at it.  The whole check is one ordered
``CASE WHEN`` chain over built-in expressions, so it adds no shuffle and no
Python evaluation to a plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.timestamps import event_instant
from eventlake.schema import EVENT_TYPES, REJECT_REASONS, REPORT_REASONS


def _is_type(name: str) -> Column:
    return F.coalesce(F.col("event_type") == F.lit(name), F.lit(False))


def reject_reason(instant: Column | None = None) -> Column:
    """The first rule a raw row breaks, or null when it passes all of them.

    Expects the raw columns (event_id, event_type, timestamp, payload, topic, date).
    ``instant`` may pass an already computed :func:`event_instant` of ``timestamp``.
    """
    ts = event_instant("timestamp") if instant is None else instant
    p = F.col("payload")
    quantity, rating, reason = p.getField("quantity"), p.getField("rating"), p.getField("reason")
    ordered, rated, reported = _is_type("item_ordered"), _is_type("item_rated"), _is_type("item_reported")
    return (
        F.when(F.col("event_id").isNull() | (F.col("event_id") == ""), F.lit("missing_id"))
        .when(~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False)), F.lit("unknown_type"))
        .when(~F.col("event_type").eqNullSafe(F.col("topic")), F.lit("topic_mismatch"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
        .when(
            p.isNull()
            | p.getField("user_id").isNull()
            | p.getField("item_id").isNull()
            | p.getField("category").isNull()
            | p.getField("price").isNull(),
            F.lit("missing_field"),
        )
        .when(
            (ordered & ~F.coalesce(quantity >= 1, F.lit(False))) | (~ordered & quantity.isNotNull()),
            F.lit("bad_quantity"),
        )
        .when(
            (rated & ~F.coalesce(rating.between(1, 5), F.lit(False))) | (~rated & rating.isNotNull()),
            F.lit("bad_rating"),
        )
        .when(
            (reported & ~F.coalesce(reason.isin(*REPORT_REASONS), F.lit(False))) | (~reported & reason.isNotNull()),
            F.lit("bad_reason"),
        )
    )


def with_reject_reason(raw: DataFrame, keep_instant: bool = False, need_date: bool = False) -> DataFrame:
    """Add ``reject_reason`` (and optionally ``event_ts``, the parsed instant) to raw rows.

    With ``need_date``, a row that passes all rules but landed without a date is a
    ``bad_timestamp``, too: staging could not place it.
    """
    out = raw.withColumn("event_ts", event_instant("timestamp"))
    out = out.withColumn("reject_reason", reject_reason(F.col("event_ts")))
    if need_date:
        undated = F.when(F.col("date").isNull(), F.lit("bad_timestamp"))
        out = out.withColumn("reject_reason", F.coalesce("reject_reason", undated))
    return out if keep_instant else out.drop("event_ts")


def validate_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (valid, rejected); rejected rows carry ``reject_reason``.

    Valid rows also carry ``event_ts``, the UTC instant of their timestamp text.
    Valid plus rejected rows always equal the input.
    """
    checked = with_reject_reason(raw, keep_instant=True)
    valid = checked.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = checked.filter(F.col("reject_reason").isNotNull()).drop("event_ts")
    return valid, rejected


def reject_counts_columns(reason_col: str = "reject_reason") -> list[Column]:
    """One count per rule, in rule order, for a scorecard aggregate."""
    return [F.count(F.when(F.col(reason_col) == r, 1)).alias(r) for r in REJECT_REASONS]
