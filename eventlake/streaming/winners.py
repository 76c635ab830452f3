"""Stream results that stay right when another copy of an event turns out to be the one that counts.

An event may be sent again at any time; the copy with the earliest instant wins,
and ties go to the smallest other fields.  So a later batch can replace a winner
that earlier results already contain.  Each micro-batch records its changes: a row
with ``change`` 1 is a new winner, one with ``change`` -1 takes back the winner
that it replaces.  Results follow from the changes alone (:func:`daily_revenue`),
or are made anew for the users that they name (:func:`user_sessions`).

The stream's state is one small row per event id, whatever the number of copies.
Earlier changes are read only where a winner was replaced, and then only around the
dates of its copies.  Every batch writes its own folder, so a repeated batch
changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from eventlake.operators.staging import type_silver
from eventlake.plans.behaviour import sessionize
from eventlake.runtime import broadcast_if_small
from eventlake.streaming.sinks import checkpoint_resume, micro_batch_sink, trigger_stream
from eventlake.streaming.stateful import BATCH_COLUMN, write_changelog

# The order in which copies of an event compete.
WINNER_FIELDS = ["event_ts", "event_type", "user_id", "item_id", "category", "price", "quantity", "rating", "reason", "date"]

# Makes the result rows of a batch from its changes and from all changes up to it.
Summary = Callable[[DataFrame, DataFrame], DataFrame]


def event_winners(checked: DataFrame) -> DataFrame:
    """Running ``winner`` per event id among valid rows, with when and for which dates its copies were read."""
    staged = type_silver(checked.filter(F.col("reject_reason").isNull())).withColumn("read_at", F.current_timestamp())
    return staged.groupBy("event_id").agg(
        F.min(F.struct(*WINNER_FIELDS, "read_at")).alias("winner"),
        F.min("read_at").alias("first_read"),
        F.max("read_at").alias("last_read"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def record_changes(winners: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Write what a batch of :func:`event_winners` changes below ``path``; returns all changes up to this batch."""
    spark = winners.sparkSession
    # A winner that this batch has not read was in place before.
    changed = winners.where(F.col("winner.read_at") == F.col("last_read"))
    replaces = (F.col("first_read") < F.col("last_read")).alias("replaces")
    changed = changed.select("event_id", *[f"winner.{name}" for name in WINNER_FIELDS], "first_date", "last_date", replaces)
    schema = StructType([*changed.schema, StructField(BATCH_COLUMN, LongType())])

    def write(rows: DataFrame, change: int) -> None:
        write_changelog(f"{path}/change={change}")(rows, batch_id)

    def recorded(change: int) -> DataFrame:
        rows = spark.read.schema(schema).parquet(f"{path}/change={change}")
        return rows.where(F.col(BATCH_COLUMN) <= batch_id).withColumn("change", F.lit(change))

    write(changed, 1)
    new = recorded(1)
    replacing = new.where((F.col(BATCH_COLUMN) == batch_id) & F.col("replaces"))
    first, last = replacing.agg(F.min("first_date"), F.max("last_date")).first()
    earlier = new.where((F.col(BATCH_COLUMN) < batch_id) & F.col("date").between(F.lit(first), F.lit(last)))
    held = earlier.join(broadcast_if_small(replacing.select("event_id")), "event_id") if first else earlier.limit(0)
    rest = [*WINNER_FIELDS, "first_date", "last_date", "replaces"]
    replaced = held.groupBy("event_id").agg(F.max_by(F.struct(*rest), BATCH_COLUMN).alias("held"))
    write(replaced.select("event_id", "held.*"), -1)
    return new.unionByName(recorded(-1))


def start_winner_results(checked: DataFrame, path: str, checkpoint: str, summary: Summary, drain: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Record the changes of a stream's winning events, and the rows that ``summary`` makes of them per batch, below ``path``."""
    write_results = write_changelog(f"{path}/results")

    def write_batch(winners: DataFrame, batch_id: int) -> None:
        changes = record_changes(winners, batch_id, f"{path}/changes")
        write_results(summary(changes.where(F.col(BATCH_COLUMN) == batch_id), changes), batch_id)

    writer = checkpoint_resume(micro_batch_sink(event_winners(checked), write_batch, "update"), checkpoint)
    return trigger_stream(writer, interval, drain).start()


def revenue_changes(changes: DataFrame, _: DataFrame) -> DataFrame:
    """What a batch adds to each day's orders, units and revenue, less what it takes back."""
    cents = (F.col("price") * 100).cast("bigint") * F.col("quantity")
    sums = {"orders": F.lit(1), "units": F.col("quantity"), "revenue_cents": cents}
    orders = changes.where(F.col("event_type") == "item_ordered")
    return orders.groupBy("date").agg(*[F.sum(F.col("change") * value).cast("bigint").alias(name) for name, value in sums.items()])


def daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Orders, units and revenue per day so far: one small row per batch and day that it changed is added up."""
    names = ["orders", "units", "revenue_cents"]
    log = spark.read.schema("date date, orders bigint, units bigint, revenue_cents bigint").parquet(f"{path}/results")
    return log.groupBy("date").agg(*[F.sum(name).alias(name) for name in names]).where(F.col("orders") > 0)


def changed_sessions(changes: DataFrame, log: DataFrame) -> DataFrame:
    """All sessions of the users whose events a batch changed; a user without events left has one row without a start."""
    users = changes.select("user_id").distinct()
    # Where a batch replaces one copy of a user by another, the new one comes last.
    latest = F.max_by(F.struct("event_ts", "event_type", "change"), F.struct(BATCH_COLUMN, "change")).alias("latest")
    events = log.join(broadcast_if_small(users), "user_id").groupBy("user_id", "event_id").agg(latest).select("user_id", "latest.*")
    sessions = sessionize(events.where(F.col("change") == 1))
    return users.join(sessions, "user_id", "left").select("user_id", "session_start", "session_end", "events", "orders")


def user_sessions(spark: SparkSession, path: str) -> DataFrame:
    """The sessions of every user so far: those of the latest batch that changed the user's events."""
    log = spark.read.schema(f"user_id int, session_start timestamp, session_end timestamp, events bigint, orders bigint, {BATCH_COLUMN} bigint").parquet(f"{path}/results")
    latest = log.groupBy("user_id").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return log.join(latest, ["user_id", BATCH_COLUMN]).where(F.col("session_start").isNotNull()).drop(BATCH_COLUMN)
