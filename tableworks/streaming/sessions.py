"""User sessions kept current from a stream of events, however late some arrive.

A session is a run of a user's events with at most 30 minutes between neighbours. An event that arrives late can
start one, lengthen one or join two, and none may be dropped, so no watermark can close a session. What is
kept instead is small and adds up: per user and half hour the first and last event and their number. Two
events of the same half hour always belong to one session, so sessions follow exactly from these rows, in any
order of arrival. A user who causes a third of all events still has only 48 of them a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.plans.output import save_result
from tableworks.session import new_run_dir
from tableworks.sources.parquet import stream_table, table_path
from tableworks.streaming.batch_log import BatchLog

EVENTS_SCHEMA = "ts timestamp_ntz, user_id bigint"  # the columns that sessions need
_SLOTS_SCHEMA = "user_id bigint, slot timestamp_ntz, first_ts timestamp_ntz, last_ts timestamp_ntz, events bigint"
_GAP = "INTERVAL 30 MINUTES"  # also the length of a slot, which must not be longer


def _combine(slots: DataFrame) -> DataFrame:
    return slots.groupBy("user_id", "slot").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("events").alias("events"))


def event_slots(events: DataFrame) -> DataFrame:
    """Events with a user and a time, counted per user and half hour."""
    known = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    return _combine(known.select("user_id", F.window("ts", "30 minutes").getField("start").alias("slot"),
                                 F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"),
                                 F.lit(1).cast("bigint").alias("events")))


def sessions_of(slots: DataFrame) -> DataFrame:
    """Join a user's neighbouring half hours to sessions where at most 30 minutes lie between them."""
    by_time = Window.partitionBy("user_id").orderBy("slot")
    starts = F.coalesce(F.col("first_ts") > F.lag("last_ts").over(by_time) + F.expr(_GAP), F.lit(True))
    numbered = slots.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(by_time))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"),
        F.sum("events").alias("event_count")).drop("session")


def _log(spark: SparkSession, state_dir: str) -> BatchLog:
    return BatchLog(spark, state_dir, "slots_log", _SLOTS_SCHEMA, _combine)


def current_sessions(spark: SparkSession, state_dir: str) -> DataFrame:
    """The sessions of all events that have arrived so far."""
    return sessions_of(_log(spark, state_dir).current())


def update_sessions(spark: SparkSession, events_path: str, state_dir: str, files_per_trigger: int = 64,
                    compact_every: int = 50) -> DataFrame:
    """Process every event file that is new since the last run on ``state_dir``, then return the current sessions."""
    log = _log(spark, state_dir)
    log.follow(stream_table(spark, events_path, EVENTS_SCHEMA, files_per_trigger), event_slots)
    log.compact(compact_every)
    return current_sessions(spark, state_dir)


def run_streaming_user_sessions(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    sessions = update_sessions(spark, table_path(source_dir, "events"),
                               state_dir or new_run_dir(spark, "streaming_user_sessions"))
    return save_result(spark, "streaming_user_sessions", sessions)


STREAMING_USER_SESSIONS_SQL = """
WITH e AS (SELECT user_id, ts, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS before FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
     s AS (SELECT *, COUNT(*) FILTER (before IS NULL OR ts > before + INTERVAL 30 MINUTE) OVER (
                  PARTITION BY user_id ORDER BY ts) AS session FROM e)
SELECT user_id, MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS event_count
FROM s GROUP BY user_id, session
"""
