"""Portal log analytics: user activity, sessionization and brute-force sign-in detection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.numbers import coalesce_zero
from leadlens.functions.text import classify_user_agent
from leadlens.functions.times import (
    EPOCH,
    epoch_seconds,
    timestamp_ntz_literal,
    seconds_between,
)
from leadlens.operators.frames import salted_join

SESSION_GAP_SECONDS = 900
MICROS_PER_SECOND = 1_000_000
WINDOWS_PER_BLOCK = 8


def summarize_user_activity(portal_log: DataFrame, since: datetime) -> DataFrame:
    """Return each user's successful sign-in and page view counts, and the device of their latest sign-in."""
    is_successful_signin = (F.col("kind") == "signin") & F.col("ok")
    is_view = F.col("kind") == "view"
    event_time = F.col("at_utc")
    return (
        portal_log.where(
            (event_time >= timestamp_ntz_literal(since))
            & F.col("username").isNotNull()
            & (is_successful_signin | is_view)
        )
        .groupBy("username")
        .agg(
            F.count_if(is_successful_signin).alias("signins"),
            F.count_if(is_view).alias("views"),
            F.max(F.when(is_successful_signin, event_time)).alias("last_signin"),
            F.max(F.when(is_view, event_time)).alias("last_seen"),
            F.max_by(
                "user_agent",
                F.when(is_successful_signin, F.struct(event_time, "log_id")),
            ).alias("device"),
        )
        .withColumn(
            "device", F.when(F.col("signins") > 0, classify_user_agent("device"))
        )
    )


def sessionize(
    portal_log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group page views into sessions, starting a new one after more than `gap_seconds` of inactivity.

    Views in the same `gap_seconds` time slot always share a session, so they are pre-aggregated by slot.
    The window then runs over slots, so its size is bounded by elapsed time regardless of a user's view count.
    """
    views = portal_log.where(
        (F.col("kind") == "view") & F.col("username").isNotNull()
    ).withColumn("slot", F.floor(epoch_seconds("at_utc") / gap_seconds))
    user_window = Window.partitionBy("username").orderBy("slot")
    slot_sessions = (
        views.groupBy("username", "slot")
        .agg(F.min("at_utc").alias("first"), F.max("at_utc").alias("last"))
        .withColumn(
            "paused",
            seconds_between(F.lag("last").over(user_window), "first") > gap_seconds,
        )
        .select(
            "username",
            "slot",
            F.count_if("paused").over(user_window).alias("session_no"),
        )
    )
    pages = F.sort_array(
        F.collect_list(
            F.when(F.col("path").isNotNull(), F.struct("first_view", "path"))
        )
    )["path"]
    return (
        views.groupBy("username", "slot", "path")
        .agg(
            F.min(F.struct("at_utc", "log_id")).alias("first_view"),
            F.max("at_utc").alias("last"),
            F.count("*").alias("views"),
        )
        .join(slot_sessions, ["username", "slot"])
        .groupBy("username", "session_no", "path")
        .agg(
            F.min("first_view").alias("first_view"),
            F.max("last").alias("last"),
            F.sum("views").alias("views"),
        )
        .groupBy("username", "session_no")
        .agg(
            F.min("first_view.at_utc").alias("start_utc"),
            F.max("last").alias("last_utc"),
            F.sum("views").alias("views"),
            F.size(pages).alias("page_count"),
            F.array_join(pages, " > ").alias("pages"),
        )
        .drop("session_no")
    )


def detect_failure_bursts(
    portal_log: DataFrame,
    min_failures: int = 10,
    window_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Return failed sign-ins whose IP address has at least `min_failures` failures in the trailing window.

    An attack skews the data heavily toward one address. To handle this, failures are pre-aggregated by
    timestamp and partitioned into time blocks, each of which overlaps the end of the previous block.
    """
    window_micros = window_seconds * MICROS_PER_SECOND
    failures = portal_log.where(
        (F.col("kind") == "signin") & ~F.col("ok") & F.col("ip_address").isNotNull()
    )
    event_block, overlap_block = (
        F.expr(f"(micros + {offset}) div {window_micros * WINDOWS_PER_BLOCK}")
        for offset in (0, window_micros)
    )
    # Subtracting two running sums takes linear time, whereas a sliding frame would be recomputed for every row.
    block_window = Window.partitionBy("ip_address", "block").orderBy("micros")
    running_count, expired_count = (
        coalesce_zero(
            F.sum("count").over(
                block_window.rangeBetween(Window.unboundedPreceding, end)
            )
        )
        for end in (0, -window_micros - 1)
    )
    bursts = (
        failures.groupBy("ip_address", "at_utc")
        .count()
        .withColumn(
            "micros",
            (
                seconds_between(timestamp_ntz_literal(EPOCH), "at_utc")
                * MICROS_PER_SECOND
            ).cast("bigint"),
        )
        .withColumn("block", F.explode(F.sequence(event_block, overlap_block)))
        .withColumn("failures", running_count - expired_count)
        .where((F.col("block") == event_block) & (F.col("failures") >= min_failures))
    )
    return salted_join(failures, bursts, ["ip_address", "at_utc"], "log_id").select(
        "log_id", "ip_address", "at_utc", "failures"
    )
