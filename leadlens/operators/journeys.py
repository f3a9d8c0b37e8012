"""Stage ordering and timing within application journeys.

`stage_events` is the raw event log, and `events` is the same log with replayed duplicates removed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.labels import FUNNEL_CODES
from leadlens.functions.numbers import percent
from leadlens.functions.times import epoch_seconds, seconds_between
from leadlens.operators.frames import full_outer_join
from leadlens.operators.model import created_since, deduplicate_events
from leadlens.operators.sequences import with_sequence_columns
from leadlens.session import checkpointed, run_concurrently, spooled

JOURNEY_ORDER = ("created_utc", "event_id")
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
RANK_ACCURACY = 1000
PATH_SEPARATOR = " -> "


def compute_stage_volumes(events: DataFrame) -> DataFrame:
    """Return each stage's event and application counts, share of all events, and first and last seen dates."""
    stage_counts = checkpointed(
        events.groupBy("stage_code").agg(
            F.count("*").alias("events"),
            F.count_distinct("application_id").alias("applications"),
            F.min("created_utc").cast("date").alias("first_seen"),
            F.max("created_utc").cast("date").alias("last_seen"),
        )
    )
    return stage_counts.withColumn(
        "pct_of_events", percent("events", stage_counts.agg(F.sum("events")).scalar())
    )


def compute_stage_positions(events: DataFrame) -> DataFrame:
    """Return each stage's distinct affiliate count and position statistics within its application's input events."""
    steps = events.select(
        "application_id", "affiliate_id", "stage_code", *JOURNEY_ORDER
    )
    position = F.when(F.col("application_id").isNotNull(), F.col("position"))
    return (
        with_sequence_columns(
            steps, ["application_id"], JOURNEY_ORDER, discard=JOURNEY_ORDER
        )
        .groupBy("stage_code")
        .agg(
            F.count_distinct("affiliate_id").alias("affiliates"),
            F.count(position).alias("placed_events"),
            F.avg(position).alias("avg_position"),
            F.min(position).alias("min_position"),
            F.max(position).alias("max_position"),
        )
    )


def stage_profile(stage_events: DataFrame, since: datetime) -> DataFrame:
    """Join all-time stage volumes with recent position statistics, to help interpret undocumented stage codes."""
    events = deduplicate_events(stage_events)
    recent_events = deduplicate_events(stage_events, created_since(since))
    volumes, positions = run_concurrently(
        events.sparkSession,
        [
            lambda: compute_stage_volumes(events),
            lambda: compute_stage_positions(recent_events),
        ],
    )
    stage_stats = [
        volumes,
        positions.withColumnRenamed("affiliates", "recent_affiliates"),
    ]
    return full_outer_join(stage_stats, ["stage_code"]).fillna(
        0, ["recent_affiliates", "placed_events"]
    )


def compute_stage_wait_percentiles(events: DataFrame) -> DataFrame:
    """Summarize seconds between consecutive funnel stages per affiliate. Percentiles have at most 0.1% rank error."""
    steps = (
        events.where(F.col("stage_code").isin(*FUNNEL_CODES))
        .select("application_id", "affiliate_id", "stage_code", *JOURNEY_ORDER)
        .dropna(subset=["application_id", "created_utc"])
    )
    return (
        with_sequence_columns(
            steps,
            ["application_id"],
            JOURNEY_ORDER,
            previous=["stage_code", "created_utc"],
            discard=["event_id"],
        )
        .where(F.col("position") > 1)
        .withColumn(
            "wait",
            seconds_between("previous_created_utc", "created_utc").cast("double"),
        )
        .groupBy(
            "affiliate_id",
            F.col("previous_stage_code").alias("from_stage"),
            F.col("stage_code").alias("to_stage"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.min("wait").alias("min_seconds"),
            F.max("wait").alias("max_seconds"),
            F.percentile_approx("wait", list(QUANTILES.values()), RANK_ACCURACY).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def _concat_in_order(text: Column, *order_by: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, text.alias("text"))))["text"],
        PATH_SEPARATOR,
    )


def journey_paths(
    stage_events: DataFrame, since: datetime, k: int = 20, min_events: int = 3
) -> DataFrame:
    """Return full stage paths (`1 -> 8 -> 9`) of the `k` latest journeys with at least `min_events` since the cutoff.

    Full-history deduplication is limited to events with at least one copy referencing a selected application.
    Paths are pre-aggregated by hour, so a page-reload loop reaches the final aggregation as strings, not event rows.
    """
    recent_events = deduplicate_events(
        stage_events, created_since(since) & F.col("application_id").isNotNull()
    )
    candidates = (
        recent_events.groupBy("application_id")
        .agg(F.max("created_utc").alias("last_utc"), F.count("*").alias("events"))
        .where(F.col("events") >= min_events)
    )
    latest_applications = F.broadcast(
        checkpointed(candidates.orderBy(F.desc("last_utc"), "application_id").limit(k))
    )
    matched_event_ids = spooled(
        stage_events.join(latest_applications, "application_id", "left_semi")
        .select("event_id")
        .distinct()
    )
    pruned_events = stage_events.where(
        F.col("event_id") >= matched_event_ids.agg(F.min("event_id")).scalar()
    )
    hourly_path = _concat_in_order(F.col("stage_code").cast("string"), *JOURNEY_ORDER)
    return (
        deduplicate_events(
            pruned_events.join(matched_event_ids, "event_id", "left_semi")
        )
        .join(latest_applications, "application_id")
        .groupBy(
            "application_id",
            "last_utc",
            F.floor(epoch_seconds("created_utc") / 3600).alias("hour"),
        )
        .agg(
            F.count("*").alias("stages"),
            F.nullif(hourly_path, F.lit("")).alias("stretch"),
        )
        .groupBy("application_id", "last_utc")
        .agg(
            F.sum("stages").alias("stage_count"),
            _concat_in_order(F.col("stretch"), "hour").alias("stage_path"),
        )
    )
