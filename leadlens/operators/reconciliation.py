"""Reconcile collected reports against each other, their restatements and the ping log.

`report_totals` arguments are the union of `sources.reports.aggregate_daily_totals` for the tier and affiliate reports.
`ping_outcomes` arguments come from `aggregate_logged_outcomes` or `aggregate_stored_outcomes`.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.labels import SOURCES, is_sold
from leadlens.functions.numbers import (
    MONEY,
    sum_money,
    coalesce_zero,
    safe_divide,
    relative_difference,
    total,
    totals,
)
from leadlens.functions.times import local_date
from leadlens.operators.frames import (
    explode_rows,
    null_safe_not_in,
    full_outer_join,
    union_by_name,
)
from leadlens.operators.pings import (
    outcome_aggregates_from_counts,
    has_time_of_day,
    outcome_aggregates,
    with_defaults,
)
from leadlens.operators.series import DAYS_PER_WEEK
from leadlens.settings import DateRange, Settings

# Each feed's column names for volume, sales and revenue.
FEED_MEASURES = {
    "tiers": ("sent", "accepted", "revenue"),
    **dict.fromkeys(SOURCES, ("received", "sold", "revenue")),
}
ADDITIVITY_BOUNDS = (0.97, 1.03)
MAX_MISSING_DAYS = 2


class Tolerance(NamedTuple):
    warn: float
    fail: float
    if_not_stored: str


RESTATEMENT_TOLERANCE = Tolerance(0.005, 0.03, "fail")
CROSS_CHECK_TOLERANCE = Tolerance(0.01, 0.05, "warn")


def worst_grade(grades: Column) -> Column:
    """Return the most severe grade in an array, or `ok` if it is empty."""
    return F.coalesce(
        *[F.when(F.array_contains(grades, grade), grade) for grade in ("fail", "warn")],
        F.lit("ok"),
    )


def verify_additivity(range_totals: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Check that a shard's daily reports sum to its report for the full date range.

    If the platform interpreted date ranges differently than assumed, every day would be double-counted
    or shifted, and no other check would detect it. Both inputs have one row per report.
    """
    measures = FEED_MEASURES["tiers"]
    first_date = F.col("first_date")
    last_date = F.col("last_date")
    range_reports = range_totals.select(
        "fetch_id",
        "shard_id",
        F.col("business_date").alias("first_date"),
        F.col("end_date").alias("last_date"),
        *[F.col(name).alias(f"span_{name}") for name in measures],
    )
    ratio_columns = [f"{name}_ratio" for name in measures]
    within_bounds = F.array_compact(
        F.array(*[F.col(name).between(*ADDITIVITY_BOUNDS) for name in ratio_columns])
    )
    return (
        range_reports.withColumn(
            "business_date",
            F.explode_outer(
                F.when(first_date <= last_date, F.sequence(first_date, last_date))
            ),
        )
        .join(
            daily_totals.select("shard_id", "business_date", *measures),
            ["shard_id", "business_date"],
            "left",
        )
        .groupBy(range_reports.columns)
        .agg(
            F.count(measures[0]).cast("int").alias("days_found"),
            *[
                safe_divide(total(name), f"span_{name}").alias(f"{name}_ratio")
                for name in measures
            ],
        )
        .select(
            "fetch_id", "shard_id", first_date, last_date, "days_found", *ratio_columns
        )
        .withColumn(
            "verdict", F.when(F.array_min(within_bounds), "match").otherwise("mismatch")
        )
    )


def _to_common_schema(df: DataFrame, prefix: str) -> DataFrame:
    is_tiers = F.col("feed") == "tiers"
    column_mappings = zip(
        ("volume", "sold", "money"),
        FEED_MEASURES["tiers"],
        FEED_MEASURES[SOURCES[0]],
        strict=True,
    )
    return df.select(
        "business_date",
        "feed",
        *[
            F.when(is_tiers, F.col(tier_column))
            .otherwise(F.col(affiliate_column))
            .alias(f"{prefix}_{name}")
            for name, tier_column, affiliate_column in column_mappings
        ],
    )


def aggregate_logged_outcomes(pings: DataFrame) -> DataFrame:
    """Aggregate reached pings, sales and sold value by day, lender, affiliate and inclusion in hourly totals."""
    grouped = with_defaults(pings).groupBy(
        "business_date",
        "lender_id",
        "affiliate_id",
        has_time_of_day().alias("in_hours"),
    )
    return grouped.agg(*outcome_aggregates()).withColumn("in_days", F.lit(True))


def aggregate_stored_outcomes(
    tier_counts: DataFrame, hourly_sales: DataFrame
) -> DataFrame:
    """Like `aggregate_logged_outcomes`, but from the stored daily and hourly tables, either of which may be corrupt."""
    daily = tier_counts.groupBy("business_date", "lender_id").agg(
        *outcome_aggregates_from_counts()
    )
    return union_by_name(
        [
            daily.withColumn("in_days", F.lit(True)),
            hourly_sales.withColumn("in_hours", F.lit(True)),
        ]
    )


def _outcome_sums(condition: Column, prefix: str) -> list[Column]:
    counts = [
        total(name, condition).alias(f"{prefix}{name}") for name in ("reached", "sold")
    ]
    return [*counts, sum_money("sold_value", condition).alias(f"{prefix}sold_value")]


def day_figures(
    report_totals: DataFrame,
    tier_rows: DataFrame,
    affiliate_rows: DataFrame,
    ping_outcomes: DataFrame,
) -> DataFrame:
    """Return each feed's reported daily totals alongside the sums of its detail rows, to expose discrepancies.

    For the ping log, the detail rows are the pings with a time of day, the only ones the hourly pages can show.
    """
    details = union_by_name(
        [
            tier_rows.withColumn("feed", F.lit("tiers")),
            affiliate_rows.withColumnRenamed("source", "feed"),
        ]
    )
    logged = (
        ping_outcomes.groupBy("business_date", F.lit("pings").alias("feed"))
        .agg(
            *_outcome_sums(F.col("in_days"), "total_"),
            *_outcome_sums(F.col("in_hours"), "detail_"),
        )
        .toDF(
            "business_date",
            "feed",
            *[
                f"{prefix}_{name}"
                for prefix in ("total", "detail")
                for name in ("volume", "sold", "money")
            ],
        )
    )
    reported = (
        union_by_name(
            [
                _to_common_schema(report_totals, "total"),
                _to_common_schema(details, "detail"),
            ]
        )
        .groupBy("business_date", "feed")
        .agg(
            *totals(["total_volume", "total_sold"], ["total_money"]),
            *totals(["detail_volume", "detail_sold"], ["detail_money"]),
        )
    )
    return reported.unionByName(logged)


def reconcile_days(
    report_totals: DataFrame,
    restated_totals: DataFrame,
    ping_outcomes: DataFrame,
    period: DateRange,
    settings: Settings,
) -> DataFrame:
    """Grade each day's stored totals against the restated reports, each other, and the ping log."""

    def pivot_by_feed(df: DataFrame, prefix: str) -> DataFrame:
        return df.where(period.contains()).select(
            "business_date",
            *[
                F.when(F.col("feed") == feed, F.col(name)).alias(
                    f"{prefix}_{feed}_{name}"
                )
                for feed, names in FEED_MEASURES.items()
                for name in names
            ],
        )

    is_included_lender = null_safe_not_in("lender_id", settings.excluded_lenders)
    in_hourly_reports = (
        is_included_lender
        & null_safe_not_in("affiliate_id", settings.test_affiliates)
        & F.col("in_hours")
    )
    conditions = {
        "log_": F.col("in_days"),
        "kept_": F.col("in_days") & is_included_lender,
        "hourly_": in_hourly_reports,
    }
    logged = (
        ping_outcomes.where(period.contains())
        .groupBy("business_date")
        .agg(
            *[
                sum_expr
                for prefix, condition in conditions.items()
                for sum_expr in _outcome_sums(condition, prefix)
            ]
        )
    )
    one_row = ping_outcomes.sparkSession.range(1, numPartitions=1)
    calendar = one_row.select(F.explode(period.calendar()).alias("business_date"))
    daily_totals = full_outer_join(
        [
            calendar,
            pivot_by_feed(report_totals, "stored"),
            pivot_by_feed(restated_totals, "restated"),
            logged,
        ],
        ["business_date"],
    )

    def build_check(
        name: str, stored_expr: str, other_expr: str, tolerance: Tolerance
    ) -> dict:
        operands = {
            "stored": F.expr(stored_expr).cast(MONEY),
            "other": F.expr(other_expr).cast(MONEY),
        }
        return {"check_name": name, **operands, **tolerance._asdict()}

    checks = [
        build_check(
            f"{feed}_{name}",
            f"stored_{feed}_{name}",
            f"restated_{feed}_{name}",
            RESTATEMENT_TOLERANCE,
        )
        for feed, names in FEED_MEASURES.items()
        for name in names
    ] + [
        build_check(
            "revenue_across",
            "stored_tiers_revenue",
            "stored_external_revenue + stored_internal_revenue",
            CROSS_CHECK_TOLERANCE,
        ),
        build_check(
            "sent_reached", "stored_tiers_sent", "log_reached", CROSS_CHECK_TOLERANCE
        ),
        build_check("hourly_sold", "hourly_sold", "kept_sold", CROSS_CHECK_TOLERANCE),
        build_check(
            "hourly_value",
            "hourly_sold_value",
            "kept_sold_value",
            CROSS_CHECK_TOLERANCE,
        ),
    ]
    relative_diff = relative_difference("stored", "other")
    grade = (
        F.when(F.col("stored").isNull(), F.col("if_not_stored"))
        .when(relative_diff > F.col("fail"), "fail")
        .when(relative_diff <= F.col("warn"), "ok")
        .otherwise("warn")
    )
    return (
        daily_totals.select("business_date", explode_rows(*checks))
        .select(
            "business_date",
            "check_name",
            *[F.col(name).cast("double") for name in ("stored", "other")],
            relative_diff.alias("gap"),
            grade.alias("grade"),
        )
        .withColumn(
            "day_grade",
            worst_grade(
                F.collect_set("grade").over(Window.partitionBy("business_date"))
            ),
        )
    )


def collection_health(
    attempts: DataFrame, shards: DataFrame, kinds: Sequence[str], period: DateRange
) -> DataFrame:
    """Grade collection freshness and completeness per shard and kind. `attempts` are daily fetches with a `good` flag."""
    day, is_ok = F.col("business_date"), F.col("ok")
    last_week = DateRange.ending(period.end, DAYS_PER_WEEK)
    fetch_stats = (
        attempts.groupBy("shard_id", "kind", day)
        .agg(F.bool_or("good").alias("ok"))
        .groupBy("shard_id", "kind")
        .agg(
            F.max(F.when(is_ok, day)).alias("latest_ok"),
            F.collect_set(F.when(is_ok & period.contains(), day)).alias("ok_dates"),
            F.count_if(~is_ok & (day >= last_week.start)).cast("int").alias("failures"),
        )
    )
    missing_dates = F.coalesce(
        F.array_except(period.calendar(), "ok_dates"), period.calendar()
    )
    is_degraded = (
        (F.col("missing_days") > 0) | F.col("stale") | (F.col("failed_last_7") > 0)
    )
    return (
        shards.select("shard_id")
        .distinct()
        .withColumn("kind", F.explode(F.lit(list(kinds))))
        .join(fetch_stats, ["shard_id", "kind"], "left")
        .select(
            "shard_id",
            "kind",
            "latest_ok",
            (period.days - F.size(missing_dates)).alias("ok_days"),
            F.size(missing_dates).alias("missing_days"),
            F.array_max(missing_dates).alias("newest_missing"),
            coalesce_zero("failures").alias("failed_last_7"),
            F.coalesce(F.col("latest_ok") < period.end, F.lit(True)).alias("stale"),
        )
        .withColumn(
            "grade",
            F.when(F.col("missing_days") > MAX_MISSING_DAYS, "fail")
            .when(is_degraded, "warn")
            .otherwise("ok"),
        )
    )


def summarize_health_by_kind(health: DataFrame) -> DataFrame:
    """Roll up `collection_health` to one row per kind, taking the worst value of each metric across shards."""
    return health.groupBy("kind").agg(
        F.count("*").alias("shards"),
        F.count_if("stale").alias("stale_shards"),
        F.min("latest_ok").alias("latest_ok"),
        F.max("missing_days").alias("missing_days"),
        worst_grade(F.collect_set("grade")).alias("grade"),
    )


def count_lookup_mismatches(pings: DataFrame, tiers: DataFrame) -> DataFrame:
    """Count the pings per day that do not match the tier lookup table.

    Reports resolve a ping's tier and lender from the lookup and treat its cost as the list price. This
    shows when either assumption stops holding, and how much sold value is affected.
    """
    tier_lookup = tiers.select(
        "tier_id", F.col("lender_id").alias("listed_lender"), "price"
    )
    is_price_mismatch = F.col("cost") != F.col("price")
    return (
        with_defaults(pings)
        .groupBy("business_date", "lender_id", "tier_id", "cost")
        .agg(F.count("*").alias("pings"), F.count_if(is_sold()).alias("sold"))
        .join(tier_lookup, "tier_id", "left")
        .groupBy("business_date")
        .agg(
            *totals(["pings"]),
            total("pings", F.col("price").isNull()).alias("unlisted_tier"),
            total("pings", F.col("lender_id") != F.col("listed_lender")).alias(
                "other_lender"
            ),
            total("pings", is_price_mismatch).alias("other_price"),
            sum_money(
                (F.col("cost") - F.col("price")) * F.col("sold"), is_price_mismatch
            ).alias("sold_above_list"),
        )
    )


def reconcile_sales(pings: DataFrame, accepts: DataFrame, time_zone: str) -> DataFrame:
    """Reconcile sold pings with accept records, returning match counts and the match rate per tier.

    Sales are deduplicated by application and tier on both sides. A sale accepted before the log's first
    day cannot appear in the log, so it is counted as `before_log` and excluded from the match rate.
    """
    log_start_date = pings.agg(F.min("business_date")).first()[0]
    is_before_log = F.coalesce(
        local_date("created_utc", time_zone) < F.lit(log_start_date), F.lit(False)
    )
    sales_dfs = [
        pings.where(is_sold()).withColumns(
            {"pinged": F.lit(True), "early": F.lit(False)}
        ),
        accepts.withColumns({"pinged": F.lit(False), "early": is_before_log}),
    ]
    in_log = F.col("in_log")
    in_accepts = F.col("recorded")
    is_comparable = ~F.col("early")
    return (
        union_by_name(
            df.select("application_id", "tier_id", "pinged", "early")
            for df in sales_dfs
        )
        .dropna(subset="application_id")
        .groupBy("application_id", coalesce_zero("tier_id").alias("tier_id"))
        .agg(
            F.bool_or("pinged").alias("in_log"),
            F.bool_or(~F.col("pinged")).alias("recorded"),
            F.bool_and("early").alias("early"),
        )
        .groupBy("tier_id")
        .agg(
            F.count_if(in_log & in_accepts).alias("matched"),
            F.count_if(~in_accepts).alias("ping_only"),
            F.count_if(~in_log & is_comparable).alias("accept_only"),
            F.count_if("early").alias("before_log"),
            safe_divide(
                F.count_if(in_log & in_accepts), F.count_if(is_comparable)
            ).alias("match_rate"),
        )
    )
