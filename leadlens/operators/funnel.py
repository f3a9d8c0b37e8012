"""Application funnel aggregates, from receipt to sale, for the warehouse and the dashboard.

`events` are deduplicated stage events. Sales are derived from accept rows, never from stage events.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.labels import (
    FUNNEL_CODES,
    STAGE_CODES,
    is_stage,
    stage_attribute,
)
from leadlens.functions.numbers import (
    exact_mean,
    coalesce_zero,
    percent,
    safe_divide,
    total,
    totals,
)
from leadlens.functions.text import null_if_empty, placeholder_name
from leadlens.functions.times import (
    date_key,
    epoch_seconds,
    timestamp_ntz_literal,
    local_date,
)
from leadlens.operators.frames import union_by_name
from leadlens.operators.model import CALENDAR_RANGE, financial_label
from leadlens.settings import DateRange

MILESTONES = {
    "accepted_terms": "terms_accepted",
    "statement_extracted": "statement_extracted",
    "began_sell": "sell_begun",
    "completed_sell": "sell_completed",
    "received_offer": "offer",
    "offer_accepted": "offer_accepted",
    "reached_interstitial": "interstitial",
    "declined": "decline",
}


def with_accept_counts(applications: DataFrame, accepts: DataFrame) -> DataFrame:
    """Add `accept_events` and `sold` columns. Accepts are aggregated before the join to avoid fan-out."""
    counts = accepts.groupBy("application_id").agg(F.count("*").alias("accept_events"))
    return applications.join(counts, "application_id", "left").withColumns(
        {
            "sold": F.col("accept_events").isNotNull(),
            "accept_events": coalesce_zero("accept_events"),
        }
    )


def application_funnel(events: DataFrame, zone: str) -> DataFrame:
    """Return the funnel depth, journey duration and outcome of each application.

    Stages are aggregated into a bitmask, so the distinct stage count and every milestone flag come from
    a single fixed-size aggregate.
    """
    journeys = (
        events.where(
            F.col("stage_code").isin(*FUNNEL_CODES) | is_stage("offer_accepted")
        )
        .groupBy("application_id")
        .agg(
            F.min("affiliate_id").alias("affiliate_id"),
            F.count("*").alias("stage_events"),
            F.bit_or(F.expr("shiftleft(1L, stage_code)")).alias("seen"),
            F.max(stage_attribute("funnel_order")).alias("deepest_order"),
            F.min("created_utc").alias("first_utc"),
            F.max("created_utc").alias("last_utc"),
            F.count_if(is_stage("offer")).alias("offer_count"),
        )
    )
    reached = {
        name: F.getbit("seen", F.lit(STAGE_CODES[stage])) == 1
        for name, stage in MILESTONES.items()
    }
    return journeys.select(
        "application_id",
        "affiliate_id",
        "stage_events",
        F.bit_count("seen").cast("bigint").alias("distinct_stages"),
        "deepest_order",
        "first_utc",
        "last_utc",
        (epoch_seconds("last_utc") - epoch_seconds("first_utc")).alias(
            "journey_seconds"
        ),
        date_key(local_date("first_utc", zone)).alias("date_key"),
        *[flag.alias(name) for name, flag in reached.items()],
        "offer_count",
        (reached["began_sell"] & ~reached["completed_sell"]).alias(
            "sell_never_completed"
        ),
    )


def daily_stage_counts(events: DataFrame, zone: str) -> DataFrame:
    """Count events and distinct applications per local date, affiliate and stage."""
    return events.groupBy(
        local_date("created_utc", zone).alias("local_date"),
        "affiliate_id",
        "stage_code",
    ).agg(
        F.count_distinct("application_id").alias("applications"),
        F.count("*").alias("stage_events"),
    )


def stage_funnel(events: DataFrame, zone: str) -> DataFrame:
    """Count applications at each funnel stage, with the percentage of those received from the affiliate that day.

    Journeys can span midnight, so the percentage can exceed 100.
    """
    counts = daily_stage_counts(
        events.where(F.col("stage_code").isin(*FUNNEL_CODES)), zone
    )
    received_count = F.max(F.when(is_stage("received"), F.col("applications")))
    return counts.select(
        date_key("local_date").alias("date_key"),
        "affiliate_id",
        "stage_code",
        stage_attribute("label").alias("stage_label"),
        stage_attribute("funnel_order").alias("funnel_order"),
        "applications",
        "stage_events",
        received_count.over(Window.partitionBy("local_date", "affiliate_id")).alias(
            "stage1_applications"
        ),
    ).withColumn("pct_of_stage1", percent("applications", "stage1_applications"))


def daily_performance(
    applications: DataFrame, accepts: DataFrame, dim_affiliate: DataFrame, zone: str
) -> DataFrame:
    """Aggregate applications, distinct leads and sales per affiliate and application date, regardless of sale date."""
    dated_applications = applications.withColumn(
        "day", local_date("created_utc", zone)
    ).where(CALENDAR_RANGE.contains("day"))
    return (
        with_accept_counts(dated_applications, accepts)
        .groupBy("day", "affiliate_id")
        .agg(
            F.count("*").alias("applications"),
            F.count_distinct("lead_id").alias("distinct_leads"),
            F.count_if("sold").alias("applications_sold"),
            total("accept_events").alias("accept_events"),
            exact_mean("loan_amount").alias("avg_loan"),
            exact_mean("monthly_income").alias("avg_income"),
        )
        .join(dim_affiliate, "affiliate_id", "left")
        .select(
            date_key("day").alias("date_key"),
            "affiliate_id",
            financial_label("day").alias("financial_label"),
            "affiliate_name",
            "is_internal",
            "applications",
            "distinct_leads",
            "applications_sold",
            "accept_events",
            percent("applications_sold", "applications").alias("sold_rate_pct"),
            "avg_loan",
            "avg_income",
        )
    )


def daily_applications(applications: DataFrame, zone: str) -> DataFrame:
    """Return the application count and mean loan amount per local date and affiliate."""
    return applications.groupBy(
        local_date("created_utc", zone).alias("local_date"), "affiliate_id"
    ).agg(
        F.count("*").alias("applications"), exact_mean("loan_amount").alias("avg_loan")
    )


def daily_accepts(accepts: DataFrame, zone: str) -> DataFrame:
    """Count sold applications and accept events per affiliate and local sale date."""
    return accepts.groupBy(
        local_date("created_utc", zone).alias("local_date"), "affiliate_id"
    ).agg(
        F.count_distinct("application_id").alias("applications_sold"),
        F.count("*").alias("accept_events"),
    )


def daily_volume(
    applied: DataFrame,
    accepted: DataFrame,
    period: DateRange,
    affiliate_id: int | None = None,
) -> DataFrame:
    """Compute applications, sales and sold rate per day from `daily_applications` and `daily_accepts`."""
    daily_counts = union_by_name([applied, accepted]).where(
        period.contains("local_date")
    )
    if affiliate_id is not None:
        daily_counts = daily_counts.where(F.col("affiliate_id") == affiliate_id)
    return (
        daily_counts.groupBy("local_date")
        .agg(
            total("applications").alias("applications"),
            total("applications_sold").alias("sold"),
        )
        .withColumn("sold_rate_pct", percent("sold", "applications"))
    )


def funnel_totals(stage_counts: DataFrame, period: DateRange) -> DataFrame:
    """Roll up `daily_stage_counts` into per-affiliate and overall funnel totals for the period.

    Not every affiliate emits the first stage, so `pct_of_received` is only computed per affiliate.
    """
    is_overall = F.grouping("affiliate_id") == 1
    received_count = F.max(
        F.when(
            is_stage("received") & (F.col("scope") == "affiliate"),
            F.col("applications"),
        )
    )
    return (
        stage_counts.where(
            period.contains("local_date") & F.col("stage_code").isin(*FUNNEL_CODES)
        )
        .groupingSets(
            [["affiliate_id", "stage_code"], ["stage_code"]],
            "affiliate_id",
            "stage_code",
        )
        .agg(
            F.when(is_overall, "all").otherwise("affiliate").alias("scope"),
            *totals(["applications"]),
        )
        .where(F.col("applications") > 0)
        .select(
            "scope",
            "affiliate_id",
            "stage_code",
            stage_attribute("funnel_order").alias("funnel_order"),
            "applications",
            percent(
                "applications",
                received_count.over(Window.partitionBy("affiliate_id", "scope")),
            ).alias("pct_of_received"),
        )
    )


def affiliate_summary(
    applied: DataFrame,
    accepted: DataFrame,
    stage_counts: DataFrame,
    affiliates: DataFrame,
    period: DateRange,
) -> DataFrame:
    """Summarize applications, sales, offers, declines and mean loan per affiliate from the three daily tables."""
    has_loan = F.col("avg_loan").isNotNull()
    name = F.coalesce(
        null_if_empty("display_name"),
        null_if_empty("name"),
        placeholder_name("Affiliate", "affiliate_id"),
    )
    return (
        union_by_name(
            [
                applied,
                accepted,
                stage_counts.withColumnRenamed("applications", "at_stage"),
            ]
        )
        .where(period.contains("local_date"))
        .groupBy("affiliate_id")
        .agg(
            total("applications").alias("applications"),
            total("applications_sold").alias("sold"),
            total("at_stage", is_stage("offer")).alias("offers"),
            total("at_stage", is_stage("decline")).alias("declines"),
            safe_divide(
                F.sum(F.col("avg_loan") * F.col("applications")),
                total("applications", has_loan),
            ).alias("avg_loan"),
        )
        .where(F.col("applications") > 0)
        .join(affiliates, "affiliate_id", "left")
        .select(
            "affiliate_id",
            name.alias("affiliate_name"),
            "applications",
            "sold",
            "offers",
            "declines",
            percent("sold", "applications").alias("sold_rate_pct"),
            "avg_loan",
        )
    )


def compare_definitions(
    candidates: Mapping[str, DataFrame],
    start: datetime,
    end: datetime,
    offsets: Mapping[str, timedelta],
) -> DataFrame:
    """Count rows and distinct applications in [`start`, `end`) for each candidate definition of a sale.

    `offsets` maps names to the UTC offsets in which to interpret both bounds. Reconciling the counts
    against a published figure shows which definition and day boundary produced it.
    """
    created_utc = F.col("created_utc")
    range_filters = {
        name: (created_utc >= timestamp_ntz_literal(start - offset))
        & (created_utc < timestamp_ntz_literal(end - offset))
        for name, offset in offsets.items()
    }
    in_widest_range = (
        created_utc >= timestamp_ntz_literal(start - max(offsets.values()))
    ) & (created_utc < timestamp_ntz_literal(end - min(offsets.values())))

    def count_by_boundary(candidate: str, df: DataFrame) -> DataFrame:
        per_application = (
            df.where(in_widest_range)
            .groupBy("application_id")
            .agg(
                *[
                    F.count_if(condition).alias(name)
                    for name, condition in range_filters.items()
                ]
            )
        )
        has_application_id = F.col("application_id").isNotNull()
        boundary_counts = [
            F.struct(
                F.lit(name).alias("boundary"),
                total(name).alias("row_count"),
                F.count_if(has_application_id & (F.col(name) > 0)).alias(
                    "applications"
                ),
            )
            for name in offsets
        ]
        return per_application.agg(F.array(*boundary_counts).alias("figures")).select(
            F.lit(candidate).alias("candidate"), F.inline("figures")
        )

    return union_by_name(
        count_by_boundary(candidate, df) for candidate, df in candidates.items()
    )
