"""Warehouse dimension and fact tables. Timestamps are stored in UTC and reported by local business day."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions import ColumnOrName
from leadlens.functions.labels import STAGES, stage_attribute
from leadlens.functions.text import trim_to_null
from leadlens.functions.times import (
    date_key,
    financial_year,
    timestamp_ntz_literal,
    to_local_time,
)
from leadlens.operators.frames import (
    top_k_per_group,
    bloom_filter_by_ids,
    union_by_name,
)
from leadlens.session import create_local_df
from leadlens.settings import DateRange

CALENDAR_RANGE = DateRange(date(2021, 1, 1), date(2032, 12, 31))


def deduplicate_events(
    stage_events: DataFrame, where: Column | None = None
) -> DataFrame:
    """Keep the earliest-loaded row per `event_id`, since replaying an interrupted load creates duplicates.

    `where` applies to the deduplicated rows, so it cannot simply be pushed down: a matching row may have an
    earlier duplicate that does not match. Those duplicates are found by scanning only ids and load times, with
    unrelated ids filtered out before the shuffle. When ids increase over time, their range also enables data
    skipping on that scan.
    """
    if where is None:
        return top_k_per_group(stage_events, ["event_id"], ["loaded_utc"]).drop("place")
    matching_df = stage_events.where(where).withColumn("wanted", F.lit(True))
    non_matching_df = stage_events.where(~where.eqNullSafe(True)).select(
        "event_id", "loaded_utc"
    )
    candidate_duplicates_df = bloom_filter_by_ids(
        non_matching_df, matching_df, "event_id"
    )
    earliest_df = top_k_per_group(
        union_by_name([matching_df, candidate_duplicates_df]),
        ["event_id"],
        ["loaded_utc", F.desc("wanted")],
    )
    return earliest_df.where("wanted").drop("wanted", "place")


def created_since(cutoff: datetime) -> Column:
    """Return a filter on the stored UTC column, which allows Parquet predicate pushdown."""
    return F.col("created_utc") >= timestamp_ntz_literal(cutoff)


def with_business_time(df: DataFrame, zone: str) -> DataFrame:
    """Add `created_local` and its `date_key`."""
    return df.withColumn(
        "created_local", to_local_time("created_utc", zone)
    ).withColumn("date_key", date_key("created_local"))


def financial_label(day: ColumnOrName) -> Column:
    return F.concat(F.lit("FY"), financial_year(day).cast("string"))


def build_calendar_rows(days: DataFrame) -> DataFrame:
    """Derive the calendar attributes of each `calendar_date`. Weeks are ISO weeks, starting on Monday."""
    day = F.col("calendar_date")
    return days.select(
        date_key(day).alias("date_key"),
        day,
        F.year(day).alias("calendar_year"),
        F.quarter(day).alias("calendar_quarter"),
        F.month(day).alias("month_no"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.trunc(day, "month").alias("month_start"),
        F.dayofmonth(day).alias("day_of_month"),
        (F.weekday(day) + 1).alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        (F.weekday(day) >= 5).alias("is_weekend"),
        F.weekofyear(day).alias("iso_week"),
        F.date_sub(day, F.weekday(day)).alias("week_start"),
        financial_year(day).alias("financial_year"),
        F.quarter(F.add_months(day, 6)).alias("financial_quarter"),
        financial_label(day).alias("financial_label"),
    )


def dim_date(spark: SparkSession, period: DateRange = CALENDAR_RANGE) -> DataFrame:
    return build_calendar_rows(
        spark.range(1, numPartitions=1).select(
            F.explode(period.calendar()).alias("calendar_date")
        )
    )


def dim_stage(spark: SparkSession) -> DataFrame:
    return create_local_df(
        spark,
        STAGES,
        "stage_code int, stage_label string, funnel_order int, in_funnel boolean",
    )


def dim_affiliate(affiliates: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Build the affiliate dimension, joining group attributes from `groups` when it is provided."""
    dim_df = affiliates.select(
        "affiliate_id",
        F.col("name").alias("affiliate_name"),
        "display_name",
        "group_id",
        "group_name",
        "commission_type",
        "commission_value",
        "is_internal",
        "is_active",
        "is_deleted",
        "created_utc",
        "modified_utc",
    )
    return (
        dim_df
        if groups is None
        else dim_df.drop("group_name").join(groups, "group_id", "left")
    )


def dim_lender(lender_tiers: DataFrame) -> DataFrame:
    """Build the lender dimension by aggregating tiers. A lender is active if any of its tiers is."""
    return (
        lender_tiers.where(F.col("lender_id").isNotNull())
        .groupBy("lender_id")
        .agg(
            F.max(trim_to_null("lender_name")).alias("lender_name"),
            F.count("*").alias("tiers"),
            (F.count_if("is_active") > 0).alias("is_active"),
        )
    )


def dim_lead(leads: DataFrame, zone: str) -> DataFrame:
    """Build the lead dimension, with no personal identifiers other than `lead_id`."""
    return with_business_time(
        leads.select("lead_id", "state_code", "city", "created_utc"), zone
    )


def fact_accept(accepts: DataFrame, zone: str) -> DataFrame:
    """Build the fact table of recorded sales. An application can have several."""
    columns = [
        "accept_id",
        "application_id",
        "lead_id",
        "affiliate_id",
        "tier_id",
        "created_utc",
    ]
    return with_business_time(accepts.select(columns), zone)


def fact_application(applications: DataFrame, zone: str) -> DataFrame:
    """Build the application fact table, dropping PII columns and adding the ratio of loan to monthly income."""
    base_df = applications.select(
        "application_id",
        "lead_id",
        "affiliate_id",
        "state_code",
        "post_code",
        "employment_status",
        "loan_purpose",
        "monthly_income",
        "loan_amount",
        "created_utc",
    )
    loan_to_income = F.try_divide("loan_amount", "monthly_income").try_cast(
        "decimal(18,4)"
    )
    return with_business_time(base_df, zone).withColumn(
        "loan_to_income", loan_to_income
    )


def fact_stage(stage_events: DataFrame, zone: str) -> DataFrame:
    """Deduplicate stage events and add stage labels and local time. Unknown stages are kept with null labels."""
    return with_business_time(deduplicate_events(stage_events), zone).select(
        "event_id",
        "application_id",
        "affiliate_id",
        "stage_code",
        stage_attribute("label").alias("stage_label"),
        stage_attribute("funnel_order").alias("funnel_order"),
        stage_attribute("in_funnel").alias("in_funnel"),
        "created_utc",
        "created_local",
        "date_key",
        "loaded_utc",
    )
