"""Aggregate the ping log into counts with no lead or application IDs, and build reports from those counts.

`cost` is the tier's list price and is set on every ping, so it only represents revenue for sold pings.
Ping timestamps are already in local time and are never converted.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.labels import (
    DECLINED,
    FILTER_FAILED,
    REACHED_LENDER_STATUSES,
    is_reached,
    is_sold,
    status_label,
)
from leadlens.functions.numbers import (
    MONEY,
    sum_money,
    coalesce_zero,
    percent,
    safe_divide,
    total,
    totals,
)
from leadlens.functions.text import null_if_empty, placeholder_name
from leadlens.operators.frames import null_safe_not_in, full_outer_join, top_k
from leadlens.session import checkpointed
from leadlens.settings import DateRange

ZERO_DEFAULT_COLUMNS = ("affiliate_id", "lender_id", "tier_id", "status_code", "cost")
COST_SCALE_FACTOR = 10_000
HOURLY_SALES_KEY = (
    "business_date",
    "local_hour",
    "affiliate_id",
    "lender_id",
    "tier_id",
)


def with_defaults(pings: DataFrame) -> DataFrame:
    """Fill nulls in `ZERO_DEFAULT_COLUMNS` with 0, since the platform omits zero-valued fields."""
    return pings.withColumns(
        {name: coalesce_zero(name) for name in ZERO_DEFAULT_COLUMNS}
    )


def has_time_of_day(text: str = "created_local") -> Column:
    """Check whether the timestamp has a valid hour. Pings without one count in daily but not hourly totals."""
    return F.coalesce(
        F.col(text).rlike(r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3])"), F.lit(False)
    )


def extract_hour(text: str = "created_local") -> Column:
    return F.substring(text, 12, 2).try_cast("int")


def truncate_to_minute() -> Column:
    return F.substring("created_local", 1, 16)


def sum_cost(where: Column | None = None) -> Column:
    """Sum list prices as integer ten-thousandths, which is exact and much cheaper than a wide decimal sum."""
    scaled_sum = total((F.col("cost") * COST_SCALE_FACTOR).cast("bigint"), where)
    return (scaled_sum.cast("decimal(20,0)") / COST_SCALE_FACTOR).cast(MONEY)


def outcome_aggregates() -> list[Column]:
    """Return the `reached`, `sold` and `sold_value` aggregate expressions for raw pings."""
    return [
        F.count_if(is_reached()).alias("reached"),
        F.count_if(is_sold()).alias("sold"),
        sum_cost(is_sold()).alias("sold_value"),
    ]


def outcome_aggregates_from_counts() -> list[Column]:
    """Return the equivalent of `outcome_aggregates` for rows pre-aggregated by status."""
    return [
        total("pings", is_reached()).alias("reached"),
        total("pings", is_sold()).alias("sold"),
        sum_money("cost", is_sold()).alias("sold_value"),
    ]


def _count_daily_pings(pings: DataFrame, *keys: str) -> DataFrame:
    return (
        with_defaults(pings)
        .groupBy("business_date", *keys, "status_code")
        .agg(
            F.count("*").alias("pings"),
            F.count_distinct("application_id").alias("applications"),
            sum_cost().alias("cost"),
        )
    )


def pings_by_tier(pings: DataFrame) -> DataFrame:
    """Aggregate pings, distinct applications and list price by day, lender, tier and status."""
    return _count_daily_pings(pings, "lender_id", "tier_id")


def pings_by_affiliate(pings: DataFrame) -> DataFrame:
    """Aggregate pings, distinct applications and list price by day, affiliate and status."""
    return _count_daily_pings(pings, "affiliate_id")


def pings_by_pair(pings: DataFrame) -> DataFrame:
    """Aggregate pings and list price by day, affiliate, lender and status."""
    return _count_daily_pings(pings, "affiliate_id", "lender_id").drop("applications")


def compute_daily_totals(pings: DataFrame) -> DataFrame:
    """Count pings, distinct leads and distinct applications per day.

    Distinct counts cannot be rolled up from a finer grain. An application's pings are adjacent in the log,
    so pre-aggregating them is nearly free and leaves a tenth of the rows for the two distinct counts.
    """
    return (
        pings.groupBy("business_date", "lead_id", "application_id")
        .count()
        .groupBy("business_date")
        .agg(
            total("count").alias("pings"),
            F.count_distinct("lead_id").alias("leads"),
            F.count_distinct("application_id").alias("applications"),
        )
    )


def day_marks(pings: DataFrame) -> DataFrame:
    """Return the latest ping minute (`as_of`) and highest ping hour (`last_hour`) for each day with pings.

    The two can disagree, because a day's log may include pings created on another day.
    """
    # Filtering on the count stops the optimizer from eliminating this aggregation and sorting every ping instead.
    minute_counts = pings.groupBy(
        "business_date", truncate_to_minute().alias("minute")
    ).count()
    return (
        minute_counts.where(F.col("count") > 0)
        .groupBy("business_date")
        .agg(*latest_minutes())
    )


def latest_minutes() -> list[Column]:
    """Return the aggregate expressions for `day_marks`. Requires a `minute` column from `truncate_to_minute`."""
    time_columns = {"as_of": F.col("minute"), "last_hour": extract_hour("minute")}
    return [
        F.max(F.when(has_time_of_day("minute"), value)).alias(name)
        for name, value in time_columns.items()
    ]


def compute_daily_summary(pings: DataFrame) -> DataFrame:
    """Return each day's totals, reached pings, sold value and `as_of`, for checking that a delivery is complete."""
    outcomes = pings.groupBy("business_date").agg(*outcome_aggregates()).drop("sold")
    return full_outer_join(
        [compute_daily_totals(pings), outcomes, day_marks(pings).drop("last_hour")],
        ["business_date"],
    )


def select_lead_pings(pings: DataFrame) -> DataFrame:
    """Filter to pings with a lead ID and a time of day, adding the sort key `first` and a `sold` flag."""
    timed_pings = with_defaults(pings).where(
        has_time_of_day() & F.col("lead_id").isNotNull()
    )
    return timed_pings.withColumns(
        {
            "first": F.struct("created_local", "ping_id", "affiliate_id"),
            "sold": is_sold(),
        }
    )


def first_and_sold() -> list[Column]:
    """Return per-lead aggregate expressions for `select_lead_pings` rows. They can also merge partial results."""
    return [F.min("first").alias("first"), F.bool_or("sold").alias("sold")]


def get_first_ping_per_lead(pings: DataFrame) -> DataFrame:
    """Return one row per day and lead, with its `first` timestamped ping and whether any such ping `sold`."""
    return (
        select_lead_pings(pings)
        .groupBy("lead_id", "business_date")
        .agg(*first_and_sold())
    )


def count_first_pings(firsts: DataFrame) -> DataFrame:
    """Count the rows of `get_first_ping_per_lead` by day, hour and affiliate."""
    hour = extract_hour("first.created_local").alias("local_hour")
    return firsts.groupBy("business_date", hour, "first.affiliate_id").agg(
        F.count("*").alias("leads"), F.count_if("sold").alias("sold_leads")
    )


def hourly_leads(pings: DataFrame) -> DataFrame:
    """Count each lead once per day, under its first ping's hour and affiliate, so hourly counts are additive."""
    return count_first_pings(get_first_ping_per_lead(pings))


def answered_pings(pings: DataFrame) -> DataFrame:
    """Filter to timestamped pings that reached a lender or failed its filters, and add `local_hour`."""
    answered = with_defaults(pings).where(
        F.col("status_code").isin(FILTER_FAILED, *REACHED_LENDER_STATUSES)
        & has_time_of_day()
    )
    return answered.withColumn("local_hour", extract_hour())


def sales_counts() -> list[Column]:
    """Return the aggregate expressions that `hourly_sales` applies to `answered_pings`."""
    return [
        *outcome_aggregates(),
        F.count_if(F.col("status_code") == FILTER_FAILED).alias("filtered"),
    ]


def hourly_sales(pings: DataFrame) -> DataFrame:
    """Aggregate reached pings, sales, sold value and filter failures by hour, affiliate, lender and tier."""
    return answered_pings(pings).groupBy(*HOURLY_SALES_KEY).agg(*sales_counts())


def with_as_of(hours: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add each day's `as_of` from `day_marks`, which has one row per calendar day and so can be broadcast."""
    return hours.join(F.broadcast(watermarks), "business_date").select(
        *hours.columns, "as_of"
    )


def hourly_filtered(sales: DataFrame) -> DataFrame:
    """Sum filter failures from `hourly_sales` by hour, affiliate and lender, omitting groups with none."""
    filter_failures = sales.where(F.col("filtered") > 0)
    return filter_failures.groupBy(
        "business_date", "local_hour", "affiliate_id", "lender_id"
    ).agg(*totals(["filtered"]))


def _filter_period_and_lenders(
    tier_counts: DataFrame, period: DateRange, excluded_lenders: Iterable[int]
) -> DataFrame:
    return tier_counts.where(
        period.contains() & null_safe_not_in("lender_id", excluded_lenders)
    )


def status_mix(
    tier_counts: DataFrame, period: DateRange, excluded_lenders: Iterable[int] = ()
) -> DataFrame:
    """Break down the period's pings by response status."""
    status_counts = checkpointed(
        _filter_period_and_lenders(tier_counts, period, excluded_lenders)
        .groupBy("status_code")
        .agg(
            F.count_distinct("lender_id").alias("lenders"), *totals(["pings"], ["cost"])
        )
    )
    labels = [status_label().alias("status_label"), is_reached().alias("is_reached")]
    share = safe_divide("pings", status_counts.agg(F.sum("pings")).scalar())
    return status_counts.select(
        "status_code", *labels, "pings", "lenders", "cost", share.alias("share")
    )


def reach(
    tier_counts: DataFrame,
    days: DataFrame,
    period: DateRange,
    excluded_lenders: Iterable[int] = (),
) -> DataFrame:
    """Return one row of summary metrics. Leads and applications count once per day, as in `compute_daily_totals`."""
    volume = days.where(period.contains()).agg(
        *totals(["pings", "leads", "applications"])
    )
    outcomes = _filter_period_and_lenders(tier_counts, period, excluded_lenders).agg(
        *outcome_aggregates_from_counts()
    )
    return full_outer_join([volume, outcomes], keys=[]).withColumns(
        {
            "reach_pct": percent("reached", "pings"),
            "acceptance_pct": percent("sold", "reached"),
            "reached_per_application": safe_divide("reached", "applications"),
        }
    )


def league(
    tier_counts: DataFrame,
    tiers: DataFrame,
    period: DateRange,
    excluded_lenders: Iterable[int] = (),
    k: int = 40,
) -> DataFrame:
    """Return the top `k` tiers by reached pings, with their sales and sold value."""
    tier_totals = (
        _filter_period_and_lenders(tier_counts, period, excluded_lenders)
        .groupBy("lender_id", "tier_id")
        .agg(
            *totals(["pings"]),
            *outcome_aggregates_from_counts(),
            total("pings", F.col("status_code") == DECLINED).alias("declined"),
        )
        .where(F.col("reached") > 0)
    )
    enriched = tier_totals.join(
        tiers.select("tier_id", "name", "lender_name"), "tier_id", "left"
    ).select(
        "lender_id",
        "tier_id",
        F.coalesce(null_if_empty("name"), placeholder_name("tier", "tier_id")).alias(
            "tier_name"
        ),
        F.coalesce(
            null_if_empty("lender_name"), placeholder_name("lender", "lender_id")
        ).alias("lender_name"),
        null_if_empty("name").isNotNull().alias("resolved"),
        "pings",
        "reached",
        "sold",
        "declined",
        "sold_value",
        safe_divide("sold", "reached").alias("acceptance"),
    )
    return top_k(enriched, k, "reached", ties=["lender_id", "tier_id"])
