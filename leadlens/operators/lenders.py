"""Commercial reports on lenders and their tiers, built from the daily rows of the tier report."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.numbers import sum_money, percent, safe_divide, total, totals
from leadlens.functions.text import trim_to_null
from leadlens.operators import series
from leadlens.operators.frames import top_k
from leadlens.operators.lookups import with_lender, with_lender_or_fallback
from leadlens.session import checkpointed
from leadlens.settings import DateRange

COUNT_COLUMNS = ("processed", "sent", "accepted", "redirect")
EARNINGS_COLUMNS = ("revenue", "commission", "profit")
# Maps the report's column names to their buyer-side equivalents.
BUYER_COLUMN_MAP = {"processed": "offered", "sent": "passed", "accepted": "bought"}
BUYER_MEASURES = (*BUYER_COLUMN_MAP.values(), "revenue")

ACCEPTANCE = series.Measure("acceptance", "accepted", "sent")
MEASURES = (
    series.Measure("filter_pass", "sent", "processed"),
    ACCEPTANCE,
    series.Measure("redirect_rate", "redirect", "accepted"),
)

EVENT_DAYS = 35
NEW_WITHIN_DAYS = 14
INACTIVE_AFTER_DAYS = 5
BASELINE_DAYS = 14
MIN_BOUGHT_BEFORE_STOP = 14


def lender_daily(
    tier_rows: DataFrame,
    tiers: DataFrame,
    period: DateRange,
    excluded_lenders: Iterable[int] = (),
) -> DataFrame:
    """Aggregate tier rows into daily totals per lender and across all lenders."""
    is_lender = F.grouping("lender_id") == 0
    return (
        with_lender_or_fallback(
            tier_rows.where(period.contains()), tiers, excluded_lenders, "lender_name"
        )
        .groupingSets(
            [["business_date", "lender_id"], ["business_date"]],
            "business_date",
            "lender_id",
        )
        .agg(
            F.when(is_lender, "lender").otherwise("all").alias("scope"),
            F.when(
                is_lender, F.max(F.coalesce(trim_to_null("lender_name"), "tier_name"))
            ).alias("lender_name"),
            *totals(COUNT_COLUMNS, EARNINGS_COLUMNS),
        )
        .select(
            "scope",
            "business_date",
            "lender_id",
            "lender_name",
            *COUNT_COLUMNS,
            *EARNINGS_COLUMNS,
        )
    )


class LenderTrends:
    """Filter pass, acceptance and redirect rate trends per lender.

    Revenue is summed over `period`; trends use at least four weeks of data.
    """

    def __init__(
        self,
        tier_rows: DataFrame,
        tiers: DataFrame,
        period: DateRange,
        excluded_lenders: Iterable[int] = (),
        thresholds: series.Thresholds = series.DEFAULT_THRESHOLDS,
    ) -> None:
        daily_df = checkpointed(
            with_lender_or_fallback(
                tier_rows.where(period.for_trends().contains()), tiers, excluded_lenders
            )
            .groupBy("lender_id", "business_date")
            .agg(*totals(COUNT_COLUMNS, ["revenue"]))
        )
        offered_in_period = F.sum(F.when(period.contains(), F.col("processed"))).over(
            Window.partitionBy("lender_id")
        )
        self._daily = (
            daily_df.withColumn("offered", offered_in_period)
            .where(F.col("offered") > 0)
            .drop("offered")
        )
        self._axis = series.observed_dates(daily_df)
        self._period = period
        self._thresholds = thresholds

    def alerts(self) -> DataFrame:
        """Compare the latest week's rates with earlier weeks and flag statistically significant drops."""
        totals_df = (
            series.with_recent_flag(self._daily, self._axis)
            .select("*", series.unpivot_measures(MEASURES))
            .groupBy("lender_id", "measure")
            .agg(
                (total("denominator") >= self._thresholds.min_drawable).alias(
                    "drawable"
                ),
                sum_money("revenue", self._period.contains()).alias("revenue"),
                *series.recent_and_earlier_sums("numerator", "denominator"),
            )
        )
        return series.with_change_stats(totals_df, self._thresholds).select(
            "lender_id",
            "measure",
            "current_rate",
            "baseline_rate",
            "rel_change",
            "enough",
            "z_score",
            series.is_significant_drop(thresholds=self._thresholds).alias("flag"),
            "drawable",
            "revenue",
        )

    def lines(self) -> DataFrame:
        """Return the rolling seven-day value of each rate for every collected day."""
        keys = ["lender_id", "measure"]
        return (
            series.zero_fill(self._daily, ["lender_id"], self._axis)
            .select("*", series.unpivot_measures(MEASURES))
            .select(
                *keys,
                "business_date",
                series.rolling_rate("numerator", "denominator", keys).alias(
                    "rolling_value"
                ),
            )
        )


def tier_totals(
    tier_rows: DataFrame,
    tiers: DataFrame,
    period: DateRange,
    excluded_lenders: Iterable[int] = (),
) -> DataFrame:
    """Return period totals, lender and list price for each tier that was offered at least one lead."""
    totals_df = (
        tier_rows.where(period.contains())
        .groupBy("tier_id")
        .agg(
            F.max("tier_name").alias("tier_name"),
            *totals(COUNT_COLUMNS, EARNINGS_COLUMNS),
        )
        .where(F.col("processed") > 0)
    )
    enriched_df = with_lender_or_fallback(totals_df, tiers, excluded_lenders, "price")
    return enriched_df.select(
        "tier_id", "lender_id", "tier_name", "price", *COUNT_COLUMNS, *EARNINGS_COLUMNS
    )


def tier_league(tier_rows: DataFrame, period: DateRange, k: int = 40) -> DataFrame:
    """Return the top `k` tiers by profit, using the tier names from the report."""
    totals_df = (
        tier_rows.where(period.contains())
        .groupBy("tier_id", "tier_name")
        .agg(*totals(["sent", "accepted"], EARNINGS_COLUMNS))
        .where(F.col("sent") > 0)
    )
    return top_k(totals_df, k, "profit", ties=["tier_id", "tier_name"]).select(
        "place",
        "tier_id",
        "tier_name",
        "sent",
        "accepted",
        percent("accepted", "sent").alias("conversion_pct"),
        *EARNINGS_COLUMNS,
    )


def get_latest_totals(report_totals: DataFrame, days: int = 90) -> DataFrame:
    """Return the tier report's own totals for the latest `days` reported dates."""
    return top_k(report_totals, days, F.unix_date("business_date")).select(
        "business_date",
        "place",
        "ignored",
        *COUNT_COLUMNS,
        *EARNINGS_COLUMNS,
        percent("accepted", "sent").alias("conversion_pct"),
    )


def _to_buyer_schema(
    tier_rows: DataFrame,
    tiers: DataFrame,
    period: DateRange,
    excluded_lenders: Iterable[int],
) -> DataFrame:
    df = with_lender(tier_rows.where(period.contains()), tiers, excluded_lenders)
    return df.withColumnsRenamed(BUYER_COLUMN_MAP).select(
        "tier_id", "lender_id", "business_date", *BUYER_MEASURES
    )


def tier_days(
    tier_rows: DataFrame,
    tiers: DataFrame,
    period: DateRange,
    excluded_lenders: Iterable[int] = (),
    lender_id: int | None = None,
    tier_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return a zero-filled daily series for each tier with activity, optionally filtered by lender or tier."""
    df = _to_buyer_schema(tier_rows, tiers, period, excluded_lenders)
    if lender_id is not None:
        df = df.where(F.col("lender_id") == lender_id)
    if tier_ids is not None:
        df = df.where(F.col("tier_id").isin(list(tier_ids)))
    active_df = df.where(F.greatest(*[F.abs(name) for name in BUYER_MEASURES]) > 0)
    filled_df = series.zero_fill(active_df, ["tier_id", "lender_id"], period.calendar())
    return filled_df.select("tier_id", "business_date", "lender_id", *BUYER_MEASURES)


def lender_weeks(
    tier_rows: DataFrame,
    tiers: DataFrame,
    last_day: date,
    excluded_lenders: Iterable[int] = (),
    weeks: int = 4,
) -> DataFrame:
    """Return weekly lender totals up to `last_day`, comparing the last week's revenue with the prior weeks' mean."""
    if weeks < 2:
        raise ValueError("comparing weeks needs at least two")
    period = DateRange.ending(last_day, weeks * series.DAYS_PER_WEEK)
    week_starts = period.dates()[:: series.DAYS_PER_WEEK]
    week_start = F.date_sub(
        "business_date",
        F.datediff("business_date", F.lit(period.start)) % series.DAYS_PER_WEEK,
    )
    weekly_df = (
        _to_buyer_schema(tier_rows, tiers, period, excluded_lenders)
        .groupBy("lender_id", week_start.alias("week_start"))
        .agg(*totals(BUYER_COLUMN_MAP.values(), ["revenue"]))
    )
    # Keep both sums as decimals until the final division, so unchanged revenue gives a gap of exactly 0.
    lender_window = Window.partitionBy("lender_id")
    is_last_week = F.col("week_start") == week_starts[-1]
    prior_revenue = F.sum(F.when(~is_last_week, F.col("revenue"))).over(lender_window)
    scaled_gap = (
        F.sum(F.when(is_last_week, F.col("revenue"))).over(lender_window) * (weeks - 1)
        - prior_revenue
    )
    return series.zero_fill(
        weekly_df, ["lender_id"], F.lit(week_starts), along="week_start"
    ).withColumns(
        {
            "revenue_gap": safe_divide(scaled_gap, F.lit(weeks - 1)),
            "revenue_change": safe_divide(scaled_gap, prior_revenue),
        }
    )


def tier_events(
    tier_rows: DataFrame,
    tiers: DataFrame,
    last_day: date,
    excluded_lenders: Iterable[int] = (),
) -> DataFrame:
    """Tiers that started, went quiet or stopped buying in the five weeks up to `last_day`.

    Each comes with its daily level over the stretch that shows what is at stake: since the start
    for a new tier, and before the change for the others.
    """
    period = DateRange.ending(last_day, EVENT_DAYS)
    last_week = DateRange.ending(last_day, series.DAYS_PER_WEEK)
    tier_window = Window.partitionBy("tier_id")
    business_date = F.col("business_date")
    offer_date = F.when(F.col("offered") > 0, business_date)
    first_offer_date = F.min(offer_date).over(tier_window)
    last_offer_date = F.max(offer_date).over(tier_window)

    def sum_per_tier(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0)).over(tier_window)

    def build_event(
        name: str, since: date | Column, start: date | Column, end: date | Column
    ) -> Column:
        fields = {"event": name, "since_date": since, "first": start, "last": end}
        return F.struct(*[F.lit(value).alias(field) for field, value in fields.items()])

    baseline_start = F.greatest(
        F.date_sub(last_offer_date, BASELINE_DAYS - 1), F.lit(period.start)
    )
    has_stopped_buying = (
        (sum_per_tier("bought", ~last_week.contains()) >= MIN_BOUGHT_BEFORE_STOP)
        & (sum_per_tier("bought", last_week.contains()) == 0)
        & (sum_per_tier("offered", last_week.contains()) > 0)
    )
    detected_event = (
        F.when(
            first_offer_date > last_day - timedelta(days=NEW_WITHIN_DAYS),
            build_event("new tier", first_offer_date, first_offer_date, last_day),
        )
        .when(
            last_offer_date <= last_day - timedelta(days=INACTIVE_AFTER_DAYS),
            build_event(
                "offered nothing",
                F.date_add(last_offer_date, 1),
                baseline_start,
                last_offer_date,
            ),
        )
        .when(
            has_stopped_buying,
            build_event(
                "stopped buying",
                last_week.start,
                period.start,
                last_week.start - timedelta(days=1),
            ),
        )
    )
    in_reference_period = business_date.between(F.col("first"), F.col("last"))
    reference_days = F.datediff("last", "first") + 1
    return (
        _to_buyer_schema(tier_rows, tiers, period, excluded_lenders)
        .withColumn("finding", detected_event)
        .where(F.col("finding").isNotNull())
        .select("*", "finding.*")
        .groupBy("tier_id", "lender_id", "event", "since_date", "first", "last")
        .agg(
            *[
                safe_divide(total(name, in_reference_period), reference_days).alias(
                    f"{name}_per_day"
                )
                for name in ("offered", "bought", "revenue")
            ]
        )
        .drop("first", "last")
    )
