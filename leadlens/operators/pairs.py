"""Lead sales and acceptance trends per affiliate-lender pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.numbers import sum_money, safe_divide, total
from leadlens.operators import series
from leadlens.operators.frames import null_safe_not_in
from leadlens.operators.pings import outcome_aggregates_from_counts
from leadlens.session import checkpointed
from leadlens.settings import DateRange, Settings

PAIR_KEY = ("affiliate_id", "lender_id")
MIN_SALES_TO_PLOT = 10


def aggregate_daily_pairs(
    pair_counts: DataFrame, period: DateRange, settings: Settings
) -> DataFrame:
    """Count pings offered, passed by the lender's filters and sold per day and pair, excluding test traffic."""
    return (
        pair_counts.where(period.contains())
        .where(
            null_safe_not_in("affiliate_id", settings.test_affiliates)
            & null_safe_not_in("lender_id", settings.excluded_lenders)
        )
        .groupBy(*PAIR_KEY, "business_date")
        .agg(total("pings").alias("offered"), *outcome_aggregates_from_counts())
        .withColumnRenamed("reached", "passed")
    )


class PairTrends:
    """Totals over `period` and acceptance trends over at least four weeks, per affiliate-lender pair."""

    def __init__(
        self,
        pair_counts: DataFrame,
        period: DateRange,
        settings: Settings,
        thresholds: series.Thresholds = series.DEFAULT_THRESHOLDS,
    ) -> None:
        self._period = period
        self._thresholds = thresholds
        self._daily = checkpointed(
            aggregate_daily_pairs(pair_counts, period.for_trends(), settings)
        )
        self._axis = series.observed_dates(self._daily)

    def drilldown(self) -> DataFrame:
        """Return each pair's totals, its share of affiliate and lender sales, and a significant acceptance drop flag.

        The two `*_drawable` columns indicate whether the pair has enough volume to plot its `lines`.
        """
        in_period = self._period.contains()
        totals_df = (
            series.with_recent_flag(self._daily, self._axis)
            .withColumns({"numerator": F.col("sold"), "denominator": F.col("passed")})
            .groupBy(*PAIR_KEY)
            .agg(
                *[
                    total(name, in_period).alias(name)
                    for name in ("offered", "passed", "sold")
                ],
                sum_money("sold_value", in_period).alias("sold_value"),
                *series.recent_and_earlier_sums("numerator", "denominator"),
            )
            .where(F.col("offered") > 0)
        )

        def sum_over_trend_period(name: str) -> Column:
            return F.col(f"recent_{name}") + F.col(f"earlier_{name}")

        return series.with_change_stats(totals_df, self._thresholds).select(
            *PAIR_KEY,
            "offered",
            "passed",
            "sold",
            "sold_value",
            safe_divide(
                "sold", F.sum("sold").over(Window.partitionBy("affiliate_id"))
            ).alias("share_of_affiliate"),
            safe_divide(
                "sold", F.sum("sold").over(Window.partitionBy("lender_id"))
            ).alias("share_of_lender"),
            "current_rate",
            "baseline_rate",
            "rel_change",
            "enough",
            "z_score",
            series.is_significant_drop(thresholds=self._thresholds).alias("flag"),
            (
                sum_over_trend_period("denominator") >= self._thresholds.min_drawable
            ).alias("acceptance_drawable"),
            (sum_over_trend_period("numerator") >= MIN_SALES_TO_PLOT).alias(
                "purchases_drawable"
            ),
        )

    def lines(self) -> DataFrame:
        """Return rolling seven-day purchases and acceptance for each pair on every collected day."""
        return series.zero_fill(self._daily, PAIR_KEY, self._axis).withColumns(
            {
                "bought_per_day": series.rolling_mean("sold", PAIR_KEY),
                "acceptance": series.rolling_rate("sold", "passed", PAIR_KEY),
            }
        )
