"""Applicant profiles of each lender's and tier's purchases, built from `histograms.count_bands_by_tier`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.bands import AGE, NUMERIC_METRICS, SPLIT_METRICS, UNKNOWN
from leadlens.functions.labels import REACHED_LENDER_STATUSES, STATUS_LABELS
from leadlens.functions.numbers import (
    MONEY,
    coalesce_zero,
    percent,
    safe_divide,
    total,
    totals,
)
from leadlens.operators import series
from leadlens.operators.frames import explode_rows, full_outer_join
from leadlens.operators.lookups import with_lender_or_fallback
from leadlens.operators.quality import was_sold
from leadlens.session import checkpointed
from leadlens.settings import DateRange

BUYER_KEY = ("scope", "buyer_id")
BAND_KEY = ("metric", "band")
MIN_PURCHASES = 20
MIN_SHOWN_POOL_SHARE = 0.005
MIN_SHOWN_LENDER_SHARE = 0.01


def _expand_buyer_scopes(
    df: DataFrame, tiers: DataFrame, excluded_lenders: Iterable[int]
) -> DataFrame:
    """Explode each tier row into two: one at tier scope and one at lender scope."""
    buyer_scopes = explode_rows(
        *[
            {"scope": scope, "buyer_id": F.col(f"{scope}_id")}
            for scope in ("tier", "lender")
        ]
    )
    return with_lender_or_fallback(df, tiers, excluded_lenders).select(
        "*", buyer_scopes
    )


def _is_profile_eligible() -> Column:
    """Match rows of the profiled metrics, excluding the under-18 band, which is test data and would distort shares."""
    is_minor = (F.col("metric") == AGE.name) & (F.col("band") == AGE.labels[0])
    return F.col("metric").isin([metric.name for metric in SPLIT_METRICS]) & ~is_minor


def lender_demographics(
    tier_counts: DataFrame,
    tiers: DataFrame,
    period: DateRange,
    excluded_lenders: Iterable[int] = (),
) -> DataFrame:
    """Count offered, passed and bought leads per band of each numeric metric, by lender and overall."""
    numeric_counts = tier_counts.where(
        period.contains()
        & F.col("metric").isin([metric.name for metric in NUMERIC_METRICS])
    )
    band_cols = [*BAND_KEY, "band_order"]
    return (
        with_lender_or_fallback(numeric_counts, tiers, excluded_lenders)
        .groupingSets([["lender_id", *band_cols], band_cols], "lender_id", *band_cols)
        .agg(
            F.when(F.grouping("lender_id") == 1, "all")
            .otherwise("lender")
            .alias("scope"),
            total("n").alias("offered"),
            total(
                "n",
                F.col("result").isin(
                    [STATUS_LABELS[status] for status in REACHED_LENDER_STATUSES]
                ),
            ).alias("passed"),
            total("n", was_sold()).alias("bought"),
        )
        .select("scope", "lender_id", *band_cols, "offered", "passed", "bought")
    )


class BuyerMix:
    """Buyers' purchases by band over a period. Only buyers with at least `MIN_PURCHASES` purchases are profiled."""

    def __init__(
        self,
        tier_counts: DataFrame,
        tiers: DataFrame,
        period: DateRange,
        excluded_lenders: Iterable[int] = (),
        thresholds: series.Thresholds = series.DEFAULT_THRESHOLDS,
    ) -> None:
        self._tiers = tiers
        self._period = period
        self._excluded = tuple(excluded_lenders)
        self._thresholds = thresholds
        self._tier_days = checkpointed(
            tier_counts.where(period.contains())
            .groupBy("tier_id", "business_date", *BAND_KEY)
            .agg(total("n").alias("offered"), total("n", was_sold()).alias("bought"))
        )
        self._axis = series.observed_dates(self._tier_days)

    def daily(self) -> DataFrame:
        """Return offered and bought counts per day and band for every lender and tier."""
        buyer_counts = _expand_buyer_scopes(
            self._tier_days, self._tiers, self._excluded
        )
        return buyer_counts.groupBy(*BUYER_KEY, "business_date", *BAND_KEY).agg(
            *totals(["offered", "bought"])
        )

    def _purchase_days(self) -> DataFrame:
        return _expand_buyer_scopes(
            self._tier_days.where(_is_profile_eligible() & (F.col("bought") > 0)),
            self._tiers,
            self._excluded,
        )

    def _purchases(self) -> DataFrame:
        """Return purchases (`n`) per profiled buyer and band, with recent and earlier sums and the buyer's total.

        Some applicants are missing some metrics, so `bought` is the total of the metric with the best coverage.
        """
        metric_window = Window.partitionBy(*BUYER_KEY, "metric")
        return (
            series.with_recent_flag(
                self._purchase_days().withColumnRenamed("bought", "numerator"),
                self._axis,
            )
            .groupBy(*BUYER_KEY, *BAND_KEY)
            .agg(
                total("numerator").alias("n"),
                *series.recent_and_earlier_sums("numerator"),
            )
            .repartition(*BUYER_KEY)
            .withColumns(
                {
                    "recent_denominator": F.sum("recent_numerator").over(metric_window),
                    "earlier_denominator": F.sum("earlier_numerator").over(
                        metric_window
                    ),
                    "metric_total": F.sum("n").over(metric_window),
                }
            )
            .withColumn("share", safe_divide("n", "metric_total"))
            .withColumn(
                "bought", F.max("metric_total").over(Window.partitionBy(*BUYER_KEY))
            )
            .where(F.col("bought") >= MIN_PURCHASES)
        )

    def _pool(self, pool_counts: DataFrame, *extra_keys: str) -> DataFrame:
        eligible_counts = pool_counts.where(
            self._period.contains() & _is_profile_eligible()
        )
        return eligible_counts.groupBy(*BAND_KEY, *extra_keys).agg(
            total("n").alias("pool")
        )

    def _pool_shares(self, pool_counts: DataFrame) -> DataFrame:
        metric_total = F.sum("pool").over(Window.partitionBy("metric"))
        return self._pool(pool_counts, "band_order").withColumn(
            "pool_share", safe_divide("pool", metric_total)
        )

    def bands(self, pool_counts: DataFrame) -> DataFrame:
        """Rank the pool's bands in display order. A band is `shown` if its pool share or any lender's share is large enough."""
        max_lender_shares = (
            self._purchases()
            .where(F.col("scope") == "lender")
            .groupBy(*BAND_KEY)
            .agg(F.max("share").alias("most"))
        )
        order_window = Window.partitionBy("metric").orderBy(
            F.col("band") == UNKNOWN, "band_order", "band"
        )
        is_shown = (F.col("pool_share") >= MIN_SHOWN_POOL_SHARE) | (
            coalesce_zero("most") >= MIN_SHOWN_LENDER_SHARE
        )
        return (
            self._pool_shares(pool_counts)
            .join(max_lender_shares, list(BAND_KEY), "left")
            .select(
                *BAND_KEY,
                F.row_number().over(order_window).alias("place"),
                "pool",
                "pool_share",
                is_shown.alias("shown"),
            )
        )

    def profile(self, pool_counts: DataFrame, tier_stats: DataFrame) -> DataFrame:
        """Compare each band's share of a buyer's purchases with its share of all applicants.

        `buy_index` is 100 when the two shares are equal, and `take` is the fraction of
        the band's applicants that the buyer bought.
        """
        purchases = checkpointed(self._purchases())
        buyer_revenue = (
            _expand_buyer_scopes(
                tier_stats.where(self._period.contains()), self._tiers, self._excluded
            )
            .groupBy(*BUYER_KEY)
            .agg(*totals(["accepted"], ["revenue"]))
        )
        buyers = purchases.select(*BUYER_KEY, "bought").distinct()
        metrics = F.explode(F.lit([metric.name for metric in SPLIT_METRICS])).alias(
            "metric"
        )
        buyer_pool_shares = buyers.select(*BUYER_KEY, metrics).join(
            self._pool_shares(pool_counts), "metric"
        )
        return (
            full_outer_join(
                [
                    purchases.select(*BUYER_KEY, *BAND_KEY, "n", "share"),
                    buyer_pool_shares,
                ],
                [*BUYER_KEY, *BAND_KEY],
            )
            .fillna(0, ["n", "share", "pool_share"])
            .join(buyers.join(buyer_revenue, list(BUYER_KEY), "left"), list(BUYER_KEY))
            .select(
                *BUYER_KEY,
                *BAND_KEY,
                "n",
                "share",
                "pool_share",
                percent("share", "pool_share").alias("buy_index"),
                safe_divide("n", "pool").alias("take"),
                "bought",
                coalesce_zero("revenue").cast(MONEY).alias("revenue"),
                coalesce_zero(safe_divide("revenue", "accepted")).alias("avg_price"),
            )
        )

    def shifts(self) -> DataFrame:
        """Detect whether each band's share of a buyer's purchases rose or fell in the latest week."""
        return series.with_change_stats(self._purchases(), self._thresholds).select(
            *BUYER_KEY,
            *BAND_KEY,
            F.col("current_rate").alias("current_share"),
            F.col("baseline_rate").alias("baseline_share"),
            "rel_change",
            "enough",
            "z_score",
            "shift",
        )

    def lines(self, pool_counts: DataFrame) -> DataFrame:
        """Return each purchased band's rolling share of a buyer's purchases and of the applicant pool."""

        def compute_rolling_share(
            daily_counts: DataFrame,
            entity_keys: tuple[str, ...],
            count_col: str,
            output_col: str,
        ) -> DataFrame:
            keys = [*entity_keys, *BAND_KEY]
            metric_total = F.sum("week").over(
                Window.partitionBy(*entity_keys, "metric", "business_date")
            )
            return (
                series.zero_fill(daily_counts, keys, self._axis)
                .withColumn("week", series.rolling_sum(count_col, keys))
                .select(
                    *keys,
                    "business_date",
                    safe_divide("week", metric_total).alias(output_col),
                )
            )

        daily_purchases = (
            self._purchase_days()
            .groupBy(*BUYER_KEY, *BAND_KEY, "business_date")
            .agg(*totals(["bought"]))
            .join(self._purchases().select(*BUYER_KEY).distinct(), list(BUYER_KEY))
        )
        pool_shares = compute_rolling_share(
            self._pool(pool_counts, "business_date"), (), "pool", "pool_share"
        )
        return (
            compute_rolling_share(daily_purchases, BUYER_KEY, "bought", "share")
            .join(pool_shares, [*BAND_KEY, "business_date"], "left")
            .select(*BUYER_KEY, *BAND_KEY, "business_date", "share", "pool_share")
        )
