"""Lead quality reports: value by applicant segment, buyer profiles and predictive lead scoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadlens.functions.bands import INCOME, NUMERIC_METRICS, SPLIT_METRICS
from leadlens.jobs import scoring
from leadlens.operators import buyers, quality
from leadlens.plans.feeds import SourceFeeds, open_feeds
from leadlens.session import checkpointed, run_concurrently, new_temp_path
from leadlens.settings import CONFIGURED_SETTINGS, DateRange, Settings
from leadlens.sources.exports import export_all


def band_sold_rates(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Return each income band's lead count and sold rate, overall and per traffic source."""
    feeds = open_feeds(spark, data_dir)
    period = settings.last_days(days, last_day)
    pool_counts, affiliate_bands = run_concurrently(
        spark,
        [
            lambda: feeds.quality(period, [INCOME]),
            lambda: feeds.income_bands(
                period, checkpointed(feeds.affiliate_rows("received")), settings
            ),
        ],
    )
    return quality.band_sold_rates(pool_counts, affiliate_bands, INCOME.name, period)


def expected_sold_rate(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Compute each affiliate's expected sold rate from its income mix and its traffic source's per-band rates."""
    feeds = open_feeds(spark, data_dir)
    affiliate_rows = checkpointed(feeds.affiliate_rows("received"))
    return quality.compute_expected_sold_rates(
        feeds.income_bands(settings.last_days(days, last_day), affiliate_rows, settings)
    )


def quality_lift(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Compute the lift of each result over its overall rate, per metric and band."""
    period = settings.last_days(days, last_day)
    return quality.quality_lift(open_feeds(spark, data_dir).quality(period), period)


def lender_demographics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Count the applicants that were offered, passed the filters and were bought, per lender and band."""
    feeds = open_feeds(spark, data_dir)
    period = settings.last_days(days, last_day)
    counts = feeds.quality_by_tier(
        period, feeds.tier_rows("processed"), NUMERIC_METRICS
    )
    return buyers.lender_demographics(
        counts, feeds.tier_lookup(), period, settings.excluded_lenders
    )


def _load_mix_and_pool(
    feeds: SourceFeeds, tier_rows: DataFrame, period: DateRange, settings: Settings
) -> tuple[buyers.BuyerMix, DataFrame]:
    jobs = [
        lambda: feeds.buyer_mix(period, tier_rows, settings),
        lambda: feeds.quality(period, SPLIT_METRICS),
    ]
    return tuple(run_concurrently(feeds.spark, jobs))


def buyer_profile(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Compare each lender's and tier's purchases by band to the overall applicant pool."""
    feeds = open_feeds(spark, data_dir)
    period = settings.last_days(days, last_day)
    tier_rows = checkpointed(
        feeds.tier_rows("processed", "accepted", "revenue").where(period.contains())
    )
    mix, pool_counts = _load_mix_and_pool(feeds, tier_rows, period, settings)
    return mix.profile(pool_counts, tier_rows)


def buyer_mix_shifts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    out_dir: str | None = None,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Return bands whose share of a buyer's purchases shifted in the latest week.

    Also exports the daily counts as `daily` and the rolling shares as `lines`.
    """
    feeds = open_feeds(spark, data_dir)
    period = settings.last_days(days, last_day)
    mix, pool_counts = _load_mix_and_pool(
        feeds, feeds.tier_rows("processed"), period, settings
    )
    export_all(
        {"daily": mix.daily(), "lines": mix.lines(pool_counts)},
        out_dir or new_temp_path(spark, "buyer-mix"),
    )
    return mix.shifts()


def buyer_mix_daily(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Count applicants offered and bought per day and band, for every lender and tier."""
    feeds = open_feeds(spark, data_dir)
    return feeds.buyer_mix(
        settings.last_days(days, last_day), feeds.tier_rows("processed"), settings
    ).daily()


def buyer_mix_lines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 30,
    last_day: date | None = None,
) -> DataFrame:
    """Return each band's rolling seven-day share of a buyer's purchases, with its share of the applicant pool."""
    feeds = open_feeds(spark, data_dir)
    period = settings.last_days(days, last_day)
    mix, pool_counts = _load_mix_and_pool(
        feeds, feeds.tier_rows("processed"), period, settings
    )
    return mix.lines(pool_counts)


def lead_sale_score(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Train a sale probability model on previous months and score the current month's applicants."""
    lead_metrics = open_feeds(spark, data_dir).lead_metrics()
    return scoring.score_sale_probability(
        lead_metrics,
        settings.today.replace(day=1),
        out_dir or new_temp_path(spark, "sale-score"),
    )


def lead_value_score(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Train an expected revenue model on previous months and score the current month's applicants."""
    feeds = open_feeds(spark, data_dir)
    return scoring.score_expected_revenue(
        feeds.lead_metrics(),
        feeds["applications"],
        feeds["pings"],
        settings.today.replace(day=1),
        out_dir or new_temp_path(spark, "value-score"),
        settings.excluded_lenders,
    )
