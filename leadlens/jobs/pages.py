"""Build the datasets for the reporting site's pages, reading only from the report store."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions import column
from leadlens.functions.bands import INCOME
from leadlens.jobs.store import ReportStore
from leadlens.operators import (
    affiliates,
    buyers,
    comparisons,
    lenders,
    money,
    norms,
    pings,
    quality,
)
from leadlens.operators.frames import union_by_name
from leadlens.operators.lookups import ALL_TRAFFIC
from leadlens.operators.pairs import PairTrends
from leadlens.session import checkpointed, run_concurrently, create_local_df
from leadlens.settings import DateRange, Settings
from leadlens.sources.exports import export

# A page is a set of named sections, each built lazily just before it is written.
Sections = dict[str, Callable[[], DataFrame]]
# Pages and sections exported when reviewing a past date range.
REVIEW_SECTIONS = (
    *("period", "pings", "quality"),
    *(
        "affiliates/funnel",
        "affiliates/scorecard",
        "lenders/league",
        "lenders/alerts",
        "buyers/profile",
    ),
)


def load_money_vs_norm(
    store: ReportStore, baseline_days: DataFrame, period: DateRange, settings: Settings
) -> DataFrame:
    """Run `money.compare_financials_to_baseline` on a store, using live figures for days not yet collected."""
    financials = money.compute_daily_financials(
        store["affiliate_rows"], store.live("live_money"), settings.test_affiliates
    )
    return money.compare_financials_to_baseline(financials, baseline_days, period)


def _unpivot_headlines(
    report: str, df: DataFrame, subject_col: Column | str, value_cols: Sequence[str]
) -> DataFrame:
    wide_df = df.select(
        F.lit(report).alias("report"),
        column(subject_col).cast("string").alias("subject"),
        *[F.col(name).cast("double") for name in value_cols],
    )
    return wide_df.unpivot(["report", "subject"], list(value_cols), "figure", "amount")


def _select_headlines(
    report: str, df: DataFrame, subject_col: str, figure_col: str, amount_col: str
) -> DataFrame:
    columns = [
        F.lit(report),
        F.col(subject_col).cast("string"),
        figure_col,
        F.col(amount_col).cast("double"),
    ]
    return df.select(columns).toDF("report", "subject", "figure", "amount")


class ReportPages:
    """Builds the pages for a completed date range. `traffic` filters the period page and the page for its last day."""

    NAMES = ("affiliates", "lenders", "buyers", "day", "period", "pings", "quality")

    def __init__(
        self,
        store: ReportStore,
        period: DateRange,
        settings: Settings,
        traffic: str = ALL_TRAFFIC,
    ) -> None:
        self._store = store
        self._read = cache(store.__getitem__)
        self._period = (
            period
            if period.rolling
            else settings.custom_range(period.start, period.end)
        )
        self._settings = settings
        self._traffic = traffic
        self._exported: dict[str, DataFrame] = {}

    def affiliates(self) -> Sections:
        period, settings = self._period, self._settings
        affiliate_rows = self._read("affiliate_rows")
        affiliate_lookup = self._read("affiliate_lookup")
        pair_counts = self._read("pings_by_pair")
        band_counts = self._read("quality_by_affiliate")
        bands = checkpointed(
            quality.aggregate_affiliate_bands(
                band_counts,
                affiliate_rows,
                INCOME.name,
                period,
                settings.test_affiliates,
            )
        )
        trends = affiliates.AffiliateTrends(affiliate_rows, period, settings)
        paid_acquisition = affiliates.PaidAcquisition(affiliate_rows, period)
        return {
            "names": lambda: affiliate_lookup,
            "funnel": lambda: affiliates.source_funnel(
                self._read("affiliate_totals"), period
            ),
            "funnel_steps": lambda: affiliates.funnel_steps(
                affiliate_rows, affiliate_lookup, period, settings.test_affiliates
            ),
            "scorecard": lambda: affiliates.scorecard(
                affiliate_rows,
                pair_counts,
                quality.compute_expected_sold_rates(bands),
                affiliate_lookup,
                period,
                settings,
            ),
            "income_mix": lambda: bands,
            "income_bands": lambda: quality.band_sold_rates(
                self._read("quality"), bands, INCOME.name, period
            ),
            "alerts": trends.alerts,
            "lines": trends.lines,
            "paid_acquisition": paid_acquisition.summary,
            "paid_acquisition_lines": paid_acquisition.lines,
        }

    def lenders(self) -> Sections:
        tier_rows = self._read("tier_rows")
        common_args = (
            self._read("tier_lookup"),
            self._period,
            self._settings.excluded_lenders,
        )
        trends = lenders.LenderTrends(tier_rows, *common_args)
        pair_trends = PairTrends(
            self._read("pings_by_pair"), self._period, self._settings
        )
        return {
            "names": lambda: self._read("tier_lookup"),
            "daily": lambda: lenders.lender_daily(tier_rows, *common_args),
            "tiers": lambda: lenders.tier_totals(tier_rows, *common_args),
            "league": lambda: lenders.tier_league(tier_rows, self._period),
            "demographics": lambda: buyers.lender_demographics(
                self._read("quality_by_tier"), *common_args
            ),
            "alerts": trends.alerts,
            "lines": trends.lines,
            "affiliate_pairs": pair_trends.drilldown,
            "affiliate_pair_lines": pair_trends.lines,
        }

    def buyers(self) -> Sections:
        mix = buyers.BuyerMix(
            self._read("quality_by_tier"),
            self._read("tier_lookup"),
            self._period,
            self._settings.excluded_lenders,
        )
        return {
            "profile": lambda: mix.profile(
                self._read("quality"), self._read("tier_rows")
            ),
            "bands": lambda: mix.bands(self._read("quality")),
            "shifts": mix.shifts,
            "lines": lambda: mix.lines(self._read("quality")),
        }

    def day(self) -> Sections:
        day = DateRange.ending(self._period.end, 1)
        settings = self._settings
        hours = self._store.hours()
        comparison = comparisons.DayComparison(
            hours, day.end, settings, self._read("affiliate_lookup"), self._traffic
        )
        baseline_days = norms.norm_days(
            hours.marks, settings.today, norms.HOURLY
        ).where(day.contains("target_date"))
        return {
            "norm_days": lambda: baseline_days,
            "hours": comparison.by_hour,
            "pace": comparison.pace,
            "movers": comparison.lender_movers,
            "mix_and_price": comparison.mix_and_price,
            "money": lambda: load_money_vs_norm(
                self._store, baseline_days, day, settings
            ),
        }

    def period(self) -> Sections:
        period = self._period
        settings = self._settings
        hours = self._store.hours()
        comparison = comparisons.PeriodComparison(
            hours,
            period,
            settings,
            self._read("affiliate_lookup"),
            self._traffic,
            max_days=period.days,
        )
        baseline_days = norms.norm_days(
            hours.marks, settings.today, norms.PERIOD
        ).where(period.contains("target_date"))
        return {
            "norm_days": lambda: baseline_days,
            "days": comparison.by_day,
            "movers": comparison.lender_movers,
            "mix_and_price": comparison.mix_and_price,
            "money": lambda: load_money_vs_norm(
                self._store, baseline_days, period, settings
            ),
        }

    def pings(self) -> Sections:
        counts = self._read("pings_by_tier")
        common_args = (self._period, self._settings.excluded_lenders)
        return {
            "reach": lambda: pings.reach(counts, self._read("ping_days"), *common_args),
            "status_mix": lambda: pings.status_mix(counts, *common_args),
            "league": lambda: pings.league(
                counts, self._read("tier_lookup"), *common_args
            ),
        }

    def quality(self) -> Sections:
        return {
            "lift": lambda: quality.quality_lift(self._read("quality"), self._period),
            "payloads": lambda: self._read("quality_days").where(
                self._period.contains()
            ),
        }

    def export(self, folder: str, names: Sequence[str] = NAMES) -> DataFrame:
        """Write pages, or individual sections named `page/section`, as JSON Lines with date range columns.

        Also write and return an `index` of the exported sections.
        """
        page_names = list(dict.fromkeys(name.partition("/")[0] for name in names))
        if unknown := set(page_names) - set(self.NAMES):
            raise ValueError(
                f"unknown pages {sorted(unknown)}; expected some of {self.NAMES}"
            )
        spark = self._store.spark
        date_range_cols = {
            "first_date": F.lit(self._period.start),
            "last_date": F.lit(self._period.end),
        }

        def write_section(
            page: str, section: str, build: Callable[[], DataFrame]
        ) -> tuple:
            df, path = build(), f"{folder}/{page}/{section}"
            export(df.withColumns(date_range_cols), path)
            self._exported[f"{page}/{section}"] = spark.read.schema(df.schema).json(
                path
            )
            return page, section, spark.read.text(path).count()

        pages = zip(
            page_names,
            run_concurrently(spark, [getattr(self, name) for name in page_names]),
            strict=True,
        )
        jobs = [
            partial(write_section, page, section, build)
            for page, sections in pages
            for section, build in sections.items()
            if page in names or f"{page}/{section}" in names
        ]
        row_counts = create_local_df(
            spark,
            run_concurrently(spark, jobs),
            "page string, section string, row_count bigint",
        )
        index = row_counts.withColumns(date_range_cols)
        export(index.coalesce(1), f"{folder}/index")
        return index

    def review(self, folder: str) -> DataFrame:
        """Export `REVIEW_SECTIONS` and return their headline metrics as `report`, `subject`, `figure` and `amount`."""
        self.export(folder, REVIEW_SECTIONS)
        exported = self._exported
        measures = comparisons.HEADLINE_MEASURES
        totals_by_side = (
            exported["period/days"]
            .where("scope = 'total'")
            .groupBy("side")
            .sum(*measures)
            .toDF("side", *measures)
        )
        max_lifts = (
            exported["quality/lift"]
            .groupBy("metric")
            .agg(F.max("lift_points").alias("max_lift"))
        )
        lender_purchases = (
            exported["buyers/profile"]
            .where("scope = 'lender'")
            .select("buyer_id", "bought")
            .distinct()
        )
        reach = exported["pings/reach"]
        scorecard = exported["affiliates/scorecard"]
        return union_by_name(
            [
                _unpivot_headlines("period_vs_norm", totals_by_side, "side", measures),
                _unpivot_headlines(
                    "ping_reach",
                    reach,
                    F.lit("all"),
                    ["pings", "reached", "sold", "sold_value"],
                ),
                _unpivot_headlines("quality_lift", max_lifts, "metric", ["max_lift"]),
                _select_headlines(
                    "affiliate_funnel",
                    exported["affiliates/funnel"],
                    "source",
                    "step",
                    "leads",
                ),
                _unpivot_headlines(
                    "affiliate_scorecard",
                    scorecard,
                    "place",
                    ["profit_per_lead", "quality_index"],
                ),
                _unpivot_headlines(
                    "tier_league", exported["lenders/league"], "place", ["profit"]
                ),
                _select_headlines(
                    "lender_trends",
                    exported["lenders/alerts"],
                    "lender_id",
                    "measure",
                    "current_rate",
                ),
                _unpivot_headlines(
                    "buyer_profile", lender_purchases, "buyer_id", ["bought"]
                ),
            ]
        )
