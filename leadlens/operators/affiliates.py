"""Commercial reports on affiliates.

The two traffic sources count leads differently, so their figures are always reported separately.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.labels import (
    INTERNAL,
    SOURCES,
    STAGE_CODES,
    SUPPLIES_STATEMENTS,
    journey_type,
)
from leadlens.functions.numbers import (
    sum_money,
    coalesce_zero,
    percent,
    safe_divide,
    total,
    totals,
)
from leadlens.functions.text import null_if_empty
from leadlens.operators import series
from leadlens.operators.frames import (
    explode_rows,
    asc_nulls_last_columns,
    top_k_per_group,
    null_safe_not_in,
    top_k,
)
from leadlens.operators.pings import outcome_aggregates_from_counts
from leadlens.session import checkpointed, create_local_df
from leadlens.settings import DateRange, Settings

AFFILIATE_KEY = ("source", "affiliate_id")
MIN_SCORED_LEADS = 100
FUNNEL_STEPS = (
    "received",
    "accepted_tc",
    "bs_extracted",
    "submitted",
    "sold",
    "decline",
    "redirect",
    "duplicate",
    "funded",
)
# Maps each report column to its journey stage on the dashboard. Sales are shown under the offer stage.
STEP_STAGES = {
    "received": "received",
    "accepted_tc": "terms_accepted",
    "bs_extracted": "statement_extracted",
    "submitted": "sell_begun",
    "sold": "offer",
    "decline": "decline",
}
EARNINGS_COLUMNS = ("revenue", "commission", "bs_cost", "profit")

LEADS_TO_STATEMENT = series.Measure("leads_to_statement", "bs_extracted", "received")
MEASURES = (
    LEADS_TO_STATEMENT,
    series.Measure("submitted_to_sold", "sold", "submitted"),
    series.Measure("earnings_per_lead", "revenue", "received", is_amount=True),
)


def _exclude_test_traffic(
    affiliate_rows: DataFrame, period: DateRange, test_affiliates: Iterable[int]
) -> DataFrame:
    return affiliate_rows.where(
        period.contains() & null_safe_not_in("affiliate_id", test_affiliates)
    )


def scorecard(
    affiliate_rows: DataFrame,
    pair_counts: DataFrame,
    expected_rates: DataFrame,
    affiliates: DataFrame,
    period: DateRange,
    settings: Settings,
    k: int = 80,
) -> DataFrame:
    """Return the top `k` affiliates by profit per lead, with the lender outcomes for their leads.

    `quality_index` is the sold rate divided by the rate expected from the affiliate's applicant mix; above 1,
    its leads sell better than predicted. It is null for affiliates with fewer than 100 leads.
    """
    report_totals = (
        _exclude_test_traffic(affiliate_rows, period, settings.test_affiliates)
        .groupBy(*AFFILIATE_KEY, F.col("affiliate_name").alias("report_name"))
        .agg(total("received").alias("leads"), *totals(["sold"], EARNINGS_COLUMNS))
        .where(F.col("leads") > 0)
    )
    lender_outcomes = (
        pair_counts.where(
            period.contains() & null_safe_not_in("lender_id", settings.excluded_lenders)
        )
        .groupBy("affiliate_id")
        .agg(*outcome_aggregates_from_counts())
        .select(
            "affiliate_id",
            "reached",
            safe_divide("sold", "reached").alias("acceptance"),
        )
    )
    sold_rate = safe_divide("sold", "leads")
    scored = (
        report_totals.join(lender_outcomes, "affiliate_id", "left")
        .join(
            expected_rates.select(*AFFILIATE_KEY, "expected_rate"),
            list(AFFILIATE_KEY),
            "left",
        )
        .join(affiliates.select("affiliate_id", "name"), "affiliate_id", "left")
        .select(
            "source",
            "report_name",
            "affiliate_id",
            F.coalesce(null_if_empty("name"), "report_name").alias("affiliate_name"),
            "leads",
            "sold",
            sold_rate.alias("sold_rate"),
            *EARNINGS_COLUMNS,
            safe_divide("revenue", "leads").alias("revenue_per_lead"),
            safe_divide("profit", "leads").alias("profit_per_lead"),
            coalesce_zero("reached").alias("reached"),
            "acceptance",
            "expected_rate",
            F.when(
                F.col("leads") >= MIN_SCORED_LEADS,
                safe_divide(sold_rate, "expected_rate"),
            ).alias("quality_index"),
        )
    )
    return top_k(scored, k, "profit_per_lead", ties=["source", "report_name"])


def league(
    affiliate_rows: DataFrame,
    period: DateRange,
    test_affiliates: Iterable[int] = (),
    k: int = 60,
) -> DataFrame:
    """Return the top `k` affiliates by profit for each source, grouped by the name used in the reports."""
    aggregated = (
        _exclude_test_traffic(affiliate_rows, period, test_affiliates)
        .groupBy("source", "affiliate_name")
        .agg(*totals(STEP_STAGES, EARNINGS_COLUMNS))
        .where(F.col("received") > 0)
    )
    ranked = top_k_per_group(
        aggregated,
        ["source"],
        [F.desc("profit"), *asc_nulls_last_columns("affiliate_name")],
        k,
    )
    return ranked.select(
        "source", "affiliate_name", "place", *STEP_STAGES, *EARNINGS_COLUMNS
    )


def source_funnel(affiliate_totals: DataFrame, period: DateRange) -> DataFrame:
    """Build each source's funnel from the reported totals, with each step as a percentage of leads received."""
    return (
        affiliate_totals.where(period.contains())
        .groupBy(F.col("feed").alias("source"))
        .agg(*totals(FUNNEL_STEPS))
        .unpivot(
            ["source", F.col("received").alias("base")],
            list(FUNNEL_STEPS),
            "step",
            "leads",
        )
        .select(
            "source", "step", "leads", percent("leads", "base").alias("pct_of_received")
        )
    )


def funnel_steps(
    affiliate_rows: DataFrame,
    affiliates: DataFrame,
    period: DateRange,
    test_affiliates: Iterable[int] = (),
) -> DataFrame:
    """Unpivot the report columns into daily stage rows, in the schema that the dashboard funnel expects."""
    stage_rows = explode_rows(
        *[
            {"stage_code": STAGE_CODES[stage], "applications": F.col(step)}
            for step, stage in STEP_STAGES.items()
        ]
    )
    return (
        _exclude_test_traffic(affiliate_rows, period, test_affiliates)
        .where(F.col("affiliate_id").isNotNull() & (F.col("received") > 0))
        .groupBy(*AFFILIATE_KEY, "business_date")
        .agg(F.max("affiliate_name").alias("report_name"), *totals(STEP_STAGES))
        .withColumn(
            "report_name", F.max("report_name").over(Window.partitionBy("affiliate_id"))
        )
        .join(affiliates.select("affiliate_id", "name"), "affiliate_id", "left")
        .select(
            "source",
            "business_date",
            "affiliate_id",
            stage_rows,
            F.coalesce(null_if_empty("name"), "report_name").alias("affiliate_name"),
        )
        .where(F.col("applications") != 0)
    )


def fill_source_calendar(daily: DataFrame, period: DateRange) -> DataFrame:
    """Return a row for each source and date in the period, with nulls where `daily` has no data."""
    source_dates = [(source, day) for source in SOURCES for day in period.dates()]
    calendar = create_local_df(
        daily.sparkSession, source_dates, "source string, business_date date"
    )
    return calendar.join(
        daily.where(period.contains()), ["source", "business_date"], "left"
    )


def source_days(affiliate_totals: DataFrame, period: DateRange) -> DataFrame:
    """Return daily leads, sales and revenue per source. Days that were not collected are null rather than zero."""
    return fill_source_calendar(
        affiliate_totals.select(
            F.col("feed").alias("source"),
            "business_date",
            "received",
            "sold",
            "revenue",
        ),
        period,
    )


class AffiliateTrends:
    """Trends in three measures per affiliate. Leads are counted over `period`; trends use at least four weeks."""

    def __init__(
        self,
        affiliate_rows: DataFrame,
        period: DateRange,
        settings: Settings,
        thresholds: series.Thresholds = series.DEFAULT_THRESHOLDS,
    ) -> None:
        daily = checkpointed(
            _exclude_test_traffic(
                affiliate_rows, period.for_trends(), settings.test_affiliates
            )
            .where(F.col("affiliate_id").isNotNull())
            .groupBy(*AFFILIATE_KEY, "business_date")
            .agg(
                *totals(["received", "bs_extracted", "submitted", "sold"], ["revenue"])
            )
        )
        period_leads = F.sum(F.when(period.contains(), F.col("received"))).over(
            Window.partitionBy(*AFFILIATE_KEY)
        )
        self._daily = daily.withColumn("leads", period_leads).where(F.col("leads") > 0)
        self._axis = series.observed_dates(daily, per="source")
        self._thresholds = thresholds
        # Affiliates that supply statements with their leads skip the statement step, so that measure does not apply.
        supplies_statements = journey_type(settings.journeys) == SUPPLIES_STATEMENTS
        self._applies = ~(
            supplies_statements & (F.col("measure") == LEADS_TO_STATEMENT.name)
        )

    def alerts(self) -> DataFrame:
        """Compare the latest week with the preceding weeks and flag significant drops in each measure."""
        sums = (
            series.with_recent_flag(self._daily, self._axis)
            .select("*", series.unpivot_measures(MEASURES))
            .groupBy(*AFFILIATE_KEY, "leads", "measure", "is_amount")
            .agg(
                *totals(["received"]),
                *series.recent_and_earlier_sums("numerator", "denominator"),
            )
        )
        change_stats = series.with_change_stats(sums, self._thresholds).withColumns(
            {
                "flag": series.is_significant_drop(
                    F.col("is_amount"), self._thresholds
                ),
                "applies": self._applies,
            }
        )
        result_cols = ["current_rate", "baseline_rate", "rel_change", "enough", "flag"]
        return change_stats.select(
            *AFFILIATE_KEY,
            "measure",
            "applies",
            "leads",
            *[
                F.when(F.col("applies"), F.col(name)).alias(name)
                for name in result_cols
            ],
            (F.col("received") >= self._thresholds.min_drawable).alias("drawable"),
        )

    def lines(self) -> DataFrame:
        """Return a rolling seven-day series for each applicable measure, on every day collected for the source."""
        keys = [*AFFILIATE_KEY, "measure"]
        return (
            series.zero_fill(self._daily.drop("leads"), AFFILIATE_KEY, self._axis)
            .select("*", series.unpivot_measures(MEASURES))
            .where(self._applies)
            .select(
                *keys,
                "business_date",
                series.rolling_rate("numerator", "denominator", keys).alias(
                    "rolling_value"
                ),
            )
        )


class PaidAcquisition:
    """Spend and earnings of in-house advertising. Spend comes from the detail rows, as the totals always report 0."""

    AMOUNTS = ("spend", "revenue", "profit")

    def __init__(
        self,
        affiliate_rows: DataFrame,
        period: DateRange,
        thresholds: series.Thresholds = series.DEFAULT_THRESHOLDS,
    ) -> None:
        # There is one row per day, so each window partition holds at most a year of rows.
        source_window = Window.partitionBy("source")
        self._period = period
        self._thresholds = thresholds
        self._daily = checkpointed(
            affiliate_rows.where(
                period.for_trends().contains() & (F.col("source") == INTERNAL)
            )
            .groupBy("source", "business_date")
            .agg(
                sum_money("adword_spent").alias("spend"),
                *totals(money=["revenue", "profit"]),
            )
            .withColumn(
                "advertises",
                F.bool_or(period.contains() & (F.col("spend") != 0)).over(
                    source_window
                ),
            )
            .where("advertises")
            .withColumn(
                "recent",
                F.row_number().over(source_window.orderBy(F.desc("business_date")))
                <= series.DAYS_PER_WEEK,
            )
        )

    def summary(self) -> DataFrame:
        """Summarise each measure over the period and compare its latest week with earlier weeks. Empty if no spend."""
        span_filters = {
            "window": self._period.contains(),
            "current": F.col("recent"),
            "baseline": ~F.col("recent"),
        }
        sums = self._daily.groupBy("source").agg(
            *[
                F.struct(
                    F.count_if(condition).alias("days"),
                    *[total(name, condition).alias(name) for name in self.AMOUNTS],
                ).alias(span)
                for span, condition in span_filters.items()
            ]
        )
        amount_rows = [
            {
                "measure": name,
                "window_value": F.col(f"window.{name}").cast("double"),
                "current_value": safe_divide(f"current.{name}", "current.days"),
                "baseline_value": safe_divide(f"baseline.{name}", "baseline.days"),
            }
            for name in self.AMOUNTS
        ]
        return_on_spend_row = {"measure": "return_on_spend"} | {
            f"{span}_value": safe_divide(f"{span}.revenue", f"{span}.spend")
            for span in span_filters
        }
        rel_change = safe_divide(
            F.col("current_value") - F.col("baseline_value"), F.abs("baseline_value")
        )
        return sums.select(
            "window.days", explode_rows(*amount_rows, return_on_spend_row)
        ).select(
            "measure",
            "window_value",
            "current_value",
            "baseline_value",
            rel_change.alias("rel_change"),
            F.coalesce(
                rel_change <= -self._thresholds.min_amount_change, F.lit(False)
            ).alias("flag"),
            F.col("days").cast("int"),
        )

    def lines(self) -> DataFrame:
        """Return a rolling seven-day series for each measure."""
        rolling_cols = {
            name: series.rolling_mean(name, ["source"]) for name in self.AMOUNTS
        }
        rolling_cols["return_on_spend"] = series.rolling_rate(
            "revenue", "spend", ["source"]
        )
        return self._daily.withColumns(rolling_cols).unpivot(
            "business_date", list(rolling_cols), "measure", "rolling_value"
        )
