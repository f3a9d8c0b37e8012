"""Lead quality metrics: sold rates and lift by applicant band, computed from the `histograms` counts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.labels import SOLD, STATUS_LABELS
from leadlens.functions.numbers import (
    coalesce_zero,
    percent,
    safe_divide,
    total,
    totals,
)
from leadlens.operators.frames import null_safe_not_in, union_by_name
from leadlens.session import checkpointed
from leadlens.settings import DateRange

MIN_DISPLAY_LEADS = 10
MARKED_LIFT, STRONG_LIFT = 5, 10


def was_sold() -> Column:
    return F.col("result") == STATUS_LABELS[SOLD]


def _aggregate_leads_and_sales(
    counts: DataFrame, metric: str, period: DateRange, *keys: str
) -> DataFrame:
    return (
        counts.where(period.contains() & (F.col("metric") == metric))
        .groupBy(*keys, "band", "band_order")
        .agg(total("n").alias("leads"), total("n", was_sold()).alias("sold"))
    )


def aggregate_affiliate_bands(
    affiliate_counts: DataFrame,
    affiliate_rows: DataFrame,
    metric: str,
    period: DateRange,
    test_affiliates: Iterable[int] = (),
) -> DataFrame:
    """Aggregate leads and sales by affiliate and band, repeated for each source that ever reported the affiliate."""
    non_test_rows = affiliate_rows.where(
        null_safe_not_in("affiliate_id", test_affiliates)
    )
    affiliate_sources = non_test_rows.select("source", "affiliate_id").distinct()
    return _aggregate_leads_and_sales(
        affiliate_counts, metric, period, "affiliate_id"
    ).join(affiliate_sources, "affiliate_id")


def band_sold_rates(
    pool_counts: DataFrame, bands: DataFrame, metric: str, period: DateRange
) -> DataFrame:
    """Compute each band's sold rate for `all` applicants and, from `aggregate_affiliate_bands`, for each source."""
    overall = _aggregate_leads_and_sales(pool_counts, metric, period).withColumn(
        "source", F.lit("all")
    )
    by_source = bands.groupBy("source", "band", "band_order").agg(
        *totals(["leads", "sold"])
    )
    return union_by_name([by_source, overall]).withColumn(
        "sold_rate", safe_divide("sold", "leads")
    )


def compute_expected_sold_rates(bands: DataFrame) -> DataFrame:
    """Compute each affiliate's expected sold rate by weighting its source's band rates by its band mix.

    Internal traffic sells at different rates, so a baseline pooled across both sources would
    penalize an affiliate for its source rather than its lead quality.
    """
    band_window = Window.partitionBy("source", "band")
    return (
        bands.withColumn(
            "band_rate",
            safe_divide(
                F.sum("sold").over(band_window), F.sum("leads").over(band_window)
            ),
        )
        .groupBy("source", "affiliate_id")
        .agg(
            *totals(["leads"]),
            safe_divide(
                F.sum(F.col("leads") * F.col("band_rate")), F.sum("leads")
            ).alias("expected_rate"),
        )
    )


def quality_lift(
    pool_counts: DataFrame, period: DateRange, num_results: int = 4
) -> DataFrame:
    """Compute each band's lift over its metric's overall rate, in percentage points, for the most common results.

    Bands with fewer than ten leads have all statistics suppressed, since the share alone would reveal their size.
    """
    counts = checkpointed(
        pool_counts.where(period.contains())
        .groupBy("metric", "band", "result")
        .agg(*totals(["n"]))
    )
    top_result_counts = (
        counts.groupBy("result")
        .agg(*totals(["n"]))
        .orderBy(F.desc("n"), "result")
        .limit(num_results)
    )
    top_results = top_result_counts.agg(F.sort_array(F.collect_list("result"))).scalar()
    count_entry = F.when(F.col("is_chosen"), F.struct("result", "n"))
    band_results = (
        counts.withColumn("is_chosen", F.array_contains(top_results, F.col("result")))
        .groupBy("metric", "band")
        .agg(
            total("n").alias("leads"),
            F.map_from_entries(F.collect_list(count_entry)).alias("tally"),
        )
        .withColumn("chosen", top_results)
        .withColumn("result", F.explode("chosen"))
        .withColumn("n", coalesce_zero(F.try_element_at("tally", F.col("result"))))
    )

    metric_window = Window.partitionBy("metric", "result")
    rate = percent("n", "leads")
    metric_leads = F.sum("leads").over(metric_window)
    lift = rate - percent(F.sum("n").over(metric_window), metric_leads)
    abs_lift = F.abs(lift)
    stats = {
        "leads": F.col("leads"),
        "share_pct": percent("leads", metric_leads),
        "rate_pct": rate,
        "lift_points": lift,
        "mark": F.when(abs_lift >= STRONG_LIFT, "strong")
        .when(abs_lift >= MARKED_LIFT, "marked")
        .otherwise("none"),
    }
    has_min_leads = F.col("leads") >= MIN_DISPLAY_LEADS
    return band_results.select(
        "metric",
        "band",
        "result",
        (~has_min_leads).alias("suppressed"),
        *[F.when(has_min_leads, stat).alias(name) for name, stat in stats.items()],
    )
