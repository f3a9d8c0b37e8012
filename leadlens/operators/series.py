"""Daily time series: zero-filling, rolling metrics, and comparing the latest week with a baseline.

A series has one row per entity and day, so window partitions are bounded by the days in the period.
A date spine is a sorted array column of the dates to include: a full calendar or the observed dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions import ColumnOrName
from leadlens.functions.numbers import coalesce_zero, safe_divide, total
from leadlens.operators.frames import explode_rows

DAYS_PER_WEEK = 7


@dataclass(frozen=True)
class Measure:
    """A ratio of two summed columns. Significance testing applies to rates but not to amounts."""

    name: str
    numerator: str
    denominator: str
    is_amount: bool = False


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for alerting on a change, and the minimum volume for plotting a trend line."""

    min_volume: int = 50
    min_change: float = 0.10
    min_amount_change: float = 0.15
    min_z: float = 2.0
    min_drawable: int = 100


DEFAULT_THRESHOLDS = Thresholds()


def observed_dates(daily_df: DataFrame, per: str | None = None) -> Column:
    """Return a date spine of the dates present in the data, overall or for each value of `per`.

    A date with no rows for any entity was not collected, so zero-filling it would show a false drop.
    """
    dates = F.sort_array(F.collect_set("business_date"))
    if per is None:
        return daily_df.agg(dates).scalar()
    spines_df = (
        daily_df.groupBy(per)
        .agg(dates.alias("dates"))
        .agg(F.map_from_entries(F.collect_list(F.struct(per, "dates"))))
    )
    return F.try_element_at(spines_df.scalar(), F.col(per))


def zero_fill(
    series_df: DataFrame,
    keys: Sequence[str],
    spine: Column,
    along: str = "business_date",
) -> DataFrame:
    """Return one row per entity and spine value, filling missing values in the other columns with 0."""
    value_columns = [name for name in series_df.columns if name not in (*keys, along)]
    return (
        series_df.groupBy(*keys)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(along, F.struct(*value_columns)))
            ).alias("_points")
        )
        .withColumn("_axis", spine)
        .withColumn(along, F.explode("_axis"))
        .withColumn("_point", F.try_element_at("_points", F.col(along)))
        .select(
            *keys,
            along,
            *[coalesce_zero(f"_point.{name}").alias(name) for name in value_columns],
        )
    )


def rolling_sum(
    value: ColumnOrName, keys: Sequence[str], window_size: int = DAYS_PER_WEEK
) -> Column:
    """Return the trailing sum over `window_size` rows of a zero-filled series, or null until the window is full."""
    window = Window.partitionBy(*keys).orderBy("business_date")
    return F.when(
        F.row_number().over(window) >= window_size,
        F.sum(coalesce_zero(value)).over(window.rowsBetween(1 - window_size, 0)),
    )


def rolling_mean(
    value: ColumnOrName, keys: Sequence[str], window_size: int = DAYS_PER_WEEK
) -> Column:
    return safe_divide(rolling_sum(value, keys, window_size), F.lit(window_size))


def rolling_rate(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    keys: Sequence[str],
    window_size: int = DAYS_PER_WEEK,
) -> Column:
    """Return the ratio of two rolling sums. Averaging daily rates would overweight low-volume days."""
    return safe_divide(
        rolling_sum(numerator, keys, window_size),
        rolling_sum(denominator, keys, window_size),
    )


def unpivot_measures(measures: Sequence[Measure]) -> Column:
    """Return a generator expression with one row per measure: `measure`, `is_amount`, `numerator` and `denominator`."""
    return explode_rows(
        *[
            {
                "measure": measure.name,
                "is_amount": measure.is_amount,
                "numerator": F.col(measure.numerator),
                "denominator": F.col(measure.denominator),
            }
            for measure in measures
        ]
    )


def with_recent_flag(daily_df: DataFrame, spine: Column) -> DataFrame:
    """Add a `recent` flag for rows that fall within the last seven dates of the date spine."""
    recent_start = F.try_element_at(spine, F.lit(-DAYS_PER_WEEK))
    return daily_df.withColumn(
        "recent", F.coalesce(F.col("business_date") >= recent_start, F.lit(True))
    )


def recent_and_earlier_sums(*column_names: str) -> list[Column]:
    """Return `recent_<name>` and `earlier_<name>` sum expressions for rows flagged by `with_recent_flag`."""
    period_filters = {"recent": F.col("recent"), "earlier": ~F.col("recent")}
    return [
        total(name, condition).alias(f"{period}_{name}")
        for name in column_names
        for period, condition in period_filters.items()
    ]


def with_change_stats(
    sums_df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Run a pooled two-proportion z-test on the `recent_and_earlier_sums` of `numerator` and `denominator`.

    Adds both rates, `rel_change`, `enough` (both periods meet the minimum volume), `z_score`, and `shift`,
    which is -1 or +1 for a change that is both large and statistically significant, and 0 otherwise.
    """
    recent_volume = F.col("recent_denominator")
    earlier_volume = F.col("earlier_denominator")
    current_rate = safe_divide("recent_numerator", recent_volume)
    baseline_rate = safe_divide("earlier_numerator", earlier_volume)
    rel_change = safe_divide(current_rate - baseline_rate, baseline_rate)
    has_min_volume = F.least(recent_volume, earlier_volume) >= thresholds.min_volume
    pooled_rate = safe_divide(
        F.col("recent_numerator") + F.col("earlier_numerator"),
        recent_volume + earlier_volume,
    )
    std_error = F.sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (safe_divide(F.lit(1), recent_volume) + safe_divide(F.lit(1), earlier_volume))
    )
    z_score = F.when(
        (pooled_rate > 0) & (pooled_rate < 1),
        safe_divide(current_rate - baseline_rate, std_error),
    ).otherwise(0.0)
    is_significant = (F.abs("rel_change") >= thresholds.min_change) & (
        F.abs("z_score") >= thresholds.min_z
    )
    return sums_df.withColumns(
        {
            "current_rate": current_rate,
            "baseline_rate": baseline_rate,
            "rel_change": rel_change,
            "enough": has_min_volume,
            "z_score": F.when(has_min_volume & rel_change.isNotNull(), z_score),
        }
    ).withColumn(
        "shift", F.when(is_significant, F.signum("z_score").cast("int")).otherwise(0)
    )


def is_significant_drop(
    is_amount: Column | bool = False, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Flag drops in `with_change_stats` output. Rates must pass the z-test; amounts use a larger change threshold instead."""
    rel_change = F.col("rel_change")
    is_rate_drop = (rel_change <= -thresholds.min_change) & (
        F.col("z_score") <= -thresholds.min_z
    )
    is_drop = F.when(
        F.lit(is_amount), rel_change <= -thresholds.min_amount_change
    ).otherwise(is_rate_drop)
    return F.coalesce(F.col("enough") & is_drop, F.lit(False))
