"""Compare a day or a period with its baseline.

A day's baseline (the `norm` side) is the sum over its `norm_days` divided by their count, so a day
with no activity for a lender or affiliate counts as zero in its average.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.functions.numbers import coalesce_zero, safe_divide, totals
from leadlens.operators.frames import (
    explode_rows,
    null_safe_not_in,
    union_by_name,
    top_k_with_other,
)
from leadlens.operators.lookups import ALL_TRAFFIC, filter_by_traffic
from leadlens.operators.norms import HOURLY, PERIOD, norm_days, get_baseline_date_range
from leadlens.operators.series import zero_fill
from leadlens.session import checkpointed, create_local_df
from leadlens.settings import DateRange, Settings

MAX_PERIOD_DAYS = 90
MIN_MOVER_GAP = 2
TOP_TIERS = 24
# Cumulative baseline lead count at which a projection weights the observed pace and the baseline equally.
SHRINKAGE_PRIOR_LEADS = 40

SIDES = ("day", "norm")
MEASURE_COLUMNS = ("leads", "sold_leads", "sold", "sold_value", "reached", "offered")
HEADLINE_MEASURES = ("leads", "sold", "sold_value")
ENTITY_KEY = ("scope", "entity_id")


@dataclass(frozen=True)
class HourlyPingData:
    """Hourly ping log aggregates (`hourly_leads`, `hourly_sales` and `day_marks`), whether stored, live or computed.

    `days` is an optional DataFrame with the same dates as `marks`, for when a cheaper source is available.
    """

    leads: DataFrame
    sales: DataFrame
    marks: DataFrame
    days: DataFrame | None = None


def _sum_for_side(side: str, measure: str) -> Column:
    return F.sum(F.when(F.col("side") == side, F.col(measure)).otherwise(0))


class _BaseComparison:
    """Holds hourly non-test traffic and a mapping from each business date to its target dates and sides."""

    def __init__(
        self,
        hours: HourlyPingData,
        period: DateRange,
        baseline_strategy: str,
        settings: Settings,
        affiliates: DataFrame | None,
        traffic: str,
    ) -> None:
        self._spark = hours.marks.sparkSession
        self._period = period
        available_days = hours.marks if hours.days is None else hours.days
        baseline_days = norm_days(
            available_days.where(get_baseline_date_range(period).contains()),
            settings.today,
            baseline_strategy,
        )
        # At most 28 rows per target date. Collecting the dates lets the scans prune all other days.
        date_pairs = (
            baseline_days.where(period.contains("target_date"))
            .select("norm_date", "target_date")
            .collect()
        )
        baseline_day_counts = Counter(target for _, target in date_pairs)
        date_mappings = [(day, day, "day", 1) for day in period.dates()]
        date_mappings += [
            (day, target, "norm", baseline_day_counts[target])
            for day, target in date_pairs
        ]
        self._uses = create_local_df(
            self._spark,
            date_mappings,
            "business_date date, target_date date, side string, divisor int",
        )

        date_filter = F.col("business_date").isin(
            sorted({mapping[0] for mapping in date_mappings})
        )
        row_filter = date_filter & null_safe_not_in(
            "affiliate_id", settings.test_affiliates
        )
        self._leads = filter_by_traffic(
            hours.leads.where(row_filter), affiliates, traffic
        )
        included_sales = hours.sales.where(
            row_filter & null_safe_not_in("lender_id", settings.excluded_lenders)
        )
        self._sales = filter_by_traffic(included_sales, affiliates, traffic)

    def _sums(
        self, scopes: Sequence[str], *extra_keys: str, with_leads: bool = True
    ) -> DataFrame:
        """Return exact sums per entity and side, with the `divisor` that converts a baseline sum to a daily average."""

        def explode_entities(*entity_types: str) -> Column:
            id_by_scope = {"total": F.lit(None).cast("bigint")} | {
                entity_type: F.col(f"{entity_type}_id") for entity_type in entity_types
            }
            return explode_rows(
                *[
                    {"scope": scope, "entity_id": id_by_scope[scope]}
                    for scope in id_by_scope
                    if scope in scopes
                ]
            )

        # Filter failures count as offered for lenders and affiliates; a tier counts only the pings that reached it.
        offered = F.col("reached") + F.when(F.col("scope") == "tier", 0).otherwise(
            F.col("filtered")
        )
        sales = self._sales.select(
            "*", explode_entities("lender", "tier", "affiliate")
        ).withColumn("offered", offered)
        leads = self._leads.select("*", explode_entities("affiliate")).where(
            F.lit(with_leads)
        )
        entity_rows = union_by_name([sales, leads])
        if self._period.days > 1:
            # A day belongs to the baselines of many target dates, so pre-aggregate before the join fans it out.
            entity_rows = entity_rows.groupBy(*ENTITY_KEY, "business_date").agg(
                *totals(MEASURE_COLUMNS)
            )
        mapped_rows = entity_rows.join(F.broadcast(self._uses), "business_date")
        return mapped_rows.groupBy(*ENTITY_KEY, *extra_keys, "side", "divisor").agg(
            *totals(MEASURE_COLUMNS)
        )

    def _table(
        self,
        scopes: Sequence[str],
        axis_col: str,
        axis_values: Column,
        top_tiers: int = TOP_TIERS,
    ) -> DataFrame:
        """Return both sides, zero-filled along the axis, for the total, each active entity and the top tiers."""
        # Tiers are ranked against each other. Every other entity has its own partition, so it always ranks first.
        rank_keys = ["scope", "ranked_as"]
        entity_window = Window.partitionBy(*rank_keys, "entity_id")
        entity_totals = {
            "day_sold": _sum_for_side("day", "sold").over(entity_window),
            "norm_sold": _sum_for_side("norm", "sold").over(entity_window),
            "day_leads": _sum_for_side("day", "leads").over(entity_window),
        }
        rank_window = Window.partitionBy(*rank_keys).orderBy(
            F.desc("day_sold"), F.desc("norm_sold"), "entity_id"
        )
        total_placeholder = create_local_df(self._spark, [("total",)], "scope string")
        selected_rows = (
            union_by_name([self._sums(scopes, axis_col), total_placeholder])
            .withColumn(
                "ranked_as", F.when(F.col("scope") != "tier", F.col("entity_id"))
            )
            .repartition(*rank_keys)
            .withColumns(entity_totals)
            .where((F.col("scope") == "total") | (F.greatest(*entity_totals) > 0))
            .withColumn("place", F.dense_rank().over(rank_window))
            .where(F.col("place") <= top_tiers)
            .select(
                *rank_keys,
                "entity_id",
                F.struct("side", axis_col).alias("point"),
                *[safe_divide(name, "divisor").alias(name) for name in MEASURE_COLUMNS],
            )
        )

        def build_axis_points(side: str) -> Column:
            return F.transform(
                axis_values,
                lambda value: F.struct(
                    F.lit(side).alias("side"), value.alias(axis_col)
                ),
            )

        filled_rows = zero_fill(
            selected_rows,
            [*rank_keys, "entity_id"],
            F.concat(*map(build_axis_points, SIDES)),
            along="point",
        )
        return filled_rows.select(*ENTITY_KEY, "point.*", *MEASURE_COLUMNS)

    def _lenders(self, with_leads: bool) -> DataFrame:
        """Return each lender's `day` and `norm` measures, with the market totals as `all.day` and `all.norm`."""
        side_structs = [
            F.struct(
                *[_sum_for_side(side, name).alias(name) for name in HEADLINE_MEASURES]
            ).alias(side)
            for side in SIDES
        ]
        entity_totals = checkpointed(
            self._sums(["total", "lender"], with_leads=with_leads)
            .withColumns(
                {name: safe_divide(name, "divisor") for name in HEADLINE_MEASURES}
            )
            .groupBy("scope", F.col("entity_id").alias("lender_id"))
            .agg(*side_structs)
        )
        market_totals = (
            entity_totals.where(F.col("scope") == "total")
            .select(F.struct(*SIDES))
            .scalar()
        )
        return entity_totals.where(F.col("scope") == "lender").withColumn(
            "all", market_totals
        )

    def lender_movers(self) -> DataFrame:
        """Return lenders that bought notably more or fewer leads than their baseline buy rate predicts.

        Random variation in a count is about its square root, so the gap must reach both that and `MIN_MOVER_GAP`.
        """
        sold = F.col("day.sold")
        leads = F.col("all.day.leads")
        baseline_rate = safe_divide("norm.sold", "all.norm.leads")
        return (
            self._lenders(with_leads=True)
            .where(leads > 0)
            .select(
                "lender_id",
                sold.cast("bigint").alias("sold"),
                (baseline_rate * leads).alias("expected"),
                (sold - baseline_rate * leads).alias("gap"),
                safe_divide(sold, leads).alias("buy_rate"),
                baseline_rate.alias("norm_rate"),
            )
            .where(F.abs("gap") >= F.greatest(F.lit(MIN_MOVER_GAP), F.sqrt("expected")))
        )

    def mix_and_price(self, k: int = 8) -> DataFrame:
        """Decompose the change in revenue per sale into lender mix and price effects.

        The `k` largest lender impacts and the aggregated remainder sum to the total change.
        """
        share_day = F.col("share_day")
        share_norm = F.col("share_norm")
        effects = (
            self._lenders(with_leads=False)
            .where(
                (F.least("all.day.sold", "all.norm.sold") > 0)
                & (F.greatest("day.sold", "norm.sold") > 0)
            )
            .select(
                "lender_id",
                *[
                    safe_divide(f"{side}.sold", f"all.{side}.sold").alias(
                        f"share_{side}"
                    )
                    for side in SIDES
                ],
                *[
                    safe_divide(f"{side}.sold_value", f"{side}.sold").alias(
                        f"price_{side}"
                    )
                    for side in SIDES
                ],
            )
            .withColumns(
                {
                    "mix_effect": (share_day - share_norm)
                    * F.coalesce("price_norm", "price_day"),
                    "price_effect": coalesce_zero(
                        share_day * (F.col("price_day") - F.col("price_norm"))
                    ),
                }
            )
            .withColumn("impact", F.col("mix_effect") + F.col("price_effect"))
        )
        sum_cols = ["share_day", "share_norm", "mix_effect", "price_effect", "impact"]
        return top_k_with_other(
            effects, "lender_id", k, F.abs("impact"), sum_cols
        ).select(
            "place",
            "lender_id",
            F.col("members").alias("lenders"),
            *effects.columns[1:],
        )


class DayComparison(_BaseComparison):
    """Compares a single day, complete or in progress, with its baseline."""

    def __init__(
        self,
        hours: HourlyPingData,
        day: date,
        settings: Settings,
        affiliates: DataFrame | None = None,
        traffic: str = ALL_TRAFFIC,
    ) -> None:
        super().__init__(
            hours, DateRange(day, day), HOURLY, settings, affiliates, traffic
        )
        self._mark = hours.marks.where(F.col("business_date") == day)
        self._clock = F.sequence(F.lit(0), F.lit(23))

    def by_hour(self, top_tiers: int = TOP_TIERS) -> DataFrame:
        """Return all 24 hours of both sides, in total and for each lender, top tier and affiliate."""
        return self._table(
            ["total", "lender", "tier", "affiliate"],
            "local_hour",
            self._clock,
            top_tiers,
        )

    def pace(self) -> DataFrame:
        """Return actual and baseline running totals up to the latest ping, with an end-of-day projection.

        The projection adds the baseline's remaining volume, scaled by the pace so far. A pace measured
        on few leads is mostly noise, so it is shrunk toward the baseline and gains weight as leads accumulate.
        """
        # The table has only 48 rows: 24 hours for each of the two sides.
        running_window = Window.partitionBy("scope").orderBy("local_hour")
        full_day_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_totals = {
            name: F.struct(
                _sum_for_side("day", name).over(running_window).alias("so_far"),
                _sum_for_side("norm", name).over(running_window).alias("norm_so_far"),
                _sum_for_side("norm", name).over(full_day_window).alias("norm_total"),
            )
            for name in HEADLINE_MEASURES
        }
        baseline_leads = F.col("leads.norm_so_far")
        projected_remainder = (F.col("norm_total") - F.col("norm_so_far")) * (
            1 + F.col("trust") * (F.col("pace") - 1)
        )
        return (
            self._table(["total"], "local_hour", self._clock)
            .withColumns(running_totals)
            .where(
                (F.col("side") == "day")
                & (F.col("local_hour") <= self._mark.select("last_hour").scalar())
            )
            .withColumn(
                "trust", baseline_leads / (baseline_leads + SHRINKAGE_PRIOR_LEADS)
            )
            .unpivot(
                ["local_hour", "trust"], list(running_totals), "measure", "running"
            )
            .select("measure", "local_hour", "running.*", "trust")
            .withColumn("pace", safe_divide("so_far", "norm_so_far"))
            .withColumn("projected", F.col("so_far") + projected_remainder)
            .drop("trust")
        )


class PeriodComparison(_BaseComparison):
    """Compares each complete day with its own baseline, so the baseline period has the same weekdays.

    Days with no collected data are excluded from both sides.
    """

    def __init__(
        self,
        hours: HourlyPingData,
        period: DateRange,
        settings: Settings,
        affiliates: DataFrame | None = None,
        traffic: str = ALL_TRAFFIC,
        max_days: int = MAX_PERIOD_DAYS,
    ) -> None:
        if not 1 <= period.days <= max_days:
            raise ValueError(f"a period has 1 to {max_days} days, not {period.days}")
        super().__init__(hours, period, PERIOD, settings, affiliates, traffic)

    def by_day(self, top_tiers: int = 0) -> DataFrame:
        """Return every date of both sides, in total and for each lender, affiliate and, optionally, top tier."""
        scopes = ["total", "lender", "affiliate", *(["tier"] if top_tiers else [])]
        daily_table = self._table(
            scopes, "target_date", self._period.calendar(), top_tiers or TOP_TIERS
        )
        return daily_table.withColumnRenamed("target_date", "business_date")
