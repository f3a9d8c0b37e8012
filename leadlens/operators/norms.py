"""Selection of the baseline days that a given date is compared against."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.numbers import safe_divide
from leadlens.operators.series import DAYS_PER_WEEK
from leadlens.settings import DateRange

HOURLY, PERIOD = LADDERS = ("hourly", "period")
WEEKDAY_REACH, ANY_DAY_REACH = 56, 28
ENOUGH_NORM_DAYS, WANTED_NORM_DAYS = 3, 4


def norm_days(days: DataFrame, today: date, strategy: str) -> DataFrame:
    """Select equally weighted baseline days for each collected date, using only completed days.

    The first matching rule applies:

    1. The latest four days with the same weekday in the previous eight weeks, if there are at least three.
    2. All days in the previous four weeks. The `hourly` strategy stops here.
    3. If that gives fewer than three days, the `period` strategy also looks ahead: the nearest four
       days with the same weekday, with ties broken by the later date.
    4. If no other rule matches, the nearest four days regardless of weekday.

    Completed dates are collected into one array, bounded by the calendar, to avoid a self-join.
    """
    if strategy not in LADDERS:
        raise ValueError(f"unknown ladder {strategy!r}; expected one of {LADDERS}")

    def find_completed_dates(
        step: int, max_offset: int, bidirectional: bool = False
    ) -> Column:
        directions = "array(n, -n)" if bidirectional else "array(-n)"
        offsets = f"flatten(transform(sequence({step}, {max_offset}, {step}), n -> {directions}))"
        return F.expr(
            f"array_intersect(transform({offsets}, n -> date_add(target_date, n)), finished)"
        )

    def build_rule(
        rule_number: int,
        dates: Column,
        min_days: int = 1,
        max_days: int = WANTED_NORM_DAYS,
    ) -> Column:
        selection = F.struct(
            F.lit(rule_number).alias("rung"), F.slice(dates, 1, max_days).alias("dates")
        )
        return F.when(F.size(dates) >= min_days, selection)

    same_weekday_rule = build_rule(
        1, find_completed_dates(DAYS_PER_WEEK, WEEKDAY_REACH), ENOUGH_NORM_DAYS
    )
    any_prior_day_rule = build_rule(
        2, find_completed_dates(1, ANY_DAY_REACH), max_days=ANY_DAY_REACH
    )
    if strategy == HOURLY:
        target_dates_col = "collected"
        rules = [same_weekday_rule, any_prior_day_rule]
    else:
        target_dates_col = "finished"
        rules = [
            same_weekday_rule,
            build_rule(
                2,
                find_completed_dates(1, ANY_DAY_REACH),
                ENOUGH_NORM_DAYS,
                ANY_DAY_REACH,
            ),
            build_rule(
                3,
                find_completed_dates(DAYS_PER_WEEK, WEEKDAY_REACH, bidirectional=True),
            ),
            any_prior_day_rule,
            build_rule(4, find_completed_dates(1, ANY_DAY_REACH, bidirectional=True)),
        ]
    return (
        days.select("business_date")
        .distinct()
        .agg(F.collect_list("business_date").alias("collected"))
        .withColumn("finished", F.filter("collected", lambda day: day < today))
        .withColumn("target_date", F.explode(target_dates_col))
        .withColumn("chosen", F.coalesce(*rules))
        .select(
            F.lit(strategy).alias("ladder"),
            "target_date",
            F.explode("chosen.dates").alias("norm_date"),
            "chosen.rung",
            safe_divide(F.lit(1), F.size("chosen.dates")).alias("weight"),
        )
    )


def get_baseline_date_range(period: DateRange) -> DateRange:
    """Return the date range covering every possible baseline day for `period`."""
    max_offset = timedelta(days=WEEKDAY_REACH)
    return DateRange(period.start - max_offset, period.end + max_offset)
