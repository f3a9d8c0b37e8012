"""Applicant metric definitions and the bands used to bucket their values."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlens.functions import ColumnOrName

UNKNOWN = "unknown"
UNKNOWN_ORDER = 99


@dataclass(frozen=True)
class Metric:
    """An applicant attribute: numeric and bucketed at `edges`, or categorical if there are no edges.

    Each edge is a band's inclusive lower bound and the first band is unbounded below, so there is one
    more label than there are edges. `spellings` lists the accepted payload keys, preferred key first.
    """

    name: str
    edges: tuple[float, ...] = ()
    labels: tuple[str, ...] = ()
    spellings: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.edges and (
            len(self.labels) != len(self.edges) + 1
            or list(self.edges) != sorted(set(self.edges))
        ):
            raise ValueError(
                f"{self.name}: needs rising edges and one label more than edges"
            )

    @property
    def is_category(self) -> bool:
        return not self.edges

    @property
    def keys(self) -> tuple[str, ...]:
        return self.spellings or (self.name,)


# The platform's metric names, with the band edges and labels used in business reporting.
AGE = Metric(
    "Age",
    (18, 25, 35, 45, 55, 65),
    ("<18", "18-24", "25-34", "35-44", "45-54", "55-64", "65+"),
)
INCOME = Metric(
    "WagesAndCentrelinkMonthly",
    (1, 1000, 2000, 3000),
    ("<1", "1-1000", "1000-2000", "2000-3000", "3000+"),
    spellings=(
        "WageAndCenterlinkMonthly",
        "WagesAndCentrelinkMonthly",
        "WageAndCentrelinkMonthly",
        "WageAndCentrlinkMonthly",
        "CentrelinkMonthly",
        "CenterlinkMonthly",
    ),
)
NUMERIC_METRICS = (
    AGE,
    Metric(
        "WagesMonthly",
        (1000, 2000, 3000, 4000, 5000, 7500),
        (
            "<1000",
            "1000-2000",
            "2000-3000",
            "3000-4000",
            "4000-5000",
            "5000-7500",
            "7500+",
        ),
    ),
    INCOME,
    Metric(
        "LoanAmount",
        (1000, 2000, 3000, 5000),
        ("<1000", "1000-2000", "2000-3000", "3000-5000", "5000+"),
    ),
    Metric(
        "GamblingPercentageOfIncome",
        (0.0001, 1, 5, 15, 30),
        ("0", "0-1%", "1-5%", "5-15%", "15-30%", "30%+"),
    ),
    Metric(
        "CentrelinkAsPercentOfIncome",
        (0.0001, 25, 50, 75),
        ("0", "0-25%", "25-50%", "50-75%", "75%+"),
    ),
    Metric(
        "IncomeSpentOnDayOfDeposit",
        (25, 50, 75, 100),
        ("<25", "25-50", "50-75", "75-100", "100+"),
    ),
    Metric("TotalDishonours", (1, 2, 3, 6, 11), ("0", "1", "2", "3-5", "6-10", "11+")),
    Metric("TotalSaccDishonours", (1, 2, 3, 6), ("0", "1", "2", "3-5", "6+")),
    Metric("DishonourGreaterThan50DaysLast30Days", (1, 2, 3), ("0", "1", "2", "3+")),
    Metric("SaccLoansFundedInLast14Days", (1, 2, 3), ("0", "1", "2", "3+")),
    Metric("SaccLoanFundedInStatementPeriod", (1, 2, 4), ("0", "1", "2-3", "4+")),
)
EMPLOYMENT_CATEGORIES = (Metric("EmploymentStatus"), Metric("TimeAtEmployer"))
JOURNEY_CATEGORIES = (Metric("HasPrimaryIncomeSource"), Metric("IsAustralianResident"))

# Only some journeys populate JOURNEY_CATEGORIES, so splitting them by affiliate or buyer would reflect journey mix.
SPLIT_METRICS = NUMERIC_METRICS + EMPLOYMENT_CATEGORIES
ALL_METRICS = SPLIT_METRICS + JOURNEY_CATEGORIES


def band_order(column_name: str, metric: Metric) -> Column:
    """Return the zero-based band index for a numeric column, or `UNKNOWN_ORDER` for null or NaN."""
    when_clauses = " ".join(
        f"WHEN `{column_name}` < {float(edge)!r}D THEN {index}"
        for index, edge in enumerate(metric.edges)
    )
    is_missing = f"`{column_name}` IS NULL OR isnan(`{column_name}`)"
    return F.expr(
        f"CASE WHEN {is_missing} THEN {UNKNOWN_ORDER} {when_clauses} ELSE {len(metric.edges)} END"
    )


def band_label(band_index: ColumnOrName, metric: Metric) -> Column:
    return F.coalesce(F.get(F.lit(list(metric.labels)), band_index), F.lit(UNKNOWN))
