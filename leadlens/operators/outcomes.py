"""Row-level fact tables for lender responses, applicant affordability and application outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.bands import (
    AGE,
    ALL_METRICS,
    INCOME,
    NUMERIC_METRICS,
    Metric,
    band_label,
    band_order,
)
from leadlens.functions.labels import is_sold
from leadlens.functions.numbers import MONEY, coalesce_zero, total, totals
from leadlens.functions.times import date_key, local_date
from leadlens.operators.attribution import pivot_custom_fields
from leadlens.operators.frames import get_latest_per_group
from leadlens.operators.pings import outcome_aggregates, with_defaults
from leadlens.sources.applicants import read_applicants
from leadlens.sources.payloads import parse_json_number, parse_json_text

# Metrics and campaign fields included in an outcome row, mapped to their output column names.
OUTPUT_BANDS = {
    AGE.name: "age_band",
    INCOME.name: "income_band",
    "GamblingPercentageOfIncome": "gambling_band",
    "TotalDishonours": "dishonours_band",
}
OUTPUT_FIELDS = {
    "UtmSource": "utm_source",
    "UtmCampaign": "utm_campaign",
    "kw": "kw",
    "crtv": "crtv",
}


def fact_lender_result(pings: DataFrame) -> DataFrame:
    """Deduplicate pings by `ping_id`, excluding PII columns."""
    columns = [
        "ping_id",
        "application_id",
        "lender_id",
        "tier_id",
        "status_code",
        "created_local",
        "cost",
    ]
    return get_latest_per_group(
        with_defaults(pings).select(columns), columns[:1], columns[1:]
    )


def fact_affordability(lead_metrics: DataFrame) -> DataFrame:
    """Flatten each parseable payload into result and metric columns, adding `<name>_band` for numeric metrics.

    A band is null if the key is missing and `unknown` if its value is invalid.
    """

    def derive_band(metric: Metric) -> Column:
        return F.when(
            F.col(metric.name).isNotNull(),
            band_label(band_order(f"{metric.name}_value", metric), metric),
        )

    parsed_values = {
        f"{m.name}_value": (
            parse_json_text(m.name) if m.is_category else parse_json_number(m.name)
        )
        for m in ALL_METRICS
    }
    return (
        read_applicants(lead_metrics)
        .where("readable")
        .withColumns(parsed_values)
        .select(
            *["metric_id", "business_date", "application_id", "affiliate_id", "result"],
            *[
                F.col(f"{metric.name}_value").alias(metric.name)
                for metric in ALL_METRICS
            ],
            *[
                derive_band(metric).alias(f"{metric.name}_band")
                for metric in NUMERIC_METRICS
            ],
        )
    )


def _aggregate_lender_results(lender_results: DataFrame) -> DataFrame:
    """Aggregate lender results per application. Pre-aggregating by lender avoids a distinct count."""
    price_desc_key = F.when(is_sold(), F.struct(-F.col("cost"), "ping_id", "tier_id"))
    return (
        lender_results.groupBy("application_id", "lender_id")
        .agg(
            F.count("*").alias("pings"),
            *outcome_aggregates(),
            F.min(price_desc_key).alias("dearest"),
        )
        .groupBy("application_id")
        .agg(
            *totals(["pings"], ["sold_value"]),
            F.count_if(F.col("reached") > 0).alias("lenders_reached"),
            total("sold").alias("sales"),
            F.min("dearest")["tier_id"].alias("best_tier_id"),
        )
    )


def application_outcomes(
    applications: DataFrame,
    lender_results: DataFrame,
    affordability: DataFrame,
    custom_values: DataFrame,
    accepts: DataFrame,
    zone: str,
) -> DataFrame:
    """Return one row per application with its latest bands, campaign fields, lender results and accept count.

    Each joined table is first reduced to one row per application to prevent join fan-out.
    """
    band_columns = [
        F.col(f"{metric}_band").alias(name) for metric, name in OUTPUT_BANDS.items()
    ]
    outcomes_df = applications.select(
        "application_id",
        "affiliate_id",
        date_key(local_date("created_utc", zone)).alias("date_key"),
    )
    for details_df in (
        get_latest_per_group(
            affordability.select("application_id", "metric_id", *band_columns),
            ["application_id"],
            ["metric_id"],
        ),
        pivot_custom_fields(custom_values, OUTPUT_FIELDS),
        _aggregate_lender_results(lender_results),
        accepts.groupBy("application_id").agg(F.count("*").alias("accepts")),
    ):
        outcomes_df = outcomes_df.join(details_df, "application_id", "left")
    return outcomes_df.select(
        *[
            "application_id",
            "affiliate_id",
            "date_key",
            *OUTPUT_BANDS.values(),
            *OUTPUT_FIELDS.values(),
        ],
        *[
            coalesce_zero(name).alias(name)
            for name in ("pings", "lenders_reached", "sales")
        ],
        coalesce_zero("sold_value").cast(MONEY).alias("sold_value"),
        "best_tier_id",
        coalesce_zero("accepts").alias("accepts"),
    )
