"""Applicant reports, aggregated or pseudonymised to prevent re-identification."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.bands import AGE, Metric, band_label, band_order
from leadlens.functions.numbers import exact_mean, safe_divide, totals
from leadlens.functions.pseudonyms import pseudonymise
from leadlens.functions.text import trim_to_null
from leadlens.functions.times import age_in_years, local_date, null_if_date_out_of_range
from leadlens.operators.funnel import with_accept_counts
from leadlens.operators.quality import MIN_DISPLAY_LEADS
from leadlens.operators.sequences import with_sequence_columns

MIN_BIRTH_DATE = date(1910, 1, 1)
TIMES_APPLIED = Metric(
    "times_applied", (2, 3, 6, 11, 51), ("1", "2", "3-5", "6-10", "11-50", "51+")
)


def aggregate_by_geography(
    applications: DataFrame, accepts: DataFrame, zone: str
) -> DataFrame:
    """Aggregate applications and sales by postcode and age band.

    Postcode, age and income together can identify a person, so metrics are suppressed for groups of under ten leads.
    """
    birth_date = null_if_date_out_of_range(
        "date_of_birth", MIN_BIRTH_DATE, F.col("day")
    )
    aggregates = {
        "applications": F.count("*"),
        "leads": F.count_distinct("lead_id"),
        "sold": F.count_if("sold"),
        "avg_income": exact_mean("monthly_income"),
    }
    meets_min_group_size = aggregates["leads"] >= MIN_DISPLAY_LEADS
    return (
        with_accept_counts(applications, accepts)
        .withColumn("day", local_date("created_utc", zone))
        .withColumn("age", age_in_years(birth_date, "day"))
        .groupBy(
            F.upper(trim_to_null("state_code")).alias("state_code"),
            trim_to_null("post_code").alias("post_code"),
            band_label(band_order("age", AGE), AGE).alias("age_band"),
        )
        .agg(
            (~meets_min_group_size).alias("suppressed"),
            *[
                F.when(meets_min_group_size, expr).alias(name)
                for name, expr in aggregates.items()
            ],
        )
    )


def build_application_history(
    applications: DataFrame, accepts: DataFrame, zone: str, key: str | None
) -> DataFrame:
    """Sequence each lead's applications under a keyed pseudonym, adding days since the previous one and prior sales."""
    valid_df = applications.dropna(subset=["lead_id", "created_utc"])
    order_columns = ["created_utc", "application_id"]
    history_df = with_accept_counts(valid_df, accepts).select(
        pseudonymise(applications.sparkSession, "lead_id", key).alias("lead_key"),
        local_date("created_utc", zone).alias("local_date"),
        "affiliate_id",
        F.col("sold").cast("int"),
        *order_columns,
    )
    return with_sequence_columns(
        history_df,
        ["lead_key"],
        order_columns,
        previous=["local_date"],
        earlier=["sold"],
        discard=order_columns,
    ).select(
        "lead_key",
        F.col("position").alias("application_no"),
        "local_date",
        "affiliate_id",
        F.datediff("local_date", "previous_local_date").alias("days_since_previous"),
        (F.col("sold") == 1).alias("sold"),
        "earlier_sold",
    )


def repeat_frequency(applications: DataFrame, accepts: DataFrame) -> DataFrame:
    """Bucket leads by application count and compute each band's sold rate. The aggregated output needs no pseudonym."""
    return (
        with_accept_counts(applications.dropna(subset="lead_id"), accepts)
        .groupBy("lead_id")
        .agg(F.count("*").alias("applications"), F.count_if("sold").alias("sold"))
        .groupBy(band_order("applications", TIMES_APPLIED).alias("band_order"))
        .agg(
            F.count("*").alias("leads"),
            F.count_if(F.col("sold") > 0).alias("leads_sold"),
            *totals(["applications", "sold"]),
        )
        .select(
            band_label("band_order", TIMES_APPLIED).alias("times_applied"),
            "*",
            safe_divide("sold", "applications").alias("sold_rate"),
        )
    )
