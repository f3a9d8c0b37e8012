"""Marketing attribution from the key/value custom fields submitted with applications."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.functions.labels import lookup
from leadlens.functions.numbers import exact_mean, safe_divide, totals
from leadlens.functions.text import normalise_field_name, trim_to_null
from leadlens.operators.funnel import with_accept_counts
from leadlens.operators.pings import outcome_aggregates
from leadlens.sources.guard import ColumnGuard

# Maps each campaign field name to its output column.
CAMPAIGN_FIELDS = {
    "UtmSource": "utm_source",
    "UtmMedium": "utm_medium",
    "UtmCampaign": "utm_campaign",
    "SiteSource": "site_source",
    "cmpid": "cmpid",
    "crtv": "crtv",
    "adgrp": "adgrp",
    "kw": "kw",
    "mt": "mt",
    "InExcessiveDebt": "in_excessive_debt",
    "IsDirectDeposit": "is_direct_deposit",
}
NO_CAMPAIGN = "(none)"


def pivot_custom_fields(
    custom_values: DataFrame,
    fields: Mapping[str, str] = CAMPAIGN_FIELDS,
    approved: Iterable[str] = (),
) -> DataFrame:
    """Pivot to one row per application with the latest non-null value of each listed field, dropping other fields.

    Field names go through the same privacy check as column names, so device identifiers must be in `approved`.
    """
    ColumnGuard(approved).check(list(fields))
    field_indexes = {
        name.lower().rstrip(" "): index for index, name in enumerate(fields)
    }
    has_value = F.col("field_value").isNotNull()
    return (
        custom_values.withColumn(
            "field_no", lookup(field_indexes, normalise_field_name("field_name"))
        )
        .dropna(subset=["application_id", "field_no"])
        .groupBy("application_id")
        .agg(
            *[
                F.max_by(
                    "field_value",
                    F.when(has_value & (F.col("field_no") == index), F.col("value_id")),
                ).alias(column)
                for index, column in enumerate(fields.values())
            ]
        )
    )


def campaign_outcomes(
    applications: DataFrame,
    attribution: DataFrame,
    accepts: DataFrame,
    pings: DataFrame,
) -> DataFrame:
    """Aggregate funnel counts and revenue by UTM source and campaign.

    Pings, accepts and custom fields are pre-aggregated to one row per application, so the joins are
    one-to-one, share the same partitioning and count each application once.
    """
    ping_outcomes = (
        pings.groupBy("application_id").agg(*outcome_aggregates()).drop("sold")
    )
    campaign_keys = [
        F.coalesce(F.lower(trim_to_null(name)), F.lit(NO_CAMPAIGN)).alias(name)
        for name in ("utm_source", "utm_campaign")
    ]
    return (
        with_accept_counts(applications, accepts)
        .join(attribution, "application_id", "left")
        .join(ping_outcomes, "application_id", "left")
        .groupBy(*campaign_keys)
        .agg(
            F.count("*").alias("applications"),
            F.count("reached").alias("pinged"),
            F.count_if(F.col("reached") > 0).alias("reached"),
            F.count_if("sold").alias("sold"),
            *totals(money=["sold_value"]),
            safe_divide(F.sum("sold_value"), F.count("reached")).alias(
                "value_per_pinged"
            ),
            exact_mean("monthly_income").alias("avg_income"),
        )
    )
