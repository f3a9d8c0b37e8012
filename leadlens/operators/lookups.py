"""Affiliate and tier lookup tables, and the joins and filters that reports build on them.

These joins use no broadcast hints: Spark broadcasts a lookup automatically when its measured size is small enough.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.labels import INTERNAL, SOURCES
from leadlens.functions.numbers import coalesce_zero
from leadlens.functions.text import extract_id_from_name, trim_to_null, null_if_empty
from leadlens.operators.frames import null_safe_not_in, union_by_name

ALL_TRAFFIC = "all"
TRAFFIC_TYPES = (ALL_TRAFFIC, *SOURCES)


def _is_set(flag: str) -> Column:
    return F.coalesce(flag, F.lit(False))


def affiliate_lookup(affiliates: DataFrame) -> DataFrame:
    """Select the descriptive affiliate columns, excluding credentials."""
    return affiliates.select(
        "affiliate_id",
        "name",
        "display_name",
        "group_name",
        "commission_type",
        "commission_value",
        _is_set("is_internal").alias("is_internal"),
        (_is_set("is_active") & ~_is_set("is_deleted")).alias("is_active"),
    )


def tier_lookup(lender_tiers: DataFrame) -> DataFrame:
    """Select the descriptive and pricing tier columns, excluding contact details."""
    return lender_tiers.select(
        "tier_id",
        F.coalesce(null_if_empty("name"), "display_name").alias("name"),
        "lender_id",
        "lender_name",
        "code",
        coalesce_zero("price").alias("price"),
        _is_set("is_active").alias("is_active"),
    )


def get_entity_names(affiliates: DataFrame, tiers: DataFrame) -> DataFrame:
    """Return the `name` of every affiliate, tier and lender in the lookups, keyed by `scope` and `entity_id`."""
    name_sources = [
        ("affiliate", affiliates, "name"),
        ("tier", tiers, "name"),
        ("lender", tiers, "lender_name"),
    ]
    names_df = union_by_name(
        df.select(
            F.lit(scope).alias("scope"),
            F.col(f"{scope}_id").alias("entity_id"),
            trim_to_null(name_col).alias("name"),
        )
        for scope, df, name_col in name_sources
    )
    return names_df.groupBy("scope", "entity_id").agg(F.max("name").alias("name"))


def with_lender(
    df: DataFrame, tiers: DataFrame, excluded_lenders: Iterable[int], *columns: str
) -> DataFrame:
    """Left join the nullable `lender_id` from the tier lookup and filter out excluded lenders."""
    lookup_df = tiers.select("tier_id", "lender_id", *columns)
    return df.join(lookup_df, "tier_id", "left").where(
        null_safe_not_in("lender_id", excluded_lenders)
    )


def with_lender_or_fallback(
    df: DataFrame, tiers: DataFrame, excluded_lenders: Iterable[int], *columns: str
) -> DataFrame:
    """Like `with_lender`, but use `-tier_id` as a synthetic `lender_id` for tiers without a lender."""
    enriched_df = with_lender(df, tiers, (), *columns).withColumn(
        "lender_id", F.coalesce("lender_id", -F.col("tier_id"))
    )
    return enriched_df.where(null_safe_not_in("lender_id", excluded_lenders))


def filter_by_traffic(
    df: DataFrame, affiliates: DataFrame | None, traffic: str
) -> DataFrame:
    """Filter to `all`, `internal` or `external` traffic. Affiliates missing from the lookup count as external.

    While the lookup is empty, traffic cannot be classified, so only `all` returns rows.
    """
    if traffic not in TRAFFIC_TYPES:
        raise ValueError(
            f"unknown traffic {traffic!r}; expected one of {TRAFFIC_TYPES}"
        )
    if traffic == ALL_TRAFFIC:
        return df
    if affiliates is None:
        raise ValueError(f"picking {traffic} traffic needs the affiliate lookup")
    internal_affiliates_df = affiliates.where("is_internal")
    if traffic == INTERNAL:
        return df.join(internal_affiliates_df, "affiliate_id", "left_semi")
    return df.join(internal_affiliates_df, "affiliate_id", "left_anti").where(
        affiliates.agg(F.count("*")).scalar() > 0
    )


def fill_affiliate_ids(affiliate_rows: DataFrame) -> DataFrame:
    """Backfill `affiliate_id` from the affiliate name for rows stored before ids were parsed from names."""
    return affiliate_rows.withColumn(
        "affiliate_id",
        F.coalesce("affiliate_id", extract_id_from_name("affiliate_name")),
    )
