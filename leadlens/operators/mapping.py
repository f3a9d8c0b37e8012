"""The manually maintained mapping from tiers to brands, companies and lender types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.text import trim_to_null, null_if_empty
from leadlens.operators.frames import explode_rows, union_by_name
from leadlens.operators.sequences import with_sequence_columns

# Maximum length of each form field; longer values are truncated.
FIELD_LENGTHS = {"brand": 120, "company": 120, "lender_type": 120, "notes": 1000}
LENDER_WIDE_FIELDS = ("brand", "company", "lender_type")
LENDER_TYPES = ("direct", "network", "product", "other")

EDIT_ORDER = ("at_utc", "log_id")
TIER_FIELD_KEY = ["tier_id", "field"]
AUDIT_SCHEMA = """
    log_id bigint, tier_id bigint, field string, at_utc timestamp_ntz, username string,
    old_value string, new_value string"""


def _normalize_field(field: str) -> Column:
    value = F.substring(trim_to_null(f"form.{field}"), 1, FIELD_LENGTHS[field])
    return F.lower(value) if field == "lender_type" else value


def _with_rejection_reason(portal_log: DataFrame) -> DataFrame:
    is_missing_target = F.col("tier_id").isNull() & F.col("lender_id").isNull()
    reason = F.when(
        ~_normalize_field("lender_type").isin(*LENDER_TYPES), "unknown lender type"
    ).when(is_missing_target, "no tier or lender")
    return portal_log.where(F.col("kind") == "edit").withColumn("reason", reason)


def get_rejected_edits(portal_log: DataFrame) -> DataFrame:
    """Return the edits that fail validation, with the reason. An invalid edit is rejected in full."""
    rejected_df = _with_rejection_reason(portal_log).where(F.col("reason").isNotNull())
    return rejected_df.select(
        "log_id", "at_utc", "username", "tier_id", "lender_id", "form", "reason"
    )


def explode_field_edits(portal_log: DataFrame, tiers: DataFrame) -> DataFrame:
    """Explode each valid edit into one row per tier and field that it sets.

    A tier-level edit sets the submitted fields, and a blank value clears the field. A lender-level
    edit applies to all of the lender's tiers, and a blank value leaves each tier's value unchanged.
    """
    fields = [
        {
            "field": name,
            "given": F.col(f"form.{name}").isNotNull(),
            "new_value": _normalize_field(name),
        }
        for name in FIELD_LENGTHS
    ]
    submitted_df = (
        _with_rejection_reason(portal_log)
        .where(F.col("reason").isNull())
        .select("*", explode_rows(*fields))
        .where("given")
    )
    is_tier_edit = F.col("tier_id").isNotNull()
    lender_edits_df = (
        submitted_df.where(
            ~is_tier_edit
            & F.col("new_value").isNotNull()
            & F.col("field").isin(*LENDER_WIDE_FIELDS)
        )
        .drop("tier_id")
        .join(tiers.select("lender_id", "tier_id"), "lender_id")
    )
    return union_by_name([submitted_df.where(is_tier_edit), lender_edits_df]).select(
        "log_id", *TIER_FIELD_KEY, "at_utc", "username", "new_value"
    )


def build_audit_log(edits: DataFrame) -> DataFrame:
    """Return the edits that changed a tier's field, with the previous value.

    `edits` must hold the full `explode_field_edits` history of each tier and field.
    """
    return (
        with_sequence_columns(edits, TIER_FIELD_KEY, EDIT_ORDER, previous=["new_value"])
        .withColumnRenamed("previous_new_value", "old_value")
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            "log_id", *TIER_FIELD_KEY, "at_utc", "username", "old_value", "new_value"
        )
    )


def get_current_mapping(changes: DataFrame) -> DataFrame:
    """Return the latest field values for each tier that has ever had a value set.

    `changes` can be audit log rows or the output of `explode_field_edits`.
    """
    sort_key = F.struct(*EDIT_ORDER)
    return (
        changes.groupBy("tier_id")
        .agg(
            *[
                F.max_by("new_value", F.when(F.col("field") == name, sort_key)).alias(
                    name
                )
                for name in FIELD_LENGTHS
            ],
            F.max_by("username", sort_key).alias("updated_by"),
            F.max("at_utc").alias("updated_utc"),
            F.count("new_value").alias("values_given"),
        )
        .where(F.col("values_given") > 0)
        .drop("values_given")
    )


def resolve_tiers(tiers: DataFrame, mapping: DataFrame) -> DataFrame:
    """Apply the mapping to the tier lookup. A missing brand falls back to the lender name, then the tier name."""
    return tiers.join(mapping, "tier_id", "left").select(
        "tier_id",
        "lender_id",
        F.coalesce("brand", trim_to_null("lender_name"), null_if_empty("name")).alias(
            "brand"
        ),
        "company",
        "lender_type",
        "notes",
        F.col("updated_utc").isNotNull().alias("is_mapped"),
    )


def lender_identity(resolved_tiers: DataFrame) -> DataFrame:
    """Return each lender's most common brand and company, and its type if all non-null tier values agree."""
    return resolved_tiers.groupBy("lender_id").agg(
        F.count("*").alias("tiers"),
        F.count_if("is_mapped").alias("mapped_tiers"),
        *[
            F.mode(name, deterministic=True).alias(name)
            for name in ("brand", "company")
        ],
        F.when(
            F.min("lender_type") == F.max("lender_type"), F.min("lender_type")
        ).alias("lender_type"),
    )
