"""Maintain the tier mapping, its audit trail and the rejected edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators import mapping
from leadlens.session import run_concurrently
from leadlens.sources.published import PublishedTable


class TierMapping:
    """Derives the audit log and mapping from the valid edits (the source of truth), so a rerun recovers from a crash."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.edits = PublishedTable(spark, f"{folder}/edits")
        self.audit = PublishedTable(spark, f"{folder}/audit")
        self.current = PublishedTable(spark, f"{folder}/mapping")
        self.rejected = PublishedTable(spark, f"{folder}/rejected")

    def apply(self, portal_log: DataFrame, tiers: DataFrame) -> None:
        """Apply a batch of portal edits. This is idempotent, and batches may arrive in any order.

        A late-arriving edit can change whether a later edit is a no-op, so the audit log of each
        field in the batch is rebuilt from that field's full edit history.
        """

        def apply_valid_edits() -> None:
            self.edits.insert_missing(
                mapping.explode_field_edits(portal_log, tiers), ["log_id"]
            )
            edits = self.edits.read()
            affected_keys = (
                edits.join(portal_log, "log_id", "left_semi")
                .select(mapping.TIER_FIELD_KEY)
                .distinct()
            )
            unaffected_audit = self.audit.read(mapping.AUDIT_SCHEMA).join(
                affected_keys, mapping.TIER_FIELD_KEY, "left_anti"
            )
            self.audit.replace(
                mapping.build_audit_log(
                    edits.join(affected_keys, mapping.TIER_FIELD_KEY)
                ).unionByName(unaffected_audit)
            )
            self.current.upsert(
                mapping.get_current_mapping(self.audit.read()), ["tier_id"]
            )

        def store_rejected_edits() -> None:
            self.rejected.insert_missing(
                mapping.get_rejected_edits(portal_log), ["log_id"]
            )

        run_concurrently(
            portal_log.sparkSession, [apply_valid_edits, store_rejected_edits]
        )
