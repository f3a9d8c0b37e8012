"""Repair a report store by reprocessing only the data flagged by its audit, plus downstream dependents."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.jobs.audit import Audit, AuditResult
from leadlens.jobs.collection import attempt, plan_collection_phases
from leadlens.jobs.ping_index import PingIndex
from leadlens.jobs.store import DAILY_KINDS, ReportStore
from leadlens.operators.frames import full_outer_join
from leadlens.operators.reconciliation import worst_grade
from leadlens.session import checkpointed, run_concurrently, create_local_df
from leadlens.settings import DateRange, Settings
from leadlens.sources.catalog import SourceTables
from leadlens.sources.exports import export_document

# The dependent to reprocess with each kind, since it was built from that kind's stored rows or the same incomplete log.
DEPENDENT_KINDS = {
    "tiers": "quality_by_tier",
    "lender_results": "quality_by_tier",
    "affiliates": "quality_by_affiliate",
    "internal_affiliates": "quality_by_affiliate",
}
_DATE_KIND_KEY = ["business_date", "kind"]


def _find_repair_targets(audit_result: AuditResult) -> set[tuple[date, str]]:
    """Return the (day, kind) pairs to reprocess. The result is bounded by the period, so it is safe to collect."""
    flagged = {
        tuple(row)
        for row in audit_result.graded.where(F.col("grade") != "ok")
        .select(_DATE_KIND_KEY)
        .distinct()
        .collect()
    }
    return flagged | {
        (day, DEPENDENT_KINDS[kind]) for day, kind in flagged if kind in DEPENDENT_KINDS
    }


def _summarise_audit(audit_result: AuditResult, suffix: str) -> list[DataFrame]:
    return [
        audit_result.graded.groupBy(_DATE_KIND_KEY).agg(
            worst_grade(F.collect_set("grade")).alias(f"grade_{suffix}")
        ),
        audit_result.files.where("is_main").select(
            *_DATE_KIND_KEY, F.col("rows").alias(f"rows_{suffix}")
        ),
    ]


def repair(
    store: ReportStore,
    sources: SourceTables,
    period: DateRange,
    settings: Settings,
    folder: str,
    ping_index: PingIndex | None = None,
) -> DataFrame:
    """Audit the store, reprocess the flagged days and kinds, and audit again. All other data is left unchanged.

    Returns one row per day and kind (excluding lookups) with its worst grade and main table row count before and
    after, and whether it was `recollected`. A day whose input is still missing or unreadable stays failed in the
    ledger without blocking other days. Writes both audits and a `report` of fixed and remaining issues to `folder`.
    """
    store = store.at(settings.now_utc)
    audit = Audit(store, sources, period)
    before = audit.run(f"{folder}/audit_before")
    targets = _find_repair_targets(before)

    def reprocess(kind: str, days: Sequence[date]) -> None:
        if (
            days
            and not attempt(store, sources, kind, settings.today, days, ping_index)
            and len(days) > 1
        ):
            reprocess(kind, days[: len(days) // 2])
            reprocess(kind, days[len(days) // 2 :])

    for phase in plan_collection_phases():
        run_concurrently(
            store.spark,
            [
                partial(
                    reprocess,
                    kind,
                    sorted(day for day, target_kind in targets if target_kind == kind),
                )
                for kind in phase
            ],
        )
    after = audit.run(f"{folder}/audit_after")

    targets_df = create_local_df(
        store.spark, sorted(targets), "business_date date, kind string"
    )
    summaries = [
        *_summarise_audit(before, "before"),
        *_summarise_audit(after, "after"),
        targets_df.withColumn("recollected", F.lit(True)),
    ]
    columns = [
        "grade_before",
        "grade_after",
        "recollected",
        "rows_before",
        "rows_after",
    ]
    result_df = checkpointed(
        full_outer_join(summaries, _DATE_KIND_KEY)
        .fillna(0)
        .fillna(False)
        .select(*_DATE_KIND_KEY, *columns)
    )
    reasons = store.ledger.read().select(
        *_DATE_KIND_KEY, F.col("detail").alias("reason")
    )
    report = {
        "repaired": result_df.where("recollected AND grade_after = 'ok'"),
        "still_wrong": result_df.where("grade_after != 'ok'").join(
            reasons, _DATE_KIND_KEY, "left"
        ),
    }
    export_document(store.spark, report, f"{folder}/report")
    return result_df.where(F.col("kind").isin(*DAILY_KINDS))
