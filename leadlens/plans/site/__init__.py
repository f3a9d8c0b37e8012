"""Operations on the report store at `data_dir`: the live page, reviews, status, audits and repairs."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadlens.jobs.audit import Audit
from leadlens.jobs.pages import ReportPages
from leadlens.jobs.repair import repair
from leadlens.jobs.store import ReportStore
from leadlens.jobs.today import export_day_page
from leadlens.session import run_concurrently, new_temp_path
from leadlens.settings import CONFIGURED_SETTINGS, Settings
from leadlens.sources.catalog import SourceTables
from leadlens.sources.exports import export_document


def _open_existing_store(spark: SparkSession, data_dir: str) -> ReportStore:
    store = ReportStore(spark, data_dir)
    if not store.ledger.exists():
        raise FileNotFoundError(f"{data_dir} is not a report store")
    return store


def _sources(spark: SparkSession, sources_dir: str | None) -> SourceTables:
    if not sources_dir:
        raise ValueError(
            "an audit needs sources_dir, the folder of source tables to hold the store against"
        )
    return SourceTables(spark, sources_dir)


def today_page(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare today's live hourly metrics and financials to the baseline.

    Also exports today's and yesterday's pages as JSON.
    """
    store = _open_existing_store(spark, data_dir)
    export_dir = out_dir or new_temp_path(spark, "site")
    page_dates = {"today": settings.today, "yesterday": settings.yesterday}
    export_jobs = [
        partial(export_day_page, store, day, settings, f"{export_dir}/{name}")
        for name, day in page_dates.items()
    ]
    return run_concurrently(spark, export_jobs)[0]


def review_date_range(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    out_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Export the reports for a past date range (default: last month) and return their summary metrics."""
    last_day = last_day or settings.today.replace(day=1) - timedelta(days=1)
    period = settings.custom_range(first_day or last_day.replace(day=1), last_day)
    export_dir = (
        f"{out_dir or new_temp_path(spark, 'review')}/{period.start}_{period.end}"
    )
    return ReportPages(_open_existing_store(spark, data_dir), period, settings).review(
        export_dir
    )


def audit_store(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    out_dir: str | None = None,
    days: int = 30,
    last_day: date | None = None,
    sources_dir: str | None = None,
) -> DataFrame:
    """Audit a store against the tables in `sources_dir` for lost, restated and uncollected days, and write a report."""
    audit = Audit(
        _open_existing_store(spark, data_dir),
        _sources(spark, sources_dir),
        settings.last_days(days, last_day),
    )
    return audit.run(f"{out_dir or new_temp_path(spark, 'audit')}/report").graded
