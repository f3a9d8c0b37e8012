"""Usage analytics and abuse detection for the reporting portal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadlens.operators import portal
from leadlens.settings import CONFIGURED_SETTINGS, Settings
from leadlens.sources.catalog import SourceTables


def user_activity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = CONFIGURED_SETTINGS,
    days: int = 180,
) -> DataFrame:
    """Summarize each user's sign-ins, page views, last visit and device over the log retention period."""
    return portal.summarize_user_activity(
        SourceTables(spark, data_dir)["portal_log"], settings.days_ago(days)
    )


def portal_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's page views, starting a new session after more than 15 minutes of inactivity."""
    return portal.sessionize(SourceTables(spark, data_dir)["portal_log"])


def signin_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the times at which a single address had ten or more failed sign-ins within 15 minutes."""
    return portal.detect_failure_bursts(SourceTables(spark, data_dir)["portal_log"])
