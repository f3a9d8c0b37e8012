"""Input tables for reports, either computed from the source tables or read from materialized storage.

Reading from a report store or a warehouse is cheaper, because the raw rows are parsed, deduplicated and
aggregated only once. Reading from the source tables needs no preprocessing, and a report's date filter
is pushed down to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.bands import ALL_METRICS, INCOME, SPLIT_METRICS, Metric
from leadlens.jobs.store import ReportStore
from leadlens.jobs.warehouse import Warehouse
from leadlens.operators import (
    histograms,
    lookups,
    mapping,
    money,
    pings,
    quality,
    reconciliation,
)
from leadlens.operators.buyers import BuyerMix
from leadlens.operators.comparisons import HourlyPingData
from leadlens.operators.frames import bloom_filter_by_keys
from leadlens.operators.model import deduplicate_events
from leadlens.session import create_local_df
from leadlens.settings import DateRange, Settings
from leadlens.sources import reports
from leadlens.sources.applicants import read_applicants
from leadlens.sources.catalog import SourceTables


class SourceFeeds(SourceTables):
    """Feeds computed from the source tables. Methods that take `measures` or `metrics` parse only those fields."""

    def events(self, condition: Column | None = None) -> DataFrame:
        return deduplicate_events(self["stage_events"], condition)

    def fetches(self) -> DataFrame:
        return self["report_fetches"]

    def lead_metrics(self) -> DataFrame:
        return self["lead_metrics"]

    def tier_lookup(self) -> DataFrame:
        return lookups.tier_lookup(self["lender_tiers"])

    def tier_filters(self) -> DataFrame:
        return self["lender_tiers"].select("tier_id", "filters")

    def affiliate_lookup(self) -> DataFrame:
        return lookups.affiliate_lookup(self["affiliates"])

    def tier_rows(self, *measures: str) -> DataFrame:
        layout = reports.TIER_REPORT.only(*measures)
        return reports.tier_rows(
            reports.get_current_reports(self.fetches(), layout), layout
        )

    def affiliate_rows(self, *measures: str) -> DataFrame:
        layout = reports.AFFILIATE_REPORT.only(*measures)
        return reports.affiliate_rows(
            reports.get_current_reports(self.fetches(), layout), layout
        )

    def stated_totals(
        self, layout: reports.ReportLayout, purpose: str = "daily"
    ) -> DataFrame:
        return reports.aggregate_daily_totals(
            reports.get_current_reports(self.fetches(), layout, purpose, items=False),
            layout,
        )

    def tier_totals(self, *measures: str) -> DataFrame:
        return self.stated_totals(reports.TIER_REPORT.only(*measures))

    def affiliate_totals(self, *measures: str) -> DataFrame:
        return self.stated_totals(reports.AFFILIATE_REPORT.only(*measures))

    def pings_by_tier(self) -> DataFrame:
        return pings.pings_by_tier(self["pings"])

    def pings_by_affiliate(self) -> DataFrame:
        return pings.pings_by_affiliate(self["pings"])

    def pings_by_pair(self) -> DataFrame:
        return pings.pings_by_pair(self["pings"])

    def ping_days(self) -> DataFrame:
        return pings.compute_daily_totals(self["pings"])

    def ping_outcomes(self) -> DataFrame:
        return reconciliation.aggregate_logged_outcomes(self["pings"])

    def hours(self) -> HourlyPingData:
        ping_log = self["pings"]
        return HourlyPingData(
            pings.hourly_leads(ping_log),
            pings.hourly_sales(ping_log),
            pings.day_marks(ping_log),
            days=ping_log,
        )

    def live_money(self, settings: Settings) -> DataFrame | None:
        current_reports = reports.get_current_reports(
            self.fetches(), money.REPORT_LAYOUT, "live"
        )
        return money.live_money(current_reports, settings.test_affiliates)

    def mapping_changes(self) -> DataFrame:
        """Return the change log for `mapping.get_current_mapping`; empty if the deployment has no reporting portal."""
        if not self._files.has("portal_log.parquet"):
            return create_local_df(self.spark, [], mapping.AUDIT_SCHEMA)
        return mapping.explode_field_edits(self["portal_log"], self.tier_lookup())

    def collection_health(self, period: DateRange) -> DataFrame:
        daily_fetches = reports.parse_fetches(
            self.fetches().where("purpose = 'daily'"), reports.ANY_REPORT, items=False
        )
        attempts = daily_fetches.withColumn("good", F.col("report").isNotNull())
        return reconciliation.collection_health(
            attempts, self.fetches(), reports.REPORT_KINDS, period
        )

    def _applicants(self, period: DateRange, metrics: Sequence[Metric]) -> DataFrame:
        return read_applicants(self.lead_metrics().where(period.contains()), metrics)

    def quality(
        self, period: DateRange, metrics: Sequence[Metric] = ALL_METRICS
    ) -> DataFrame:
        return histograms.pool_counts(
            histograms.aggregate_pool_cells(self._applicants(period, metrics), metrics),
            metrics,
        )

    def quality_by_affiliate(
        self, period: DateRange, affiliate_rows: DataFrame, metrics: Sequence[Metric]
    ) -> DataFrame:
        active_affiliates = histograms.get_active_affiliates(affiliate_rows)
        return histograms.count_bands_by_affiliate(
            self._applicants(period, metrics), active_affiliates, metrics
        )

    def quality_by_tier(
        self, period: DateRange, tier_rows: DataFrame, metrics: Sequence[Metric]
    ) -> DataFrame:
        period_tier_rows = tier_rows.where(period.contains())
        candidate_pings = bloom_filter_by_keys(
            self["pings"],
            self.lead_metrics().where(period.contains()),
            "application_id",
        )
        return histograms.count_bands_by_tier(
            self._applicants(period, metrics),
            candidate_pings,
            period_tier_rows,
            metrics,
        )

    def buyer_mix(
        self, period: DateRange, tier_rows: DataFrame, settings: Settings
    ) -> BuyerMix:
        counts = self.quality_by_tier(period, tier_rows, SPLIT_METRICS)
        return BuyerMix(counts, self.tier_lookup(), period, settings.excluded_lenders)

    def income_bands(
        self, period: DateRange, affiliate_rows: DataFrame, settings: Settings
    ) -> DataFrame:
        """Run `quality.aggregate_affiliate_bands` on income, the metric used to assess affiliates' applicant mix."""
        counts = self.quality_by_affiliate(period, affiliate_rows, [INCOME])
        return quality.aggregate_affiliate_bands(
            counts, affiliate_rows, INCOME.name, period, settings.test_affiliates
        )


class StoredFeeds(SourceFeeds):
    """Feeds read from a report store, which has every measure and metric precomputed but no source tables."""

    def __init__(self, store: ReportStore) -> None:
        super().__init__(store.spark, store.folder)
        self._store = store

    def path(self, name: str) -> str:
        raise ValueError(
            f"this needs the source table {name}, but {self.folder} is a report store"
        )

    def tier_lookup(self) -> DataFrame:
        return self._store["tier_lookup"]

    def affiliate_lookup(self) -> DataFrame:
        return self._store["affiliate_lookup"]

    def tier_rows(self, *measures: str) -> DataFrame:
        return self._store["tier_rows"]

    def affiliate_rows(self, *measures: str) -> DataFrame:
        return self._store["affiliate_rows"]

    def tier_totals(self, *measures: str) -> DataFrame:
        return self._store["tier_totals"]

    def affiliate_totals(self, *measures: str) -> DataFrame:
        return self._store["affiliate_totals"]

    def pings_by_tier(self) -> DataFrame:
        return self._store["pings_by_tier"]

    def pings_by_affiliate(self) -> DataFrame:
        return self._store["pings_by_affiliate"]

    def pings_by_pair(self) -> DataFrame:
        return self._store["pings_by_pair"]

    def ping_days(self) -> DataFrame:
        return self._store["ping_days"].drop("as_of", "last_hour", "is_complete")

    def ping_outcomes(self) -> DataFrame:
        return reconciliation.aggregate_stored_outcomes(
            self._store["pings_by_tier"], self._store["hourly_sales"]
        )

    def hours(self) -> HourlyPingData:
        return self._store.hours()

    def live_money(self, settings: Settings) -> DataFrame | None:
        return self._store.live("live_money")

    def mapping_changes(self) -> DataFrame:
        return self._store.mapping.audit.read(mapping.AUDIT_SCHEMA)

    def collection_health(self, period: DateRange) -> DataFrame:
        return self._store.ledger.health(period)

    def tier_filters(self) -> DataFrame:
        return self._store["tier_filters"]

    def _counts(
        self, table_name: str, period: DateRange, metrics: Sequence[Metric]
    ) -> DataFrame:
        counts = self._store.table(table_name).read(business_date=period.dates())
        return counts.where(F.col("metric").isin([metric.name for metric in metrics]))

    def quality(
        self, period: DateRange, metrics: Sequence[Metric] = ALL_METRICS
    ) -> DataFrame:
        return self._counts("quality", period, metrics)

    def quality_by_affiliate(
        self, period: DateRange, affiliate_rows: DataFrame, metrics: Sequence[Metric]
    ) -> DataFrame:
        return self._counts("quality_by_affiliate", period, metrics)

    def quality_by_tier(
        self, period: DateRange, tier_rows: DataFrame, metrics: Sequence[Metric]
    ) -> DataFrame:
        return self._counts("quality_by_tier", period, metrics)


class ModelFeeds(SourceFeeds):
    """Feeds read from a warehouse's fact and dimension tables, in which events are already deduplicated."""

    TABLES = {
        "stage_events": "fact_stage",
        "applications": "fact_application",
        "accepts": "fact_accept",
        "leads": "dim_lead",
        "affiliates": "dim_affiliate",
    }

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, warehouse.folder)
        self._warehouse = warehouse

    def path(self, name: str) -> str:
        raise ValueError(
            f"this needs the source table {name}, but {self.folder} is a warehouse"
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.TABLES:
            return super().__getitem__(name)
        return self._warehouse[self.TABLES[name]].withColumnRenamed(
            "affiliate_name", "name"
        )

    def events(self, condition: Column | None = None) -> DataFrame:
        return self["stage_events"].where(
            F.lit(True) if condition is None else condition
        )


def open_feeds(spark: SparkSession, data_dir: str) -> SourceFeeds:
    """Return the feeds for `data_dir`, detecting whether it holds a report store, a warehouse or source tables."""
    if (store := ReportStore(spark, data_dir)).ledger.exists():
        return StoredFeeds(store)
    if (warehouse := Warehouse(spark, data_dir)).exists():
        return ModelFeeds(warehouse)
    return SourceFeeds(spark, data_dir)
