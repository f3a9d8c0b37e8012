"""Parse the platform's tier and affiliate reports from the fetch log into daily rows.

A report contains an `Items` array and top-level totals. It is fetched per traffic shard, often more than
once, so fetches are deduplicated to the latest valid one per shard and then summed across shards for each day.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.labels import EXTERNAL, INTERNAL, lookup
from leadlens.functions.numbers import MONEY, percent, safe_divide, totals
from leadlens.functions.text import (
    extract_id_from_name,
    null_if_empty,
    placeholder_name,
)
from leadlens.functions.times import timestamp_ntz_literal
from leadlens.operators.frames import get_latest_per_group
from leadlens.sources.payloads import with_parsed_document

COUNT, RATE, TEXT = "bigint", "double", "string"

# Maps each report kind to the feed or traffic source it describes.
FEED_BY_KIND = {
    "tiers": "tiers",
    "affiliates": EXTERNAL,
    "internal_affiliates": INTERNAL,
}
REPORT_KINDS = tuple(FEED_BY_KIND)
REPORT_KEY = ("shard_id", "kind", "business_date")
MAX_REASON_LENGTH = 200


@dataclass(frozen=True)
class Field:
    """An output column and its case-sensitive source JSON keys, which are coalesced in order.

    Keys in `spellings` that are also in `totals_only` are ignored when reading an item.
    """

    name: str
    data_type: str
    spellings: tuple[str, ...]
    totals_only: tuple[str, ...] = ()

    def read(self, parent: str) -> Column:
        """Extract this field from a parsed `item` or `report`. Missing or invalid numbers default to 0."""
        key_indices = [
            i
            for i, key in enumerate(self.spellings)
            if parent == "report" or key not in self.totals_only
        ]
        raw_expr = (
            f"coalesce({', '.join(f'{parent}.{self.name}_{i}' for i in key_indices)})"
        )
        if self.data_type == TEXT:
            return F.expr(raw_expr).alias(self.name)
        # The fallback cast through decimal handles integers formatted like 12.0 or 1.2E1.
        casts = [
            f"try_cast({value} AS {self.data_type})"
            for value in (raw_expr, f"try_cast({raw_expr} AS decimal(38,6))")
        ]
        return F.expr(f"coalesce({', '.join(casts)}, 0)").alias(self.name)


@dataclass(frozen=True)
class ReportLayout:
    """The declared schema of a report: the labels that identify an item, and the measures of items and totals."""

    kinds: tuple[str, ...]
    labels: tuple[Field, ...]
    measures: tuple[Field, ...]

    def only(self, *measures: str) -> ReportLayout:
        """Return a layout with only the given measures. The parser skips the others, which is much faster."""
        fields_by_name = {field.name: field for field in self.measures}
        return ReportLayout(
            self.kinds, self.labels, tuple(fields_by_name[name] for name in measures)
        )

    def named(self, data_type: str) -> list[str]:
        return [field.name for field in self.measures if field.data_type == data_type]

    def sums(self) -> list[Column]:
        return totals(self.named(COUNT), self.named(MONEY))


# The JSON keys match the platform's payloads exactly, including misspellings.
TIER_REPORT = ReportLayout(
    kinds=("tiers",),
    labels=(
        Field("tier_id", COUNT, ("LenderTierId",)),
        Field("tier_name", TEXT, ("LenderTierName",)),
    ),
    measures=(
        Field("ignored", COUNT, ("TotalIgnored",)),
        Field("processed", COUNT, ("TotalProccessed", "TotalProcessed")),
        Field("sent", COUNT, ("TotalSent",)),
        Field("accepted", COUNT, ("TotalAccepted",)),
        Field("blacklist", COUNT, ("TotalBlacklist",)),
        Field("redirect", COUNT, ("TotalRedirect",)),
        Field(
            "extra_income",
            MONEY,
            ("ExtraIncome", "TotalExtraIncome"),
            totals_only=("TotalExtraIncome",),
        ),
        Field("revenue", MONEY, ("TotalRevenue",)),
        Field("commission", MONEY, ("TotalCommission",)),
        Field("profit", MONEY, ("TotalProfit",)),
        Field("blacklist_price", MONEY, ("TotalBlacklistPrice",)),
    ),
)
AFFILIATE_REPORT = ReportLayout(
    kinds=("affiliates", "internal_affiliates"),
    labels=(Field("affiliate_name", TEXT, ("AffiliateName",)),),
    measures=(
        Field("received", COUNT, ("TotalReceived",)),
        Field("accepted_tc", COUNT, ("TotalAcceptedTC",)),
        Field("bs_refreshed", COUNT, ("TotalBsRefreshed",)),
        Field("duplicate", COUNT, ("TotalDuplicate",)),
        Field("bs_extracted", COUNT, ("TotalBsExtracted",)),
        Field("submitted", COUNT, ("TotalSubmitted",)),
        Field("sold", COUNT, ("TotalSold",)),
        Field("decline", COUNT, ("TotalDecline",)),
        Field("redirect", COUNT, ("TotalRedirect",)),
        Field("funded", COUNT, ("TotalFunded",)),
        Field("revenue", MONEY, ("TotalRevenue",)),
        Field("commission", MONEY, ("TotalCommission",)),
        Field("bs_cost", MONEY, ("TotalBSCost", "TotalBsCost")),
        Field("final_commission", MONEY, ("TotalFinalCommission",)),
        Field("profit", MONEY, ("TotalProfit",)),
        Field("final_profit", MONEY, ("TotalFinalProfit",)),
        Field("adword_spent", MONEY, ("TotalAdwordSpent",)),
        Field("volume_comparison_pct", RATE, ("VolumeComparisonPercentage",)),
    ),
)
# Minimal layout common to all reports: enough to validate a fetch and count its items.
ANY_REPORT = ReportLayout(REPORT_KINDS, (), TIER_REPORT.only("revenue").measures)


def get_report_kind(source: str) -> str:
    """Return the report kind for a traffic source."""
    for kind in AFFILIATE_REPORT.kinds:
        if FEED_BY_KIND[kind] == source:
            return kind
    raise ValueError(
        f"unknown traffic source {source!r}; expected {EXTERNAL!r} or {INTERNAL!r}"
    )


def _build_struct_types(layout: ReportLayout, items: bool) -> tuple[str, str]:
    """Return the report's struct type twice: with its JSON keys, and with case-insensitively unique field names."""

    def build_struct(get_name) -> str:
        def format_fields(fields: Sequence[Field]) -> str:
            return ", ".join(
                f"{get_name(field, i)} string"
                for field in fields
                for i in range(len(field.spellings))
            )

        item_array = (
            f", Items array<struct<{format_fields(layout.labels + layout.measures)}>>"
            if items
            else ""
        )
        return f"struct<{format_fields(layout.measures)}{item_array}>"

    return build_struct(lambda field, i: field.spellings[i]), build_struct(
        lambda field, i: f"{field.name}_{i}"
    )


def parse_fetches(
    fetches: DataFrame, layout: ReportLayout, items: bool = True
) -> DataFrame:
    """Parse fetches of the layout's kinds, adding `feed` and either the parsed `report` or a failure `reason`.

    A fetch is valid if it returned HTTP 200 with a single complete JSON object.
    """
    json_schema, renamed_schema = _build_struct_types(layout, items)
    status = F.col("http_status")
    reason = (
        F.when(status.isNull(), "no answer")
        .when(status != 200, placeholder_name("status", "http_status"))
        .when(F.col("payload").isNull(), "no payload")
    )
    matching_fetches = fetches.where(F.col("kind").isin(*layout.kinds)).withColumn(
        "reason", reason
    )
    return (
        with_parsed_document(
            matching_fetches, F.when(status == 200, F.col("payload")), json_schema
        )
        .withColumns(
            {
                "feed": lookup(FEED_BY_KIND, "kind"),
                "report": F.col("document").cast(renamed_schema),
                "reason": F.coalesce(
                    "reason", F.when(F.col("document").isNull(), "unreadable payload")
                ),
            }
        )
        .drop("document", "payload")
    )


def get_latest_valid_fetches(parsed: DataFrame) -> DataFrame:
    """Return the latest valid fetch per shard, kind and day, so later failures and duplicates have no effect.

    `feed` is derived from `kind`. It is included in the key so that filters on it are pushed down before parsing.
    """
    return get_latest_per_group(
        parsed.where(F.col("report").isNotNull()),
        ["feed", *REPORT_KEY],
        ["fetched_utc", "fetch_id"],
    )


def get_current_reports(
    fetches: DataFrame, layout: ReportLayout, purpose: str = "daily", items: bool = True
) -> DataFrame:
    """Return each report's latest valid fetch for a purpose: `daily` (complete day), `live` (partial day) or `recheck`."""
    return get_latest_valid_fetches(
        parse_fetches(fetches.where(F.col("purpose") == purpose), layout, items)
    )


def rejected_fetches(parsed: DataFrame) -> DataFrame:
    """Return invalid fetches with their failure reason, excluding the payload."""
    rejected = parsed.where(F.col("report").isNull())
    return rejected.select(
        "fetch_id", *REPORT_KEY, "purpose", "fetched_utc", "reason", "error_text"
    )


def get_latest_failures(rejected: DataFrame) -> DataFrame:
    """Return the failure reason of each day's latest rejected fetch across all shards, preferring its `error_text`."""
    status = F.coalesce(F.col("http_status").cast("string"), F.lit("None"))
    status_reason = F.when(status == "200", "unreadable").otherwise(
        F.concat(F.lit("HTTP "), status)
    )
    reason = F.coalesce(
        null_if_empty(F.left("error_text", F.lit(MAX_REASON_LENGTH))), status_reason
    )
    return rejected.groupBy("business_date").agg(
        F.max_by(reason, F.struct("fetched_utc", "fetch_id")).alias("reason")
    )


def get_fresh_reports(fetches: DataFrame, since: datetime) -> DataFrame:
    """Return the latest valid fetch at or after `since`, with its reported revenue, per shard, kind and purpose.

    If there is none, the fetch columns are null. Older fetches are never used as a fallback, and a later failure
    does not mask a valid fetch. The time filter is pushed down to the scan, so only recent payloads are parsed.
    """
    key = ["shard_id", "kind", "purpose"]
    valid_fetches = parse_fetches(fetches, ANY_REPORT, items=False).where(
        F.col("report").isNotNull()
    )
    latest = get_latest_per_group(
        valid_fetches,
        key,
        ["fetched_utc", "fetch_id"],
        since=timestamp_ntz_literal(since),
    )
    report_totals = extract_report_totals(latest, ANY_REPORT).withColumn(
        "revenue", F.col("revenue").cast(MONEY)
    )
    fresh_reports = report_totals.select(
        *key, "fetch_id", "business_date", "end_date", "fetched_utc", "revenue"
    )
    return fetches.select(key).distinct().join(fresh_reports, key, "left")


def explode_report_items(
    reports: DataFrame, layout: ReportLayout, keep_empty: bool = False
) -> DataFrame:
    """Return one row per item. With `keep_empty`, a report with no items yields one row of zeros with a null name."""
    explode = F.explode_outer if keep_empty else F.explode
    fields = [field.read("item") for field in layout.labels + layout.measures]
    return (
        reports.withColumn("item", explode("report.Items"))
        .select("*", *fields)
        .drop("item", "report")
    )


def extract_report_totals(reports: DataFrame, layout: ReportLayout) -> DataFrame:
    """Return one row per report with its top-level totals."""
    return reports.select(
        "*", *[field.read("report") for field in layout.measures]
    ).drop("report")


def aggregate_daily_totals(reports: DataFrame, layout: ReportLayout) -> DataFrame:
    """Sum the reported totals per day and feed. They can differ from the item sums, so the two are kept separate."""
    return (
        extract_report_totals(reports, layout)
        .groupBy("business_date", "feed")
        .agg(*layout.sums())
    )


def tier_rows(reports: DataFrame, layout: ReportLayout = TIER_REPORT) -> DataFrame:
    """Sum items per day and tier, using the tier's lexicographically greatest name for that day."""
    items = explode_report_items(reports, layout)
    return items.groupBy("business_date", "tier_id").agg(
        F.max("tier_name").alias("tier_name"), *layout.sums()
    )


def with_tier_rates(df: DataFrame) -> DataFrame:
    """Add conversion rate and earnings per lead. Rates are not additive across shards, so they are derived from sums."""
    return df.withColumns(
        {
            "conversion_pct": percent("accepted", "sent"),
            "earning_per_lead": safe_divide("revenue", "sent"),
        }
    )


def affiliate_rows(
    reports: DataFrame, layout: ReportLayout = AFFILIATE_REPORT
) -> DataFrame:
    """Sum items per day, traffic source and affiliate name, extracting the affiliate id from the name.

    The report's only rate cannot be derived from the sums, so it is averaged across shards, weighted by leads received.
    """
    keys = ["business_date", "source", "affiliate_name"]
    weighted_rates = [
        safe_divide(F.sum(F.col(name) * F.col("received")), F.sum("received")).alias(
            name
        )
        for name in layout.named(RATE)
    ]
    return (
        explode_report_items(reports, layout)
        .withColumnRenamed("feed", "source")
        .groupBy(keys)
        .agg(
            extract_id_from_name("affiliate_name").alias("affiliate_id"),
            *layout.sums(),
            *weighted_rates,
        )
    )
