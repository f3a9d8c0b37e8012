"""Aggregate applicants into daily counts per metric, band and result, retaining no applicant-level rows.

`applicants` come from `sources.applicants.read_applicants`. Aggregation uses small integer keys, and
metric names and band labels are attached afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.functions.bands import (
    ALL_METRICS,
    SPLIT_METRICS,
    UNKNOWN,
    UNKNOWN_ORDER,
    Metric,
    band_order,
)
from leadlens.functions.labels import status_label
from leadlens.functions.numbers import total, totals
from leadlens.operators.frames import KeyStats, join_without_hot_keys, union_by_name
from leadlens.operators.pings import with_defaults
from leadlens.session import checkpointed
from leadlens.sources.payloads import parse_json_number, parse_json_text

# A field with more distinct values than this in a day is treated as free text, which could contain PII.
MAX_VALUES = 50
HIGH_CARDINALITY = "(high cardinality)"
MANY_RESULTS = "(many)"
NOT_PROCESSED = "Not Processed"
# Maximum bands per bitset. Each category value carries this many sums too, so a higher limit costs memory.
MAX_TALLIES = 20

_CELL_KEY = ("metric_no", "band_order", "text")
_BITSET_SCHEMA = "struct<set_no: int, bits: bigint, json: string>"


def _is_category(metrics: Sequence[Metric]) -> Column:
    return F.col("metric_no").isin(
        [metric_no for metric_no, metric in enumerate(metrics) if metric.is_category]
    )


def _unpivot_metrics(
    applicants: DataFrame, metrics: Sequence[Metric], *keys: str
) -> DataFrame:
    """Unpivot to one row per applicant and metric. `band_order` is null if the JSON key was missing or unreadable.

    Band edges are looked up by metric after unpivoting, which keeps the generated code small regardless
    of the number of metrics.
    """

    def edge_indicator_sql(position: int) -> str:
        edges = [
            f"{float(metric.edges[position])!r}D" if metric.edges[position:] else "NULL"
            for metric in metrics
        ]
        return f"if(number >= array({', '.join(edges)})[metric_no], 1, 0)"

    max_edges = max(len(metric.edges) for metric in metrics)
    band_index = F.expr(" + ".join(["0", *map(edge_indicator_sql, range(max_edges))]))
    is_category = _is_category(metrics)
    order = (
        F.when(is_category, 0)
        .when(F.col("number").isNull(), UNKNOWN_ORDER)
        .otherwise(band_index)
    )
    values = F.array(*[metric.name for metric in metrics])
    return (
        applicants.select(*keys, F.posexplode(values).alias("metric_no", "json"))
        .withColumn("number", F.when(~is_category, parse_json_number("json")))
        .select(
            *keys,
            "metric_no",
            "json",
            F.when(F.col("json").isNotNull(), order).alias("band_order"),
            F.when(is_category, parse_json_text("json")).alias("text"),
        )
    )


def _count_by_band(
    applicants: DataFrame, metrics: Sequence[Metric], *keys: str
) -> DataFrame:
    """Count applicants as `n` per `keys`, metric and band or category value, skipping absent metrics."""
    present_values = _unpivot_metrics(applicants, metrics, *keys).where(
        F.col("json").isNotNull()
    )
    return present_values.groupBy(*keys, *_CELL_KEY).agg(F.count("*").alias("n"))


def _find_high_cardinality_groups(
    counts: DataFrame, group_keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the groups in which `value_col` has more than `MAX_VALUES` distinct values, including null."""
    return (
        counts.select(*group_keys, value_col)
        .distinct()
        .groupBy(*group_keys)
        .count()
        .where(F.col("count") > MAX_VALUES)
        .drop("count")
    )


def _merged(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate cells that share a key after masking and normalizing the `UNKNOWN` label to null."""
    normalized = counts.withColumn("text", F.nullif("text", F.lit(UNKNOWN)))
    return normalized.groupBy(*keys, "result", *_CELL_KEY).agg(*totals(["n"]))


def _labelled(
    counts: DataFrame, metrics: Sequence[Metric], keys: Sequence[str]
) -> DataFrame:
    names = F.lit([metric.name for metric in metrics])
    labels = F.array(
        *[F.lit(list(metric.labels)).cast("array<string>") for metric in metrics]
    )
    band = F.coalesce(
        "text", F.get(F.get(labels, "metric_no"), "band_order"), F.lit(UNKNOWN)
    )
    metric = F.get(names, "metric_no")
    return counts.select(
        *keys, metric.alias("metric"), band.alias("band"), "result", "band_order", "n"
    )


def count_daily_bands(applicants: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Return daily band counts for numeric metrics. Their bands are fixed, so no masking is needed."""
    if any(metric.is_category for metric in metrics):
        raise ValueError("categories can be free text; count them with pool_counts")
    return _labelled(
        _count_by_band(applicants, metrics, "business_date", "result"),
        metrics,
        ["business_date"],
    )


def aggregate_pool_cells(
    applicants: DataFrame, metrics: Sequence[Metric] = ALL_METRICS
) -> DataFrame:
    """Aggregate the payloads in a single pass and checkpoint the result for `pool_counts` and `rows_read`."""
    keys = ("business_date", "readable", "result")
    return checkpointed(
        _unpivot_metrics(applicants, metrics, *keys)
        .groupBy(*keys, *_CELL_KEY)
        .agg(F.count("*").alias("n"))
    )


def pool_counts(cells: DataFrame, metrics: Sequence[Metric] = ALL_METRICS) -> DataFrame:
    """Return daily counts over all applicants, masking a category or the result on days it has high cardinality."""
    date_keys = ["business_date"]
    counts = cells.where("readable")
    metrics_to_mask = _find_high_cardinality_groups(
        counts.where(_is_category(metrics)), [*date_keys, "metric_no"], "text"
    )
    masked_counts = (
        counts.where(F.col("band_order").isNotNull())
        .join(
            metrics_to_mask.withColumn("text_mask", F.lit(HIGH_CARDINALITY)),
            [*date_keys, "metric_no"],
            "left",
        )
        .join(
            _find_high_cardinality_groups(counts, date_keys, "result").withColumn(
                "result_mask", F.lit(MANY_RESULTS)
            ),
            date_keys,
            "left",
        )
        .withColumns(
            {
                "text": F.coalesce("text_mask", "text"),
                "result": F.coalesce("result_mask", "result"),
            }
        )
    )
    return _labelled(_merged(masked_counts, date_keys), metrics, date_keys)


def rows_read(cells: DataFrame) -> DataFrame:
    """Count readable and unreadable payloads per day. Each payload is counted once per metric, so one metric suffices."""
    is_readable = F.col("readable")
    return (
        cells.where(F.col("metric_no") == 0)
        .groupBy("business_date")
        .agg(
            total("n", is_readable).alias("rows_read"),
            total("n", ~is_readable).alias("rows_unreadable"),
        )
    )


def _drop_high_cardinality_metrics(
    counts: DataFrame, metrics: Sequence[Metric], keys: Sequence[str]
) -> DataFrame:
    """Drop high-cardinality categories instead of masking them, as they are uninformative per affiliate or tier."""
    if not any(metric.is_category for metric in metrics):
        return counts
    counts = checkpointed(counts)
    group_keys = [*keys, "metric_no"]
    category_counts = counts.where(_is_category(metrics))
    low_cardinality_counts = _merged(
        category_counts.join(
            _find_high_cardinality_groups(category_counts, group_keys, "text"),
            group_keys,
            "left_anti",
        ),
        keys,
    )
    return low_cardinality_counts.unionByName(
        counts.where(~_is_category(metrics)).select(low_cardinality_counts.columns)
    )


def get_active_affiliates(affiliate_rows: DataFrame) -> DataFrame:
    """Return the distinct (date, affiliate) pairs with leads received in either affiliate report."""
    active_rows = affiliate_rows.where(
        F.col("affiliate_id").isNotNull() & (F.col("received") > 0)
    )
    return active_rows.select("business_date", "affiliate_id").distinct()


def count_bands_by_affiliate(
    applicants: DataFrame,
    active_affiliates: DataFrame,
    metrics: Sequence[Metric] = SPLIT_METRICS,
) -> DataFrame:
    """Return band counts per affiliate from `get_active_affiliates`, excluding applicants never sent to a lender."""
    keys = ["business_date", "affiliate_id"]
    counts = _drop_high_cardinality_metrics(
        _count_by_band(applicants, metrics, *keys, "result").join(
            active_affiliates, keys
        ),
        metrics,
        keys,
    )
    return _labelled(counts.where(F.col("result") != NOT_PROCESSED), metrics, keys)


class _BandBitsets:
    """Encode metric bands as a few bitsets, so that a single row can be counted in many bands at once.

    Numeric bands fill the first bitsets, up to `width` bands each. Category values are not known in advance,
    so each categorical metric gets its own bitset, aggregated per value, with a single presence bit.
    """

    def __init__(self, metrics: Sequence[Metric]) -> None:
        self.numeric = {
            metric_no: metric
            for metric_no, metric in enumerate(metrics)
            if not metric.is_category
        }
        self.categories = {
            metric_no: metric
            for metric_no, metric in enumerate(metrics)
            if metric.is_category
        }
        bands = [
            (metric_no, order)
            for metric_no, metric in self.numeric.items()
            for order in (*range(len(metric.labels)), UNKNOWN_ORDER)
        ]
        self.width = ceil(len(bands) / ceil(len(bands) / MAX_TALLIES)) if bands else 1
        self.band_sets = list(batched(bands, self.width))
        self.columns = [f"tally_{bit}" for bit in range(self.width)]

    def _bits(self, set_no: int) -> Column:
        bands = self.band_sets[set_no]
        bits = F.lit(0).cast("bigint")
        for metric_no in dict(bands):
            cases = " ".join(
                f"WHEN {order} THEN {1 << bit}L"
                for bit, (band_metric_no, order) in enumerate(bands)
                if band_metric_no == metric_no
            )
            bits += F.expr(f"CASE order_{metric_no} {cases} ELSE 0L END")
        return bits

    def profiles(self, applicants: DataFrame, *keys: str) -> DataFrame:
        """Project each applicant to its `keys`, band bitsets and raw category values."""
        numeric_cols = {
            f"{metric.name}_number": parse_json_number(metric.name)
            for metric in self.numeric.values()
        }
        order_cols = {
            f"order_{metric_no}": F.when(
                F.isnotnull(metric.name), band_order(f"{metric.name}_number", metric)
            )
            for metric_no, metric in self.numeric.items()
        }
        bitset_cols = [
            self._bits(set_no).alias(f"bits_{set_no}")
            for set_no in range(len(self.band_sets))
        ]
        category_cols = [
            F.col(metric.name).alias(f"json_{metric_no}")
            for metric_no, metric in self.categories.items()
        ]
        return (
            applicants.withColumns(numeric_cols)
            .withColumns(order_cols)
            .select(*keys, *bitset_cols, *category_cols)
        )

    def tallied(self, profiles: DataFrame) -> DataFrame:
        """Explode `profiles` to one row per bitset and unpack its bits into the 0/1 tally `columns`."""
        bitsets = [
            (F.col(f"bits_{set_no}"), F.lit(None).cast("string"))
            for set_no in range(len(self.band_sets))
        ]
        bitsets += [
            (
                F.isnotnull(f"json_{metric_no}").cast("bigint"),
                F.col(f"json_{metric_no}"),
            )
            for metric_no in self.categories
        ]
        indexed_bitsets = F.array(
            *[
                F.struct(F.lit(set_no), *fields).cast(_BITSET_SCHEMA)
                for set_no, fields in enumerate(bitsets)
            ]
        )
        tally_cols = {
            name: F.shiftright("bits", bit).bitwiseAND(1)
            for bit, name in enumerate(self.columns)
        }
        # With a non-outer explode, the optimizer infers a filter on all the bands and takes minutes to propagate it.
        return profiles.select("*", F.inline_outer(indexed_bitsets)).withColumns(
            tally_cols
        )

    def times(self, tallies: DataFrame, factor: Column) -> DataFrame:
        return tallies.withColumns(
            {name: F.col(name) * factor for name in self.columns}
        )

    def summed(self, tallies: DataFrame, *keys: str) -> DataFrame:
        return tallies.groupBy(*keys, "set_no", "json").agg(*totals(self.columns))

    def counted(self, tallies: DataFrame, *keys: str) -> DataFrame:
        """Sum `tallies` and unpivot to a count `n` per `keys`, metric and band or raw category value."""
        bands_by_set = [
            *self.band_sets,
            *[[(category_no, 0)] for category_no in self.categories],
        ]
        metric_no, order = (
            F.get(
                F.get(
                    F.lit(
                        [
                            [band[field_index] for band in bands]
                            for bands in bands_by_set
                        ]
                    ),
                    "set_no",
                ),
                "bit",
            )
            for field_index in (0, 1)
        )
        return (
            self.summed(tallies, *keys)
            .withColumn("text", parse_json_text("json"))
            .select(
                *keys,
                "set_no",
                "text",
                F.posexplode_outer(F.array(*self.columns)).alias("bit", "n"),
            )
            .where(F.col("n") > 0)
            .select(
                *keys,
                metric_no.alias("metric_no"),
                order.alias("band_order"),
                "text",
                "n",
            )
        )


def _count_identical_rows(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy(df.columns).agg(F.count("*").alias(count_col))


def _aggregate_profile_offer_pairs(
    bitsets: _BandBitsets, profiles: DataFrame, offers: DataFrame, census: KeyStats
) -> DataFrame:
    """Return tallies whose sums equal those of joining `profiles` to `offers` on `application_id`.

    Pairs are never materialized for hot keys: their applicants are pre-aggregated by day and multiplied by the
    offer counts. This needs a second scan of both sides, which Spark prunes if there are no hot keys.
    """
    join_key = "application_id"
    hot_sums = bitsets.summed(
        bitsets.tallied(profiles.where(census.is_hot)), join_key, "business_date"
    )
    hot_joined = hot_sums.join(
        _count_identical_rows(offers.where(census.is_hot), "offers").hint("merge"),
        join_key,
    )
    # Repartition so that the single task joining an application does not have to hold all of its output.
    hot_tallies = bitsets.times(
        hot_joined.repartition("business_date", "tier_id"), F.col("offers")
    )
    return union_by_name(
        [
            bitsets.tallied(join_without_hot_keys(profiles, offers, join_key, census)),
            hot_tallies,
        ]
    )


def count_bands_by_tier(
    applicants: DataFrame,
    pings: DataFrame,
    tier_rows: DataFrame,
    metrics: Sequence[Metric] = SPLIT_METRICS,
    census: KeyStats | None = None,
) -> DataFrame:
    """Return band counts of the applicants offered to each active tier, with the tier's response as the result.

    Each applicant row joins to every ping of its application, regardless of date. Given `census` (key statistics
    for the applicants' `application_id`), each side is shuffled once and pairs are aggregated in the join stage.
    Without it, any key may be skewed, so both sides are pre-aggregated, which shuffles them twice. Bands are
    summed as columns and unpivoted only afterwards. Both sides are unbounded, so neither may be broadcast.
    """
    keys = ["business_date", "tier_id"]
    bitsets = _BandBitsets(metrics)
    offers = with_defaults(pings).select("application_id", "tier_id", "status_code")
    profiles = bitsets.profiles(applicants, "application_id", "business_date")
    active_tiers = _count_identical_rows(
        tier_rows.where(F.col("processed") > 0).select(keys), "listings"
    )
    if census is None:
        pairs = _count_identical_rows(profiles, "applicants").join(
            _count_identical_rows(offers, "offers").hint("merge"), "application_id"
        )
        # Shuffling by day and tier redistributes the pairs of a skewed application before aggregation.
        active_pairs = pairs.join(active_tiers.hint("merge"), keys)
        tallies = bitsets.times(
            bitsets.tallied(active_pairs), F.col("applicants") * F.col("offers")
        )
        counts = bitsets.counted(tallies, *keys, "status_code", "listings")
    else:
        tallies = _aggregate_profile_offer_pairs(bitsets, profiles, offers, census)
        counts = bitsets.counted(tallies, *keys, "status_code").join(active_tiers, keys)
    counts = counts.select(
        *keys,
        status_label().alias("result"),
        *_CELL_KEY,
        (F.col("n") * F.col("listings")).alias("n"),
    )
    return _labelled(
        _drop_high_cardinality_metrics(counts, metrics, keys), metrics, keys
    )


def merge_renamed_metric(counts: DataFrame, old_name: str, new_name: str) -> DataFrame:
    """Merge a metric's history into its new name. Days with both keep only the new rows, to avoid double counting."""
    metric = F.col("metric")
    days_with_new_name = (
        counts.where(metric == new_name).select("business_date").distinct()
    )
    rows_to_rename = counts.where(metric == old_name).join(
        days_with_new_name, "business_date", "left_anti"
    )
    return union_by_name(
        [
            counts.where(metric != old_name),
            rows_to_rename.withColumn("metric", F.lit(new_name)),
        ]
    )
