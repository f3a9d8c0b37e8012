import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadlens.functions.bands import AGE, INCOME, Metric
from leadlens.jobs.collection import collect_quality_by_tier
from leadlens.jobs.store import ReportStore
from leadlens.operators import buyers, frames, histograms, lookups, quality
from leadlens.sources.applicants import read_applicants
from tests.support import (
    LAST_30_DAYS,
    YESTERDAY,
    days_ago,
    make_applicant,
    column,
    make_df,
    make_ping,
    rows,
    source,
)

COUNTS_SCHEMA = "business_date date, metric string, band string, result string, band_order int, n bigint"
TIER_ROWS_SCHEMA = "business_date date, tier_id bigint, processed bigint, accepted bigint, revenue decimal(20,6)"


def pool(*payloads):
    applicants_df = read_applicants(
        source("lead_metrics", [make_applicant(payload) for payload in payloads])
    )
    return histograms.pool_counts(histograms.aggregate_pool_cells(applicants_df))


def make_single_lender_tier_lookup():
    return lookups.tier_lookup(source("lender_tiers", [{"lender_id": 7}]))


def test_absent_metric_is_skipped_and_null_or_invalid_value_is_unknown():
    # The last payload is deliberately truncated JSON.
    counts_df = pool(
        {"Age": 18, "Result": "Sold"},
        {"Age": "30", "Result": ""},
        {"Age": None},
        {"Age": "NaN"},
        {"age": 40},
        '{"Age":50',
    )
    assert rows(counts_df, "band", "band_order", "result", "n") == [
        ("18-24", 1, "Sold", 1),
        ("25-34", 2, "unknown", 1),
        ("unknown", 99, "unknown", 2),
    ]


def test_income_is_read_from_first_present_key_even_when_null():
    counts_df = pool(
        {"CenterlinkMonthly": 2500},
        {"WageAndCenterlinkMonthly": 2000},
        {"CenterlinkMonthly": 2500, "WageAndCenterlinkMonthly": None},
    )
    assert rows(counts_df, "metric", "band", "n") == [
        (INCOME.name, "2000-3000", 2),
        (INCOME.name, "unknown", 1),
    ]


def test_gambling_share_at_threshold_is_excluded_from_zero_band():
    counts_df = pool(
        *[
            {"GamblingPercentageOfIncome": share, "IsAustralianResident": share > 0}
            for share in (0, 0.00009, 0.0001)
        ]
    )
    assert rows(counts_df, "band", "n") == [
        ("0", 2),
        ("0-1%", 1),
        ("False", 1),
        ("True", 2),
    ]


@pytest.mark.parametrize(
    ("extra", "masked"), [([], False), ([{}], True), ([{"TimeAtEmployer": None}], True)]
)
def test_category_is_masked_above_fifty_distinct_values_including_missing(
    extra, masked
):
    bands = column(
        pool(*[{"TimeAtEmployer": f"{months} months"} for months in range(50)], *extra),
        "band",
    )
    assert (bands == ["(high cardinality)"]) if masked else len(bands) == 50


def test_high_cardinality_results_are_masked():
    assert rows(
        pool(*[{"Age": 30, "Result": f"reason {i}"} for i in range(51)]), "result", "n"
    ) == [("(many)", 51)]


def test_high_cardinality_metric_is_dropped_per_affiliate_counting_unprocessed_rows():
    high_cardinality_applicants = [
        make_applicant(
            {
                "TimeAtEmployer": str(i),
                "Age": 30,
                "Result": "Not Processed" if i else "Sold",
            },
            affiliate_id=1,
        )
        for i in range(51)
    ]
    other_applicants = [
        make_applicant({"TimeAtEmployer": "long"}, affiliate_id=affiliate_id)
        for affiliate_id in (2, 3, None)
    ]
    affiliate_rows_df = make_df(
        "business_date date, affiliate_id bigint, received bigint",
        [(YESTERDAY, *row) for row in [(1, 5), (2, 5), (2, 1), (3, 0), (None, 5)]],
    )
    counts_df = histograms.count_bands_by_affiliate(
        read_applicants(
            source("lead_metrics", high_cardinality_applicants + other_applicants)
        ),
        histograms.get_active_affiliates(affiliate_rows_df),
    )
    assert rows(counts_df, "affiliate_id", "metric", "n") == [
        (1, "Age", 1),
        (2, "TimeAtEmployer", 1),
    ]


def test_skewed_application_id_multiplies_counts_without_row_explosion():
    def replicate_rows(df, num_copies):
        return df.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.lit(num_copies)))
        ).drop("copy")

    applicants_df = read_applicants(
        replicate_rows(
            source(
                "lead_metrics",
                [
                    make_applicant({"Age": 30}, application_id="a"),
                    make_applicant({"Age": 30}),
                ],
            ),
            50_000,
        )
    )
    pings = [
        make_ping(days_ago(3), application_id="a", tier_id=1, status_code=7),
        make_ping(days_ago(3), application_id="a", tier_id=2),
        make_ping(days_ago(3), tier_id=1),
    ]
    tier_rows_df = make_df(
        TIER_ROWS_SCHEMA, [(YESTERDAY, 1, 5, 0, 0), (YESTERDAY, 2, 0, 0, 0)]
    )
    counts_df = histograms.count_bands_by_tier(
        applicants_df, replicate_rows(source("pings", pings), 100_000), tier_rows_df
    )
    assert rows(counts_df) == [
        (YESTERDAY, 1, "Age", "25-34", "status 7", 2, 5_000_000_000)
    ]


# The maximum number of bands per metric: band order 99 is reserved for unknown.
MANY_BANDS_METRIC = Metric("Score", tuple(range(1, 99)), tuple(map(str, range(99))))


@pytest.mark.parametrize(
    "metrics",
    [[AGE, Metric("Job"), MANY_BANDS_METRIC], [Metric("Job")], [MANY_BANDS_METRIC]],
)
def test_tier_counts_cover_all_bands_for_any_metric_set(metrics):
    payloads = [{"Age": 30, "Score": i, "Job": "ab"[i % 2]} for i in range(99)] + [
        {"Score": None, "Job": None},
        {},
    ]
    lead_metrics_df = source(
        "lead_metrics",
        [
            make_applicant(payload, application_id=str(i))
            for i, payload in enumerate(payloads)
        ],
    )
    pings = [
        make_ping(YESTERDAY, application_id=str(i), tier_id=1)
        for i in range(101)
        for _ in range(i % 3 + 1)
    ]
    expected = Counter()
    for i, payload in enumerate(payloads):
        for name in payload.keys() & {metric.name for metric in metrics}:
            band = {30: "25-34"}[payload[name]] if name == "Age" else payload[name]
            expected[name, "unknown" if band is None else str(band)] += i % 3 + 1
    tier_rows_df = make_df(TIER_ROWS_SCHEMA, [(YESTERDAY, 1, 5, 0, 0)])
    counts_df = histograms.count_bands_by_tier(
        read_applicants(lead_metrics_df, metrics),
        source("pings", pings),
        tier_rows_df,
        metrics,
    )
    assert rows(counts_df, "metric", "band", "n") == sorted(
        (*key, count) for key, count in expected.items()
    )


def test_pings_are_aggregated_before_bands_are_exploded(capsys):
    applicants_df = read_applicants(
        source("lead_metrics", [make_applicant({"Age": 30}, application_id="a")])
    )
    pings_df = source("pings", [make_ping(YESTERDAY, application_id="a", tier_id=1)])
    histograms.count_bands_by_tier(
        applicants_df,
        pings_df,
        make_df(TIER_ROWS_SCHEMA, [(YESTERDAY, 1, 5, 0, 0)]),
        [AGE, INCOME],
    ).explain()
    plan_match = re.search(
        r"posexplode(.*)SortMergeJoin \[application_id",
        capsys.readouterr().out,
        re.DOTALL,
    )
    assert "HashAggregate" in plan_match[1]


@pytest.mark.parametrize(
    ("hashed_rows", "join"), [(1, "ShuffledHashJoin"), (0, "SortMergeJoin")]
)
def test_quality_by_tier_shuffles_pings_once_and_preaggregates_joined_rows(
    spark, tmp_path, spooled_plans, monkeypatch, hashed_rows, join
):
    monkeypatch.setattr(frames, "MAX_HASHED_ROWS", hashed_rows)
    store = ReportStore(spark, str(tmp_path))
    plans = spooled_plans("leadlens.operators.histograms.checkpointed")
    lead_metrics_df = source(
        "lead_metrics", [make_applicant({"Age": 30}, application_id="a")]
    )
    pings_df = source("pings", [make_ping(YESTERDAY, application_id="a", tier_id=1)])
    collect_quality_by_tier(
        store,
        lead_metrics_df,
        pings_df,
        make_df(TIER_ROWS_SCHEMA, [(YESTERDAY, 1, 5, 0, 0)]),
        [YESTERDAY],
    )
    post_join_plan, pre_join_plan = plans[0].split(f"{join} [application_id")
    assert pre_join_plan.count("Exchange hashpartitioning(application_id") == 2
    assert "Exchange" not in post_join_plan.rpartition("partial_sum")[2]
    assert column(store["quality_by_tier"], "n") == [1]


@pytest.mark.parametrize("with_census", [False, True])
def test_null_duplicate_and_hot_keys_join_identically_with_and_without_key_stats(
    with_census,
):
    def count_bands(payloads):
        lead_metrics_df = source(
            "lead_metrics",
            [
                make_applicant(payload, application_id=application_id)
                for application_id, payload in payloads
            ],
        )
        key_stats = (
            frames.compute_key_stats(lead_metrics_df, "application_id")
            if with_census
            else None
        )
        counts_df = histograms.count_bands_by_tier(
            read_applicants(lead_metrics_df),
            source("pings", pings),
            tier_rows_df,
            census=key_stats,
        )
        return rows(counts_df, "tier_id", "band", "result", "n")

    payloads = (
        [("hot", {"Age": 30})] * 20
        + [(None, {"Age": 30})] * 20
        + [("twice", {"Age": None})] * 2
    )
    payloads += [
        ("a", {"EmploymentStatus": value}) for value in (True, "True", None, "unknown")
    ] + [("a", None)]
    pings = [
        make_ping(days_ago(3), application_id=application_id)
        for application_id in ("hot", "twice", None, "stranger")
    ] * 3
    pings += [
        make_ping(YESTERDAY, application_id="a", tier_id=tier_id, status_code=1)
        for tier_id in (1, 2, 3)
    ]
    processed_counts = [(0, 5), (1, 5), (1, 5), (2, None), (None, 5)]
    tier_rows_df = make_df(
        TIER_ROWS_SCHEMA,
        [
            (YESTERDAY, tier_id, processed, 0, 0)
            for tier_id, processed in processed_counts
        ],
    )
    assert count_bands(payloads) == [
        (0, "25-34", "FilterFailed", 60),
        (0, "unknown", "FilterFailed", 6),
        (1, "True", "Sold", 4),
        (1, "unknown", "Sold", 4),
    ]
    assert count_bands([]) == []


def test_hot_keys_are_excluded_from_row_level_join():
    build_df = make_df("key string", [("hot",), (None,)] * 50 + [("usual",)])
    probe_df = make_df("key string", [("hot",), ("usual",), (None,)] * 2)
    key_stats = frames.compute_key_stats(build_df, "key")
    assert key_stats.rows == 101
    assert (
        column(
            frames.join_without_hot_keys(build_df, probe_df, "key", key_stats), "key"
        )
        == ["usual"] * 2
    )


def test_expected_sold_rate_uses_band_rates_of_affiliate_source():
    result_counts = [
        (1, "Sold", 20),
        (1, "Decline", 80),
        (2, "Sold", 60),
        (2, "Decline", 40),
        (13, "Sold", 500),
    ]
    counts_df = make_df(
        f"affiliate_id bigint, {COUNTS_SCHEMA}",
        [
            (affiliate_id, YESTERDAY, "Income", "low", result, 0, n)
            for affiliate_id, result, n in result_counts
        ],
    )
    affiliate_sources_df = make_df(
        "source string, affiliate_id bigint",
        [("external", 1), ("external", 1), ("external", 13), ("internal", 2)],
    )
    rates_df = quality.compute_expected_sold_rates(
        quality.aggregate_affiliate_bands(
            counts_df, affiliate_sources_df, "Income", LAST_30_DAYS, [13]
        )
    )
    assert rows(rates_df) == [("external", 1, 100, 0.2), ("internal", 2, 100, 0.6)]


def test_small_band_is_suppressed_but_included_in_metric_totals():
    band_counts = [("big", "Sold", 9), ("big", "Decline", 82), ("small", "Sold", 9)]
    lift_df = quality.quality_lift(
        make_df(
            COUNTS_SCHEMA,
            [(YESTERDAY, "Age", band, result, 0, n) for band, result, n in band_counts],
        ),
        LAST_30_DAYS,
    )
    big_band, small_band = rows(
        lift_df.where("result = 'Sold'"),
        "band",
        "suppressed",
        "leads",
        "share_pct",
        "lift_points",
        "mark",
    )
    assert big_band == ("big", False, 91, 91, pytest.approx(900 / 91 - 18), "marked")
    assert small_band == ("small", True, None, None, None, None)
    assert lift_df.count() == 4


def test_passed_counts_leads_sent_to_lender_and_unmapped_tier_is_grouped_separately():
    result_counts = {
        "Sold": 5,
        "Decline": 3,
        "Error": 1,
        "FilterFailed": 10,
        "Ignored": 2,
    }
    counts_df = make_df(
        f"tier_id bigint, {COUNTS_SCHEMA}",
        [
            (tier_id, YESTERDAY, "Age", "25-34", result, 2, n)
            for tier_id in (1, 9)
            for result, n in result_counts.items()
        ],
    )
    demographics_df = buyers.lender_demographics(
        counts_df, make_single_lender_tier_lookup(), LAST_30_DAYS
    )
    assert rows(demographics_df, "lender_id", "offered", "passed", "bought") == [
        (None, 42, 18, 10),
        (-9, 21, 9, 5),
        (7, 21, 9, 5),
    ]


def test_buyer_mix_change_appears_in_profile_shifts_and_trend_lines():
    day_offsets = range(1, 29)
    young_counts = {offset: 60 if offset <= 7 else 30 for offset in day_offsets}
    sold_rows = [
        (1, days_ago(offset), "Age", band, "Sold", 0, n)
        for offset in day_offsets
        for band, n in [
            ("18-24", young_counts[offset]),
            ("65+", 100 - young_counts[offset]),
            ("<18", 9),
        ]
    ]
    low_volume_row = (9, YESTERDAY, "Age", "65+", "Sold", 0, 19)
    pool_df = make_df(
        COUNTS_SCHEMA,
        [
            (days_ago(offset), "Age", band, "Decline", 0, n)
            for offset in day_offsets
            for band, n in [("18-24", 250), ("25-34", 750), ("<18", 9)]
        ],
    )
    mix = buyers.BuyerMix(
        make_df(f"tier_id bigint, {COUNTS_SCHEMA}", [*sold_rows, low_volume_row]),
        make_single_lender_tier_lookup(),
        LAST_30_DAYS,
    )

    profile_df = mix.profile(
        pool_df, make_df(TIER_ROWS_SCHEMA, [(YESTERDAY, 1, 9, 4, 100)])
    ).where("scope = 'lender'")
    assert rows(
        profile_df, "band", "share", "buy_index", "take", "bought", "avg_price"
    ) == [
        ("18-24", 0.375, 150, 0.15, 2800, 25),
        ("25-34", 0, 0, 0, 2800, 25),
        ("65+", 0.625, None, None, 2800, 25),
    ]
    assert rows(mix.shifts().where("scope = 'tier'"), "band", "shift") == [
        ("18-24", 1),
        ("65+", -1),
    ]
    trend_df = mix.lines(pool_df).where("scope = 'tier' AND band = '18-24'")
    assert rows(trend_df, "business_date", "share", "pool_share")[-1] == (
        YESTERDAY,
        0.6,
        0.25,
    )


def test_rare_band_is_shown_only_with_high_lender_share_and_unknown_sorts_last():
    band_counts = {"unknown": 990, "whaler": 4, "zookeeper": 4, "baker": 5}
    pool_df = make_df(
        COUNTS_SCHEMA,
        [
            (YESTERDAY, "EmploymentStatus", band, "Sold", 0, n)
            for band, n in band_counts.items()
        ],
    )
    sold_df = pool_df.where(F.col("band").isin("zookeeper", "baker")).withColumn(
        "tier_id", F.lit(1)
    )
    bands_df = buyers.BuyerMix(
        sold_df.withColumn("n", F.lit(10)),
        make_single_lender_tier_lookup(),
        LAST_30_DAYS,
    ).bands(pool_df)
    assert rows(bands_df, "place", "band", "shown") == [
        (1, "baker", True),
        (2, "whaler", False),
        (3, "zookeeper", True),
        (4, "unknown", True),
    ]


def test_null_and_literal_unknown_map_to_same_band():
    assert rows(
        pool({"EmploymentStatus": None}, {"EmploymentStatus": "unknown"}), "band", "n"
    ) == [("unknown", 2)]
