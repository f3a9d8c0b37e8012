"""Tests for parsing report, applicant and ping file payloads. The malformed payloads are synthetic."""

import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from leadlens.jobs.landing import read_landing
from leadlens.sources import reports
from leadlens.sources.payloads import (
    parse_json_number,
    parse_json_text,
    with_parsed_document,
)
from tests.support import (
    YESTERDAY,
    days_ago,
    at,
    column,
    make_fetch,
    make_df,
    only,
    rows,
    source,
)

COMPLETE_PAYLOAD = (
    '{"Items":[{"LenderTierId":-1,"LenderTierName":"a\\"}]}","TotalSent":null,"On":true},{"Other":[{},false]}],'
    '"Rate":null,"TotalSent":2.5e0}'
)
PAYLOAD_SCHEMAS = [
    "struct<TotalSent string, Items array<struct<LenderTierName string, TotalSent string>>>",
    "struct<TotalSent string>",
    "struct<Rate variant, Items variant>",
    "map<string, variant>",
]
NON_SINGLE_OBJECT_PAYLOADS = [
    '{"a":1} x',
    '{"a":1}{"a":2}',
    '{"a":1}}',
    '{"Items":[]},"TotalSent":5',
    '{"Items":"none"},"Other":{}',
    '{"Age":30},"Result":null',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":1,}',
    '[{"a":1}]',
    "null",
    "7",
    '"{}"',
    "",
    None,
]


def tier_rows(*fetches):
    return reports.tier_rows(
        reports.get_current_reports(
            source("report_fetches", fetches), reports.TIER_REPORT
        )
    )


def affiliate_rows(*fetches):
    return reports.affiliate_rows(
        reports.get_current_reports(
            source("report_fetches", fetches), reports.AFFILIATE_REPORT
        )
    )


def sent(total_sent, **overrides):
    return make_fetch(
        "tiers",
        YESTERDAY,
        {"Items": [{"LenderTierId": 1, "TotalSent": total_sent}]},
        **overrides,
    )


def is_one_object(text):
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def documents(payloads, schema):
    parsed_df = with_parsed_document(
        make_df("payload string", [(text,) for text in payloads]), "payload", schema
    )
    return column(parsed_df.where(F.col("document").isNotNull()), "payload")


@pytest.mark.parametrize("layout", PAYLOAD_SCHEMAS)
def test_payload_must_be_single_complete_json_object(layout):
    valid_payloads = [
        " {}\n",
        '{"Items":"none","TotalSent":[]}',
        '{"Items":[3,{},[]]}',
        COMPLETE_PAYLOAD,
    ]
    assert (
        documents(
            [
                *valid_payloads,
                *NON_SINGLE_OBJECT_PAYLOADS,
                *(COMPLETE_PAYLOAD[:length] for length in range(len(COMPLETE_PAYLOAD))),
            ],
            layout,
        )
        == valid_payloads
    )


@pytest.mark.parametrize("layout", PAYLOAD_SCHEMAS)
def test_validation_matches_strict_json_parser_for_single_character_mutations(layout):
    mutated_payloads = {
        COMPLETE_PAYLOAD[:position]
        + character
        + COMPLETE_PAYLOAD[position + chars_removed :]
        for position in range(len(COMPLETE_PAYLOAD))
        for character in ["", *'{}[]",:\\x1 ']
        for chars_removed in (0, 1)
    }
    assert documents(mutated_payloads, layout) == sorted(
        filter(is_one_object, mutated_payloads)
    )


@pytest.mark.parametrize("layout", PAYLOAD_SCHEMAS)
def test_payload_with_duplicate_keys_parses_with_any_schema(layout):
    payloads = [
        '{"Items":"none","Rate":{"b":1,"b":2}}',
        '{"Rate":{"b":1,"b":2}}',
        '{"x":1,"x":2}',
    ]
    assert documents(payloads, layout) == payloads


def test_total_extra_income_alias_is_ignored_at_item_level():
    fetch = make_fetch(
        "tiers",
        YESTERDAY,
        {"Items": [{"ExtraIncome": 1}, {"TotalExtraIncome": 2}], "TotalExtraIncome": 4},
    )
    current_reports_df = reports.get_current_reports(
        source("report_fetches", [fetch]), reports.TIER_REPORT
    )
    assert only(tier_rows(fetch)).extra_income == 1
    assert (
        only(
            reports.aggregate_daily_totals(current_reports_df, reports.TIER_REPORT)
        ).extra_income
        == 4
    )


def test_parse_json_number_accepts_only_numbers_and_quoted_plain_decimals():
    cases = {"12": 12, "-1.5": -1.5, "1.0E-5": 1e-5, '"12.50"': 12.5, '"-3"': -3}
    cases |= dict.fromkeys(
        ['"1e3"', '"NaN"', '" 1"', '"1d"', '""', "true", "null", "[1]", "{}", None]
    )
    assert (
        dict(
            make_df("j string", [(text,) for text in cases])
            .select("j", parse_json_number("j"))
            .collect()
        )
        == cases
    )


def test_parse_json_text_unescapes_strings_and_capitalises_only_boolean_literals():
    cases = {
        "true": "True",
        '"true"': "true",
        '"a\\"b\\\\"': 'a"b\\',
        '" é "': " é ",
        '""': "",
        "3": "3",
        '"null"': "null",
        "null": None,
    }
    assert (
        dict(
            make_df("j string", [(text,) for text in cases])
            .select("j", parse_json_text("j"))
            .collect()
        )
        == cases
    )


def test_keeps_latest_valid_fetch_per_shard():
    later_time = at("2026-10-14 01:00")
    tiers_df = tier_rows(
        sent(1),
        sent(2, fetched_utc=later_time),
        sent(4, fetched_utc=later_time),
        sent(8, fetched_utc=at("2026-10-14 02:00"), http_status=500),
        make_fetch(
            "tiers",
            YESTERDAY,
            '{"Items":[{"LenderTierId":1,"TotalSent":16}',
            fetched_utc=at("2026-10-14 03:00"),
        ),
        sent(32, purpose="recheck", fetched_utc=at("2026-10-14 03:00")),
        sent(64, shard_id=2),
    )
    assert only(tiers_df).sent == 4 + 64


def test_newer_report_without_items_supersedes_older_report():
    assert tier_rows(sent(1), make_fetch("tiers", YESTERDAY, {"Items": None})).isEmpty()


def test_metric_uses_first_non_null_alias_and_defaults_to_zero():
    items = [
        {"LenderTierId": 1, "TotalProccessed": 3, "TotalProcessed": 9},
        {"LenderTierId": 2, "TotalProccessed": None, "TotalProcessed": 9.0},
        {"LenderTierId": 3, "TotalProccessed": "n/a", "TotalProcessed": 9},
        {"LenderTierId": 4, "totalprocessed": 9},
        {"TotalProcessed": True},
        "not an item",
    ]
    tiers_df = tier_rows(make_fetch("tiers", YESTERDAY, {"Items": items}))
    assert rows(tiers_df, "tier_id", "processed") == [
        (0, 0),
        (1, 3),
        (2, 9),
        (3, 0),
        (4, 0),
    ]


def test_affiliate_rows_separates_sources_and_reads_aliases_differing_in_case():
    affiliates_df = affiliate_rows(
        make_fetch(
            "affiliates",
            YESTERDAY,
            {
                "Items": [
                    {"AffiliateName": "A (7) ", "TotalBSCost": 1.5, "TotalBsCost": 9}
                ]
            },
        ),
        make_fetch(
            "internal_affiliates",
            YESTERDAY,
            {
                "Items": [
                    {"AffiliateName": "A (7) ", "TotalBsCost": 4281.99687},
                    {"TotalBsCost": 0.00001},
                ]
            },
        ),
    )
    assert rows(affiliates_df, "source", "affiliate_id", "bs_cost") == [
        ("external", 7, Decimal("1.5")),
        ("internal", None, Decimal("0.00001")),
        ("internal", 7, Decimal("4281.99687")),
    ]


def test_rejected_fetches_include_rejection_reason():
    fetches = [
        sent(1),
        sent(1, http_status=None),
        sent(1, http_status=504),
        make_fetch("tiers", YESTERDAY, None),
        make_fetch("tiers", YESTERDAY, "<html>"),
    ]
    rejected_df = reports.rejected_fetches(
        reports.parse_fetches(source("report_fetches", fetches), reports.ANY_REPORT)
    )
    assert rows(rejected_df, "fetch_id", "reason") == [
        (2, "no answer"),
        (3, "status 504"),
        (4, "no payload"),
        (5, "unreadable payload"),
    ]


@pytest.mark.parametrize("one_per_file", [False, True])
def test_read_landing_parses_array_and_envelope_files_and_quarantines_truncated_files(
    spark, tmp_path, one_per_file
):
    indent = 2 if one_per_file else None
    file_contents = {
        (days_ago(2), "bare"): json.dumps(
            [{"Id": 1, "Cost": 2.5, "Extra": {}}, {"Id": 2}], indent=indent
        ),
        (days_ago(1), "envelope"): json.dumps(
            {"Items": [{"Id": 3, "StatusId": 1}]}, indent=indent
        ),
        (days_ago(1), "empty"): "[]",
        (days_ago(1), "cut-array"): '[{"Id":4},{"Id":5}',
        (days_ago(1), "cut-envelope"): '{"Items":[{"Id":6}]',
    }
    for (day, name), text in file_contents.items():
        partition_dir = tmp_path / "landing" / f"business_date={day}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / f"{name}.json").write_text(text + "\n")

    pings_df = read_landing(
        spark, f"{tmp_path}/landing", f"{tmp_path}/report", one_per_file
    )
    assert rows(pings_df, "ping_id", "business_date", "cost", "status_code") == [
        (1, days_ago(2), Decimal("2.5"), None),
        (2, days_ago(2), None, None),
        (3, days_ago(1), None, 1),
    ]
    quarantined_files = column(spark.read.json(f"{tmp_path}/report"), "file")
    assert [path.rpartition("/")[2] for path in quarantined_files] == [
        "cut-array.json",
        "cut-envelope.json",
    ]


def test_read_landing_stores_one_row_per_ping_regardless_of_document_size(
    spark, tmp_path
):
    partition_dir = tmp_path / f"landing/business_date={YESTERDAY}"
    partition_dir.mkdir(parents=True)
    # Synthetic documents: one large, three without pings, one with a null ping and one truncated.
    large_document = f"[{','.join(f'{{"Id":{ping_id}}}' for ping_id in range(500))}]"
    (partition_dir / "pings.json").write_text(
        "\n".join([large_document, "[]", "{}", '{"Items":null}', "[null]", '[{"Id":7'])
    )

    pings_df = read_landing(spark, f"{tmp_path}/landing", f"{tmp_path}/report")
    assert Counter(row.ping_id for row in pings_df.collect()) == Counter(
        [*range(500), None]
    )
    assert column(spark.read.json(f"{tmp_path}/report"), "text") == ['[{"Id":7']
    assert spark.read.parquet(*pings_df.inputFiles()).count() == 505
