import hashlib
import hmac
from datetime import date

import pytest

from leadlens.operators import attribution, people
from leadlens.plans.applicants import repeat_applicant_export
from leadlens.plans.statements import load_statement
from leadlens.sources.guard import PrivacyError
from tests.support import (
    EXAMPLE_SETTINGS,
    assert_same_rows,
    at,
    connect_duckdb,
    only,
    rows,
    source,
    write_dirty_copy,
)


def test_pivot_keeps_last_non_null_field_value_even_when_empty():
    fields = [
        ("UtmSource", "first"),
        ("utmsource  ", ""),
        ("UTMSOURCE", None),
        (" UtmSource", "padded in front"),
        ("gclid", "made-up"),
    ]
    custom_values_df = source(
        "custom_values",
        [
            {"application_id": "a", "field_name": name, "field_value": value}
            for name, value in fields
        ],
    )
    assert [
        value
        for value in only(attribution.pivot_custom_fields(custom_values_df))
        if value is not None
    ] == ["a", ""]


def test_pivoting_device_identifier_requires_approval():
    with pytest.raises(PrivacyError):
        attribution.pivot_custom_fields(
            source("custom_values"), {"CookieId": "visitor"}
        )
    assert (
        attribution.pivot_custom_fields(
            source("custom_values"), {"CookieId": "visitor"}, approved=["cookie_id"]
        ).columns[1]
        == "visitor"
    )


def test_small_group_suppression_counts_distinct_applicants_not_applications():
    defaults = {
        "created_utc": at("2026-10-01"),
        "post_code": " 2000",
        "date_of_birth": date(1990, 1, 1),
    }
    applications = [
        defaults | {"state_code": ("nsw ", "NSW")[i % 2], "lead_id": str(i)}
        for i in range(10)
    ]
    applications += [
        defaults
        | {"state_code": "", "lead_id": str(i % 9), "date_of_birth": date(1753, 1, 1)}
        for i in range(30)
    ]
    geography_df = people.aggregate_by_geography(
        source("applications", applications),
        source("accepts", [{"application_id": "1"}] * 2),
        EXAMPLE_SETTINGS.zone,
    )
    assert rows(geography_df) == [
        (None, "2000", "unknown", True, None, None, None, None),
        ("NSW", "2000", "35-44", False, 10, 10, 1, None),
    ]


def test_repeat_applicant_export_matches_pseudonymised_application_histories(
    spark, data, tmp_path
):
    dirty_dir = write_dirty_copy(data, tmp_path)
    expected = [
        (
            hmac.new(
                EXAMPLE_SETTINGS.export_key.encode(), lead_id.encode(), hashlib.sha256
            ).hexdigest(),
            *history,
        )
        for lead_id, *history in connect_duckdb(dirty_dir)
        .execute(load_statement("application_histories"))
        .fetchall()
    ]
    assert_same_rows(
        repeat_applicant_export(spark, dirty_dir, out_dir=f"{tmp_path}/out").toArrow(),
        expected,
    )
    exported_df = spark.read.parquet(f"{tmp_path}/out/repeat_applicants")
    assert not {"lead_id", "application_id"} & set(exported_df.columns)


def test_history_breaks_timestamp_ties_by_application_id_and_omits_raw_ids_from_intermediate_files(
    spark,
):
    created_times = {
        "b": "2026-10-01 13:00",
        "a": "2026-10-01 13:00",
        "c": "2026-10-01 14:00",
        "undated": None,
    }
    applications = [
        {"application_id": app_id, "lead_id": "p", "created_utc": time and at(time)}
        for app_id, time in created_times.items()
    ]
    accepts_df = source(
        "accepts",
        [{"application_id": app_id} for app_id in ("b", "b", "undated", None)],
    )
    history_df = people.build_application_history(
        source("applications", applications),
        accepts_df,
        EXAMPLE_SETTINGS.zone,
        EXAMPLE_SETTINGS.export_key,
    )
    assert rows(
        history_df, "application_no", "days_since_previous", "sold", "earlier_sold"
    ) == [(1, None, False, 0), (2, 0, True, 0), (3, 1, False, 1)]
    assert not {"lead_id", "application_id"} & set(
        spark.read.parquet(*history_df.inputFiles()).columns
    )
