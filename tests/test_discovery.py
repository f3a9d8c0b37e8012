import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from leadlens.operators import journeys, profiling, shapes
from leadlens.plans import discovery
from leadlens.plans.statements import load_statement
from leadlens.sources.schemas import SCHEMAS
from tests.support import (
    assert_same_rows,
    at,
    connect_duckdb,
    make_df,
    only,
    rows,
    source,
    write_dirty_copy,
)


@pytest.fixture(scope="module")
def awkward(data, tmp_path_factory):
    return write_dirty_copy(data, tmp_path_factory.mktemp("awkward"))


def walk_json(value, path="$", depth=0):
    """Recursively flatten a parsed JSON value into (path, kind, length) tuples."""
    if depth > 8:
        return []
    if isinstance(value, dict):
        descendants = [
            node
            for key, child in value.items()
            for node in walk_json(child, f"{path}.{key}", depth + 1)
        ]
        return descendants if value else [(path, "object", None)]
    if isinstance(value, list):
        return [
            (path, "array", len(value)),
            *(walk_json(value[0], f"{path}[0]", depth + 1) if value else ()),
        ]
    if isinstance(value, str):
        is_guid = re.fullmatch(
            r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", value, re.IGNORECASE
        )
        return [
            (
                path,
                (
                    "guid"
                    if is_guid
                    else (
                        "date-like" if re.match(r"\d{4}-\d\d-\d\d", value) else "string"
                    )
                ),
                len(value),
            )
        ]
    return [
        (
            path,
            (
                "null"
                if value is None
                else "bool" if isinstance(value, bool) else "number"
            ),
            None,
        )
    ]


def reference_json_shapes(payloads):
    ids_by_shape = defaultdict(set)
    lengths = defaultdict(list)
    for payload_id, (origin, text) in enumerate(payloads):
        try:
            document = json.loads(text)
        except (TypeError, ValueError):
            document = None
        for path, kind, length in (
            walk_json(document)
            if isinstance(document, dict)
            else [("$", "unreadable", None)]
        ):
            ids_by_shape[origin, path, kind].add(payload_id)
            lengths[origin, path, kind] += [] if length is None else [length]
    return [
        (
            *shape,
            len(payload_ids),
            min(lengths[shape], default=None),
            max(lengths[shape], default=None),
        )
        for shape, payload_ids in ids_by_shape.items()
    ]


def test_json_shape_matches_reference_for_edge_case_payloads():
    # Synthetic payloads, some of them deliberately malformed.
    json_strings = [
        '{"a.b":"x","a":{"b":"longer"},"c[0]":1,"c":[2.5e3],"":{"":null},"q.\\"":1,"q":{"\\"":2}}',
        '{"id":"0A1B2C3D-0000-1111-2222-333344445555","on":"2026-10-14T00:00"}',
        '{"text":"\\"\\ud83d\\ude00\\n","t":"true"}',
        '{"empty":[],"none":{},"rows":[[[true,1]],"skipped"],"first":[null,1],"word":"unreadable"}',
        '{"k":' * 8 + "[1]" + "}" * 8,
        '{"k":' * 9 + "1" + "}" * 9,
        "{}",
        "[1]",
        '{"cut":',
        None,
    ]
    payloads_df = make_df(
        "origin string, payload_id int, payload string",
        [("odd", *indexed_payload) for indexed_payload in enumerate(json_strings * 2)],
    )
    assert_same_rows(
        shapes.json_shape(payloads_df).toArrow(),
        reference_json_shapes([("odd", text) for text in json_strings * 2]),
    )


def test_json_shape_matches_reference_for_source_table_payloads(spark, awkward):
    query = "SELECT kind, payload FROM report_fetches UNION ALL SELECT 'lead_metrics', payload FROM lead_metrics"
    assert_same_rows(
        discovery.json_shape(spark, awkward).toArrow(),
        reference_json_shapes(connect_duckdb(awkward).execute(query).fetchall()),
    )


def test_column_profiles_match_python_reference(spark, awkward):
    profiles = {
        (row.table_name, row.column_name): row
        for row in discovery.profile_columns(spark, awkward).collect()
    }
    for table_name in discovery.PROFILED_TABLES:
        for ordinal, (column_name, values) in enumerate(
            pq.read_table(f"{awkward}/{table_name}.parquet").to_pydict().items(),
            start=1,
        ):
            row = profiles.pop((table_name, column_name))
            max_length = max(
                (len(value) for value in values if isinstance(value, str)), default=None
            )
            assert (row.ordinal, row.table_rows, row.null_rows, row.max_length) == (
                ordinal,
                len(values),
                values.count(None),
                max_length,
            )
            assert row.code_like == bool(
                re.search("status|state|stage|type|code", column_name)
            )
            assert row.distinct_values == (
                len(set(values) - {None}) if row.code_like else None
            )
            assert row.is_lookup == (len(values) <= 500) and row.table_bytes > 0
    assert not profiles


def test_inventory_lists_largest_table_first(spark, small_data):
    row_counts = {
        name: pq.read_metadata(f"{small_data}/{name}.parquet").num_rows
        for name in SCHEMAS
    }
    inventory = [
        (row.table_name, row.table_rows)
        for row in discovery.table_inventory(spark, small_data).collect()
    ]
    assert inventory == sorted(row_counts.items(), key=lambda item: -item[1])


@pytest.mark.parametrize(
    ("plan", "export"),
    [
        (discovery.profile_columns, "columns"),
        (discovery.date_coverage, "date_coverage"),
    ],
)
def test_unreadable_table_is_reported_in_note_column(
    spark, small_data, tmp_path, plan, export
):
    plan(spark, small_data, str(tmp_path), tables=["absent", "leads"])
    exported_df = spark.read.csv(f"{tmp_path}/{export}", header=True)
    assert "no table absent" in only(exported_df.where("table_name = 'absent'")).note
    assert set(rows(exported_df.where("table_name = 'leads'"), "note")) == {(None,)}


def test_schema_diff_includes_columns_from_both_sides():
    diff_df = profiling.diff_schemas(
        make_df("a int, b int", [(1, None)]),
        make_df("a int, c int", [(None, 1), (None, 2)]),
    )
    assert rows(diff_df) == [
        ("a", True, True, 1),
        ("b", True, False, 0),
        ("c", False, True, 2),
    ]


def test_table_without_sensitive_date_or_code_columns_has_no_findings():
    df = make_df("amount int", [(1,)])
    assert (
        profiling.find_sensitive_columns(df).isEmpty()
        and profiling.date_coverage(df).isEmpty()
    )
    assert only(profiling.column_profile(df)).distinct_values is None


def test_wait_percentiles_are_within_one_percent_rank_error(spark, awkward):
    waits_by_transition = defaultdict(list)
    for *transition, wait_seconds in (
        connect_duckdb(awkward).execute(load_statement("stage_moves")).fetchall()
    ):
        waits_by_transition[tuple(transition)].append(wait_seconds)
    for row in discovery.stage_wait_percentiles(spark, awkward).collect():
        sorted_waits = sorted(waits_by_transition.pop(tuple(row[:3])))
        assert (row.moves, row.min_seconds, row.max_seconds) == (
            len(sorted_waits),
            sorted_waits[0],
            sorted_waits[-1],
        )
        for name, quantile in journeys.QUANTILES.items():
            min_rank = math.floor((quantile - 0.01) * len(sorted_waits))
            max_rank = math.ceil((quantile + 0.01) * len(sorted_waits))
            assert (
                sorted_waits[max(min_rank, 1) - 1]
                <= row[name]
                <= sorted_waits[min(max_rank, len(sorted_waits)) - 1]
            )
    assert not waits_by_transition


def test_path_includes_full_history_of_recent_journey():
    steps = [
        (None, 2),
        ("2020-01-01", 1),
        ("2021-01-01", None),
        ("2026-10-13", 8),
        ("2026-10-13", 9),
        ("2026-10-13 05:00", 8),
    ]
    events = [
        {
            "application_id": application_id,
            "created_utc": time and at(time),
            "stage_code": stage,
            "loaded_utc": at("2026-10-14"),
        }
        for application_id, journey in (("a", steps), ("too short", steps[:-1]))
        for time, stage in journey
    ]
    path = only(
        journeys.journey_paths(source("stage_events", events), at("2026-10-12"))
    )
    assert (path.application_id, path.stage_count, path.stage_path) == (
        "a",
        6,
        "2 -> 1 -> 8 -> 9 -> 8",
    )


def test_wait_is_attributed_to_later_event_and_skips_side_stages_and_null_timestamps():
    steps = [
        (1, "00:00", 1),
        (15, "00:01", 1),
        (8, None, 1),
        (8, "00:02:00.25", None),
        (8, "00:02:00.25", 2),
    ]
    events = [
        {
            "application_id": application_id,
            "stage_code": stage,
            "affiliate_id": affiliate_id,
            "created_utc": time and at(f"2026-10-01 {time}"),
        }
        for application_id in ("a", None)
        for stage, time, affiliate_id in steps
    ]
    waits_df = journeys.compute_stage_wait_percentiles(source("stage_events", events))
    assert rows(waits_df) == [(None, 1, 8, 1, *[120.25] * 5), (2, 8, 8, 1, *[0] * 5)]


def test_profile_counts_code_points_and_distinguishes_empty_string_from_null():
    df = make_df(
        "status string, note string, flag boolean",
        [("a", None, None), ("", None, None), (" 😀é ", None, True)] * 2,
    )
    profile_df = profiling.column_profile(df)
    assert rows(
        profile_df, "ordinal", "null_rows", "max_length", "distinct_values", "is_lookup"
    ) == [
        (1, 0, 4, 3, True),
        (2, 6, None, None, True),
        (3, 4, None, 1, True),
    ]
    assert tuple(only(profiling.table_size(df.limit(0)))) == (0, 3, False)
