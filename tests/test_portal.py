"""Tests for the portal log. All users, IP addresses and edits are synthetic."""

import random
from datetime import timedelta

import pytest

from leadlens.jobs.mapping import TierMapping
from leadlens.operators import lookups, mapping, portal
from tests.support import at, column, only, rows, source

START = at("2026-10-01 00:07:00")


def after(seconds):
    return START + timedelta(seconds=seconds)


def view(seconds, path, username="sam"):
    return {
        "kind": "view",
        "at_utc": after(seconds),
        "path": path,
        "username": username,
    }


def edit(log_id, tier_id=None, lender_id=None, **form):
    return {
        "log_id": log_id,
        "kind": "edit",
        "at_utc": after(log_id),
        "username": f"user{log_id}",
        "tier_id": tier_id,
        "lender_id": lender_id,
        "form": form,
    }


def make_three_tier_lookup():
    return lookups.tier_lookup(
        source("lender_tiers", [{"lender_id": 7, "lender_name": " Listed "}] * 3)
    )


def test_gap_of_exactly_fifteen_minutes_continues_session():
    signin = {"kind": "signin", "at_utc": after(1400), "username": "sam"}
    log = [
        view(0, "/b"),
        view(0, "/a"),
        view(900, "/b"),
        signin,
        view(1801, None),
        view(5, "/x", None),
    ]
    sessions_df = portal.sessionize(source("portal_log", log))
    assert rows(
        sessions_df, "start_utc", "last_utc", "views", "page_count", "pages"
    ) == [
        (after(0), after(900), 3, 2, "/b > /a"),
        (after(1801), after(1801), 1, 0, ""),
    ]


def test_device_comes_from_latest_successful_signin():
    attempts = [
        (0, True, "Firefox"),
        (1, True, None),
        (2, False, "Chrome"),
        (3, None, "Chrome"),
    ]
    log = [
        {
            "kind": "signin",
            "username": "sam",
            "at_utc": after(seconds),
            "ok": ok,
            "user_agent": user_agent,
        }
        for seconds, ok, user_agent in attempts
    ]
    activity_df = portal.summarize_user_activity(
        source("portal_log", [*log, view(0, "/", "kim")]), START
    )
    assert rows(activity_df, "username", "signins", "views", "device") == [
        ("kim", 0, 1, None),
        ("sam", 2, 0, "other"),
    ]


def test_failure_bursts_match_brute_force_count():
    rng = random.Random(3)
    log = [
        {
            "log_id": log_id,
            "kind": "signin",
            "at_utc": after(rng.randrange(200) * 100 + rng.choice([0, 0, 0.000001])),
            "ip_address": rng.choice(["198.51.100.1"] * 4 + ["198.51.100.2", None]),
            "ok": rng.choice([False] * 4 + [True, None]),
        }
        for log_id in range(500)
    ]
    failures = [row for row in log if row["ok"] is False and row["ip_address"]]

    def count_recent_failures(failure):
        same_ip_failures = [
            row for row in failures if row["ip_address"] == failure["ip_address"]
        ]
        return sum(
            0 <= (failure["at_utc"] - row["at_utc"]).total_seconds() <= 900
            for row in same_ip_failures
        )

    expected = [
        (failure["log_id"], count_recent_failures(failure))
        for failure in failures
        if count_recent_failures(failure) >= 10
    ]
    assert 0 < len(expected) < len(failures)
    assert (
        rows(
            portal.detect_failure_bursts(source("portal_log", log)),
            "log_id",
            "failures",
        )
        == expected
    )


def test_edits_are_audited_per_field_across_batches_and_replays(spark, tmp_path):
    tier_mapping = TierMapping(spark, str(tmp_path))
    first_batch = [
        edit(1, 1, brand=" A ", notes="n" * 1200),
        edit(2, 1, brand="A", lender_type=" DIRECT"),
        edit(3, 1, brand="B", lender_type="bank"),
    ]
    second_batch = [
        edit(4, lender_id=7, brand="  ", company="C", notes="ignored"),
        edit(5, 1, brand=""),
        edit(6, brand="nowhere"),
        edit(7, 9, brand=""),
    ]
    for batch in (first_batch, first_batch + second_batch, second_batch):
        tier_mapping.apply(source("portal_log", batch), make_three_tier_lookup())

    assert rows(
        tier_mapping.audit.read(),
        "log_id",
        "tier_id",
        "field",
        "old_value",
        "new_value",
    ) == [
        (1, 1, "brand", None, "A"),
        (1, 1, "notes", None, "n" * 1000),
        (2, 1, "lender_type", None, "direct"),
        (4, 1, "company", None, "C"),
        (4, 2, "company", None, "C"),
        (4, 3, "company", None, "C"),
        (5, 1, "brand", "A", None),
    ]
    current_rows = rows(
        tier_mapping.current.read(), "tier_id", "brand", "company", "updated_by"
    )
    assert current_rows == [
        (1, None, "C", "user5"),
        (2, None, "C", "user4"),
        (3, None, "C", "user4"),
    ]
    assert column(tier_mapping.rejected.read(), "reason") == [
        "no tier or lender",
        "unknown lender type",
    ]


def test_lender_uses_most_frequent_brand_and_null_type_when_tiers_conflict():
    edits = [
        edit(1, 1, brand="Z", lender_type="direct", company="b"),
        edit(2, 2, brand="Z", lender_type="network", company="B"),
    ]
    current_df = mapping.get_current_mapping(
        mapping.explode_field_edits(
            source("portal_log", edits), make_three_tier_lookup()
        )
    )
    resolved_df = mapping.resolve_tiers(make_three_tier_lookup(), current_df)
    assert column(resolved_df, "brand") == ["Listed", "Z", "Z"]
    assert tuple(only(mapping.lender_identity(resolved_df))) == (
        7,
        3,
        2,
        "Z",
        "B",
        None,
    )


@pytest.mark.parametrize("brands", ["ABC", "ABA", "ABB"])
def test_late_arriving_edit_is_applied_in_event_time_order(spark, tmp_path, brands):
    first_edit, late_edit, last_edit = (
        edit(log_id, 1, brand=brand) for log_id, brand in enumerate(brands)
    )
    tier_mapping = TierMapping(spark, str(tmp_path))
    for batch in ([first_edit, last_edit], [late_edit]):
        tier_mapping.apply(source("portal_log", batch), make_three_tier_lookup())
    expected_changes = [
        (log_id, old, new)
        for log_id, (old, new) in enumerate(zip([None, *brands], brands))
        if old != new
    ]
    assert (
        rows(tier_mapping.audit.read(), "log_id", "old_value", "new_value")
        == expected_changes
    )
    assert column(tier_mapping.current.read(), "brand") == [brands[-1]]
