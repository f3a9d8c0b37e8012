import random

import pytest

from leadlens.operators import pings
from leadlens.sources.files import Folder
from leadlens.sources.schemas import SCHEMAS
from leadlens.streaming import views
from leadlens.streaming.events import EventLog
from leadlens.streaming.runner import read_file_stream, start
from tests.support import (
    EXAMPLE_SETTINGS,
    TODAY,
    YESTERDAY,
    at,
    make_fetch,
    make_df,
    make_ping,
    rows,
    source,
)


def ingest_batch(job, batch_df):
    """Write a batch to the landing directory, run the job from its checkpoint until caught up, and return its output."""
    landing_dir = f"{job.folder}/landing"
    batch_df.coalesce(1).write.mode("append").parquet(landing_dir)
    job.start(
        read_file_stream(batch_df.sparkSession, landing_dir, batch_df.schema.toDDL())
    ).awaitTermination()
    return job.read(batch_df.sparkSession)


def reading(reading_no, hours, is_complete=False, size=None, day=YESTERDAY):
    metadata = {
        "reading": f"r{reading_no}",
        "reading_no": reading_no,
        "is_complete": is_complete,
        "reading_rows": size or len(hours),
    }
    return make_df(
        views.READINGS_SCHEMA,
        [make_ping(day, f"{hour:02d}:30:00", **metadata) for hour in hours],
    )


@pytest.mark.parametrize(
    ("view", "batch_twin"),
    [
        (views.hourly_sales, pings.hourly_sales),
        (views.hourly_leads, pings.hourly_leads),
    ],
)
def test_out_of_order_stream_matches_batch_after_crash_between_publish_and_checkpoint(
    spark, tmp_path, view, batch_twin
):
    rng = random.Random(7)
    ping_rows = [
        make_ping(
            rng.choice([YESTERDAY, TODAY]),
            f"{rng.randrange(26):02d}:00",
            ping_id=ping_id,
            lead_id=rng.choice([None, *"abcdefgh"]),
            affiliate_id=rng.choice([None, 1, 2]),
            status_code=rng.choice([None, 0, 1, 2, 4]),
            cost=rng.choice([None, 2.5]),
        )
        for ping_id in range(120)
    ]
    ping_rows += ping_rows[:30]
    rng.shuffle(ping_rows)
    for file_index in range(3):
        source("pings", ping_rows[file_index::3]).coalesce(1).write.mode(
            "append"
        ).parquet(f"{tmp_path}/landing")
    job = view(str(tmp_path))
    stream_df = read_file_stream(
        spark, f"{tmp_path}/landing", SCHEMAS["pings"], files_per_batch=1
    )

    def apply_then_crash(batch_df, batch_id):
        job.apply(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("lost before saving progress")

    with pytest.raises(Exception, match="lost before saving progress"):
        start(
            job.aggregate(stream_df), apply_then_crash, job.folder, None
        ).awaitTermination()
    job.start(stream_df).awaitTermination()
    assert rows(job.read(spark)) == rows(batch_twin(source("pings", ping_rows)))


def test_late_arriving_earlier_ping_reassigns_lead_and_removes_empty_group(tmp_path):
    job = views.hourly_leads(str(tmp_path))
    before_df = ingest_batch(
        job,
        source(
            "pings",
            [make_ping(TODAY, "11:00", lead_id="a", affiliate_id=2, status_code=1)],
        ),
    )
    after_df = ingest_batch(
        job,
        source(
            "pings", [make_ping(TODAY, "09:00", lead_id="a", affiliate_id=1, ping_id=2)]
        ),
    )
    assert (rows(before_df), rows(after_df)) == (
        [(TODAY, 11, 2, 1, 1)],
        [(TODAY, 9, 1, 1, 1)],
    )


def test_event_log_deduplicates_by_earliest_load_time_regardless_of_arrival_order(
    tmp_path,
):
    def make_events_df(*events):
        return source(
            "stage_events",
            [
                {"event_id": event_id, "loaded_utc": at(load_time), "stage_code": stage}
                for event_id, load_time, stage in events
            ],
        )

    job = EventLog(str(tmp_path), EXAMPLE_SETTINGS.zone)
    ingest_batch(
        job,
        make_events_df(
            (1, "2026-10-02", 1),
            (2, "2026-10-02", 99),
            (2, "2026-10-02", 99),
            (3, "2026-10-02", None),
        ),
    )
    second_batch_df = make_events_df(
        (1, "2027-10-02", 5), (2, "2026-10-01", 2), (4, "2020-01-01", 4)
    )
    ingest_batch(job, second_batch_df)
    assert rows(ingest_batch(job, second_batch_df), "event_id", "stage_code") == [
        (1, 1),
        (2, 2),
        (3, None),
        (4, 4),
    ]


def test_live_snapshot_overwrites_live_snapshot_but_not_completed_day(tmp_path):
    job = views.live_hours(str(tmp_path))
    columns = ("local_hour", "reading", "is_complete", "as_of")
    ingest_batch(job, reading(1, [8, 9]))
    assert rows(ingest_batch(job, reading(2, [10])), *columns) == [
        (10, "r2", False, f"{YESTERDAY}T10:30")
    ]
    ingest_batch(job, reading(3, [23], is_complete=True))
    assert rows(ingest_batch(job, reading(4, [11])), *columns) == [
        (23, "r3", True, f"{YESTERDAY}T23:30")
    ]


def test_snapshot_is_visible_only_after_all_rows_arrive(tmp_path):
    job = views.live_hours(str(tmp_path))
    partial_df = reading(1, [8]).unionByName(reading(2, [9], size=3))
    assert rows(ingest_batch(job, partial_df), "local_hour", "pings") == [(8, 1)]
    assert rows(
        ingest_batch(job, reading(2, [9, 99], size=3)), "local_hour", "pings"
    ) == [(9, 2)]


def test_late_arriving_older_revenue_snapshot_is_ignored(tmp_path):
    def make_live_fetch(fetch_id, time, revenue, **columns):
        items = [
            {"AffiliateName": "Real(1)", "TotalRevenue": revenue},
            {"AffiliateName": "Test(13)", "TotalRevenue": 500},
        ]
        return make_fetch(
            "affiliates",
            TODAY,
            {"Items": items if revenue else None},
            fetch_id=fetch_id,
            purpose="live",
            fetched_utc=at(f"2026-10-14 {time}"),
            **columns,
        )

    job = views.live_money(str(tmp_path), [13])
    ingest_batch(
        job,
        source(
            "report_fetches",
            [
                make_live_fetch(2, "03:00", 30),
                make_live_fetch(3, "01:00", 7, shard_id=2),
            ],
        ),
    )
    ingest_batch(job, source("report_fetches", [make_fetch("tiers", TODAY, {})]))
    result_df = ingest_batch(
        job,
        source(
            "report_fetches",
            [
                make_live_fetch(4, "02:00", 20),
                make_live_fetch(5, "02:00", 0, shard_id=2),
                make_live_fetch(6, "03:30", 99, http_status=500),
            ],
        ),
    )
    assert rows(result_df, "revenue", "collected_utc", "shards") == [
        (30, at("2026-10-14 03:00"), 2)
    ]


@pytest.mark.parametrize("table", ["pings", "stage_events"])
def test_file_listing_size_stays_constant_across_micro_batches(
    spark, tmp_path, monkeypatch, table
):
    num_batches = 8
    listing_sizes = []
    original_find = Folder.find

    def spy_find(folder, pattern):
        matches = original_find(folder, pattern)
        listing_sizes.append(len(matches))
        return matches

    monkeypatch.setattr(Folder, "find", spy_find)
    for i in range(num_batches):
        row = make_ping(TODAY, f"{i:02d}:00") if table == "pings" else {"event_id": i}
        source(table, [row]).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/landing"
        )
    job = (
        views.hourly_sales(str(tmp_path))
        if table == "pings"
        else EventLog(str(tmp_path), EXAMPLE_SETTINGS.zone)
    )
    job.start(
        read_file_stream(
            spark, f"{tmp_path}/landing", SCHEMAS[table], files_per_batch=1
        )
    ).awaitTermination()
    assert listing_sizes == [1] * num_batches
    if table == "stage_events":
        job.compact(spark)
    result_df = job.read(spark)
    assert (
        result_df.count(),
        len({file.rpartition("/")[0] for file in result_df.inputFiles()}),
    ) == (num_batches, 1)
