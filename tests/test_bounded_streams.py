"""Long stream replays that check state size and write volume stay bounded without losing late rows."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from leadlens.operators import pings
from leadlens.sources.published import PublishedTable
from leadlens.sources.schemas import SCHEMAS
from leadlens.streaming import views
from leadlens.streaming.events import EventLog
from leadlens.streaming.runner import OPEN_DAYS, read_file_stream
from tests.support import (
    EXAMPLE_SETTINGS,
    TODAY,
    YESTERDAY,
    days_ago,
    at,
    column,
    make_fetch,
    write_landing_file,
    make_ping,
    rows,
    source,
)

MIDNIGHT = at("2026-10-14")


@pytest.fixture(scope="module")
def session(spark):
    """Use only two shuffle partitions, since each needs its own state store and the test batches are tiny."""
    stream_session = spark.newSession()
    stream_session.conf.set("spark.sql.shuffle.partitions", 2)
    return stream_session


def run_micro_batches(session, job, schema, batches):
    """Run each list of rows as a micro-batch and return the state store row count after each batch."""
    for batch in batches:
        write_landing_file(Path(job.folder) / "landing", schema, batch)
    query = job.start(
        read_file_stream(session, f"{job.folder}/landing", schema, files_per_batch=1)
    )
    query.awaitTermination()
    return [
        sum(state.numRowsTotal for state in progress.stateOperators)
        for progress in query.recentProgress
    ]


def count_rows_per_write(table):
    write_dirs = sorted(
        Path(table.path).glob("write=*"),
        key=lambda write_dir: write_dir.stat().st_mtime_ns,
    )
    return [
        sum(
            pq.read_metadata(part_file).num_rows
            for part_file in write_dir.rglob("part-*")
        )
        for write_dir in write_dirs
    ]


def make_daily_pings(day):
    return [
        make_ping(
            day,
            f"{10 + lead}:00",
            ping_id=lead,
            lead_id=str(lead),
            affiliate_id=1,
            status_code=lead % 2,
            cost=2,
        )
        for lead in range(4)
    ]


def test_lead_state_and_writes_stay_bounded_over_sixty_days_and_expired_leads_still_update(
    session, tmp_path
):
    job = views.hourly_leads(str(tmp_path))
    daily_pings = [make_daily_pings(days_ago(offset)) for offset in range(60, 0, -1)]
    batches = [sum(daily_pings[start : start + 4], []) for start in range(0, 60, 4)]
    state_sizes = run_micro_batches(session, job, SCHEMAS["pings"], batches)
    assert (
        set(state_sizes[2:-1]) == {4 * (OPEN_DAYS + 4)}
        and state_sizes[-1] == 4 * OPEN_DAYS
    )
    assert (
        count_rows_per_write(job.groups(session))
        == count_rows_per_write(job.figures(session))
        == [16] * 15
    )

    late_pings = [
        make_ping(days_ago(50), "03:00", ping_id=9, lead_id="1", affiliate_id=7)
    ]
    assert run_micro_batches(session, job, SCHEMAS["pings"], [late_pings]) == [
        4 * OPEN_DAYS
    ]
    assert count_rows_per_write(job.groups(session))[15:] == [1]
    stored_rows = rows(job.read(session))
    assert (days_ago(50), 3, 7, 1, 1) in stored_rows and stored_rows == rows(
        pings.hourly_leads(source("pings", sum(daily_pings, late_pings)))
    )


def test_in_order_pings_write_only_changed_leads_without_reading_stored_leads(
    session, tmp_path
):
    job = views.hourly_leads(str(tmp_path))
    first_batch = make_daily_pings(TODAY)
    run_micro_batches(session, job, SCHEMAS["pings"], [first_batch])
    for part_file in Path(job.groups(session).path).rglob("part-*"):
        # Deliberately corrupt the file so that any lookup of a stored lead fails.
        part_file.write_bytes(b"not parquet")
    second_batch = [
        make_ping(TODAY, "20:00", ping_id=9, lead_id=lead_id, status_code=1)
        for lead_id in ("0", "1", "new")
    ]
    run_micro_batches(session, job, SCHEMAS["pings"], [second_batch])
    assert rows(job.read(session)) == rows(
        pings.hourly_leads(source("pings", first_batch + second_batch))
    )
    latest_batch_id = max(map(int, job.groups(session).partition_values("batch_id")))
    assert job.groups(session).read(batch_id=[latest_batch_id]).count() == 2


def test_sales_windows_expire_and_late_pings_merge_into_stored_aggregates(
    session, tmp_path
):
    job = views.hourly_sales(str(tmp_path))
    daily_pings = [make_daily_pings(days_ago(offset)) for offset in range(9, 0, -1)]
    late_batches = [
        daily_pings[0] + daily_pings[-OPEN_DAYS - 1] + daily_pings[-OPEN_DAYS],
        [make_ping(days_ago(400), ping_id=1)] + daily_pings[0],
    ]
    state_sizes = run_micro_batches(
        session, job, SCHEMAS["pings"], daily_pings + late_batches
    )
    assert max(state_sizes) == 4 * (OPEN_DAYS + 1) and state_sizes[-1] == 4 * OPEN_DAYS
    assert rows(job.read(session)) == rows(
        pings.hourly_sales(source("pings", sum(daily_pings + late_batches, [])))
    )


@pytest.mark.parametrize("name", ["hourly_sales", "hourly_leads", "day_marks"])
def test_crash_after_any_publish_does_not_duplicate_late_rows(
    session, tmp_path, monkeypatch, name
):
    rng = random.Random(11)

    def make_random_pings(*days):
        options = {
            "lead_id": [None, *"abcde"],
            "affiliate_id": [None, 1],
            "status_code": [0, 1, 2, 2, 4],
            "cost": [3],
        }
        samples = [
            {key: rng.choice(values) for key, values in options.items()}
            for _ in range(12 * len(days))
        ]
        return [
            make_ping(
                rng.choice(days), f"{rng.randrange(25):02d}:00", ping_id=1, **columns
            )
            for columns in samples
        ]

    future_date = TODAY + timedelta(days=9000)
    batches = [
        make_random_pings(days_ago(9), days_ago(5)),
        make_random_pings(days_ago(9), days_ago(5)),
        make_random_pings(days_ago(9), days_ago(5), future_date),
    ]
    batches += [
        make_random_pings(days_ago(9), days_ago(5)),
        make_random_pings(days_ago(5), TODAY),
    ]
    job = getattr(views, name)(str(tmp_path))
    crash_points = set()
    original_publish = PublishedTable._publish

    def publish_then_crash_once(table, added, dropping, **changes):
        original_publish(table, added, dropping, **changes)
        crash_point = (
            table.path,
            tuple(dropping),
            len(list((tmp_path / "progress/offsets").glob("[0-9]*"))),
        )
        if crash_point not in crash_points and crash_point[-1] > 2:
            crash_points.add(crash_point)
            raise RuntimeError("lost before saving progress")

    monkeypatch.setattr(PublishedTable, "_publish", publish_then_crash_once)
    pending_batches, restarts = batches, 0
    while True:
        try:
            run_micro_batches(session, job, SCHEMAS["pings"], pending_batches)
            break
        except Exception as error:
            pending_batches, restarts = [], restarts + 1
            assert "lost before saving progress" in str(error)
    assert restarts == len(crash_points) >= 3
    assert rows(job.read(session)) == rows(
        getattr(pings, name)(source("pings", sum(batches, [])))
    )


def test_leads_for_expired_day_are_compacted_into_one_folder(session, tmp_path):
    job = views.hourly_leads(str(tmp_path))
    update_batches = [
        [make_ping(days_ago(9), f"0{hour}:00", lead_id="a")] for hour in (8, 7)
    ]
    run_micro_batches(
        session, job, SCHEMAS["pings"], [*update_batches, make_daily_pings(TODAY)]
    )
    compacted_df = job.groups(session).read(business_date=[days_ago(9)])
    assert len(compacted_df.inputFiles()) == 1 and column(
        compacted_df, "first.created_local"
    ) == [f"{days_ago(9)}T07:00"]


def test_leads_are_still_compacted_after_far_future_ping(
    session, tmp_path, monkeypatch
):
    def count_folders():
        return len(
            job.groups(session).published_files(
                "business_date", business_date=[YESTERDAY]
            )
        )

    monkeypatch.setattr("leadlens.streaming.leads.MAX_LATE_FOLDERS", 2)
    job = views.hourly_leads(str(tmp_path))
    future_batch = [make_ping(TODAY + timedelta(days=9000), "09:00", lead_id="a")]
    update_batches = [
        [make_ping(YESTERDAY, f"0{hour}:00", lead_id="a", status_code=int(hour == 7))]
        for hour in (8, 7, 6, 5)
    ]
    run_micro_batches(session, job, SCHEMAS["pings"], [future_batch, *update_batches])
    assert count_folders() == 2
    run_micro_batches(session, job, SCHEMAS["pings"], [make_daily_pings(TODAY)])
    assert count_folders() == 1
    assert rows(job.read(session)) == rows(
        pings.hourly_leads(
            source("pings", sum(update_batches, future_batch + make_daily_pings(TODAY)))
        )
    )


def test_live_hours_stores_only_latest_reading_and_keeps_no_state(session, tmp_path):
    def make_reading(reading_no):
        metadata = {
            "reading": f"r{reading_no}",
            "reading_no": reading_no,
            "is_complete": False,
            "reading_rows": 2,
        }
        return [make_ping(YESTERDAY, f"{reading_no // 6:02d}:00", **metadata)] * 2

    job = views.live_hours(str(tmp_path))
    input_rows = [row for reading_no in range(144) for row in make_reading(reading_no)]
    batches = [input_rows[:101], input_rows[201:], input_rows[101:201]]
    assert set(run_micro_batches(session, job, views.READINGS_SCHEMA, batches)) == {0}
    assert (
        column(job.groups(session).read(), "reading")
        == column(job.read(session), "reading")
        == ["r143"]
    )


def test_live_money_keeps_one_state_row_per_open_day_and_expired_days_accept_newer_readings(
    session, tmp_path
):
    def make_reading(day, reading_no):
        report = {"Items": [{"TotalRevenue": reading_no}]}
        fetched_utc = MIDNIGHT + timedelta(minutes=10 * reading_no)
        return make_fetch(
            "affiliates",
            day,
            report,
            fetch_id=reading_no,
            purpose="live",
            fetched_utc=fetched_utc,
        )

    job = views.live_money(str(tmp_path))
    schema = SCHEMAS["report_fetches"]
    today_readings = [make_reading(TODAY, reading_no) for reading_no in range(144)]
    assert (
        run_micro_batches(
            session,
            job,
            schema,
            [
                [make_reading(days_ago(8), 5), make_reading(days_ago(9), 5)],
                today_readings[:72],
                today_readings[72:],
            ],
        )[-1]
        == 1
    )
    assert run_micro_batches(
        session,
        job,
        schema,
        [[make_reading(days_ago(8), 4), make_reading(days_ago(9), 6)]],
    ) == [1]
    assert job.groups(session).read().count() == 3
    assert rows(job.read(session), "business_date", "revenue") == [
        (days_ago(9), 6),
        (days_ago(8), 5),
        (TODAY, 143),
    ]


def make_event_copy(event_id, hour):
    return {
        "event_id": event_id,
        "loaded_utc": MIDNIGHT + timedelta(hours=hour),
        "stage_code": hour,
    }


def test_event_writes_are_bounded_by_batch_size_with_random_ids(session, tmp_path):
    event_ids = [random.Random(seed).getrandbits(63) - 2**62 for seed in range(300)]
    job = EventLog(
        str(tmp_path), EXAMPLE_SETTINGS.zone, memory="1 millisecond", buckets=4
    )
    schema = SCHEMAS["stage_events"]
    batches = [
        [make_event_copy(event_id, 5) for event_id in event_ids[start : start + 50]]
        for start in range(0, 300, 50)
    ]
    duplicate_batches = [
        batches[0]
        + [make_event_copy(event_ids[1], 9), make_event_copy(event_ids[0], 4)],
        [make_event_copy(event_ids[0], 2)],
        [make_event_copy(event_ids[0], 3)],
    ]
    assert (
        max(run_micro_batches(session, job, schema, batches + duplicate_batches))
        <= 3 * 52
    )
    assert count_rows_per_write(job.table(session)) == [50] * 6 + [1, 1, 0]
    expected = sorted(
        (event_id, 2 if event_id == event_ids[0] else 5) for event_id in event_ids
    )
    assert rows(job.read(session), "event_id", "stage_code") == expected
    job.compact(session)
    assert rows(job.table(session).read(), "event_id", "stage_code") == expected


def test_state_deduplicates_redeliveries_and_compaction_rewrites_only_bucket_with_superseded_rows(
    session, tmp_path
):
    job = EventLog(
        str(tmp_path), EXAMPLE_SETTINGS.zone, compact_every=2, ids_per_run=10
    )
    first_batch = [make_event_copy(event_id, 5) for event_id in range(25)]
    run_micro_batches(
        session,
        job,
        SCHEMAS["stage_events"],
        [first_batch, first_batch, [make_event_copy(25, 5)], [make_event_copy(3, 1)]],
    )
    assert count_rows_per_write(job.table(session)) == [25, 25, 1, 1, 11]
    assert job.table(session).partition_values("bucket") == {"0", "1", "2"}
    assert rows(job.read(session), "event_id", "stage_code") == [
        (event_id, 1 if event_id == 3 else 5) for event_id in range(26)
    ]


def test_bucket_folder_count_and_write_amplification_grow_logarithmically(
    session, tmp_path
):
    job = EventLog(
        str(tmp_path),
        EXAMPLE_SETTINGS.zone,
        compact_every=1,
        buckets=2,
        ids_per_run=1,
        fan_in=2,
    )
    folder_counts = []
    for batch_id in range(4):
        job.apply(
            source(
                "stage_events",
                [make_event_copy(2 * batch_id + bucket, 5) for bucket in (0, 1)],
            ),
            batch_id,
        )
        folder_counts.append(
            len(job.table(session).published_files("bucket", bucket=[0]))
        )
    assert folder_counts == [1, 1, 2, 1]
    # Each of the eight events is appended, moved to its bucket and merged twice.
    assert sum(count_rows_per_write(job.table(session))) == 8 * 4

    job.apply(source("stage_events", [make_event_copy(0, 1), make_event_copy(1, 9)]), 4)
    assert rows(job.read(session), "event_id", "stage_code") == [
        (event_id, 5 if event_id else 1) for event_id in range(8)
    ]
    assert job.table(session).read().count() == 8


def test_compaction_interrupted_between_merges_resumes_without_data_loss(
    session, tmp_path, monkeypatch
):
    job = EventLog(str(tmp_path), EXAMPLE_SETTINGS.zone, buckets=1, fan_in=2)
    original_append = PublishedTable.append
    for event_id, level in enumerate([0, 0, 1]):
        partition_columns = {"bucket": F.lit(0).cast("bigint"), "level": F.lit(level)}
        job.table(session).append(
            source("stage_events", [make_event_copy(event_id, 5)]).withColumns(
                partition_columns
            )
        )

    def append_then_fail(table, df, **kwargs):
        original_append(table, df, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(PublishedTable, "append", append_then_fail)
        job.compact(session)
    assert job.table(session).partition_values("level") == {"1"} and column(
        job.read(session), "event_id"
    ) == [0, 1, 2]
    job.compact(session)
    assert job.table(session).partition_values("level") == {"2"} and column(
        job.read(session), "event_id"
    ) == [0, 1, 2]


def build_multilevel_log(session, folder):
    """Build a two-bucket event log with events 0-39 at level 2, 40-47 at level 1 and 48-51 at level 0."""
    job = EventLog(str(folder), EXAMPLE_SETTINGS.zone, buckets=2, ids_per_run=1)
    id_col = F.col("event_id")
    partition_columns = {
        "bucket": id_col % 2,
        "level": F.when(id_col < 40, 2).when(id_col < 48, 1).otherwise(0),
    }
    job.table(session).append(
        source(
            "stage_events", [make_event_copy(event_id, 5) for event_id in range(52)]
        ).withColumns(partition_columns)
    )
    return job


def test_correction_rewrites_only_level_containing_superseded_row(session, tmp_path):
    job = build_multilevel_log(session, tmp_path)
    job.apply(
        source(
            "stage_events",
            [make_event_copy(41, 1), make_event_copy(50, 1), make_event_copy(3, 9)],
        ),
        0,
    )
    job.compact(session)
    # After the initial load: two corrections are appended, level 1 is rewritten with its three remaining events,
    # and level 0 is rewritten with its one remaining event plus both corrections.
    assert count_rows_per_write(job.table(session)) == [52, 2, 3, 3]
    expected = [(event_id, 1 if event_id in (41, 50) else 5) for event_id in range(52)]
    assert rows(job.table(session).read(), "event_id", "stage_code") == expected


def test_readers_see_each_event_once_when_compaction_is_interrupted_at_any_step(
    session, tmp_path, monkeypatch
):
    job = build_multilevel_log(session, tmp_path)
    original_append = PublishedTable.append
    corrected_ids = (0, 41, 50)
    batch_df = source(
        "stage_events", [make_event_copy(event_id, 1) for event_id in corrected_ids]
    )
    expected = [
        (event_id, 1 if event_id in corrected_ids else 5) for event_id in range(52)
    ]

    def append_then_fail(table, df, **kwargs):
        original_append(table, df, **kwargs)
        raise RuntimeError("stopped")

    for superseded_count in (2, 1, 0):
        job.apply(batch_df, 0)
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped"
        ):
            patch.setattr(PublishedTable, "append", append_then_fail)
            job.compact(session)
        assert rows(job.read(session), "event_id", "stage_code") == expected
        assert job.table(session).read().count() == 52 + superseded_count
