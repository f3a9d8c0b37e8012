"""Tests for ledger status, the ping index, and corruption detection and repair, using hand-computed results."""

import json
import shutil
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from leadlens.jobs.audit import _source_measure_specs, build_file_inventory
from leadlens.jobs.collection import collect_missing_days, collect_quality_by_tier
from leadlens.jobs.ledger import KINDS
from leadlens.jobs.store import ReportStore
from leadlens.plans import collection
from leadlens.sources.published import PublishedTable
from tests.support import (
    EXAMPLE_SETTINGS,
    YESTERDAY,
    days_ago,
    at,
    column,
    make_fetch,
    make_df,
    make_ping,
    rows,
    source,
    write_sources,
)

TIER_REPORT = {"Items": [{"LenderTierId": 1, "TotalProcessed": 5, "TotalSent": 5}]}
AFFILIATE_REPORT = {"Items": [{"AffiliateName": "Partner(1)", "TotalReceived": 5}]}


@pytest.fixture
def store(spark, tmp_path):
    return ReportStore(spark, f"{tmp_path}/store")


def document(folder):
    (part_file,) = Path(folder).glob("part-*")
    return json.loads(part_file.read_text())


def get_input_files(df):
    return [Path(urlparse(file).path) for file in sorted(df.inputFiles())]


def corrupt_file(file, content=b"not parquet"):
    """Overwrite a file to simulate corruption. Also delete its checksum, since many file systems don't store one."""
    file.write_bytes(content)
    file.with_name(f".{file.name}.crc").unlink(missing_ok=True)


def test_ledger_keeps_single_file_with_one_entry_per_day_across_runs(store):
    for run in range(12):
        store.ledger.record(
            "quality", [days_ago(run), days_ago(run + 1)], [days_ago(run)], "no input"
        )
        assert len(store.ledger.read().inputFiles()) == 1
    assert column(store.ledger.read(), "status") == ["failed"] + ["ok"] * 12


def test_migrates_legacy_append_only_ledger(spark, store):
    history = [
        (1, "tiers", days_ago(1), "failed", "no good fetch"),
        (2, "tiers", days_ago(1), "ok", None),
    ]
    schema = (
        "entry_no bigint, kind string, business_date date, status string, detail string"
    )
    PublishedTable(spark, f"{store.folder}/ledger").append(make_df(schema, history))
    store.at(EXAMPLE_SETTINGS.now_utc).ledger.record("tiers", [days_ago(2)])
    assert rows(store.ledger.read(), "ran_utc", "status", "outdated") == [
        (None, "ok", 0),
        (EXAMPLE_SETTINGS.now_utc, "ok", 0),
    ]


def test_tier_breakdown_stays_ok_but_is_marked_outdated_after_upstream_update(store):
    store.ledger.record("quality_by_tier", [days_ago(1), days_ago(2)])
    store.ledger.record(
        "quality", [days_ago(1), days_ago(2)], [days_ago(1)], "no input"
    )
    missing_dfs = [
        store.ledger.missing(EXAMPLE_SETTINGS.last_days(2), ["quality_by_tier"], flag)
        for flag in (False, True)
    ]
    assert [column(df, "business_date") for df in missing_dfs] == [[], [days_ago(1)]]


def test_latest_fresh_reports_never_falls_back_to_stale_report(spark, tmp_path):
    def make_report(shard_id, time, revenue, **columns):
        return make_fetch(
            "tiers",
            days_ago(9),
            {"TotalRevenue": revenue},
            shard_id=shard_id,
            fetched_utc=at(time),
            **columns,
        )

    fetches = [
        make_report(1, "2026-10-12 15:59:59", 1),
        make_report(2, "2026-10-12 16:00", 2),
        make_report(3, "2027-01-01", None),
    ]
    fetches += [
        make_report(2, "2026-10-12 16:00", 4),
        make_report(2, "2026-10-13", 5, http_status=502),
    ]
    fresh_df = collection.latest_fresh_reports(
        spark, write_sources(tmp_path, report_fetches=fetches)
    )
    assert rows(fresh_df, "shard_id", "fetch_id", "revenue") == [
        (1, None, None),
        (2, 4, 4),
        (3, 3, 0),
    ]


def blank_file_preserving_metadata(file, scratch_dir):
    """Zero-fill a file while preserving its size and modification time, so only jobs that open it fail."""
    backup = shutil.copy2(file, scratch_dir / "as_listed")
    corrupt_file(file, bytes(file.stat().st_size))
    shutil.copystat(backup, file)


def test_missing_or_corrupt_files_affect_only_their_own_partition(spark, store):
    table = store.table("quality")
    date_col = F.date_sub(F.lit(YESTERDAY), (F.col("id") % 5).cast("int"))
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 500)
    try:
        table.replace(
            spark.range(5000).select(
                date_col.alias("business_date"), F.sha1(F.hex("id")).alias("band")
            )
        )
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    dropped_partition_file, deleted_file, non_parquet_file, corrupt_page_file = (
        get_input_files(table.read(business_date=[days_ago(offset)]))[0]
        for offset in (1, 2, 3, 4)
    )
    shutil.rmtree(dropped_partition_file.parent)
    deleted_file.unlink()
    corrupt_file(non_parquet_file)
    corrupt_file(
        corrupt_page_file, b"PAR1" + b"\xff" * 60 + corrupt_page_file.read_bytes()[64:]
    )
    inventory = rows(
        build_file_inventory(store, EXAMPLE_SETTINGS.last_days(9)),
        "business_date",
        "files",
        "files_lost",
        "rows",
    )
    assert inventory == [
        (days_ago(5), 2, 0, 1000),
        *[(days_ago(offset), 2, 1, 500) for offset in (4, 3, 2)],
        (days_ago(1), 2, 2, 0),
    ]


def test_audit_sums_preaggregated_counts_and_timestamped_sales_instead_of_raw_pings():
    ping_rows = [
        *[make_ping(YESTERDAY, status_code=2, cost=9)] * 50,
        make_ping(YESTERDAY, status_code=1, cost=5),
        make_ping(YESTERDAY, "unknown", status_code=1, cost=7),
    ]
    measure_specs = _source_measure_specs({"pings": source("pings", ping_rows)})
    for name, expected in {
        "lender_results": [(2, 2), (50, None)],
        "hourly": [(1, 5)],
    }.items():
        read_source, measures = measure_specs[name]
        assert rows(read_source([YESTERDAY]).select(*measures.values())) == expected
