import uuid

from datetime import timedelta

import pytest

from leadlens.jobs.staging import StagingArea, TableLoadSpec, parse_plan
from leadlens.plans.extract import load_freshness
from leadlens.sources.catalog import DatabaseTables
from leadlens.sources.guard import ColumnGuard, PrivacyError
from tests.support import EXAMPLE_SETTINGS, column, make_df, only, rows

NOW = EXAMPLE_SETTINGS.now_utc


def ids(*values):
    return make_df("id bigint", [(value,) for value in values])


@pytest.fixture
def staging(spark, tmp_path):
    return StagingArea(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("name", "guard_class"),
    [
        ("AccountNumber", "blocked"),
        ("date of_Birth", "blocked"),
        ("AnyProviderClientSecret", "blocked"),
        ("gclid", "restricted"),
        ("PostCode", "open"),
        ("email_opt_in", "open"),
    ],
)
def test_guard_matches_full_names_ignoring_case_and_separators(name, guard_class):
    assert ColumnGuard().classify(name) == guard_class


def test_approval_allows_restricted_columns_but_not_blocked_columns():
    TableLoadSpec("t", ["id", "IpAddress"], approved=["ip_address"])
    with pytest.raises(PrivacyError, match="IpAddress"):
        TableLoadSpec("t", ["id", "IpAddress"])
    with pytest.raises(PrivacyError, match="Email"):
        TableLoadSpec("t", ["id", "Email"], approved=["Email"])


def test_custom_blocklist_extends_default_blocklist():
    guard = ColumnGuard(approved=["gclid"], also_blocked=["Nick Name", "gclid"])
    assert guard.select(
        make_df("id int, nickname string, gclid string, email string", [])
    ).columns == ["id"]


@pytest.mark.parametrize(
    "table",
    [
        'source = "t"\ncolumns = []',
        'source = "t"\ncolumns = ["id", "ID"]',
        'source = "t"\ncolumns = ["id"]\nmark_column = "other"',
        'source = "t"\ncolumns = ["id", "loaded_utc"]',
        'source = "t"\ncolumns = ["id"]\nunblock = ["email"]',
        'source = "t"',
    ],
)
def test_parse_plan_rejects_invalid_table_specs(table):
    with pytest.raises(ValueError):
        parse_plan(f"[[table]]\n{table}")


def test_incremental_load_appends_only_rows_above_watermark(staging):
    assert staging.load_incremental("t", ids(1, 2, 3, 3), "id", NOW) == (4, 3)
    assert staging.load_incremental("t", ids(1, 2, 3, 3, 4, 5), "id", NOW) == (2, 5)
    assert staging.load_incremental("t", ids(1, 5), "id", NOW) == (0, 5)
    assert column(staging["t"], "id") == [1, 2, 3, 3, 4, 5]
    freshness = only(staging.freshness(NOW + timedelta(minutes=90)))
    assert (freshness.mark, freshness.rows_loaded, freshness.minutes_since_load) == (
        5,
        6,
        90,
    )


def test_crash_before_watermark_commit_does_not_lose_or_duplicate_rows(spark, staging):
    staging.load_incremental("t", ids(1), "id", NOW)
    staging.append_new("t", ids(1, 2, 3), "id", NOW)
    restarted = StagingArea(spark, staging.folder)
    assert restarted.mark("t") == 1
    restarted.load_incremental("t", ids(1, 2, 3, 4), "id", NOW)
    assert (restarted.mark("t"), column(restarted["t"], "id")) == (4, [1, 2, 3, 4])


def test_failed_write_does_not_advance_watermark(staging):
    staging.load_incremental("t", ids(1), "id", NOW)
    with pytest.raises(Exception, match="lost"):
        staging.load_incremental(
            "t", ids(2).selectExpr("id", "raise_error('lost')::int AS x"), "id", NOW
        )
    assert staging.mark("t") == 1


def test_watermark_cannot_decrease(staging):
    staging.store_mark("t", 5, 5, NOW)
    with pytest.raises(ValueError, match="back"):
        staging.store_mark("t", 4, 0, NOW)


def test_empty_source_clears_snapshot_and_preserves_schema(staging):
    staging.load_snapshot("t", ids(1, 2), NOW)
    assert rows(staging["t"]) == [(1, NOW), (2, NOW)]
    staging.load_snapshot("t", ids(), NOW)
    assert (staging["t"].columns, staging["t"].count()) == (["id", "loaded_utc"], 0)


def test_table_failure_is_recorded_and_does_not_block_other_tables(staging):
    plan = [
        TableLoadSpec("gone", ["id"]),
        TableLoadSpec("changed", ["other"]),
        TableLoadSpec("fine", ["id"]),
    ]
    read_table = {"changed": ids(1), "fine": ids(1, 2)}.__getitem__
    results_df = staging.run(plan, read_table, NOW)
    assert rows(results_df, "target", "status", "rows_copied") == [
        ("changed", "failed", None),
        ("fine", "ok", 2),
        ("gone", "failed", None),
    ]
    assert "KeyError: 'gone'" in column(results_df, "error")
    assert rows(
        staging.run(plan, read_table, NOW, only=["fine"]), "run_no", "target"
    ) == [(2, "fine")]
    assert staging.history().count() == 4


def test_rejects_unknown_and_duplicate_targets(staging):
    with pytest.raises(ValueError, match="not in the plan"):
        staging.run([TableLoadSpec("a", ["id"])], ids, NOW, only=["b"])
    with pytest.raises(ValueError, match="more than once"):
        staging.run(
            [TableLoadSpec("a", ["id"]), TableLoadSpec("b", ["id"], staged_as="a")],
            ids,
            NOW,
        )


def test_jdbc_read_is_partitioned_by_key_range(spark, staging, tmp_path):
    # Use an embedded, in-memory Derby database. The email addresses are synthetic.
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    spark.range(1, 101, numPartitions=1).selectExpr(
        "id AS ID", "concat(id, '@mail.invalid') AS EMAIL"
    ).write.jdbc(url, "EVENTS")
    database = DatabaseTables(spark, url, {"EVENTS": "ID"}, connections=4)
    assert (
        database.as_stored("EVENTS")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        == 4
    )
    result = only(
        staging.run([TableLoadSpec("EVENTS", ["ID"], "ID")], database.as_stored, NOW)
    )
    assert (result.error, result.rows_staged, result.columns_staged, result.mark) == (
        None,
        100,
        1,
        100,
    )


def test_jdbc_read_partitions_by_guid_without_dropping_malformed_keys(spark, tmp_path):
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    keys = [str(uuid.uuid5(uuid.NAMESPACE_OID, str(i))) for i in range(80)] + [
        "",
        "not a guid",
        "ABC",
    ]
    writer = make_df("ID string", [(key,) for key in keys]).write
    writer.option("createTableColumnTypes", "ID VARCHAR(36)").jdbc(url, "LEADS")
    leads_df = DatabaseTables(spark, url, {"LEADS": "ID"}, connections=4).as_stored(
        "LEADS"
    )
    assert leads_df.selectExpr("spark_partition_id()").distinct().count() == 4
    assert column(leads_df, "ID") == sorted(keys)


def test_freshness_reports_age_without_triggering_a_load(spark, staging):
    staging.load_incremental("t", ids(1, 2), "id", EXAMPLE_SETTINGS.days_ago(2))
    assert rows(load_freshness(spark, staging.folder)) == [
        ("t", 2, 2, EXAMPLE_SETTINGS.days_ago(2), 2 * 24 * 60)
    ]
