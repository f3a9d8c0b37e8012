import csv
import json
import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from leadlens.session import run_concurrently
from leadlens.sources.catalog import read_generations
from leadlens.sources.exports import export, export_document
from leadlens.sources.published import PublishedTable
from tests.support import days_ago, column, make_df, rows

SCHEMA = "day date, id int, label string"


@pytest.fixture
def table(spark, tmp_path):
    table = PublishedTable(spark, f"{tmp_path}/table", ["day"])
    table.replace(
        make_df(SCHEMA, [(days_ago(1), 1, "a"), (days_ago(2), 2, "b"), (None, 3, "c")])
    )
    return table


def test_round_trip_preserves_columns_and_null_partitions(table):
    assert rows(table.read()) == [
        (None, 3, "c"),
        (days_ago(2), 2, "b"),
        (days_ago(1), 1, "a"),
    ]


def test_filtered_read_prunes_partitions(table, tmp_path, capsys):
    for part_file in tmp_path.glob(f"table/*/day={days_ago(2)}/*.parquet"):
        # Deliberately corrupt this partition so that reading it would fail.
        part_file.write_bytes(b"not parquet")
    filtered_df = table.read(day=iter([days_ago(1), None]))
    filtered_df.explain("formatted")
    assert "PartitionFilters" in capsys.readouterr().out
    assert column(filtered_df, "id") == [1, 3]
    assert table.read(day=[]).collect() == table.read(day=[days_ago(9)]).collect() == []


def test_filtered_read_lists_only_selected_partitions(table, tmp_path):
    (partition_dir,) = tmp_path.glob(f"table/*/day={days_ago(2)}")
    shutil.rmtree(partition_dir)
    (input_file,) = table.read(day=[days_ago(1)]).inputFiles()
    assert f"day={days_ago(1)}" in input_file and column(
        table.read(day=[days_ago(1)]), "id"
    ) == [1]


def test_replace_overwrites_only_selected_partition(table):
    table.replace(
        make_df(SCHEMA, [(days_ago(1), 4, "d"), (days_ago(2), 5, "out of scope")]),
        day=[days_ago(1)],
    )
    assert column(table.read(), "id") == [2, 3, 4]


def test_replace_days_overwrites_incoming_partitions_including_null(table):
    table.replace_days(make_df(SCHEMA, [(days_ago(1), 4, "d"), (None, 5, "e")]))
    assert column(table.read(), "id") == [2, 4, 5]


def test_replace_with_empty_input_clears_partition(table):
    table.replace(make_df(SCHEMA, []), day=[days_ago(1)])
    assert column(table.read(), "id") == [2, 3]


def test_replace_with_empty_partition_list_is_noop(table):
    table.replace(make_df(SCHEMA, [(days_ago(1), 4, "d")]), day=[])
    assert column(table.read(), "id") == [1, 2, 3]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(100, numPartitions=4).select(
        F.lit(days_ago(1)).alias("day"),
        F.col("id").cast("int"),
        F.when(F.col("id") == 99, F.raise_error("lost")).otherwise("x").alias("label"),
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert column(table.read(), "id") == [1, 2, 3]


def test_reader_snapshot_is_isolated_from_later_writes(table):
    snapshot_df = table.read()
    table.clear()
    assert (snapshot_df.count(), table.read().count()) == (3, 0)
    assert table.read().dtypes == snapshot_df.dtypes
    assert len(table.unused_folders()) == 3


def test_version_returns_latest_after_each_commit(table):
    for version in range(2, 20):
        table.clear(day=[days_ago(9)])
        assert table.version() == version


def test_upsert_can_target_null_partition(table):
    table.upsert(
        make_df(SCHEMA, [(None, 3, "changed"), (days_ago(2), 2, "out of scope")]),
        ["day", "id"],
        day=[None, days_ago(1)],
    )
    assert column(table.read(), "label") == ["a", "b", "changed"]


def test_insert_missing_only_inserts_and_upsert_also_updates(table):
    table.insert_missing(
        make_df(SCHEMA, [(days_ago(1), 1, "changed"), (days_ago(1), 4, "d")]), ["id"]
    )
    assert column(table.read(), "label") == ["a", "b", "c", "d"]
    table.upsert(
        make_df(SCHEMA, [(days_ago(1), 1, "e"), (days_ago(1), 5, "f")]),
        ["id"],
        day=[days_ago(1)],
    )
    assert column(table.read(), "label") == ["b", "c", "d", "e", "f"]


def test_concurrent_writes_in_one_spark_application_lose_no_updates(spark, table):
    run_concurrently(
        spark,
        [
            lambda offset=offset: table.replace(
                make_df(SCHEMA, [(days_ago(offset), offset, "x")]),
                day=[days_ago(offset)],
            )
            for offset in range(4, 10)
        ],
    )
    assert column(table.read(), "id") == list(range(1, 10))


def test_reading_missing_table_raises_unless_schema_is_given(spark, tmp_path):
    missing_table = PublishedTable(spark, f"{tmp_path}/missing")
    assert missing_table.read("id int").collect() == []
    with pytest.raises(FileNotFoundError):
        missing_table.read()


def lines(output_dir):
    return [
        line
        for part_file in sorted(output_dir.glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


def test_json_export_writes_iso_dates_plain_numbers_and_explicit_nulls(tmp_path):
    export(
        make_df(
            "day date, money decimal(20,6), note string",
            [(date(2026, 1, 2), 12.5, None)],
        ),
        f"{tmp_path}/out",
    )
    assert lines(tmp_path / "out") == ['{"day":"2026-01-02","money":12.5,"note":null}']


def test_csv_export_writes_header_when_empty_and_uses_standard_quoting(tmp_path):
    export(make_df("a int, b string", []), f"{tmp_path}/empty", "csv")
    export(
        make_df("a int, b string", [(1, ' say "hi", then ')]).coalesce(1),
        f"{tmp_path}/full",
        "csv",
    )
    assert lines(tmp_path / "empty") == ["a,b"]
    assert list(csv.reader(lines(tmp_path / "full"))) == [
        ["a", "b"],
        ["1", ' say "hi", then '],
    ]


def test_export_raises_if_path_exists(tmp_path):
    with pytest.raises(Exception, match="already exists"):
        export(make_df("a int", [(1,)]), str(tmp_path))


def test_export_document_writes_sections_as_one_json_object(spark, tmp_path):
    export_document(
        spark,
        {"some": make_df("a int", [(2,), (1,)]), "none": make_df("b int", [])},
        f"{tmp_path}/doc",
    )
    assert [json.loads(line) for line in lines(tmp_path / "doc")] == [
        {"some": [{"a": 1}, {"a": 2}], "none": []}
    ]


def test_read_generations_unions_by_column_name(spark, tmp_path):
    make_df("id int, message string", [(1, "m")]).write.parquet(f"{tmp_path}/old")
    make_df("code int, id int", [(7, 2)]).write.parquet(f"{tmp_path}/new")
    combined_df = read_generations(
        spark, {"old": f"{tmp_path}/old", "new": f"{tmp_path}/new"}
    )
    assert rows(combined_df, "id", "generation", "message", "code") == [
        (1, "old", "m", None),
        (2, "new", None, 7),
    ]
