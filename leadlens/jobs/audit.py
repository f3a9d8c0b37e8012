"""Read-only audit that reconciles a report store with its sources and ledger and checks its internal consistency."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.labels import is_sold
from leadlens.functions.numbers import (
    MONEY,
    sum_money,
    relative_difference,
    total,
    totals,
)
from leadlens.jobs.ledger import OK
from leadlens.jobs.status import status_sections
from leadlens.jobs.store import (
    DAILY_KINDS,
    KIND_TABLES,
    ReportStore,
    get_partition_scope,
)
from leadlens.operators.frames import explode_rows, full_outer_join, union_by_name
from leadlens.operators.pings import has_time_of_day
from leadlens.operators.reconciliation import (
    CROSS_CHECK_TOLERANCE,
    FEED_MEASURES,
    MAX_MISSING_DAYS,
    RESTATEMENT_TOLERANCE,
    Tolerance,
    worst_grade,
)
from leadlens.session import (
    checkpointed,
    run_concurrently,
    collect_distinct_dates,
    create_local_df,
    log_failure,
)
from leadlens.settings import DateRange
from leadlens.sources import reports
from leadlens.sources.catalog import SourceTables
from leadlens.sources.exports import export_document

# Returns a table's rows for the given dates, or None if the table has never been written.
Reader = Callable[[Sequence[date]], DataFrame | None]
# A reader and the named measure expressions to sum over its rows.
MeasureSpec = tuple[Reader, Mapping[str, Column]]

_DATE_KIND_KEY = ["business_date", "kind"]


def _compute_daily_sums(
    spark: SparkSession,
    reader: Reader,
    measures: Mapping[str, Column],
    dates: Sequence[date],
) -> DataFrame:
    """Sum each measure by date, using 0 for dates with no rows. On failure, bisect so only unreadable dates get null."""
    dates_df = create_local_df(spark, [(day,) for day in dates], "business_date date")
    zeros_df = dates_df.withColumns({name: F.lit(0).cast(MONEY) for name in measures})
    try:
        if (df := reader(dates)) is None:
            return zeros_df
        measures_df = df.select(
            "business_date",
            *[expr.cast(MONEY).alias(name) for name, expr in measures.items()],
        )
        grouped_by_date = (
            measures_df.where(F.col("business_date").isin(list(dates)))
            .unionByName(zeros_df)
            .groupBy("business_date")
        )
        return checkpointed(
            grouped_by_date.agg(*[sum_money(name).alias(name) for name in measures])
        )
    except Exception as error:
        if len(dates) == 1:
            log_failure(f"auditing {', '.join(measures)} of {dates[0]}", error)
            return dates_df.withColumns(
                {name: F.lit(None).cast(MONEY) for name in measures}
            )
    return union_by_name(
        _compute_daily_sums(spark, reader, measures, half)
        for half in (dates[: len(dates) // 2], dates[len(dates) // 2 :])
    )


def _compute_daily_measures(
    spark: SparkSession,
    side: str,
    readings: Mapping[str, MeasureSpec],
    period: DateRange,
) -> DataFrame:
    """Return one row per date, with a column such as `stored_tiers_sent` for each spec and measure."""

    def aggregate_spec(name: str) -> DataFrame:
        reader, measures = readings[name]
        return _compute_daily_sums(
            spark,
            reader,
            {f"{side}_{name}_{measure}": measures[measure] for measure in measures},
            period.dates(),
        )

    return full_outer_join(
        run_concurrently(spark, [partial(aggregate_spec, name) for name in readings]),
        ["business_date"],
    )


def _report_measures(kind: str) -> dict[str, Column]:
    return {name: F.col(name) for name in FEED_MEASURES[reports.FEED_BY_KIND[kind]]}


def _ping_measures() -> dict[str, Column]:
    return {"pings": F.col("pings"), "sold": F.when(is_sold(), F.col("pings"))}


def _stored_measure_specs(store: ReportStore) -> dict[str, MeasureSpec]:
    def read_stored(
        kind: str, table_name: str, dates: Sequence[date]
    ) -> DataFrame | None:
        return (
            store.table(table_name).read(**get_partition_scope(kind, table_name, dates))
            if store.table(table_name).version()
            else None
        )

    hourly_measures = {"sold": F.col("sold"), "value": F.col("sold_value")}
    return {
        kind: (partial(read_stored, kind, KIND_TABLES[kind][0]), _report_measures(kind))
        for kind in reports.REPORT_KINDS
    } | {
        "lender_results": (
            partial(read_stored, "lender_results", "pings_by_tier"),
            _ping_measures(),
        ),
        "hourly": (
            partial(read_stored, "lender_results", "hourly_sales"),
            hourly_measures,
        ),
    }


def _source_measure_specs(sources: SourceTables) -> dict[str, MeasureSpec]:
    def read_report_items(kind: str, dates: Sequence[date]) -> DataFrame:
        layout = (
            reports.TIER_REPORT if kind == "tiers" else reports.AFFILIATE_REPORT
        ).only(*_report_measures(kind))
        fetches_df = sources["report_fetches"].where(F.col("kind") == kind)
        return reports.explode_report_items(
            reports.get_current_reports(fetches_df, layout), layout
        )

    def count_pings_by_status(dates: Sequence[date]) -> DataFrame:
        """Pre-aggregate pings to integer counts, because the downstream wide-decimal sums are slow."""
        return (
            sources["pings"]
            .groupBy("business_date", "status_code")
            .agg(F.count("*").alias("pings"))
        )

    def read_timestamped_sales(dates: Sequence[date]) -> DataFrame:
        return sources["pings"].where(is_sold() & has_time_of_day())

    return {
        kind: (partial(read_report_items, kind), _report_measures(kind))
        for kind in reports.REPORT_KINDS
    } | {
        "lender_results": (count_pings_by_status, _ping_measures()),
        "hourly": (read_timestamped_sales, {"sold": F.lit(1), "value": F.col("cost")}),
    }


def build_file_inventory(store: ReportStore, period: DateRange) -> DataFrame:
    """Count published `files`, `files_lost` and `rows` in intact files per date, kind and table.

    A file is lost if it is missing, cannot be opened, or yields fewer rows than its footer reports.
    Spark skips all three cases, so a single job detects them from the missing rows, however many dates are affected.
    """
    published_counts, scan_dfs = [], []
    for kind in DAILY_KINDS:
        for table_name in KIND_TABLES[kind]:
            table = store.table(table_name)
            scope = get_partition_scope(kind, table_name, period.dates())
            if partition_file_counts := table.published_files("business_date", **scope):
                published_counts += [
                    (date.fromisoformat(day), kind, table_name, file_count)
                    for day, file_count in partition_file_counts
                ]
                readable_df = table.salvage(**scope)
                file_keys = [
                    "business_date",
                    F.lit(kind).alias("kind"),
                    F.lit(table_name).alias("table"),
                    "file_path",
                ]
                # A plain count reads only the footers. This also evaluates to 1, but forces every column to be decoded.
                decoded_flag = (
                    F.xxhash64(*readable_df.columns).bitwiseOR(1).bitwiseAND(1)
                )
                scan_dfs += [
                    readable_df.select(*file_keys, F.lit(1).alias("promised")),
                    readable_df.select(*file_keys, decoded_flag.alias("rows")),
                ]

    group_keys = ["business_date", "kind", "table"]
    count_columns = ["files", "promised", "rows"]
    published_df = create_local_df(
        store.spark,
        published_counts,
        "business_date date, kind string, table string, files bigint",
    )
    published_df = published_df.withColumns(
        {"file_path": F.lit(""), "promised": F.lit(0), "rows": F.lit(0)}
    )
    is_intact = (F.col("rows") > 0) & (F.col("rows") == F.col("promised"))
    main_tables = [main_table for main_table, *_ in KIND_TABLES.values()]
    return (
        union_by_name([published_df, *scan_dfs])
        .groupBy(*group_keys, "file_path")
        .agg(*totals(count_columns))
        .groupBy(group_keys)
        .agg(
            *totals(["files"]),
            F.count_if(is_intact).alias("files_whole"),
            total("rows", is_intact).alias("rows"),
        )
        .withColumn(
            "files_lost", F.greatest(F.col("files") - F.col("files_whole"), F.lit(0))
        )
        .select(
            *group_keys,
            F.col("table").isin(main_tables).alias("is_main"),
            "files",
            "files_lost",
            "rows",
        )
    )


def _grade_checks(
    measures_df: DataFrame,
    checks: Sequence[tuple[str, str, Column, Column]],
    tolerance: Tolerance,
) -> DataFrame:
    """Grade each (kind, measure, stored, fresh) check per date. A check fails if either side was unreadable."""
    check_rows = [
        dict(zip(("kind", "measure", "stored", "fresh"), check, strict=True))
        for check in checks
    ]
    relative_diff = relative_difference("stored", "fresh")
    grade = (
        F.when(relative_diff <= tolerance.warn, "ok")
        .when(relative_diff <= tolerance.fail, "warn")
        .otherwise("fail")
    )
    value_columns = {side: F.col(side).cast("double") for side in ("stored", "fresh")}
    return measures_df.select("business_date", explode_rows(*check_rows)).withColumns(
        value_columns | {"gap": relative_diff, "grade": grade}
    )


def _build_reconciliation_checks(
    kind: str, *measures: str
) -> list[tuple[str, str, Column, Column]]:
    return [
        (kind, name, F.col(f"stored_{kind}_{name}"), F.col(f"fresh_{kind}_{name}"))
        for name in measures
    ]


def _ledger_checks(
    store: ReportStore, inventory_df: DataFrame, period: DateRange
) -> DataFrame:
    """Check that the ledger marks each date and kind as collected.

    An uncollected kind is only a warning if at most `MAX_MISSING_DAYS` dates are incomplete. A kind with a
    lost file always fails for that date, because its ledger status no longer reflects the stored data.
    """
    severity = (
        "warn"
        if len(collect_distinct_dates(store.ledger.missing(period))) <= MAX_MISSING_DAYS
        else "fail"
    )
    lost_files_df = (
        inventory_df.where(F.col("files_lost") > 0)
        .groupBy(*_DATE_KIND_KEY)
        .agg(*totals(["files_lost"]))
    )
    collected_flag = F.when(
        F.isnull("files_lost"), F.col("status").eqNullSafe(OK).cast("double")
    )
    grade = (
        F.when(collected_flag == 1, "ok")
        .when(collected_flag == 0, severity)
        .otherwise("fail")
    )
    check_columns = {
        "measure": F.lit("collected"),
        "stored": collected_flag,
        "fresh": F.lit(1.0),
        "gap": 1 - collected_flag,
        "grade": grade,
    }
    return (
        store.ledger.calendar(period)
        .join(lost_files_df, _DATE_KIND_KEY, "left")
        .withColumns(check_columns)
        .select(*_DATE_KIND_KEY, *check_columns)
    )


class AuditResult(NamedTuple):
    """Grades per date, kind and measure, plus the file inventory. Both are snapshots, unaffected by later changes."""

    graded: DataFrame
    files: DataFrame


class Audit:
    """Grades each date and kind on collection status, file integrity, and stored versus recomputed totals.

    The sources are read once and their totals are cached across runs.
    """

    def __init__(
        self, store: ReportStore, sources: SourceTables, period: DateRange
    ) -> None:
        self._store = store
        self._sources = sources
        self._period = period

    @cached_property
    def _fresh(self) -> DataFrame:
        return _compute_daily_measures(
            self._store.spark,
            "fresh",
            _source_measure_specs(self._sources),
            self._period,
        )

    def run(self, path: str) -> AuditResult:
        """Audit the current state of the store and write a report to `path`.

        The report contains the worst grade, the findings, the lost files, the dates whose row counts have changed
        since they were written, and the ledger's `status_sections`. It also reconciles stored lender revenue
        with affiliate revenue, and hourly sales with the ping log.
        """
        store, period = self._store, self._period
        stored_df, source_df, inventory_df = run_concurrently(
            store.spark,
            [
                partial(
                    _compute_daily_measures,
                    store.spark,
                    "stored",
                    _stored_measure_specs(store),
                    period,
                ),
                lambda: self._fresh,
                lambda: checkpointed(build_file_inventory(store, period)),
            ],
        )
        measures_df = checkpointed(
            full_outer_join([stored_df, source_df], ["business_date"])
        )
        checks = [
            check
            for kind in reports.REPORT_KINDS
            for check in _build_reconciliation_checks(kind, *_report_measures(kind))
        ]
        restatement_checks_df = _grade_checks(
            measures_df,
            checks + _build_reconciliation_checks("lender_results", "pings", "sold"),
            RESTATEMENT_TOLERANCE,
        )
        graded_df = checkpointed(
            restatement_checks_df.unionByName(
                _ledger_checks(store, inventory_df, period)
            )
        )

        affiliate_revenue = F.col("stored_affiliates_revenue") + F.col(
            "stored_internal_affiliates_revenue"
        )
        revenue_check = (
            "across_reports",
            "revenue",
            F.col("stored_tiers_revenue"),
            affiliate_revenue.cast(MONEY),
        )
        cross_checks_df = _grade_checks(
            measures_df,
            [revenue_check, *_build_reconciliation_checks("hourly", "sold", "value")],
            CROSS_CHECK_TOLERANCE,
        )
        all_checks_df = graded_df.unionByName(cross_checks_df)
        stored_counts_df = inventory_df.groupBy(*_DATE_KIND_KEY).agg(*totals(["rows"]))
        row_counts_df = (
            store.ledger.read()
            .where(period.contains())
            .join(stored_counts_df, _DATE_KIND_KEY, "left")
            .fillna(0, "rows")
        )
        report = {
            "overall": all_checks_df.agg(
                worst_grade(F.collect_set("grade")).alias("grade"),
                F.count("*").alias("checks"),
            ),
            "findings": all_checks_df.where(F.col("grade") != "ok"),
            "lost_files": inventory_df.where(F.col("files_lost") > 0).drop("is_main"),
            "changed_rows": row_counts_df.where("rows != rows_written").select(
                *_DATE_KIND_KEY, "rows_written", "rows"
            ),
        }
        export_document(
            store.spark, report | status_sections(store.ledger, period), path
        )
        return AuditResult(graded_df, inventory_df)
