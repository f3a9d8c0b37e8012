"""Post-load data quality checks. The source enforces no foreign keys, so referential integrity is validated here."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.functions.labels import FUNNEL_CODES, STAGE_CODES, is_stage
from leadlens.functions.numbers import total
from leadlens.functions.times import (
    date_key,
    timestamp_ntz_literal,
    local_date,
    minutes_between,
)
from leadlens.operators.frames import explode_rows, null_safe_not_in, union_by_name
from leadlens.operators.model import CALENDAR_RANGE
from leadlens.session import run_concurrently, create_local_df, log_failure
from leadlens.sources.guard import BLOCKED, ColumnGuard

MAX_LOAD_AGE_MINUTES = 1440
VERDICTS_SCHEMA = "check_no int, check_name string, found bigint, base bigint, verdict string, note string"


def _count_by_key(child: DataFrame, key: str) -> DataFrame:
    return child.groupBy(key).agg(F.count("*").alias("orphan_rows"))


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, key: str, count_nulls: bool = True
) -> DataFrame:
    """Return child keys missing from the parent, with row counts. Aggregating first avoids join skew on hot keys."""
    key_counts = _count_by_key(child if count_nulls else child.dropna(subset=key), key)
    return key_counts.join(parent, key, "left_anti")


def find_unknown_stages(stage_events: DataFrame) -> DataFrame:
    """Return undefined stage codes, including null, with row counts."""
    return _count_by_key(
        stage_events.where(null_safe_not_in("stage_code", STAGE_CODES.values())),
        "stage_code",
    )


def orphan_keys(tables: Mapping[str, DataFrame], zone: str) -> DataFrame:
    """Return every key that violates referential integrity in the source tables, with its row count."""
    applications = tables["applications"]
    daily_counts = _count_by_key(
        applications.select(local_date("created_utc", zone).alias("day")), "day"
    )
    invalid_dates = daily_counts.where(
        F.col("day").isNull() | ~CALENDAR_RANGE.contains("day")
    )
    orphans_by_relationship = {
        "application_affiliate": find_orphan_keys(
            applications, tables["affiliates"], "affiliate_id", count_nulls=False
        ),
        "application_lead": find_orphan_keys(
            applications, tables["leads"], "lead_id", count_nulls=False
        ),
        "accept_application": find_orphan_keys(
            tables["accepts"], applications, "application_id"
        ),
        "stage_application": find_orphan_keys(
            tables["stage_events"], applications, "application_id"
        ),
        "application_date": invalid_dates.withColumn("day", date_key("day")),
        "unknown_stage": find_unknown_stages(tables["stage_events"]),
    }
    return union_by_name(
        orphans.select(
            F.lit(relationship).alias("link"),
            F.col(orphans.columns[0]).cast("string").alias("missing_key"),
            "orphan_rows",
        )
        for relationship, orphans in orphans_by_relationship.items()
    )


class Check(NamedTuple):
    name: str
    passes: Callable[[int, int | None], bool] = lambda observed, baseline: observed == 0


CHECKS = {
    1: Check(
        "the received stage fires once per application",
        lambda observed, baseline: observed == baseline,
    ),
    2: Check(
        "received applications are within 1% of all",
        lambda observed, baseline: 100 * abs(observed - baseline) < baseline,
    ),
    3: Check(
        "the model holds each staged event once",
        lambda observed, baseline: observed == baseline,
    ),
    4: Check("every stage code is defined"),
    5: Check("every application's affiliate is listed"),
    6: Check("every accept has its application"),
    7: Check("every application falls on a calendar day"),
    8: Check(
        "no more sells are completed than begun",
        lambda observed, baseline: observed <= baseline,
    ),
    9: Check(
        "no more statements are required than terms accepted",
        lambda observed, baseline: observed <= baseline,
    ),
    10: Check(
        "under 5% of decided applications have both offer and decline",
        lambda observed, baseline: 20 * observed < baseline,
    ),
    11: Check("accepted offers, for information", lambda observed, baseline: True),
    12: Check("side stages stay out of the funnel"),
    13: Check("no blocked column is staged"),
    14: Check(
        "the last load is at most a day old",
        lambda observed, baseline: observed <= MAX_LOAD_AGE_MINUTES,
    ),
}


def _unpivot_check_metrics(
    aggregates: DataFrame, *checks: tuple[Column | str, Column | str | None]
) -> DataFrame:
    """Unpivot a single-row aggregate into one (`found`, `base`) row per check, in the order given."""

    def to_bigint(value: Column | str | None) -> Column:
        return (F.col(value) if isinstance(value, str) else F.lit(value)).cast("bigint")

    return aggregates.select(
        explode_rows(
            *[
                {"found": to_bigint(observed), "base": to_bigint(baseline)}
                for observed, baseline in checks
            ]
        )
    )


def _compute_stage_check_metrics(
    model: Mapping[str, DataFrame], staged: Mapping[str, DataFrame]
) -> DataFrame:
    stage_counts = (
        model["fact_stage"]
        .groupBy("stage_code", "in_funnel")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct(
                F.when(is_stage("received"), F.col("application_id"))
            ).alias("applications"),
        )
    )
    stages_to_count = (
        "received",
        "terms_accepted",
        "statement_required",
        "sell_begun",
        "sell_completed",
    )
    aggregates = stage_counts.agg(
        *[total("n", is_stage(stage)).alias(stage) for stage in stages_to_count],
        total("n").alias("events"),
        total("applications").alias("received_applications"),
        F.count_if(null_safe_not_in("stage_code", STAGE_CODES.values())).alias(
            "undefined"
        ),
        total(
            "n", F.col("in_funnel") & null_safe_not_in("stage_code", FUNNEL_CODES)
        ).alias("misplaced"),
    )
    return _unpivot_check_metrics(
        aggregates,
        ("received", "received_applications"),
        ("received_applications", model["fact_application"].agg(F.count("*")).scalar()),
        ("events", staged["stage_events"].agg(F.count_distinct("event_id")).scalar()),
        ("undefined", None),
        ("sell_completed", "sell_begun"),
        ("statement_required", "terms_accepted"),
        ("misplaced", None),
    )


def _compute_outcome_check_metrics(model: Mapping[str, DataFrame]) -> DataFrame:
    offered = F.col("received_offer")
    declined = F.col("declined")
    aggregates = model["application_funnel"].agg(
        F.count_if(offered & declined).alias("both"),
        F.count_if(offered | declined).alias("either"),
        F.count_if("offer_accepted").alias("accepted"),
    )
    return _unpivot_check_metrics(aggregates, ("both", "either"), ("accepted", None))


def validate_model(
    spark: SparkSession,
    model: Mapping[str, DataFrame],
    staged: Mapping[str, DataFrame],
    now_utc: datetime,
) -> DataFrame:
    """Run all `CHECKS` and return each verdict with its observed value (`found`) and baseline (`base`).

    Checks on the same table share a single pass. If a query raises, its checks fail with an error note and
    the remaining checks still run.
    """

    def count_orphan_rows(
        child_table: str, parent_table: str, key: str, count_nulls: bool = True
    ) -> DataFrame:
        orphans = find_orphan_keys(
            model[child_table], model[parent_table], key, count_nulls
        )
        return _unpivot_check_metrics(
            orphans.agg(total("orphan_rows").alias("n")), ("n", None)
        )

    def count_blocked_columns() -> DataFrame:
        classifications = [
            ColumnGuard().classify(name)
            for table in staged.values()
            for name in table.columns
        ]
        return create_local_df(
            spark, [(classifications.count(BLOCKED), None)], "found bigint, base bigint"
        )

    def compute_load_age() -> DataFrame:
        latest_load = staged["stage_events"].agg(F.max("loaded_utc").alias("latest"))
        return _unpivot_check_metrics(
            latest_load,
            (minutes_between("latest", timestamp_ntz_literal(now_utc)), None),
        )

    metric_queries: dict[tuple[int, ...], Callable[[], DataFrame]] = {
        (1, 2, 3, 4, 8, 9, 12): partial(_compute_stage_check_metrics, model, staged),
        (10, 11): partial(_compute_outcome_check_metrics, model),
        (5,): partial(
            count_orphan_rows,
            "fact_application",
            "dim_affiliate",
            "affiliate_id",
            count_nulls=False,
        ),
        (6,): partial(
            count_orphan_rows, "fact_accept", "fact_application", "application_id"
        ),
        (7,): partial(count_orphan_rows, "fact_application", "dim_date", "date_key"),
        (13,): count_blocked_columns,
        (14,): compute_load_age,
    }

    def run_checks(check_ids: tuple[int, ...]) -> list[tuple]:
        try:
            metric_rows, note = metric_queries[check_ids]().collect(), None
        except Exception as error:
            metric_rows = [(None, None)] * len(check_ids)
            note = log_failure(f"checks {check_ids}", error)
        return [
            (
                check_id,
                CHECKS[check_id].name,
                observed,
                baseline,
                _evaluate_check(check_id, observed, baseline),
                note,
            )
            for check_id, (observed, baseline) in zip(
                check_ids, metric_rows, strict=True
            )
        ]

    result_groups = run_concurrently(
        spark, [partial(run_checks, check_ids) for check_ids in metric_queries]
    )
    return create_local_df(
        spark, sorted(row for group in result_groups for row in group), VERDICTS_SCHEMA
    )


def _evaluate_check(check_id: int, observed: int | None, baseline: int | None) -> str:
    return (
        "PASS"
        if observed is not None and CHECKS[check_id].passes(observed, baseline)
        else "FAIL"
    )
