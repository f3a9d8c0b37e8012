"""Predefined plans that run operators and jobs on a directory of source tables, with default date ranges.

Every plan has the signature `plan(spark, data_dir, ...) -> DataFrame`. Plans that depend on the current
time or on exclusions take `settings`, which defaults to the settings passed to `leadlens.configure`.
Plans over a date range take `days` and `last_day`. Plans that write output take `out_dir`, which defaults
to a new directory in the cluster's shared storage. Reports on daily counts also accept a report store as
`data_dir`, and reports on applications and stages accept a warehouse; see `plans.feeds`. Most plans have
an accompanying `.sql` file that computes the same result independently; see `plans.statements`.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

AREAS = (
    "extract",
    "warehouse",
    "dashboard",
    "collection",
    "pings",
    "quality",
    "applicants",
    "affiliates",
    "lenders",
    "norms",
    "reconciliation",
    "site",
    "portal",
    "discovery",
)


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans keyed by name, in `AREAS` order."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: plan
        for module in modules
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }
