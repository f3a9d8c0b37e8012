"""Per-deployment and per-run configuration: the reference time, exclusions and date ranges."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import UTC, date, datetime, time, timedelta
from typing import cast
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

TREND_DAYS = 28


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of business dates, which is empty if `end` is before `start`.

    A `rolling` range is relative to today; other ranges are defined by explicit dates.
    """

    start: date
    end: date
    rolling: bool = field(default=False, compare=False)

    @classmethod
    def ending(cls, end: date, days: int, rolling: bool = False) -> DateRange:
        return cls(end - timedelta(days=days - 1), end, rolling)

    @property
    def days(self) -> int:
        return max((self.end - self.start).days + 1, 0)

    def dates(self) -> list[date]:
        return [self.start + timedelta(days=offset) for offset in range(self.days)]

    def contains(self, column: str = "business_date") -> Column:
        return F.col(column).between(self.start, self.end)

    def calendar(self) -> Column:
        """Return an array column of all dates in the range, for use with `explode`."""
        if not self.days:
            return F.array().cast("array<date>")
        return F.sequence(F.lit(self.start), F.lit(self.end))

    def for_trends(self) -> DateRange:
        """Return the lookback window for trends, extending a short range so that its last week has a baseline.

        An extended range starts `TREND_DAYS` before today if it is rolling, or before its end date otherwise.
        """
        if self.days >= TREND_DAYS:
            return self
        return DateRange.ending(
            self.end, TREND_DAYS if self.rolling else TREND_DAYS + 1
        )


@dataclass(frozen=True)
class Settings:
    """Run configuration for one marketplace. Jobs use `now_utc`, never the system clock, so runs are reproducible.

    `journeys` maps an affiliate id to one of the journey types in `functions.labels`.
    """

    now_utc: datetime
    zone: str = "Australia/Sydney"
    test_affiliates: tuple[int, ...] = ()
    excluded_lenders: tuple[int, ...] = ()
    journeys: Mapping[int, str] = field(default_factory=dict)
    export_key: str | None = field(default=None, repr=False)

    @classmethod
    def parse(cls, toml_text: str, now_utc: datetime) -> Settings:
        """Parse settings from TOML keyed by field name. A `now_utc` in the TOML overrides the argument."""
        config = {"now_utc": now_utc} | tomllib.loads(toml_text)
        if unknown_keys := set(config) - {f.name for f in fields(cls)}:
            raise ValueError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
        if config["now_utc"].tzinfo:
            config["now_utc"] = config["now_utc"].astimezone(UTC).replace(tzinfo=None)
        config["journeys"] = {
            int(affiliate): journey
            for affiliate, journey in config.get("journeys", {}).items()
        }
        return cls(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in config.items()
            }
        )

    @property
    def today(self) -> date:
        return self.now_utc.replace(tzinfo=UTC).astimezone(ZoneInfo(self.zone)).date()

    @property
    def yesterday(self) -> date:
        return self.today - timedelta(days=1)

    def last_days(self, days: int, last_day: date | None = None) -> DateRange:
        """Return a range of `days` complete days ending on `last_day`, which defaults to yesterday."""
        if last_day is None:
            return DateRange.ending(self.yesterday, days, rolling=True)
        if last_day > self.yesterday:
            raise ValueError(
                f"{last_day} has not finished; a range ends on {self.yesterday} at the latest"
            )
        return DateRange.ending(last_day, days)

    def days_ago(self, days: int) -> datetime:
        """Return the UTC timestamp `days` days before `now_utc`."""
        return self.now_utc - timedelta(days=days)

    def start_of(self, day: date) -> datetime:
        """Return the UTC timestamp at which a business day starts."""
        return (
            datetime.combine(day, time.min, ZoneInfo(self.zone))
            .astimezone(UTC)
            .replace(tzinfo=None)
        )

    def custom_range(self, start: date, end: date) -> DateRange:
        """Return the inclusive range between two dates, given in either order. Both must be before today."""
        return self.last_days(abs((end - start).days) + 1, max(start, end))


class _SettingsProxy:
    """Proxy for the settings passed to `configure`. Raises `ValueError` if used before they are set."""

    settings: Settings | None = None

    def __getattr__(self, name: str):
        if self.settings is None and not name.startswith("_"):
            raise ValueError(
                "give this plan its settings, or call leadlens.configure first"
            )
        return getattr(self.settings, name)


CONFIGURED_SETTINGS = cast(Settings, _SettingsProxy())


def configure(settings: Settings | None) -> None:
    """Set the default settings for plans. The library has no built-in reference time or export key."""
    _SettingsProxy.settings = settings
