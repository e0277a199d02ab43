"""Settings shared by all models."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta
from zoneinfo import ZoneInfo


@dataclass(frozen=True)
class Settings:
    """Reporting parameters for a run. Nothing reads the system clock, so results are deterministic.

    Attributes:
        as_of: The last reporting date. Open subscription terms extend to this date.
        timezone: The time zone used to convert timestamps to reporting dates.
        merge_lookback_days: The number of days before its latest date that an incremental run recomputes.
        reactivation_days: The maximum gap, in days, for a returning customer to count as a reactivation.
        attribution_days: The lookback window, in days, for attributing a purchase to a touch.
        ltv_window_days: The window size, in KPI table rows, for rolling ARPU, churn and lifetime value.
    """

    as_of: date
    timezone: str = "UTC"
    merge_lookback_days: int = 60
    reactivation_days: int = 60
    attribution_days: int = 30
    ltv_window_days: int = 30

    def __post_init__(self) -> None:
        try:
            ZoneInfo(self.timezone)
        except KeyError as error:
            raise ValueError(f"unknown time zone: {self.timezone!r}") from error
        if (
            min(self.merge_lookback_days, self.reactivation_days, self.attribution_days)
            < 0
        ):
            raise ValueError("day windows cannot be negative")
        if self.ltv_window_days < 1:
            raise ValueError("ltv_window_days must be at least 1")

    def on(self, day: date) -> Settings:
        """Return a copy with `as_of` set to `day`."""
        return replace(self, as_of=day)

    def months_back(self, months: int) -> Settings:
        """Return a copy with `as_of` set to the last day of the month `months` months earlier."""
        day = self.as_of
        for _ in range(months):
            day -= timedelta(days=day.day)
        return self.on(day)


# By default, jobs report as of the end of Q1 2025.
DEFAULT_SETTINGS = Settings(as_of=date(2025, 3, 31))
