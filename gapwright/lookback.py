"""The lookback window: the range of dates that a run processes."""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column

# Length of a lookback month in days: 12 months are 364 days and 60 months are 1,821.
DAYS_PER_MONTH = 30.35416


@dataclass(frozen=True)
class Lookback:
    """The ``months`` before ``run_date``. The run date is excluded: its bar is not final yet."""

    run_date: dt.date
    months: int = 60

    def __post_init__(self) -> None:
        if self.months < 1:
            raise ValueError(f"months must be at least 1, got {self.months}")

    @property
    def days(self) -> int:
        return math.floor(DAYS_PER_MONTH * self.months)

    @property
    def first_day(self) -> dt.date:
        return self.run_date - dt.timedelta(days=self.days)

    @property
    def last_day(self) -> dt.date:
        return self.run_date - dt.timedelta(days=1)

    @property
    def label(self) -> str:
        """The run date formatted for directory names, such as ``2025_11_01``."""
        return self.run_date.strftime("%Y_%m_%d")

    def delayed(self, days: int) -> Lookback:
        """Return the window shifted forward by ``days``, or backward if ``days`` is negative."""
        return Lookback(self.run_date + dt.timedelta(days=days), self.months)

    def contains(self, date_col: Column) -> Column:
        return date_col.between(self.first_day, self.last_day)


# Default window for queries. The run date is fixed rather than read from the system clock, so that
# results are reproducible.
DEFAULT_LOOKBACK = Lookback(dt.date(2025, 11, 1))
