"""Valid monthly and weekly partition keys for scheduled jobs."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

WEEK = timedelta(days=7)
_SUNDAY = 6


@dataclass(frozen=True)
class Calendar:
    """Date range from ``start`` (inclusive) to ``end`` (exclusive). Only complete months and weeks have a key."""

    start: date
    end: date

    def days(self) -> list[date]:
        """Return every date in the range."""
        return [
            self.start + timedelta(days=offset)
            for offset in range((self.end - self.start).days)
        ]

    def month_keys(self) -> list[str]:
        """Return the first day of every complete month, as ``yyyy-MM-dd``."""
        return [
            str(day)
            for day in self.days()
            if day.day == 1 and day < self.end.replace(day=1)
        ]

    def week_keys(self) -> list[str]:
        """Return the Sunday that starts every complete week, as ``yyyy-MM-dd``."""
        return [
            str(day)
            for day in self.days()
            if day.weekday() == _SUNDAY and day + WEEK <= self.end
        ]

    def checked_months(self, keys: Iterable[str]) -> list[str]:
        """Return the sorted, distinct ``yyyy-MM`` months of ``keys``. Raises for a key outside the calendar."""
        return [key[:7] for key in self._checked(keys, self.month_keys(), "month")]

    def checked_weeks(self, keys: Iterable[str]) -> list[str]:
        """Return the sorted, distinct week ``keys``. Raises for a key outside the calendar."""
        return self._checked(keys, self.week_keys(), "week")

    def _checked(
        self, keys: Iterable[str], valid_keys: list[str], unit: str
    ) -> list[str]:
        requested_keys = set(keys)
        if invalid_keys := requested_keys.difference(valid_keys):
            raise ValueError(
                f"not a {unit} key from {self.start} to {self.end}: {sorted(invalid_keys, key=str)}"
            )
        return sorted(requested_keys)


DEFAULT_CALENDAR = Calendar(date(2023, 1, 1), date(2024, 4, 1))
