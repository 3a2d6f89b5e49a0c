"""Run parameters of the report and recommender jobs, checked before any work."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

_ISO_DAY = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")

DEFAULT_END_DATE = "2016-12-31"
DEFAULT_DAYS = 365
DEFAULT_TOP_K = 5
DEFAULT_RECOMMENDATIONS = 5


def parse_day(text: str | dt.date) -> dt.date:
    """Read a ``yyyy-MM-dd`` calendar date, rejecting any other layout."""
    if isinstance(text, dt.date):
        return text
    if not isinstance(text, str) or not _ISO_DAY.fullmatch(text):
        raise ValueError(f"end_date must be a yyyy-MM-dd date, got {text!r}")
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError as exc:
        raise ValueError(f"end_date is not a calendar date: {text!r}") from exc


@dataclass(frozen=True)
class Window:
    """A trailing window of whole days ending on ``end`` (both ends inclusive)."""

    end: dt.date
    days: int

    @classmethod
    def of(cls, end_date: str | dt.date = DEFAULT_END_DATE, days: int = DEFAULT_DAYS) -> "Window":
        if days is None or isinstance(days, bool) or int(days) != days or days < 1:
            raise ValueError(f"days must be an integer of at least 1, got {days!r}")
        return cls(parse_day(end_date), int(days))

    @property
    def start(self) -> dt.date:
        """First day; a window that reaches back beyond the calendar starts on its first day."""
        return dt.date.fromordinal(max(1, self.end.toordinal() - self.days + 1))

    @property
    def after_end(self) -> dt.date | None:
        """The day after the window, or None after the last day of the calendar."""
        return None if self.end == dt.date.max else self.end + dt.timedelta(days=1)

    @property
    def label(self) -> str:
        """Folder-safe name of the window, used to key written outputs."""
        return f"end={self.end.isoformat()}_days={self.days}"


def check_k(k: int, name: str = "k") -> int:
    if k is None or isinstance(k, bool) or int(k) != k or k < 1:
        raise ValueError(f"{name} must be an integer of at least 1, got {k!r}")
    return int(k)
