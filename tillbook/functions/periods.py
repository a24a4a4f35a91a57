"""Reporting periods derived from an as-of date."""

from dataclasses import dataclass
from datetime import date, timedelta

from tillbook.functions.literals import literal

DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``, open-ended if ``last`` is None."""

    first: date
    last: date | None = None

    def holds(self, column: str) -> str:
        """Build a range predicate on a date or timestamp column. Avoids casting to allow predicate pushdown."""
        lower_bound = f"{column} >= {literal(self.first)}"
        return (
            lower_bound
            if self.last is None
            else f"({lower_bound} AND {column} < {literal(self.last + DAY)})"
        )

    def days(self) -> list[date]:
        """Return every date in the period. Requires ``last`` to be set."""
        return [self.first + n * DAY for n in range((self.last - self.first).days + 1)]


def calendar_month(day: date) -> Period:
    """Return the calendar month containing ``day``."""
    first_day = day.replace(day=1)
    return Period(first_day, (first_day + 31 * DAY).replace(day=1) - DAY)


def previous_month(as_of: date) -> Period:
    """Return the last complete calendar month before the as-of date."""
    return calendar_month(as_of.replace(day=1) - DAY)


def previous_quarter(as_of: date) -> Period:
    """Return the last complete calendar quarter before the as-of date."""
    last_day = date(as_of.year, as_of.month - (as_of.month - 1) % 3, 1) - DAY
    return Period(date(last_day.year, last_day.month - 2, 1), last_day)


def previous_year(as_of: date) -> Period:
    """Return the last complete calendar year before the as-of date."""
    return Period(date(as_of.year - 1, 1, 1), date(as_of.year - 1, 12, 31))


def year_to_date(as_of: date) -> Period:
    """Return an open-ended period starting on 1 January of the as-of year."""
    return Period(date(as_of.year, 1, 1))


def since_days_ago(as_of: date, days: int) -> Period:
    """Return an open-ended period starting the given number of days before the as-of date."""
    return Period(as_of - days * DAY)


def days_before(as_of: date, days: int) -> Period:
    """Return a lookback window of the given number of days, ending the day before the as-of date."""
    return Period(as_of - days * DAY, as_of - DAY)


def to_date(timestamp: str) -> str:
    """Cast a timestamp to a date."""
    return f"CAST({timestamp} AS date)"


def month_start(timestamp: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc({to_date(timestamp)}, 'month')"


def epoch_hour(timestamp: str) -> str:
    """Convert a timestamp to whole wall-clock hours since the Unix epoch."""
    return f"(unix_date({to_date(timestamp)}) * 24L + hour({timestamp}))"


def days_between(start: str, end: str) -> str:
    """Count calendar days between two dates or timestamps. 23:00 to 01:00 the next day counts as one day."""
    return f"datediff({to_date(end)}, {to_date(start)})"
