"""Load strategies for keeping a warehouse table in sync with its source.

An incremental strategy reloads from the target's high watermark, inclusive, because that day,
hour or id may have been only partially loaded. Late-arriving rows below the watermark are missed;
the completeness check detects them, and a backfill with an explicit range loads them.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date, datetime, time
from typing import Any, ClassVar, NamedTuple

from tillbook.functions.literals import quoted
from tillbook.functions.periods import DAY, to_date, month_start
from tillbook.sources.database import Bounds, SourceTable, bounds_predicate

# Target partition size, chosen to avoid small files. Tables with fewer rows per day are partitioned by month.
ROWS_PER_PARTITION = 500_000

# Limits on the width and number of id range partitions.
MIN_IDS_PER_PARTITION = 100_000
MIN_ID_PARTITIONS = 16
MAX_ID_PARTITIONS = 1_000


class TableStats(NamedTuple):
    """A table's row count and the minimum and maximum of its strategy's column."""

    rows: int
    lowest: Any = None
    highest: Any = None


@dataclass(frozen=True)
class FullRefresh:
    """Overwrite the whole table on every run. An optional id or time ``column`` partitions the database read."""

    column: str | None = None

    name: ClassVar[str] = "full"

    def measure(self, source: SourceTable) -> TableStats:
        return TableStats(
            *source.summary(self.column)
            .selectExpr("bigint(row_count)", "lowest", "highest")
            .first()
        )

    def span(self, first: Any, last: Any) -> tuple[Any, Any]:
        return first, last


@dataclass(frozen=True)
class Incremental(ABC):
    """Overwrite the rows within a range of ``column`` values on every run."""

    column: str

    name: ClassVar[str]
    position_type: ClassVar[str]

    def measure(self, source: SourceTable) -> TableStats:
        bound_exprs = (
            f"CAST({bound} AS {self.position_type})" for bound in ("lowest", "highest")
        )
        return TableStats(
            *source.summary(self.column)
            .selectExpr("bigint(row_count)", *bound_exprs)
            .first()
        )

    def bounds(self, first: Any, last: Any) -> Bounds:
        """Return the bounds of an inclusive range."""
        return {">=": first, "<=": last}

    def between(self, first: Any, last: Any) -> str:
        """Return the SQL predicate for an inclusive range."""
        return bounds_predicate(quoted(self.column), self.bounds(first, last))

    def span(self, first: Any, last: Any) -> tuple[Any, Any]:
        """Return range bounds that are granular enough to split the read across many connections."""
        return first, last

    def resume_from(self, watermark: Any) -> Any:
        """Return the start of the load range for a non-empty target."""
        return watermark

    def start_from(self, source_stats: TableStats) -> Any:
        """Return the start of the load range for an empty target."""
        return source_stats.lowest

    @abstractmethod
    def parse(self, text: str) -> Any:
        """Parse a user-supplied range bound."""

    @abstractmethod
    def choose_grain(self, source_stats: TableStats) -> str | int:
        """Choose the partition granularity for a new target."""

    @abstractmethod
    def partition(self, value: str, grain: Any) -> str:
        """Return the partition expression for a column value. It must be monotonically non-decreasing."""

    @abstractmethod
    def recent(
        self, target_stats: TableStats, as_of: date, days: int, daily_rows: int | None
    ) -> Bounds:
        """Return the bounds of the rows that the target is expected to contain for the last ``days`` days."""


class _ByTime(Incremental):
    def choose_grain(self, source_stats: TableStats) -> str:
        days = (
            1
            if source_stats.highest is None
            else (source_stats.highest - source_stats.lowest).days + 1
        )
        return "day" if source_stats.rows >= days * ROWS_PER_PARTITION else "month"

    def partition(self, value: str, grain: str) -> str:
        return to_date(value) if grain == "day" else month_start(value)


class ByDate(_ByTime):
    """Reload whole days, starting from the latest date in the target."""

    name = "date"
    position_type = "date"

    def parse(self, text: str) -> date:
        return date.fromisoformat(text)

    def bounds(self, first: date, last: date) -> Bounds:
        return {">=": first, "<": last + DAY}

    def span(self, first: date | None, last: date | None) -> tuple[Any, Any]:
        if first is None:
            return None, None
        return datetime.combine(first, time()), datetime.combine(last + DAY, time())

    def recent(
        self, target_stats: TableStats, as_of: date, days: int, daily_rows: int | None
    ) -> Bounds:
        return {">=": as_of - days * DAY}


class ByTimestamp(_ByTime):
    """Reload from the start of the latest hour in the target."""

    name = "timestamp"
    position_type = "timestamp_ntz"

    def parse(self, text: str) -> datetime:
        return datetime.fromisoformat(text)

    def resume_from(self, watermark: datetime) -> datetime:
        return watermark.replace(minute=0, second=0, microsecond=0)

    def recent(
        self, target_stats: TableStats, as_of: date, days: int, daily_rows: int | None
    ) -> Bounds:
        return self.bounds(as_of - days * DAY, target_stats.highest)


@dataclass(frozen=True)
class ById(Incremental):
    """Reload from the highest id that the target holds. An empty target starts with the last ``first_batch`` ids."""

    first_batch: int = 10_000

    name = "id"
    position_type = "bigint"

    def parse(self, text: str) -> int:
        return int(text)

    def start_from(self, source_stats: TableStats) -> int:
        return source_stats.highest - self.first_batch + 1

    def choose_grain(self, source_stats: TableStats) -> int:
        id_span = (
            0
            if source_stats.highest is None
            else source_stats.highest - source_stats.lowest
        )
        num_partitions = min(
            MAX_ID_PARTITIONS,
            max(MIN_ID_PARTITIONS, source_stats.rows // ROWS_PER_PARTITION),
        )
        return max(MIN_IDS_PER_PARTITION, id_span // num_partitions + 1)

    def partition(self, value: str, grain: int) -> str:
        return f"({value} div {grain})"

    def recent(
        self, target_stats: TableStats, as_of: date, days: int, daily_rows: int | None
    ) -> Bounds:
        can_estimate = daily_rows and target_stats.highest is not None
        return self.bounds(
            (
                target_stats.highest - days * daily_rows
                if can_estimate
                else target_stats.lowest
            ),
            target_stats.highest,
        )


Strategy = FullRefresh | Incremental

_BY_NAME = {
    strategy.name: strategy for strategy in (FullRefresh, ByDate, ByTimestamp, ById)
}


def parse_declaration(declaration: str) -> tuple[str, Strategy]:
    """Parse a table name and strategy from a string such as ``postings:date:postingtime`` or ``merchants:full``."""
    match declaration.split(":"):
        case [table, FullRefresh.name]:
            return table, FullRefresh()
        case [table, strategy, column] if strategy in _BY_NAME:
            return table, _BY_NAME[strategy](column)
    raise ValueError(
        f"{declaration!r} is not TABLE:STRATEGY:COLUMN with one of {', '.join(_BY_NAME)}"
    )
