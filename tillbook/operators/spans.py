"""Validity spans: rows with inclusive ``valid_from`` and ``valid_to`` dates. A null ``valid_to`` is open-ended."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.columns import derive, project, summarise
from tillbook.operators.joins import skew_join


def build_spans_from_days(
    daily: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Collapse daily rows (one per key and ``valid_from``) into one numbered span per attribute change.

    A day extends the previous span only if all attributes are equal. The comparison is not null-safe,
    so a null attribute starts a new span every day. Each window partition has at most one row per day.
    """
    day_window = f"OVER (PARTITION BY {key} ORDER BY valid_from)"
    is_unchanged = " AND ".join(
        f"{name} = lag({name}) {day_window}" for name in attributes
    )
    changes = derive(daily, _unchanged=is_unchanged).filter("_unchanged IS NOT TRUE")
    return changes.selectExpr(
        key,
        f"row_number() {day_window} AS sequence",
        *attributes,
        "valid_from",
        f"date_sub(lead(valid_from) {day_window}, 1) AS valid_to",
    )


def build_timeline(spans: DataFrame, key: str, owner_column: str) -> DataFrame:
    """Deduplicate and number each key's spans, closing open-ended spans the day before the next one starts.

    Spans are ordered by start, end and ``owner_column``, nulls last. Rows are ranked only within
    identical date pairs, then offset by a running count over those pairs. This avoids sorting
    a key's full history in a single task.
    """
    spans = derive(
        spans.distinct(),
        _dates="struct(valid_from, valid_to IS NULL AS is_open, valid_to)",
    )
    dates_window = f"OVER (PARTITION BY {key} ORDER BY _dates)"
    offsets = derive(
        summarise(spans, [key, "_dates"], _spans="count(*)"),
        _earlier=f"sum(_spans) {dates_window} - _spans",
        _next_start=f"lead(_dates.valid_from) {dates_window}",
    )
    ranked = derive(
        spans,
        _rank=f"row_number() OVER (PARTITION BY {key}, _dates ORDER BY {owner_column} NULLS LAST)",
    )
    numbered = derive(
        ranked.join(offsets, [key, "_dates"]),
        sequence="CAST(_earlier + _rank AS int)",
        valid_to="coalesce(valid_to, date_sub(IF(_rank < _spans, valid_from, _next_start), 1))",
    )
    return project(numbered, key, "sequence", owner_column, "valid_from", "valid_to")


def join_spans_as_of(
    df: DataFrame, spans: DataFrame, key: str, day_column: str
) -> DataFrame:
    """Left join each row to every span with the same key that is valid on ``day_column``.

    Each row is compared with all spans for its key, so aggregate facts by day first and apply
    ``split_into_disjoint_spans`` to spans that may overlap heavily.
    """
    condition = f"{key} = _span_key AND valid_from <= {day_column} AND (valid_to IS NULL OR {day_column} <= valid_to)"
    joined = skew_join(df, spans.withColumnRenamed(key, "_span_key"), F.expr(condition))
    return joined.drop("_span_key", "valid_from", "valid_to")


def split_into_disjoint_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each key's spans into non-overlapping date ranges with a constant, positive ``span_count``.

    A sweep line (a running total of starts and ends) avoids comparing spans pairwise. The output
    has at most one row per key and calendar day, regardless of the number of input spans.
    """
    boundaries = spans.filter("valid_to IS NULL OR valid_from <= valid_to").selectExpr(
        *keys, "stack(2, valid_from, 1, date_add(valid_to, 1), -1) AS (day, step)"
    )
    deltas = summarise(
        boundaries.filter("day IS NOT NULL"), [*keys, "day"], step="sum(step)"
    ).filter("step != 0")
    day_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY day)"
    disjoint_spans = project(
        deltas,
        *keys,
        valid_from="day",
        valid_to=f"date_sub(lead(day) {day_window}, 1)",
        span_count=f"sum(step) {day_window}",
    )
    return disjoint_spans.filter("span_count > 0")


def find_overlaps(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the date ranges in which a key has more than one span, each with its ``span_count``."""
    return split_into_disjoint_spans(spans, keys).filter("span_count > 1")
