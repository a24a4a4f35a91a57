import random
from collections import Counter
from datetime import date

from tests.support import row_counts
from tillbook.functions.periods import Period
from tillbook.operators import checks
from tillbook.operators.columns import create_literal_df
from tillbook.operators.compare import diff_rows
from tillbook.operators.joins import collapse_duplicates, expand_duplicates
from tillbook.operators.latest import get_latest_batch, get_latest_per_key
from tillbook.operators.roots import find_roots
from tillbook.operators.spans import (
    find_overlaps,
    build_spans_from_days,
    split_into_disjoint_spans,
    build_timeline,
    join_spans_as_of,
)

VALIDITY_INTERVALS_SCHEMA = "k int, holder string, valid_from date, valid_to date"


def day(number):
    return date(2024, 1, number)


def test_get_latest_per_key_breaks_ties_and_keeps_null_key(spark):
    rows = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        (None, None, 5, "undated"),
        (None, 1, 1, "dated"),
    ]
    latest_df = get_latest_per_key(
        create_literal_df(spark, rows, "k string, t int, id int, v string"),
        ["k"],
        ["t", "id"],
    )
    assert row_counts(latest_df) == Counter([("a", 2, 2, None), (None, 1, 1, "dated")])


def test_get_latest_batch_keeps_all_rows_in_batch(spark):
    df = create_literal_df(
        spark,
        [(1, 1, "a"), (1, 2, "b"), (1, 2, "b"), (2, 1, "c"), (None, 9, "d")],
        "k int, t int, v string",
    )
    assert row_counts(get_latest_batch(df, ["k"], "t"), "v") == {("b",): 2, ("c",): 1}


def test_collapse_and_expand_duplicates_round_trip(spark):
    expected_counts = {
        ("once",): 1,
        (None,): 2,
        ("block",): 4096,
        ("more",): 4097,
        ("many",): 10_000,
    }
    df = create_literal_df(spark, Counter(expected_counts).elements(), "v string")
    assert (
        row_counts(expand_duplicates(collapse_duplicates(df, "n"), "n"))
        == expected_counts
    )


def test_new_span_starts_on_value_change_and_on_each_null(spark):
    names_by_day = {1: "a", 2: "a", 5: "a", 6: "b", 7: "a", 8: None, 9: None}
    daily_df = create_literal_df(
        spark,
        [(1, day(n), name) for n, name in names_by_day.items()],
        "k int, valid_from date, name string",
    )
    assert sorted(row_counts(build_spans_from_days(daily_df, "k", ["name"]))) == [
        (1, 1, "a", day(1), day(5)),
        (1, 2, "b", day(6), day(6)),
        (1, 3, "a", day(7), day(7)),
        (1, 4, None, day(8), day(8)),
        (1, 5, None, day(9), None),
    ]


def test_build_timeline_closes_open_spans_and_keeps_explicit_end_dates(spark):
    spans = [
        (1, None, day(5), None),
        (1, "b", day(5), None),
        (1, "z", day(5), day(20)),
        (1, "c", day(9), None),
    ]
    assert sorted(
        row_counts(
            build_timeline(
                create_literal_df(spark, spans * 2, VALIDITY_INTERVALS_SCHEMA),
                "k",
                "holder",
            )
        )
    ) == [
        (1, 1, "z", day(5), day(20)),
        (1, 2, "b", day(5), day(4)),
        (1, 3, None, day(5), day(8)),
        (1, 4, "c", day(9), None),
    ]


def test_as_of_join_has_inclusive_bounds_and_returns_null_in_gaps(spark):
    spans_df = create_literal_df(
        spark,
        [(1, "a", day(2), day(3)), (1, "b", day(5), None), (2, "c", day(1), None)],
        VALIDITY_INTERVALS_SCHEMA,
    )
    dates_df = create_literal_df(
        spark, [(1, day(n)) for n in range(1, 7)], "k int, d date"
    )
    assert [
        holder
        for *_, holder in sorted(
            row_counts(join_spans_as_of(dates_df, spans_df, "k", "d"))
        )
    ] == [None, "a", "a", None, "b", "b"]


def test_find_overlaps_ignores_adjacent_spans(spark):
    spans = [
        (1, "a", day(1), day(4)),
        (1, "b", day(5), None),
        (1, "c", day(7), day(8)),
        (1, "backwards", day(9), day(2)),
    ]
    assert row_counts(
        find_overlaps(create_literal_df(spark, spans, VALIDITY_INTERVALS_SCHEMA), ["k"])
    ) == {(1, day(7), day(8), 2): 1}


def test_disjoint_spans_match_brute_force_daily_counts(spark):
    rng = random.Random(9)
    end_dates = [None, *map(day, range(1, 25))]
    spans = [
        (rng.randrange(6), None, day(rng.randrange(2, 25)), rng.choice(end_dates))
        for _ in range(40)
    ] * 2
    key_dates = [(key, day(n)) for key in range(6) for n in range(1, 28)]

    def count_active_spans(key, as_of):
        return (
            sum(
                k == key and start <= as_of <= (end or as_of)
                for k, _, start, end in spans
            )
            or None
        )

    disjoint_df = split_into_disjoint_spans(
        create_literal_df(spark, spans, VALIDITY_INTERVALS_SCHEMA), ["k"]
    )
    joined_df = join_spans_as_of(
        create_literal_df(spark, key_dates, "k int, d date"), disjoint_df, "k", "d"
    )
    assert row_counts(joined_df) == Counter(
        (key, as_of, count_active_spans(key, as_of)) for key, as_of in key_dates
    )


def test_find_roots_matches_naive_traversal(spark):
    rng = random.Random(5)
    parents = {n: n - 1 for n in range(70)}
    parents |= {
        100: 101,
        101: 100,
        102: 102,
        103: None,
        104: 100,
        110: 111,
        111: 112,
        112: 113,
        113: 110,
    }
    parents |= {n: rng.choice([*parents, *range(200, 300)]) for n in range(200, 300)}

    def traverse_to_root(node):
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] != path[-1]:
            if len(path) > len(parents):
                return node, None, None
            path.append(parents[path[-1]])
        return node, path[-1], len(path) - 1

    edges_df = create_literal_df(spark, parents.items(), "node bigint, parent bigint")
    assert row_counts(find_roots(edges_df)) == Counter(map(traverse_to_root, parents))


def test_diff_rows_treats_nulls_as_equal(spark):
    legacy_df = create_literal_df(
        spark, [(None, 1), ("x", 2), ("x", 2)], "v string, k int"
    )
    new_df = create_literal_df(spark, [(1, None), (2, "X")], "k int, v string")
    assert row_counts(diff_rows(legacy_df, new_df)) == Counter(
        [("legacy", 2, "x"), ("new", 2, "X")]
    )


def test_nulls_fail_only_not_null_rule(spark):
    df = create_literal_df(spark, [(1, 5), (2, -1), (3, None)], "id int, n int")
    rules = [
        checks.not_null("n"),
        checks.accepted_values("n", [5]),
        checks.at_least("n", -1),
    ]
    assert row_counts(
        checks.count_failures(df, rules), "test", "failing_rows"
    ) == Counter([("not_null", 1), ("accepted_values", 1), ("accepted_range", 0)])
    assert row_counts(checks.list_failures(df, rules, ["id"])) == Counter(
        [(3, "not_null", None), (2, "accepted_values", -1)]
    )


def test_key_checks_distinguish_nulls_from_duplicates(spark):
    df = create_literal_df(
        spark, [(1, "a"), (1, "a"), (1, "A"), (1, None), (1, None)], "x int, y string"
    )
    assert row_counts(checks.find_key_violations(df, "y")) == Counter(
        [("unique", "a", 2), ("not_null", None, 2)]
    )
    assert row_counts(checks.summarise_key_quality(df, ["x", "y"])) == {(5, 2, 1, 2): 1}
    assert row_counts(checks.summarise_key_quality(df.filter("false"), ["x"])) == {
        (0, 0, 0, 0): 1
    }


def test_count_rows_per_day_flags_missing_days(spark):
    df = create_literal_df(spark, [(day(1),), (day(1),), (day(3),)], "d date")
    assert sorted(
        row_counts(checks.count_rows_per_day(df, "d", Period(day(1), day(2))))
    ) == [(day(1), 2, False), (day(2), 0, True)]
