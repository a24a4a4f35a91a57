"""Tests for packing string columns into a single column for shuffles."""

from itertools import product

import pytest

from tests.support import row_counts
from tillbook.operators.columns import create_literal_df, summarise
from tillbook.operators.packing import (
    PACKED,
    distinct_packed,
    pack_strings,
    summarise_packed,
    unpack_strings,
)

# Synthetic strings that resemble the delimiter and escape sequences used for packing.
EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "n",
    "商店",
    "\x1f",
    "\x1b",
    "\x1bn",
    "\x1bs",
    "\x1be",
    "\x1bes",
    "\x1b\x1f",
    "a\x1fb",
)


@pytest.fixture(scope="module")
def rows(spark):
    combinations = [
        (a, n % 2, b, c, n)
        for n, (a, b, c) in enumerate(product(EDGE_CASE_STRINGS, repeat=3))
    ]
    return create_literal_df(
        spark,
        combinations + combinations[::3],
        "a string, k int, b string, c string, n int",
    )


@pytest.mark.parametrize("texts", [[], ["b"], ["a", "b", "c"]])
def test_pack_and_unpack_strings_round_trip(rows, texts):
    packed_df = pack_strings(rows, texts)
    assert set(packed_df.columns) == {PACKED, *rows.columns} - set(texts)
    assert row_counts(unpack_strings(packed_df, texts), *rows.columns) == row_counts(
        rows
    )


def test_round_trip_preserves_invalid_utf8_bytes(spark):
    # Synthetic, deliberately invalid UTF-8.
    invalid_df = spark.range(1).selectExpr(
        "CAST(X'41E5' AS string) AS a", "CAST(X'FF1F801B' AS string) AS b"
    )
    unpacked_df = unpack_strings(pack_strings(invalid_df, ["a", "b"]), ["a", "b"])
    assert row_counts(unpacked_df.selectExpr("hex(a)", "hex(b)")) == {
        ("41E5", "FF1F801B"): 1
    }


def test_packed_aggregation_and_distinct_match_unpacked_results(rows):
    keys = ["a", "k", "b", "c"]
    assert row_counts(summarise_packed(rows, keys, total="sum(n)")) == row_counts(
        summarise(rows, keys, total="sum(n)")
    )
    assert row_counts(distinct_packed(rows.drop("n"))) == row_counts(
        rows.drop("n").distinct()
    )
