import textwrap
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    with_conflicting_columns,
    documents,
    prose,
    read_sample_rows,
)
from tillbook.llm.alignment import longest_increasing_subsequence, patience_align
from tillbook.llm.jobs import document_licenses
from tillbook.llm.license_texts import TEMPLATES, LicenseTemplate
from tillbook.llm.licenses import LicenseScanner, scan_licenses

scan = LicenseScanner().scan
small_lists = st.lists(st.integers(0, 7), max_size=9)


def render_template(template: LicenseTemplate) -> str:
    return " ".join(template.text.replace("[", "").replace("]", "").split())


@settings(deadline=None, database=None)
@given(small_lists)
def test_increasing_subsequence_has_maximum_length(values):
    def is_strictly_increasing(sequence):
        return all(a < b for a, b in pairwise(sequence))

    indices = longest_increasing_subsequence(values)
    assert is_strictly_increasing(indices)
    assert is_strictly_increasing([values[i] for i in indices])
    assert not any(map(is_strictly_increasing, combinations(values, len(indices) + 1)))


@settings(deadline=None, database=None)
@given(small_lists, small_lists)
def test_alignment_pairs_equal_items_in_order(left, right):
    pairs = patience_align(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(pairs)
    )


def test_aligns_repeated_words_between_anchors_and_drops_out_of_order_anchor():
    text = "Z A x the y B x the y C".split()
    template = "A the B the C Z".split()
    assert patience_align(text, template) == [(1, 0), (3, 1), (5, 2), (7, 3), (9, 4)]


def test_distinguishes_each_template_from_similar_licenses_in_code_comment():
    for template in TEMPLATES:
        notice = textwrap.indent(
            textwrap.fill(render_template(template).upper(), 40), " * "
        )
        assert [
            match[:3] for match in scan(f"{prose(1, 30)}\n{notice}\n{prose(2, 30)}")
        ] == [(*template[:2], 1)]


def test_coverage_is_fraction_of_template_words_matched():
    words = render_template(
        max(
            (template for template in TEMPLATES if template.license == "ISC"),
            key=lambda template: len(template.text),
        )
    ).split()
    words[3:5] = ["lend", "out", "and", "change"]
    assert [match[:3] for match in scan(" ".join(words))] == [
        ("ISC", "permissive", 32 / 34)
    ]
    assert scan(" ".join(words[:20])) == scan(" ".join(reversed(words))) == []


@pytest.mark.parametrize(
    "text",
    [
        "Released under the Acme License.",
        "Er fuhr mit the license released under protest.",
        "All human rights are reserved.",
        "Licensed under CC BY-NC 3.0.",
        "This work is licensed under the GNU General Public License, version 7.",
    ],
)
def test_similar_wording_produces_no_false_positives(text):
    assert scan(text) == []


def test_reports_code_point_offsets_for_multiple_notices():
    text = (
        "\U0001f600 é "
        + "All rights reserved. " * 3
        + prose(3, 50_000)
        + " Licenced under the “MIT” licence"
    )
    assert [text[start:end] for *_, start, end in scan(text)] == [
        "Licenced under the “MIT” licence",
        *["All rights reserved"] * 3,
    ]


def test_handles_edge_case_rows_with_custom_templates(spark):
    custom_templates = [
        LicenseTemplate("House", "restricted", "a [repeated] row of many words")
    ]
    results = scan_licenses(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), custom_templates
    ).collect()
    assert len(results) == len(EDGE_CASE_ROWS)
    assert [(row.doc_id, *match) for row in results for match in row.licenses] == [
        (909, "House", "restricted", 5 / 6, 0, 31)
    ] * 3
    assert scan_licenses(documents(spark, [])).collect() == []


def test_detects_licenses_in_sample_data(spark, sample_data):
    license_by_marker = {
        "MIT L": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "CC BY": "CC-BY-NC-4.0",
    }
    license_by_marker["All rights"] = "LicenseRef-All-Rights-Reserved"
    text_by_id = dict(
        read_sample_rows(sample_data / "sf0.01", "documents", "doc_id", "text")
    )
    results = document_licenses(spark, str(sample_data / "sf0.01")).collect()
    assert len(results) == len(text_by_id)
    assert {row.license for row in results} == {None, *license_by_marker.values()}
    for row in results:
        expected = {
            name
            for marker, name in license_by_marker.items()
            if marker in text_by_id[row.doc_id]
        }
        assert {
            notice.split(":")[0] for notice in row.notices.split(",") if notice
        } == expected
