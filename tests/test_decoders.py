"""Tests for the landed text file decoders. All inputs, including the malformed ones, are synthetic."""

import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

from tests.printouts import (
    CARD_NUMBER,
    make_clearing_line,
    make_detail_record,
    reject_mail,
    make_settlement_report,
    make_summary_record,
)
from tests.support import row_counts, make_landed_file, files, write_input_tables
from tillbook.sources import clearing, deliveries, rejects, settlement
from tillbook.sources.delimited import decode_records
from tillbook.sources.deliveries import each_piece_once, split_into_lines, read_folder


def test_numbers_lines_with_mixed_line_endings(spark):
    contents = {
        "empty": "",
        "blank": "\n",
        "mixed": "a\r\n\nb\rc\n",
        "unfinished": "d\n\r\ne",
    }
    assert sorted(row_counts(split_into_lines(files(spark, contents), "path"))) == [
        ("blank", 1, ""),
        ("mixed", 1, "a"),
        ("mixed", 2, ""),
        ("mixed", 3, "b\rc"),
        ("unfinished", 1, "d"),
        ("unfinished", 2, ""),
        ("unfinished", 3, "e"),
    ]


def test_file_chunking_preserves_lines(spark, monkeypatch):
    monkeypatch.setattr(deliveries, "PIECE_LENGTH", 4)
    rng = random.Random(2)
    files_df = files(
        spark,
        {
            str(n): "".join(rng.choices(["a", "😀", "\n", "\r\n", "\r"], k=n))
            for n in range(60)
        },
    )
    chunks_df = each_piece_once(files_df.union(files_df))
    assert chunks_df.count() > 200
    assert row_counts(split_into_lines(chunks_df, "path")) == row_counts(
        split_into_lines(files_df, "path")
    )


def test_read_folder_recurses_and_returns_relative_paths(spark, tmp_path):
    folder = tmp_path / "drop box"
    (folder / "sub").mkdir(parents=True)
    (folder / "sub" / "copy of é.txt").write_bytes(b"caf\xc3\xa9 \xff")
    assert row_counts(read_folder(spark, f"{folder}/", "feed"), "path", "content") == {
        ("sub/copy of é.txt", "café �"): 1
    }


def test_csv_decoding_unquotes_values_and_flags_malformed_records(spark):
    lines = [
        "﻿name,n",
        '"a, ""b""",007',
        " 0\\1 ,",
        "NULL,NULL",
        '"",1',
        "#x,2",
        "short",
        "a,1,",
        "",
        "a,1.5",
    ]
    records = decode_records(
        files(spark, {"f": "\r\n".join(lines)}), {"name": "string", "n": "int"}
    ).orderBy("line_no")
    assert [row.fault or (row["name"], row.n) for row in records.collect()] == [
        ('a, "b"', 7),
        (" 0\\1 ", None),
        (None, None),
        (None, 1),
        ("#x", 2),
        "cells",
        "cells",
        "cells",
        "value",
    ]


def test_clearing_fields_are_sliced_by_character_offset(spark):
    line = make_clearing_line(
        amount=-1250,
        acceptor_name="商店 😀 $1\\",
        acceptor_country="GB",
        rate_designator="Q7",
    )
    record = clearing.decode_lines(
        files(spark, {"in/IP755120-AA.txt": f"H IP755120-AA\r\n \t{line} \r\n"})
    ).first()
    assert (record.line_no, record.fault, record.masked_pan, record.amount) == (
        2,
        None,
        "990007**********",
        -1250,
    )
    assert (record.acceptor_name, record.acceptor_country, record.rate_designator) == (
        "商店 😀 $1\\",
        "GB ",
        "Q7",
    )
    assert (record.local_time, record.settlement_date) == (
        datetime(2024, 3, 10, 2, 30),
        date(2024, 3, 12),
    )


def test_malformed_clearing_lines_have_all_fields_nulled(spark):
    malformed_lines = [
        make_clearing_line()[:400],
        "",
        make_clearing_line() + "0",
        make_clearing_line(amount="00000000-001", acceptor_name=CARD_NUMBER),
        make_clearing_line(settlement_date="230229", acceptor_name=CARD_NUMBER),
        make_clearing_line(local_time="240101240000"),
    ]
    contents = {
        "IP755120-AA.txt": "\n".join(malformed_lines),
        "IP755120-AA/x.txt": "",
        "IP755120-AA.TXT": make_clearing_line(),
    }
    lines = clearing.decode_lines(files(spark, contents))
    assert row_counts(lines, "line_no", "fault", "line_length") == Counter(
        [
            (1, "length", 400),
            (2, "length", 0),
            (3, "length", 672),
            *((n, "field", 671) for n in (4, 5, 6)),
        ]
        + [(0, "name", None)] * 2
    )
    assert set(row_counts(lines, *clearing.LAYOUT)) == {(None,) * len(clearing.LAYOUT)}


def test_clearing_record_details_cover_full_layout(spark, tmp_path):
    spans = [
        *(field[:2] for field in clearing.LAYOUT.values()),
        *clearing.OTHER_FIELDS.values(),
    ]
    assert sorted(n for start, end in spans for n in range(start, end + 1)) == list(
        range(2, 672)
    )
    rng = random.Random(3)
    characters = list(make_clearing_line())
    text_fields = {
        name: (start, end)
        for name, (start, end, field_type) in clearing.FULL_LAYOUT.items()
        if field_type == "free"
    }
    for start, end in clearing.OTHER_FIELDS.values():
        characters[start - 1 : end] = rng.choices("ABCé商123", k=end - start + 1)
    data_dir = write_input_tables(
        tmp_path,
        landed_files=[
            make_landed_file("IP755120-AA.txt", "".join(characters), "clearing")
        ]
        * 2,
    )
    (record,) = clearing.clearing_record_details(spark, data_dir).collect()
    assert all(
        record[name] == "".join(characters[start - 1 : end])
        for name, (start, end) in text_fields.items()
    )
    assert [
        record[name] for name in clearing.OTHER_FIELDS if name not in text_fields
    ] == [None] * 3
    assert CARD_NUMBER not in str(record)


def test_report_boundaries_match_sequential_parsing(spark, monkeypatch):
    rng = random.Random(7)
    line_variants = [
        "REPORT ID: A",
        "END OF A REPORT",
        "REPORT ID: B END OF B REPORT",
        "END OF REPORT",
        "CAUTION: REPORT ID:",
        " ",
    ]
    contents = {str(n): rng.choices(line_variants, k=14) for n in range(150)}
    expected = Counter()
    for path, lines in contents.items():
        report_line_nos = []
        for line_no, line in enumerate(lines, start=1):
            if line in line_variants[:4] and (report_line_nos or "REPORT ID:" in line):
                report_line_nos.append(line_no)
                if len(report_line_nos) > 1 and line in line_variants[1:3]:
                    expected.update(
                        (path, n, report_line_nos[0]) for n in report_line_nos
                    )
                    report_line_nos = []
    monkeypatch.setattr(deliveries, "PIECE_LENGTH", 10)
    files_df = files(
        spark, {path: "\n".join(lines) for path, lines in contents.items()}
    )
    for input_df in (files_df, settlement.report_pieces(files_df)):
        assert (
            row_counts(settlement.tag_lines(input_df), "path", "line_no", "report_line")
            == expected
        )


def test_section_hierarchy_matches_ancestor_traversal(spark):
    rng = random.Random(11)
    contents, expected = {}, Counter()
    for path in map(str, range(25)):
        reports = []
        for first_line in (2, 64):
            lines, sections, indent = [], [], 0
            for line_no in range(first_line, first_line + 60):
                indent = max(0, indent + rng.choice([1, 1, 1, 1, 1, 2, 0, -1, -4]))
                if rng.random() < 0.7:
                    sections.append((indent, f"É {line_no}"))
                    lines.append(" " * indent + f"É   {line_no} ")
                    continue
                lines.append(" " * indent + "R" * 51)
                titles, min_indent = [], indent
                for section_indent, title in reversed(sections):
                    if section_indent < min_indent:
                        titles = [title, *titles]
                        min_indent = section_indent
                expected[(path, line_no, *(titles + [""] * 10)[:10])] += 1
            reports.append(make_settlement_report("VSS-110", *lines))
        contents[path] = "".join(reports)
    records = settlement.with_hierarchy(
        settlement.tag_lines(files(spark, contents))
    ).filter("tag = 'record'")
    assert any(row[-1] for row in expected)
    assert (
        row_counts(records, "path", "line_no", *settlement.HIERARCHY_COLUMNS)
        == expected
    )


def test_settlement_records_use_last_header_values_per_report(spark):
    content = make_settlement_report(
        "VSS-110",
        "REPORTING FOR:   1 FIRST PAGE      PROC DATE:  05may24",
        make_summary_record(" NET  SALES", "1,200", "1,234.50", "", "1,234.50CR"),
        "REPORTING FOR:   2 A:B      REPORT DATE:  31FEB24",
        make_summary_record(" OVERFLOW", credit="********"),
    ) + make_settlement_report(
        "VSS-130",
        " " * 60 + "AMOUNT  CREDITS  DEBITS",
        make_detail_record("FEES", debit="-0.07"),
    )
    records = settlement.decode_records(files(spark, {"f": content}))
    columns = (
        "reporting_for",
        "proc_date",
        "report_date",
        "name",
        *settlement.NUMBER_FIELDS,
        "amount",
    )
    assert row_counts(records.filter("fault IS NULL"), *columns) == Counter(
        [
            (
                "2 A:B",
                date(2024, 5, 5),
                None,
                "NET SALES",
                1200,
                Decimal("1234.50"),
                None,
                "1,234.50CR",
            ),
            (None, None, None, "FEES", 1, Decimal(2), Decimal("-0.07"), "9.00DB"),
        ]
    )
    assert row_counts(records.filter("fault IS NOT NULL"), "line_no") == {(5,): 1}


def test_parses_reject_pages_into_messages_errors_and_details(spark):
    full_page = [
        " FILE ID: 001    SOURCE MESSAGE #:   0007    SOURCE AMOUNT: 1,000.25    FILE ID: 002",
        " ERROR      SOURCE",
        "      STRAY WORDS",
        " 0472    FIRST PART    0007    D0043 S04",
        " CODE    DESCRIPTION    MESSAGE #    ELEMENT ID",
        "         SECOND.  THIRD",
        " 0311    SHORT    0007    D0004",
        " MESSAGE DETAILS",
        "   D0043 S01    0042",
        "   TWO    VALUES    HERE",
        " CODE",
    ]
    contents = {
        "mail": reject_mail(full_page, [" SOURCE AMOUNT: UNKNOWN"]),
        "nothing": reject_mail(),
    }
    lines = rejects.extract_page_lines(files(spark, contents))
    assert row_counts(
        rejects.parse_rejected_messages(lines),
        "run_date",
        "file_id",
        "message_number",
        "source_amount",
    ) == Counter(
        [
            (date(2024, 1, 31), "002", "0007", Decimal("1000.25")),
            (date(2024, 1, 31), None, None, None),
        ]
    )
    assert row_counts(
        rejects.parse_message_errors(lines), "error_code", "description", "element_id"
    ) == Counter(
        [("0472", "FIRST PART SECOND.  THIRD", "D0043 S04"), ("0311", "SHORT", "D0004")]
    )
    assert row_counts(
        rejects.parse_message_details(lines), "detail_key", "detail_value"
    ) == Counter([("D0043 S01", "0042"), ("TWO", ""), ("CODE", "")])
