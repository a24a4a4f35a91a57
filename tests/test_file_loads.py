from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.printouts import (
    CARD_NUMBER,
    make_clearing_line,
    make_detail_record,
    make_settlement_report,
    make_summary_record,
)
from tests.support import (
    append_rows,
    row_counts,
    make_landed_file,
    files,
    write_input_tables,
    killed_at,
    list_leftover_work_dirs,
    sheet,
    stopped_at,
    table,
)
from tillbook.loading import clearing, feeds, mail, sheets, snapshots
from tillbook.loading.settlement import import_settlement_uploads
from tillbook.sources.clearing import clearing_file_inventory, clearing_record_details
from tillbook.storage.files import Journal, Location
from tillbook.storage.warehouse import Warehouse


def dump_warehouse(warehouse):
    parquet_files = Path(warehouse.root.path).rglob("*.parquet")
    return "".join(
        str(pq.ParquetFile(file).read().to_pylist()) for file in parquet_files
    )


@pytest.mark.parametrize(
    "stop",
    [
        (Journal, "record"),
        (Warehouse, "put", lambda _, table, *args, **kwargs: table == mail.BODIES),
    ],
    ids=["after all tables", "between tables"],
)
def test_messages_load_exactly_once_despite_interruption_and_redelivery(
    spark, warehouse, stop
):
    first_batch_df = files(spark, {"a": "one\r\n"}, "reject_mail")
    all_files_df = (
        first_batch_df.union(first_batch_df)
        .union(files(spark, {"b": "two"}, "settlement_mail"))
        .union(files(spark, {"c": ""}))
    )
    mail.MAIL_LOAD.run(first_batch_df, warehouse)
    with stopped_at(*stop):
        mail.MAIL_LOAD.run(all_files_df, warehouse)
    assert row_counts(
        mail.MAIL_LOAD.loaded(warehouse, mail.MESSAGES), "message_id"
    ) == {("a",): 1}
    for _ in range(2):
        mail.MAIL_LOAD.run(all_files_df, warehouse)
    assert row_counts(
        warehouse.read(mail.MESSAGES), "message_id", "body_chars", "load_run"
    ) == Counter([("a", 4, 1), ("b", 3, 2)])
    assert row_counts(warehouse.read(mail.BODIES), "body") == Counter(
        [("one\n",), ("two",)]
    )
    assert list_leftover_work_dirs(warehouse.root.path) == []


def test_card_numbers_are_masked_in_all_warehouse_tables(spark, warehouse):
    contents = {
        "IP755120-AA.txt": f"{make_clearing_line()}\n{make_clearing_line()[:50]}",
        "misnamed.txt": make_clearing_line(),
    }
    clearing.CLEARING_LOAD.run(files(spark, contents, "clearing"), warehouse)
    warehouse_dump = dump_warehouse(warehouse)
    assert "990007**********" in warehouse_dump
    assert CARD_NUMBER[6:] not in warehouse_dump
    assert row_counts(warehouse.read(clearing.ARCHIVE)) == row_counts(
        warehouse.read(clearing.RECORDS_TABLE)
    )


def test_reports_ignore_uncommitted_load_and_rerun_purges_card_numbers(
    spark, tmp_path, warehouse
):
    data = write_input_tables(
        tmp_path / "in",
        landed_files=[
            make_landed_file("IP755120-AA.1.txt", make_clearing_line(), "clearing")
        ],
    )

    def list_inventory_paths():
        return sorted(
            row_counts(
                clearing_file_inventory(spark, f"{warehouse.root.path},{data}"), "path"
            )
        )

    clearing.load_clearing_files(spark, data, warehouse.root.path)
    append_rows(
        Path(data),
        "landed_files",
        [make_landed_file("IP755120-AA.2.txt", make_clearing_line(), "clearing")],
    )
    with killed_at(Journal, "record"):
        clearing.load_clearing_files(spark, data, warehouse.root.path)
    assert list_leftover_work_dirs(warehouse.root.path) != []
    assert list_inventory_paths() == [("IP755120-AA.1.txt",)]
    clearing.load_clearing_files(spark, data, warehouse.root.path)
    assert list_inventory_paths() == [("IP755120-AA.1.txt",), ("IP755120-AA.2.txt",)]
    assert list_leftover_work_dirs(warehouse.root.path) == []
    assert CARD_NUMBER[6:] not in dump_warehouse(warehouse)


def test_clearing_details_are_typed_and_queryable_without_source_file(
    spark, tmp_path, warehouse
):
    fields = {
        "reconciliation_amount": 1250,
        "fee_reconciliation_amount": -7,
        "reconciliation_date": "240229",
    }
    lines = [
        make_clearing_line(arn="1" * 23, free_text=f"card {CARD_NUMBER}", **fields),
        make_clearing_line(arn="2" * 23),
    ]
    data = write_input_tables(
        tmp_path / "in",
        landed_files=[
            make_landed_file("IP755120-AA.txt", "\n".join(lines), "clearing")
        ],
    )
    assert clearing.load_clearing_details(spark, data, warehouse.root.path).count() == 2
    assert CARD_NUMBER[6:] not in dump_warehouse(warehouse)
    details_df = clearing_record_details(
        spark,
        f"{warehouse.root.path},{write_input_tables(tmp_path / 'empty')}",
        arn="1" * 23,
    )
    assert row_counts(details_df, *fields, "free_text") == {
        (1250, -7, date(2024, 2, 29), "card 990007**********"): 1
    }


def test_feed_import_registers_each_file_once_despite_killed_run(
    spark, tmp_path, warehouse
):
    landed_files = [
        make_landed_file(
            "IP755120-AA.txt",
            f"{make_clearing_line()}\n{make_clearing_line()}\ncut",
            "clearing",
        ),
        make_landed_file("misnamed.txt", make_clearing_line(), "clearing"),
        sheet("non_sale_fees", "2024,1,7,1.00,2.00", "2024,January,7,1.00,2.00"),
        sheet("adjustments", ",fx,2,,1.00,"),
        make_landed_file("empty.csv", "", "adjustments"),
        make_landed_file("stray", "text", "unknown"),
    ]
    data = write_input_tables(tmp_path / "in", landed_files=landed_files * 2)

    def run_import(*feed_names):
        return row_counts(
            feeds.import_landed_feeds(
                spark, data, feed_names, warehouse_dir=warehouse.root.path
            ).drop("feed")
        )

    assert run_import("non_sale_fees") == {("non_sale_fees.csv", 1, True, 1, 1): 1}
    with killed_at(
        Warehouse, "put", lambda _, table, *args, **kwargs: table.endswith("_archive")
    ):
        run_import()
    assert feeds.read_file_registry(warehouse).count() == 1
    for _ in range(2):
        assert sorted(run_import().elements()) == [
            ("IP755120-AA.txt", 2, True, 2, 1),
            ("adjustments.csv", 2, True, 1, 0),
            ("empty.csv", 2, True, 0, 0),
            ("misnamed.txt", 2, False, 0, 0),
            ("non_sale_fees.csv", 1, True, 1, 1),
            ("stray", 2, False, 0, 0),
        ]
    assert row_counts(warehouse.published("adjustments"), "bid", "path") == {
        (2, "adjustments.csv"): 1
    }
    assert list_leftover_work_dirs(warehouse.root.path) == []
    assert CARD_NUMBER[6:] not in dump_warehouse(warehouse)


def test_settlement_import_filters_by_path_and_preserves_source_files(spark, tmp_path):
    content = make_settlement_report(
        "VSS-110", make_summary_record("A")
    ) + make_settlement_report("VSS-140", make_detail_record("B"))
    matching_paths = [
        "agent_a/upload/EP747_20240501.txt",
        "agent_b/upload/EP747-EU-INT-240501.TXT",
    ]
    ignored_paths = [
        "agent_a/upload/old/EP747_20240501.txt",
        "agent_b/upload/EP747-INT-240501.txt",
    ]
    for path in (
        tmp_path / "uploads" / name for name in matching_paths + ignored_paths
    ):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
    for _ in range(2):
        totals_df = import_settlement_uploads(
            spark, "", str(tmp_path / "uploads"), str(tmp_path / "warehouse")
        )
    assert row_counts(totals_df) == Counter(
        (path, report_type, 1, Decimal(2), None)
        for path in matching_paths
        for report_type in ("VSS-110", "VSS-140")
    )
    assert all(
        (tmp_path / "uploads" / name).read_text() == content
        for name in matching_paths + ignored_paths
    )


def test_adjustment_load_appends_uploads_and_quarantines_invalid_lines(
    spark, tmp_path, warehouse
):
    def make_upload(name, *lines):
        return sheet("adjustments", *lines, path=name)

    existing_row = {"created_at": datetime(2024, 1, 1), "bid": 1}
    landed_files = [
        make_upload("a.csv", ",fx,2,,1.00,", ",fx,two,,1.00,"),
        make_upload("a.tmp", ",fx,9,,1.00,"),
    ]
    data = write_input_tables(
        tmp_path / "in",
        adjustments=[existing_row, existing_row],
        landed_files=landed_files,
    )
    sheets.load_manual_adjustments(
        spark, data, date(2024, 5, 1), warehouse_dir=warehouse.root.path
    )
    append_rows(Path(data), "landed_files", [make_upload("b.csv", ",fx,3,,1.00,")])
    adjustments_df = sheets.load_manual_adjustments(
        spark, data, date(2024, 5, 2), warehouse_dir=warehouse.root.path
    )
    expected = {
        (1, datetime(2024, 1, 1)): 2,
        (2, datetime(2024, 5, 1, 9)): 1,
        (3, datetime(2024, 5, 2, 9)): 1,
    }
    assert row_counts(adjustments_df, "bid", "created_at") == expected
    assert row_counts(warehouse.read("adjustments_quarantine")) == {
        ("a.csv", 3, "value", 1): 1
    }
    assert row_counts(warehouse.read("adjustments_archive"), "path") == Counter(
        [("a.csv",), ("b.csv",)]
    )


def test_onboarding_staging_table_contains_only_latest_run(spark, warehouse):
    for application_id in ("A", "B"):
        content = f"header\n{application_id},  Shop  ,,,,2024-01-01 09:00:00,,,,,,,\nIDLE,,,,,,,,,,,,"
        sheets.PHASE_LOAD.run(
            files(spark, {f"{application_id}.csv": content}, "onboarding"), warehouse
        )
    columns = ("application_id", "business_name", "activity")
    assert row_counts(warehouse.read("onboarding_phases_staging"), *columns) == {
        ("B", "  Shop", "quotation"): 1
    }
    assert row_counts(warehouse.read("onboarding_phases"), "application_id") == Counter(
        [("A",), ("B",)]
    )


def test_snapshot_is_appended_once_despite_interruption(spark, tmp_path, warehouse):
    merchants = [{"merchant_id": 1, "merchant_name": ""}, {"merchant_id": 2}]
    existing_snapshots = [
        {"id": 5, "loaded_at": datetime(2024, 5, 1), "filename": "old.csv", "bid": 1}
    ]
    data = write_input_tables(
        tmp_path / "in", merchants=merchants, manager_snapshots=existing_snapshots
    )
    with stopped_at(
        Location, "move_to", lambda source, target: snapshots.ARCHIVE in target.path
    ):
        snapshots.append_manager_snapshot(
            spark, data, date(2024, 5, 2), warehouse_dir=warehouse.root.path
        )
    for day in (2, 2, 3):
        log_df = snapshots.append_manager_snapshot(
            spark, data, date(2024, 5, day), warehouse_dir=warehouse.root.path
        )
    assert row_counts(log_df, "bid", "merchant_name") == {
        (1, None): 1,
        (1, ""): 2,
        (2, None): 2,
    }
    assert len(row_counts(snapshots.read_log(warehouse), "id")) == 5
    archived_files = sorted(
        path.name for path in Path(warehouse.folder(snapshots.ARCHIVE).path).iterdir()
    )
    assert archived_files == ["20240502T010000.csv", "20240503T010000.csv"]


def test_late_arriving_file_is_loaded(spark, warehouse):
    landed_files = [make_landed_file("prompt", "", "reject_mail")]
    mail.MAIL_LOAD.run(table(spark, "landed_files", landed_files), warehouse)
    landed_files.append(
        make_landed_file("held up", "", "reject_mail")
        | {"received_at": datetime(2020, 1, 1, 0, 0, 0, 1)}
    )
    mail.MAIL_LOAD.run(table(spark, "landed_files", landed_files), warehouse)
    assert row_counts(
        warehouse.read(mail.MESSAGES), "message_id", "load_run"
    ) == Counter([("prompt", 1), ("held up", 2)])
