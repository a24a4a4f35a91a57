"""Streaming tests. Each stream receives out-of-order rows in several batches and is interrupted once."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests.printouts import make_clearing_line
from tests.support import (
    append_rows,
    assert_matches_expected_sql,
    row_counts,
    make_landed_file,
    write_input_tables,
    stopped_at,
    table,
)
from tests.tangled import generate_random_tables
from tillbook.catalog import JOBS
from tillbook.sources import inputs
from tillbook.storage.files import Journal
from tillbook.storage.mutable import MutableTable
from tillbook.streaming import cases, files, managers, postings

STREAMED_TABLES = {
    "stream_clearing_files": "landed_files",
    "stream_mail_messages": "landed_files",
    "stream_daily_turnover": "postings",
    "stream_latest_postings": "postings",
    "stream_chargeback_cases": "ledger_events",
    "stream_manager_history": "manager_snapshots",
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_independent_of_ordering_batching_and_restarts(spark, tmp_path, name):
    source = STREAMED_TABLES[name]
    rows = generate_random_tables(seed=2)[source]
    if source == "landed_files":
        rows += [
            make_landed_file(f"mail/{n}", "Line\r\n" * n, "reject_mail")
            for n in range(12)
        ] * 2
        rows += [
            make_landed_file(
                f"IP755120-AA.{n}.txt", make_clearing_line(amount=n), "clearing"
            )
            for n in range(12)
        ] * 2
    random.Random(3).shuffle(rows)
    data_dir = write_input_tables(tmp_path / "in")
    warehouse_dir = str(tmp_path / "warehouse")

    append_rows(tmp_path / "in", source, rows[0::3])
    JOBS[name](spark, data_dir, warehouse_dir)
    append_rows(tmp_path / "in", source, rows[1::3])
    with stopped_at(
        Journal, "record", lambda journal, **changes: not changes.get("swap")
    ):
        JOBS[name](spark, data_dir, warehouse_dir)
    append_rows(tmp_path / "in", source, rows[2::3])
    JOBS[name](spark, data_dir, warehouse_dir)
    append_rows(tmp_path / "in", source, [])
    assert_matches_expected_sql(
        JOBS[name](spark, data_dir, warehouse_dir), name, data_dir
    )


def test_batch_replay_is_idempotent(spark, warehouse):
    def make_sales_df(*ids):
        sale = {
            "postingtime": datetime(2024, 5, 1),
            "transactiontype": "Sale",
            "transactionstatus": "Paid",
        }
        return table(spark, "postings", [{**sale, "datalakeid": n} for n in ids])

    for batch_id, batch_df in (
        (0, make_sales_df(1, 1)),
        (0, make_sales_df(1, 1)),
        (1, make_sales_df(1, 2)),
        (1, make_sales_df(1, 2)),
    ):
        postings.add_turnover(
            postings.extract_settled_sales(batch_df), batch_id, warehouse
        )
    assert row_counts(
        MutableTable(warehouse, postings.TURNOVER_TABLE).read(),
        "businessid",
        "transaction_count",
    ) == {(None, 2): 1}


def test_late_snapshots_split_and_remove_validity_intervals(spark, warehouse):
    def merge_batch(batch_id, *snapshots):
        rows = [
            {
                "id": day,
                "bid": 1,
                "loaded_at": datetime(2024, 5, day, batch_id),
                **dict.fromkeys(managers.MANAGER_NAME_COLUMNS, name),
            }
            for day, name in snapshots
        ]
        managers.merge_snapshots(
            table(spark, "manager_snapshots", rows), batch_id, warehouse
        )
        return sorted(
            row_counts(
                MutableTable(warehouse, managers.HISTORY_TABLE).read(),
                "sequence",
                managers.MANAGER_NAME_COLUMNS[0],
                "valid_to",
            )
        )

    assert merge_batch(0, (1, "Ann"), (5, "Ann")) == [(1, "Ann", None)]
    assert merge_batch(1, (3, "Bo")) == [
        (1, "Ann", date(2024, 5, 2)),
        (2, "Bo", date(2024, 5, 4)),
        (3, "Ann", None),
    ]
    assert merge_batch(2, (3, "Ann")) == [(1, "Ann", None)]


def test_drop_folder_files_are_loaded_exactly_once(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    for name in ("a.csv", "b.csv"):
        (tmp_path / "drop" / name).write_text(
            "header\n2024-01-31,1,07,E1,GBP,GCMS,1.00,\n"
        )
        loaded_files_df = files.load_drop_folder(
            spark,
            str(tmp_path / "drop"),
            "mastercard_fees",
            str(tmp_path / "warehouse"),
        )
    assert sorted(row_counts(loaded_files_df, "path", "load_run").elements()) == [
        ("a.csv", 1),
        ("b.csv", 2),
    ]
    assert (
        spark.read.parquet(str(tmp_path / "warehouse" / "mastercard_fees")).count() == 2
    )


def test_tracks_only_cases_and_matches_sales_regardless_of_arrival_order(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(cases, "SALES_PER_PARTITION", 100)

    def make_event(txn_id, type_id, **overrides):
        return {
            "transaction_id": txn_id,
            "event_type_id": type_id,
            "transaction_time": datetime(2024, 5, 1),
            **overrides,
        }

    def process_batch(batch_id, *events):
        cases.track_cases(
            cases.extract_sales_and_case_events(table(spark, "ledger_events", events)),
            batch_id,
            warehouse,
        )
        return MutableTable(warehouse, cases.CASES_TABLE).read()

    sales = [make_event(n, 0, source_ref=str(n)) for n in range(500)]
    cases_df = process_batch(
        0,
        *sales,
        make_event(900, 11, txn_first_id=7),
        make_event(901, 11, txn_first_id=650),
    )
    assert sorted(row_counts(cases_df, "sale_id", "mid")) == [(7, "7"), (650, None)]
    unchanged_files = {file for file in cases_df.inputFiles() if "part=0" in file} | {
        *warehouse.read(cases.SALES_TABLE).inputFiles()
    }
    for _ in range(2):
        cases_df = process_batch(
            1,
            make_event(650, 0, source_ref="late"),
            make_event(902, 11, txn_first_id=321),
        )
    assert sorted(row_counts(cases_df, "sale_id", "mid", "event_count")) == [
        (7, "7", 1),
        (321, "321", 1),
        (650, "late", 1),
    ]
    assert unchanged_files <= {
        *cases_df.inputFiles(),
        *warehouse.read(cases.SALES_TABLE).inputFiles(),
    }


def test_small_batches_do_not_rewrite_latest_postings_until_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(postings, "MAX_PENDING_BATCHES", 2)

    def merge_batch(batch_id, **month_by_txn):
        rows = [
            {
                "transactionid": txn_id,
                "datalakeid": month,
                "postingtime": datetime(2023, month, 1),
            }
            for txn_id, month in month_by_txn.items()
        ]
        postings.merge_latest(
            postings.extract_transaction_states(table(spark, "postings", rows)),
            batch_id,
            warehouse,
        )
        latest_rows = sorted(
            row_counts(
                postings.read_latest(warehouse), "transactionid", "datalakeid"
            ).elements()
        )
        return [month for _, month in latest_rows], set(
            MutableTable(warehouse, postings.LATEST_TABLE).read().inputFiles()
        )

    _, initial_files = merge_batch(0, a=1, b=2, c=3, d=4, e=5)
    assert merge_batch(1, a=9, f=9) == ([9, 2, 3, 4, 5, 9], initial_files)
    assert merge_batch(2, a=8, e=1) == ([9, 2, 3, 4, 5, 9], initial_files)
    months, compacted_files = merge_batch(3, f=10)
    assert (months, len(initial_files & compacted_files)) == ([9, 2, 3, 4, 5, 10], 3)
    assert MutableTable(warehouse, postings.LATEST_TABLE).read().count() == 6
    assert merge_batch(4, b=11) == ([9, 11, 3, 4, 5, 10], compacted_files)


def test_backlog_is_processed_in_multiple_batches(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(inputs, "MAX_BATCH_BYTES", 1)
    rows = generate_random_tables(seed=8)["postings"]
    data_dir = write_input_tables(tmp_path / "in", postings=rows[0::2])
    append_rows(tmp_path / "in", "postings", rows[1::2])
    assert_matches_expected_sql(
        postings.stream_daily_turnover(spark, data_dir, warehouse.root.path),
        "stream_daily_turnover",
        data_dir,
    )
    assert MutableTable(warehouse, postings.TURNOVER_TABLE).notes["batch"] == 1


def test_stream_with_trigger_interval_keeps_processing_new_rows(
    spark, tmp_path, warehouse
):
    data_dir = write_input_tables(
        tmp_path / "in", landed_files=[make_landed_file("first", "", "reject_mail")]
    )
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            files.stream_mail_messages,
            spark,
            data_dir,
            warehouse.root.path,
            "100 milliseconds",
        )
        while not (spark.streams.active or stream_future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                new_files_df = table(
                    spark,
                    "landed_files",
                    [make_landed_file("second", "", "reject_mail")],
                )
                new_files_df.write.parquet(f"{data_dir}/landed_files.parquet", "append")
                query.processAllAvailable()
            finally:
                query.stop()
    assert row_counts(stream_future.result(), "message_id") == {
        ("first",): 1,
        ("second",): 1,
    }


@pytest.mark.parametrize(
    ("feed", "stored", "statement"),
    [
        ("clearing", "clearing_records", "load_clearing_files"),
        ("reject_mail", "reject_errors", "load_reject_errors"),
        ("onboarding", "onboarding_phases", "load_onboarding_phases"),
    ],
)
def test_drop_folder_load_matches_landed_files_load(
    spark, sample_data, tmp_path, feed, stored, statement
):
    data_dir = sample_data / "sf0.001"
    for landed_file in pq.read_table(
        data_dir / "landed_files.parquet", filters=[("feed", "=", feed)]
    ).to_pylist():
        file = tmp_path / "drop" / landed_file["path"]
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(landed_file["content"].encode())
    files.load_drop_folder(
        spark, str(tmp_path / "drop"), feed, str(tmp_path / "warehouse")
    )
    assert_matches_expected_sql(
        spark.read.parquet(str(tmp_path / "warehouse" / stored)).drop("load_run"),
        statement,
        data_dir,
    )
