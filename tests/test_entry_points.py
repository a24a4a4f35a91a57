"""Tests for exports, the nightly refresh, data quality suites, audits and the CLI."""

import csv
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    assert_matches_expected_sql,
    row_counts,
    killed_at,
    list_leftover_work_dirs,
    run_expected_sql,
    stopped_at,
)
from tillbook import cli
from tillbook.catalog import JOBS
from tillbook.loading import bulk, daily, sheets
from tillbook.operators.columns import create_literal_df
from tillbook.plans import exports, finance, refresh, revenue
from tillbook.quality import audits, report
from tillbook.sources.inputs import Inputs
from tillbook.storage.files import Location


@pytest.fixture
def data(sample_data):
    return str(sample_data / "sf0.01")


def test_chargeback_export_is_sorted_by_store_and_overwritten_on_rerun(
    spark, data, tmp_path
):
    def read_exported_cases():
        part_files = sorted((tmp_path / "chargeback_cases").glob("*.csv"))
        return [
            (row["mid"], row["sale_time"])
            for part in part_files
            for row in csv.DictReader(part.read_text().splitlines())
        ]

    exports.export_chargeback_cases(
        spark, data, start_date=date(2023, 1, 1), output_dir=str(tmp_path)
    )
    all_cases = read_exported_cases()
    assert len(all_cases) > 50
    assert all_cases == sorted(all_cases)
    store = all_cases[0][0]
    exports.export_chargeback_cases(
        spark, data, start_date=date(2023, 1, 1), store=store, output_dir=str(tmp_path)
    )
    assert read_exported_cases() == [case for case in all_cases if case[0] == store]


def test_daily_export_writes_one_file_per_day_and_overwrites_only_requested_day(
    spark, data, tmp_path
):
    exported_df = exports.export_direct_transactions_day(
        spark, data, output_dir=str(tmp_path)
    )
    filenames = [f"transactions_2024-05-{day}.csv" for day in range(13, 20)]
    assert sorted(path.name for path in tmp_path.iterdir()) == filenames
    lines_by_file = {
        name: (tmp_path / name).read_text().splitlines() for name in filenames
    }
    assert {lines[0] for lines in lines_by_file.values()} == {
        ",".join(exported_df.columns)
    }
    assert min(map(len, lines_by_file.values())) == 1

    for name in filenames:
        (tmp_path / name).write_text("earlier")
    exports.export_direct_transactions_day(
        spark, data, day=date(2024, 5, 19), output_dir=str(tmp_path)
    )
    assert {(tmp_path / name).read_text() for name in filenames[:-1]} == {"earlier"}
    assert sorted((tmp_path / filenames[-1]).read_text().splitlines()) == sorted(
        lines_by_file[filenames[-1]]
    )


def test_rerun_of_killed_export_removes_temp_files(spark, data, tmp_path):
    with killed_at(Location, "move_to"):
        exports.export_direct_transactions_day(
            spark, data, day=date(2024, 5, 19), output_dir=str(tmp_path)
        )
    assert list_leftover_work_dirs(tmp_path) != []
    exports.export_direct_transactions_day(
        spark, data, day=date(2024, 5, 19), output_dir=str(tmp_path)
    )
    assert [path.name for path in tmp_path.iterdir()] == ["transactions_2024-05-19.csv"]


def test_interrupted_refresh_resumes_without_rebuilding_completed_tables(
    spark, data, warehouse
):
    def run_refresh(output):
        return refresh.refresh_reporting_tables(
            spark, data, outputs=[output], warehouse_dir=warehouse.root.path
        )

    def get_mart_files():
        return set(warehouse.read("financial_report_records").inputFiles())

    with stopped_at(revenue, "report_from_mart"):
        run_refresh("combined_revenue_report")
    initial_files = get_mart_files()
    expected = Counter(
        (name, run_expected_sql(name, data)[1].total())
        for name in refresh.DEPENDENCY_CHAINS[0]
    )
    assert row_counts(run_refresh("combined_revenue_report")) == expected
    assert get_mart_files() == initial_files
    assert run_refresh("financial_report_records").count() == 1
    assert get_mart_files().isdisjoint(initial_files)
    assert list_leftover_work_dirs(warehouse.root.path) == []


def test_refresh_rejects_unknown_output(spark, data):
    with pytest.raises(ValueError, match="unknown outputs: profit"):
        refresh.refresh_reporting_tables(spark, data, outputs=["profit"])


def test_exception_in_one_suite_does_not_stop_other_suites(spark):
    suites = {
        "crashing": (lambda: spark.sql("SELECT * FROM no_such_table"), "count(*)"),
        "failing": (lambda: spark.range(3), "count(*)"),
        "clean": (lambda: spark.range(0), "count(*)"),
    }
    summary_df = report.run_suites(spark, suites)
    assert row_counts(summary_df, "suite", "failures", "status") == Counter(
        [("crashing", 1, "ERROR"), ("failing", 3, "ERROR"), ("clean", 0, "PASS")]
    )
    assert row_counts(summary_df, "all_passed", "pass_count", "error_count") == {
        (False, 1, 2): 3
    }
    assert "no_such_table" in summary_df.first().crash


def test_mart_and_revenue_audits_use_different_rounding(spark):
    def make_report_df(*amounts):
        rows = [
            (date(2024, 4, 1), n, Decimal(amount)) for n, amount in enumerate(amounts)
        ]
        return create_literal_df(
            spark, rows, "period_start date, line int, amount decimal(28,2)"
        )

    legacy_df = make_report_df("-0.50", "1.99")
    new_df = make_report_df("-0.49", "2.00")
    assert row_counts(
        audits.audit_daily_mart(legacy_df, new_df), "side", "amount"
    ) == Counter([("legacy", -1), ("new", 0)])
    diff_df = audits.audit_revenue_report(legacy_df, new_df, date(2024, 5, 20))
    assert row_counts(diff_df, "side", "amount") == Counter([("legacy", 1), ("new", 2)])
    assert audits.audit_revenue_report(legacy_df, new_df, date(2024, 6, 1)).isEmpty()


def test_mart_comparison_reports_only_rows_missing_from_legacy(
    spark, sample_data, tmp_path
):
    data = str(sample_data / "sf0.001")
    legacy_path = str(tmp_path / "legacy")
    finance.financial_report_records(spark, data).filter(
        "scheme IS DISTINCT FROM 'Amex'"
    ).write.parquet(legacy_path)
    assert set(
        row_counts(
            audits.compare_mart_with_legacy(spark, data, legacy_path), "side", "scheme"
        )
    ) == {("new", "Amex")}


def test_revenue_comparison_reports_only_rows_missing_from_legacy(
    spark, sample_data, tmp_path
):
    data = str(sample_data / "sf0.001")
    legacy_path = str(tmp_path / "legacy")
    revenue.combined_revenue_report(spark, data).filter(
        "comment IS DISTINCT FROM ''"
    ).write.parquet(legacy_path)
    differences = row_counts(
        audits.compare_revenue_with_legacy(spark, data, legacy_path),
        "side",
        "period_start",
        "comment",
    )
    assert set(differences) == {("new", date(2024, 4, 1), "")}


def test_input_tables_are_queryable_as_sql_views(spark, data):
    Inputs(spark, data).register_views()
    assert (
        spark.sql("SELECT * FROM stores JOIN merchants USING (merchant_id)").count() > 0
    )


def test_cli_runs_job_with_options(spark, data, tmp_path):
    cli.main(
        [
            "check_postings_freshness",
            data,
            "--as-of",
            "2024-01-08",
            "--save",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert sorted(
        row_counts(spark.read.parquet(str(tmp_path / "out")), "posting_date")
    ) == [(date(2024, 1, n),) for n in range(1, 8)]


def test_cli_defaults_to_current_date_and_lists_all_jobs_in_help():
    parser = cli.build_parser(datetime(2030, 1, 2, 3, 4))
    options = parser.parse_args(
        ["refresh_reporting_tables", "tables", "--outputs", "a", "b"]
    )
    assert (options.as_of, options.outputs) == (date(2030, 1, 2), ["a", "b"])
    assert all(name in parser.format_help() for name in JOBS)


def test_cli_exits_with_error_when_fail_if_condition_matches(spark, data):
    check_args = [
        "check_postings_freshness",
        data,
        "--fail-if",
        "is_missing",
        "--as-of",
    ]
    cli.main([*check_args, "2024-01-08"], spark)
    with pytest.raises(SystemExit, match="is_missing"):
        cli.main([*check_args, "2030-01-01"], spark)


def test_reports_read_loaded_warehouse_tables(spark, sample_data, warehouse):
    data = str(sample_data / "sf0.001")
    warehouse_dir = warehouse.root.path
    daily.sync_warehouse(spark, data, warehouse_dir=warehouse_dir)
    adjustments_df = sheets.load_manual_adjustments(
        spark, data, warehouse_dir=warehouse_dir
    )
    combined_inputs = Inputs(spark, f"{warehouse_dir},{data}")
    assert all(
        warehouse_dir in file for file in combined_inputs.table("postings").inputFiles()
    )
    assert row_counts(combined_inputs.table("adjustments")) == row_counts(
        adjustments_df
    )
    assert (
        combined_inputs.table("merchants").schema
        == Inputs(spark, data).table("merchants").schema
    )
    assert_matches_expected_sql(
        finance.financial_report_records(spark, combined_inputs.data_dir),
        "financial_report_records",
        data,
    )


def test_bulk_export_slice_counts_sum_to_table_row_count(spark, data, tmp_path):
    slices_df = bulk.export_table(
        spark,
        data,
        "captures",
        id_column="transactioncaptureid",
        output_dir=str(tmp_path),
    )
    assert (
        sum(row.row_count for row in slices_df.collect())
        == Inputs(spark, data).table("captures").count()
    )


def test_mail_stream_can_run_after_batch_load(spark, data, warehouse):
    JOBS["load_mail_messages"](spark, data, warehouse.root.path)
    assert_matches_expected_sql(
        JOBS["stream_mail_messages"](spark, data, warehouse.root.path),
        "stream_mail_messages",
        data,
    )
