from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from tests.support import (
    append_rows,
    row_counts,
    write_input_tables,
    killed_at,
    list_leftover_work_dirs,
    stopped_at,
)
from tillbook.loading import counts, daily
from tillbook.loading.bulk import export_slices
from tillbook.loading.strategies import (
    ByDate,
    ById,
    ByTimestamp,
    TableStats,
    FullRefresh,
)
from tillbook.loading.tables import load_table
from tillbook.operators.columns import create_literal_df
from tillbook.sources.database import DatabaseTable, build_partition_predicates
from tillbook.sources.inputs import Inputs
from tillbook.storage.files import Journal, WorkFolder
from tillbook.storage.mutable import MutableTable


def make_timestamped_df(spark, timestamps: dict[int, str]):
    return create_literal_df(
        spark,
        [(n, datetime.fromisoformat(ts)) for n, ts in timestamps.items()],
        "id bigint, at timestamp_ntz",
    )


def make_id_df(spark, *ids):
    return create_literal_df(spark, [(n,) for n in ids], "id bigint")


def read_load_runs(warehouse):
    return sorted(
        row_counts(
            MutableTable(warehouse, "target").read(), "id", "load_run"
        ).elements()
    )


def test_full_refresh_overwrites_table_and_preserves_values(spark, warehouse):
    load_table(make_id_df(spark, 1, 2, 3), warehouse, "target", FullRefresh())
    source_df = create_literal_df(
        spark,
        [(2**62 + 1, True, " É "), (None, None, "")],
        "ID bigint, `Is Live` boolean, Name string",
    )
    assert load_table(source_df, warehouse, "target", FullRefresh())[2:] == (3, 3, 2, 2)
    target_df = MutableTable(warehouse, "target").read()
    assert target_df.dtypes == [
        ("id", "bigint"),
        ("is live", "int"),
        ("name", "string"),
        ("load_run", "int"),
    ]
    assert row_counts(target_df) == Counter(
        [(2**62 + 1, 1, " É ", 2), (None, None, "", 2)]
    )


def test_load_by_date_reloads_last_day_and_backfill_loads_late_rows(spark, warehouse):
    strategy = ByDate("at")
    initial = {
        1: "2024-01-31 12:00",
        2: "2024-02-01 23:59:59.999999",
        3: "2024-02-02 09:00",
    }
    load_table(
        make_timestamped_df(spark, initial | {99: "2024-02-02 10:00"}),
        warehouse,
        "target",
        strategy,
    )
    source_df = make_timestamped_df(
        spark,
        initial | {4: "2024-01-31 13:00", 5: "2024-02-02 00:00", 6: "2024-03-01 00:00"},
    )
    assert load_table(source_df, warehouse, "target", strategy)[2:] == (4, 2, 3, 5)
    load_table(source_df, warehouse, "target", strategy, run=2)
    assert read_load_runs(warehouse) == [(1, 1), (2, 1), (3, 2), (5, 2), (6, 2)]
    load_table(
        source_df,
        warehouse,
        "target",
        strategy,
        first=date(2024, 1, 31),
        last=date(2024, 1, 31),
    )
    assert read_load_runs(warehouse) == [(1, 3), (2, 1), (3, 2), (4, 3), (5, 2), (6, 2)]
    assert list_leftover_work_dirs(warehouse.root.path) == []


def test_load_by_timestamp_reloads_from_start_of_hour(spark, warehouse):
    initial = {1: "2024-03-10 01:59:59.999999", 2: "2024-03-10 02:30"}
    load_table(
        make_timestamped_df(spark, initial), warehouse, "target", ByTimestamp("at")
    )
    added = {
        3: "2024-03-10 01:00",
        4: "2024-03-10 02:00",
        5: "2024-03-10 05:00:00.000001",
    }
    load_table(
        make_timestamped_df(spark, initial | added),
        warehouse,
        "target",
        ByTimestamp("at"),
    )
    assert read_load_runs(warehouse) == [(1, 1), (2, 2), (4, 2), (5, 2)]


def test_load_by_id_preserves_boundary_row(spark, warehouse):
    strategy = ById("id")
    load_table(make_id_df(spark), warehouse, "target", strategy)
    load_table(make_id_df(spark, 0, 1, 10_000), warehouse, "target", strategy)
    assert read_load_runs(warehouse) == [(1, 2), (10_000, 2)]
    load_table(make_id_df(spark, 0, 1, 5, 10_000), warehouse, "target", strategy)
    assert read_load_runs(warehouse) == [(1, 2), (10_000, 3)]
    assert load_table(make_id_df(spark, 7), warehouse, "target", strategy)[2:] == (
        2,
        0,
        0,
        2,
    )
    load_table(
        make_id_df(spark, 0, 5, 10_000), warehouse, "target", strategy, first=0, last=5
    )
    assert read_load_runs(warehouse) == [(0, 4), (5, 4), (10_000, 3)]


@pytest.mark.parametrize("step", ["replace", "_finish_swap"])
def test_interrupted_load_can_be_retried(spark, warehouse, step):
    load_table(make_id_df(spark, 1, 2), warehouse, "target", ById("id"), run=1)
    source_df = make_id_df(spark, 1, 2, 3, 900_000)
    with stopped_at(MutableTable, step):
        load_table(source_df, warehouse, "target", ById("id"), run=2)
    load_table(source_df, warehouse, "target", ById("id"), run=2)
    assert read_load_runs(warehouse) == [(1, 1), (2, 2), (3, 2), (900_000, 2)]


@pytest.mark.parametrize(
    "step",
    [
        (Journal, "record"),
        (MutableTable, "_finish_swap"),
        (WorkFolder, "discard", WorkFolder.exists),
    ],
    ids=["before the swap", "in the swap", "after the swap"],
)
def test_retry_after_killed_load_cleans_up_work_dirs(spark, warehouse, step):
    load_table(make_id_df(spark, 1, 2), warehouse, "target", ById("id"), run=1)
    with killed_at(*step):
        load_table(make_id_df(spark, 1, 2, 3), warehouse, "target", ById("id"), run=2)
    assert list_leftover_work_dirs(warehouse.root.path) != []
    load_table(make_id_df(spark, 1, 2, 3), warehouse, "target", ById("id"), run=2)
    assert read_load_runs(warehouse) == [(1, 1), (2, 2), (3, 2)]
    assert list_leftover_work_dirs(warehouse.root.path) == []


def test_new_source_column_is_null_in_existing_rows(spark, warehouse):
    load_table(
        make_id_df(spark, 1, 900_000, 900_001),
        warehouse,
        "target",
        ById("id"),
        rebuild=True,
    )
    load_table(
        make_id_df(spark, 900_001).selectExpr("id", "'new' AS note"),
        warehouse,
        "target",
        ById("id"),
    )
    target_df = MutableTable(warehouse, "target").read()
    assert row_counts(target_df, "id", "note") == Counter(
        [(1, None), (900_000, None), (900_001, "new")]
    )


def test_table_can_switch_from_full_refresh_to_incremental(spark, warehouse):
    load_table(make_id_df(spark, 1), warehouse, "target", FullRefresh())
    for ids in ((1, 50_000), (1, 50_000, 50_001)):
        load_table(make_id_df(spark, *ids), warehouse, "target", ById("id"))
    assert read_load_runs(warehouse) == [(1, 2), (50_000, 3), (50_001, 3)]


def test_inputs_reject_partially_written_table(spark, warehouse, tmp_path):
    data_dir = write_input_tables(tmp_path / "in", merchants=[{"merchant_id": 1}])
    source_df = Inputs(spark, data_dir).table("merchants")
    inputs = Inputs(spark, f"{warehouse.root.path},{data_dir}")
    load_table(source_df, warehouse, "merchants", FullRefresh())
    with stopped_at(MutableTable, "_finish_swap"):
        load_table(source_df, warehouse, "merchants", FullRefresh())
    with pytest.raises(RuntimeError, match="half written"):
        inputs.table("merchants")
    load_table(source_df, warehouse, "merchants", FullRefresh())
    assert inputs.table("merchants").count() == 1


def test_input_dir_name_can_contain_comma(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "north,south", merchants=[{"merchant_id": 1}]
    )
    assert Inputs(spark, data_dir).table("merchants").count() == 1


def test_partition_granularity_scales_with_table_size():
    bounds = (date(2023, 1, 1), date(2023, 12, 31))
    assert [
        ByDate("at").choose_grain(TableStats(count, *bounds))
        for count in (10**6, 10**11)
    ] == ["month", "day"]
    assert ById("id").choose_grain(TableStats(10**11, 0, 10**12)) == 10**9 + 1


def test_daily_sync_reports_missing_rows_until_backfilled(spark, tmp_path):
    def make_posting(posting_id, day):
        return {"datalakeid": posting_id, "postingtime": datetime.fromisoformat(day)}

    data_dir = write_input_tables(
        tmp_path / "in",
        postings=[make_posting(1, "2024-05-10")],
        merchants=[{"merchant_id": 1}],
    )
    target_dir = str(tmp_path / "warehouse")
    assert row_counts(
        daily.sync_warehouse(spark, data_dir, warehouse_dir=target_dir),
        "variance",
        "recent_variance",
    ) == {(0, 0): 8}
    append_rows(
        Path(data_dir),
        "postings",
        [
            make_posting(2, "2023-05-21"),
            make_posting(3, "2023-05-22"),
            make_posting(4, "2024-05-11"),
        ],
    )
    report_df = daily.sync_warehouse(
        spark, data_dir, table="postings", warehouse_dir=target_dir
    )
    assert row_counts(report_df) == {("postings", "date", 1, 1, 2, 2, -2, -1): 1}
    assert (
        daily.backfill_table(
            spark, data_dir, "postings", "2023-05-01", "2023-05-31", target_dir
        )
        .first()
        .rows_after
        == 4
    )
    assert spark.read.parquet(f"{target_dir}/{counts.RECENT_COUNTS}").count() == 8


def test_first_daily_sync_loads_all_ids_even_after_backfill(spark, tmp_path, warehouse):
    ids = range(0, 36_000, 3)
    data_dir = write_input_tables(
        tmp_path / "in",
        captures=[{"transactioncaptureid": n} for n in ids],
        authorisations=[{"principalid": n} for n in ids],
    )
    daily.backfill_table(
        spark, data_dir, "authorisations", "30000", "30009", warehouse.root.path
    )
    tables = ["captures:id:transactioncaptureid", "authorisations:id:principalid"]
    for expected_written in (12_000, 1):
        report_df = daily.sync_warehouse(
            spark, data_dir, warehouse_dir=warehouse.root.path, tables=tables
        )
        assert row_counts(report_df, "rows_written", "rows_after", "variance") == {
            (expected_written, 12_000, 0): 2
        }


@pytest.mark.parametrize("declaration", ["refunds", "refunds:id", "refunds:hourly:at"])
def test_table_declaration_requires_known_strategy_and_column(declaration):
    with pytest.raises(ValueError, match="TABLE:STRATEGY:COLUMN"):
        daily.resolve_tables([declaration])


def test_daily_volume_estimate_requires_two_distinct_log_entries(spark):
    entries = [
        ("steady", datetime(2024, 5, 1), 1),
        ("steady", datetime(2024, 5, 6), 100),
        ("steady", datetime(2024, 5, 6, 0, 0, 1), 101),
        ("steady", datetime(2024, 5, 16), 1099),
        ("young", datetime(2024, 5, 7), 5),
        ("idle", datetime(2024, 1, 1), 5),
    ]
    log_df = create_literal_df(
        spark,
        entries,
        "table_name string, logged_at timestamp_ntz, record_count bigint",
    )
    volumes = row_counts(
        counts.estimate_daily_volume(log_df, date(2024, 5, 20)),
        "table_name",
        "daily_rows",
    )
    assert volumes == Counter([("steady", 99), ("young", None), ("idle", None)])


@pytest.mark.parametrize("columns", [{}, {"id_column": "id", "time_column": "at"}])
def test_bulk_export_requires_exactly_one_slice_column(spark, warehouse, columns):
    with pytest.raises(ValueError, match="exactly one"):
        export_slices(
            make_timestamped_df(spark, {}), warehouse.folder("out"), **columns
        )


def test_id_slices_include_max_id_and_skip_empty_ranges(spark, warehouse):
    folder = warehouse.folder("out")
    exported_df = export_slices(
        make_id_df(spark, -5, 9_994, 9_995, 39_995), folder, id_column="id"
    )
    assert sorted(row_counts(exported_df)) == [
        (-5, 0),
        (9_994, 0),
        (9_995, 1),
        (39_995, 4),
    ]
    assert [
        file.read_text() for file in Path(folder.path).glob("slice_no=4/*.csv")
    ] == ["id\n39995\n"]
    assert len(list(Path(folder.path).glob("slice_no=*"))) == 3


@pytest.mark.parametrize("connections", [1, 4, 500])
@pytest.mark.parametrize(
    "position",
    [
        "id - 7",
        "DATE '2024-01-01' + int(id)",
        "TIMESTAMP_NTZ '2024-03-10' + id * INTERVAL '100.5' SECOND",
    ],
)
def test_partition_predicates_match_each_row_exactly_once(spark, position, connections):
    df = spark.range(100).selectExpr(f"IF(id = 50, NULL, {position}) AS position")
    predicates = build_partition_predicates(
        "position",
        *df.selectExpr("min(position)", "max(position)").first(),
        connections,
    )
    match_flags = df.selectExpr(*predicates).collect()
    assert {row.count(True) for row in match_flags} == {1}
    assert (
        max(column.count(True) for column in zip(*match_flags)) <= 100 / connections + 2
    )


@pytest.fixture
def database_requests(spark, monkeypatch):
    """Stub JDBC reads with the session's temp views and record each request."""
    requests = []

    def fake_jdbc(reader, url, table, predicates=None, properties=None):
        requests.append((table, predicates, properties))
        return spark.sql(f"SELECT * FROM {table}")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    return requests


@pytest.mark.parametrize("strategy", [ById("id"), FullRefresh("id")])
def test_jdbc_read_is_partitioned_between_min_and_max_id(
    spark, warehouse, database_requests, strategy
):
    make_id_df(spark, 10, 25, 40).createOrReplaceTempView("things")
    source = DatabaseTable(
        spark, "jdbc:example", "things", connections=3, options={"user": "loader"}
    )
    assert load_table(source, warehouse, "target", strategy, fill=True).rows_after == 3
    table, predicates, properties = database_requests[-1]
    assert (table, properties["user"]) == ("things", "loader")
    assert predicates == ["(id < 20 OR id IS NULL)", "id >= 20 AND id < 30", "id >= 30"]


def test_jdbc_sync_pushes_down_counts_and_splits_day_across_connections(
    spark, warehouse, database_requests
):
    timestamps = {
        n: str(datetime(2024, 5, 1) + n * timedelta(minutes=30)) for n in range(480)
    }
    make_timestamped_df(spark, timestamps).createOrReplaceTempView("refunds")
    for _ in range(2):
        database_requests.clear()
        report_df = daily.sync_warehouse(
            spark,
            "jdbc:example",
            warehouse_dir=warehouse.root.path,
            tables=["refunds:date:at"],
        )
    assert row_counts(report_df) == {("refunds", "date", 480, 48, 48, 480, 0, 0): 1}
    (predicates,) = (
        preds
        for table, preds, _ in database_requests
        if not table.startswith("(SELECT count(*)")
    )
    last_day_df = spark.table("refunds").filter("at >= '2024-05-10'")
    assert (
        last_day_df.selectExpr(
            *(f"count_if({predicate})" for predicate in predicates)
        ).first()
        == (3,) * 16
    )


def read_csv_slices(folder):
    return {
        file.parent.name: sorted(file.read_text().splitlines())
        for file in Path(folder.path).glob("*/*.csv")
    }


def test_id_export_writes_one_dir_per_slice_despite_outlier(spark, warehouse):
    folder = warehouse.folder("out")
    export_slices(
        spark.range(60_000).union(make_id_df(spark, 10**15)), folder, id_column="id"
    )
    slice_sizes = {
        name: len(lines) - 1 for name, lines in read_csv_slices(folder).items()
    }
    assert slice_sizes == {f"slice_no={n}": 10_000 for n in range(6)} | {
        f"slice_no={10**11}": 1
    }


def test_time_export_writes_one_dir_per_non_empty_hour_with_source_columns(
    spark, warehouse
):
    timestamps = {
        1: "2024-03-10 01:59:59.999999",
        2: "2024-03-10 02:00:00.000000",
        3: "2025-03-10 02:30:00.000000",
    }
    export_slices(
        make_timestamped_df(spark, timestamps),
        warehouse.folder("out"),
        time_column="at",
    )
    assert read_csv_slices(warehouse.folder("out")) == {
        f"slice_no={hours}": [f"{n},{timestamps[n]}", "id,at"]
        for n, hours in ((1, 0), (2, 1), (3, 365 * 24 + 1))
    }


@pytest.mark.parametrize("column", [{"id_column": "id"}, {"time_column": "at"}])
def test_empty_table_exports_no_slices(spark, warehouse, column):
    assert (
        export_slices(
            make_timestamped_df(spark, {}), warehouse.folder("out"), **column
        ).collect()
        == []
    )
