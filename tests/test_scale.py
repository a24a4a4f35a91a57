"""Scalability and data skew tests, run on small tables with lowered thresholds."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.printouts import make_clearing_line
from tests.support import (
    assert_matches_expected_sql,
    row_counts,
    make_landed_file,
    write_input_tables,
)
from tests.tangled import generate_random_tables
from tillbook.catalog import JOBS
from tillbook.functions.periods import Period
from tillbook.operators import joins
from tillbook.operators.columns import create_literal_df, summarise
from tillbook.plans import reconciliation
from tillbook.sources import deliveries, inputs

REPORTS = (
    "financial_report_records",
    "combined_revenue_report",
    "interchange_reconciliation_details",
    "interchange_reconciliation_grouped",
    "clearing_corrected_arns",
    "pricing_profitability",
    "chargeback_status_report",
    "dispute_statement",
    "direct_daily_transactions",
    "mastercard_summary_by_bin",
    "visa_quarterly_summary",
    "primary_managers_by_business",
)


def skew_test_session(spark, monkeypatch):
    """Return a session with broadcast joins disabled and skew thresholds low enough for a few rows to trigger."""
    monkeypatch.setattr(inputs, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    return session


@pytest.fixture
def cramped(spark, monkeypatch):
    return skew_test_session(spark, monkeypatch)


@pytest.fixture(scope="module")
def cramped_reports(spark, tmp_path_factory):
    """Build the reports concurrently in a skew test session and check each against its expected SQL."""
    data_dir = write_input_tables(
        tmp_path_factory.mktemp("tangled"), **generate_random_tables(seed=7)
    )

    def build_and_check_report(session, name):
        report_df = JOBS[name](session, data_dir)
        assert_matches_expected_sql(report_df, name, data_dir)
        return report_df

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        session = skew_test_session(spark, patch)
        return {
            name: pool.submit(build_and_check_report, session, name) for name in REPORTS
        }


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        partition
        for partition, _ in df.selectExpr("spark_partition_id()", "hash(*)").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def shuffled_columns(plan):
    """Return the input column names of each shuffle in a formatted plan."""
    shuffles = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE)
    return [set(re.findall(r"(\w+)#", columns)) for columns in shuffles]


def make_skewed_df(session):
    """Return a DataFrame in which a third of the rows have key 0."""
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(0, 30_000, 1, 16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS v"
    )


def test_skew_join_splits_left_hot_key_when_right_is_aggregated(cramped):
    skewed_df = make_skewed_df(cramped)
    totals_df = summarise(skewed_df, ["k"], n="count(*)")
    assert max_partition_fraction(skewed_df.join(totals_df, "k", "left")) > 1 / 3
    assert max_partition_fraction(joins.skew_join(skewed_df, totals_df, "k")) < 0.1


def test_salted_join_distributes_right_hot_key(cramped, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 200)
    keys_df = cramped.range(30_000).toDF("k")
    skewed_df = make_skewed_df(cramped)
    assert joins.find_hot_keys(skewed_df, "k").keys() == {0}
    assert max_partition_fraction(joins.skew_join(keys_df, skewed_df, "k")) > 0.25
    assert max_partition_fraction(joins.salted_join(keys_df, skewed_df, "k")) < 0.1


def test_salted_join_matches_left_join(cramped):
    left_df = create_literal_df(
        cramped,
        [("hot", 1), ("hot", 2), ("it's", 3), ("alone", 4), (None, 5)],
        "k string, n int",
    )
    right_rows = [("hot", "same")] * 9 + [
        ("hot", None),
        ("it's", "a"),
        ("it's", "b"),
        (None, "c"),
        (None, "d"),
        ("x", "e"),
    ]
    right_df = create_literal_df(cramped, right_rows, "k string, v string")
    assert row_counts(joins.salted_join(left_df, right_df, "k")) == row_counts(
        left_df.join(right_df, "k", "left")
    )
    assert row_counts(
        joins.salted_join(left_df, right_df.filter("false"), "k"), "v"
    ) == {(None,): 5}


@pytest.mark.parametrize("may_be_hot", [False, True])
def test_skew_and_salted_join_matches_chained_left_joins(cramped, may_be_hot):
    left_df, other_df, skewed_df = (
        create_literal_df(
            cramped, [(key, n) for n, key in enumerate(keys)], f"k int, {column} int"
        )
        for column, keys in (
            ("a", [1, 1, 2, 3, 4, None]),
            ("b", [1, 1, 2, 5, None]),
            ("c", [1, 1, 3, 3, 6, None]),
        )
    )
    expected_df = left_df.join(other_df, "k", "left").join(skewed_df, "k", "left")
    assert row_counts(
        joins.skew_and_salted_join(left_df, other_df, skewed_df, "k", may_be_hot)
    ) == row_counts(expected_df)


def test_postings_join_cards_and_charges_in_one_shuffle(
    cramped, tmp_path, monkeypatch, plan_of
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10_000)
    name = "pricing_profitability"
    data_dir = write_input_tables(tmp_path, **generate_random_tables(seed=7))
    report_df = JOBS[name](cramped, data_dir)
    assert (
        sum(
            "transactionamountgbp" in columns
            for columns in shuffled_columns(plan_of(report_df))
        )
        == 1
    )
    assert_matches_expected_sql(report_df, name, data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "financial_report_records",
        "interchange_reconciliation_grouped",
        "pricing_profitability",
        "direct_daily_transactions",
        "mastercard_quarterly_summary",
        "visa_quarterly_summary",
    ],
)
def test_posting_attributes_are_not_shuffled_as_separate_columns(
    spark, tmp_path, plan_of, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffles = shuffled_columns(
        plan_of(
            JOBS[name](
                session, write_input_tables(tmp_path, **generate_random_tables(seed=7))
            )
        )
    )
    assert shuffles
    assert not {"businessname", "merchantcountry", "mcc"} & set().union(*shuffles)


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("visa_quarterly_summary", "postingtime"),
        ("mastercard_quarterly_form", "postingtime"),
        ("interchange_reconciliation_month_to_date", "postingtime"),
        ("check_postings_freshness", "postingtime"),
        ("three_ds_monthly_report", "starttime"),
    ],
)
def test_reporting_period_filter_is_pushed_down(
    spark, sample_data, plan_of, name, column
):
    plan = plan_of(JOBS[name](spark, str(sample_data / "sf0.001")))
    assert re.search(rf"PushedFilters: .*GreaterThanOrEqual\({column},", plan)


def test_month_to_date_reconciliation_prefilters_inputs_to_referenced_rows(
    spark, sample_data, monkeypatch
):
    data_dir = str(sample_data / "sf0.01")
    input_counts = []
    original_reconcile = reconciliation.reconcile

    def reconcile_spy(*tables):
        input_counts.append([df.count() for df in tables[:5]])
        return original_reconcile(*tables)

    monkeypatch.setattr(reconciliation, "reconcile", reconcile_spy)
    reconciliation.interchange_reconciliation_month_to_date(spark, data_dir)
    reconciliation.interchange_reconciliation_grouped(spark, data_dir)
    assert all(
        month_count < full_count / 5 for month_count, full_count in zip(*input_counts)
    )


def test_partner_file_date_filter_is_pushed_down(spark, sample_data, plan_of):
    report_df = JOBS["direct_daily_transactions"](spark, str(sample_data / "sf0.001"))
    plan = plan_of(
        report_df.filter(
            Period(date(2024, 5, 19), date(2024, 5, 19)).holds("transaction_date")
        )
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(postingtime,2024-05-19", plan
    )


def test_daily_mart_scans_postings_once(spark, sample_data, plan_of):
    plan = plan_of(
        JOBS["financial_report_records"](spark, str(sample_data / "sf0.001"))
    )
    assert plan.count("postings.parquet") == 1


def test_settlement_lines_are_not_shuffled_after_chunk_distribution(
    spark, sample_data, plan_of
):
    plan = plan_of(
        JOBS["unbalanced_settlement_records"](spark, str(sample_data / "sf0.001"))
    )
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


def test_large_file_is_parsed_across_multiple_partitions(
    cramped, tmp_path, monkeypatch
):
    monkeypatch.setattr(deliveries, "PIECE_LENGTH", 5_000)
    cramped.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    content = "\n".join(make_clearing_line(amount=n) for n in range(2_000))
    data_dir = write_input_tables(
        tmp_path,
        landed_files=[make_landed_file("IP755120-AA.txt", content, "clearing")],
    )
    assert (
        max_partition_fraction(JOBS["clearing_record_details"](cramped, data_dir))
        < 0.25
    )


@pytest.mark.parametrize(
    "name",
    ["validate_clearing_files", "load_clearing_files", "load_settlement_details"],
)
def test_file_chunking_does_not_change_load_result(
    spark, sample_data, warehouse, monkeypatch, name
):
    monkeypatch.setattr(deliveries, "PIECE_LENGTH", 100)
    data_dir = str(sample_data / "sf0.01")
    assert_matches_expected_sql(
        JOBS[name](spark, data_dir, warehouse.root.path), name, data_dir
    )
    loaded_files_df = warehouse.read(f"{name.split('_')[1]}_loaded_files")
    assert set(row_counts(loaded_files_df, "path").values()) == {1}
