"""Run all data quality suites and summarise the results."""

import logging
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.defaults import AS_OF
from tillbook.operators.columns import create_literal_df, project
from tillbook.quality import suites
from tillbook.session import run_concurrently
from tillbook.storage.warehouse import Warehouse

SUMMARY_TABLE = "data_quality_summary"

# A callable that runs the suite, and the SQL aggregate that counts the failures in its output.
Suite = tuple[Callable[[], DataFrame], str]

_SUMMARY_SCHEMA = "suite string, failures bigint, status string, crash string, all_passed boolean, pass_count int, error_count int"

_log = logging.getLogger(__name__)


def run_suites(spark: SparkSession, suites_by_name: Mapping[str, Suite]) -> DataFrame:
    """Run the suites and return one row each. An exception counts as one failure, with its message in ``crash``."""

    def run_suite(name: str) -> tuple[str, int, str, str | None]:
        run_checks, failure_count_expr = suites_by_name[name]
        try:
            failure_count = run_checks().selectExpr(failure_count_expr).first()[0]
        except Exception as error:
            _log.exception("suite %s could not be run", name)
            return name, 1, "ERROR", str(error)
        return name, failure_count, "ERROR" if failure_count else "PASS", None

    results = run_concurrently(spark, run_suite, suites_by_name)
    errors = sum(status == "ERROR" for _, _, status, _ in results)
    return create_literal_df(
        spark,
        [(*row, errors == 0, len(results) - errors, errors) for row in results],
        _SUMMARY_SCHEMA,
    )


def data_quality_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run all data quality checks, write the summary table and return each suite's status."""
    suites_by_name = {
        "check_source_keys": (
            lambda: suites.check_source_keys(spark, data_dir),
            "count(*)",
        ),
        "check_lookup_keys": (
            lambda: suites.check_lookup_keys(spark, data_dir),
            "sum(null_rows + repeated_keys)",
        ),
        "check_clearing_values": (
            lambda: suites.check_clearing_values(spark, data_dir),
            "count(*)",
        ),
        "check_revenue_report": (
            lambda: suites.check_revenue_report(spark, data_dir, as_of),
            "sum(failing_rows)",
        ),
        "check_postings_freshness": (
            lambda: suites.check_postings_freshness(spark, data_dir, as_of),
            "count_if(is_missing)",
        ),
    }
    summary = Warehouse(spark, warehouse_dir).replace(
        SUMMARY_TABLE, run_suites(spark, suites_by_name)
    )
    return project(summary, "suite", "failures", "status", "all_passed")
