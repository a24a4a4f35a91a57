"""Migration audits that compare rebuilt and legacy reports after rounding measures to whole numbers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from tillbook.defaults import AS_OF
from tillbook.functions.periods import previous_month
from tillbook.operators.columns import derive
from tillbook.operators.compare import diff_rows
from tillbook.plans.finance import financial_report_records
from tillbook.plans.revenue import build_report_from_postings
from tillbook.sources.inputs import Inputs


def _round_measures(report: DataFrame, rounding_func: str) -> DataFrame:
    measures = (
        field.name for field in report.schema if isinstance(field.dataType, DecimalType)
    )
    return derive(
        report, **{name: f"bigint({rounding_func}({name}))" for name in measures}
    )


def audit_daily_mart(legacy: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return daily financial mart rows found in only one version, after rounding measures to whole numbers."""
    return diff_rows(
        _round_measures(legacy, "round"), _round_measures(rebuilt, "round")
    )


def audit_revenue_report(
    legacy: DataFrame, rebuilt: DataFrame, as_of: date
) -> DataFrame:
    """Return last month's revenue report rows found in only one version, after flooring amounts to whole pounds."""
    in_last_month = previous_month(as_of).holds("period_start")
    return diff_rows(
        *(
            _round_measures(report.filter(in_last_month), "floor")
            for report in (legacy, rebuilt)
        )
    )


def compare_mart_with_legacy(
    spark: SparkSession, data_dir: str, legacy_table: str
) -> DataFrame:
    """Audit the daily financial mart against a legacy version stored as Parquet."""
    return audit_daily_mart(
        spark.read.parquet(legacy_table), financial_report_records(spark, data_dir)
    )


def compare_revenue_with_legacy(
    spark: SparkSession, data_dir: str, legacy_table: str, as_of: date = AS_OF
) -> DataFrame:
    """Audit last month's revenue report against a legacy version stored as Parquet."""
    inputs = Inputs(spark, data_dir)
    rebuilt = build_report_from_postings(
        inputs.table("postings"), inputs, as_of, months=previous_month(as_of)
    )
    return audit_revenue_report(spark.read.parquet(legacy_table), rebuilt, as_of)
