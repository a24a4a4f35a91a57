"""Load clearing files. They contain card numbers, so only decoded, masked records are stored."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.loading.ingest import FileLoad, Staging
from tillbook.operators.columns import summarise
from tillbook.sources.clearing import (
    DETAILS_TABLE,
    FEED,
    FULL_LAYOUT,
    RECORDS_TABLE,
    decode_lines,
)
from tillbook.sources.delimited import get_parse_errors, filter_valid_records
from tillbook.sources.deliveries import each_piece_once

QUARANTINE = "clearing_quarantine"
ARCHIVE = "clearing_archive"
RUN_TOTALS = "clearing_run_totals"

TOTAL_KEYS = ("settlement_date", "currency_code", "fee_code")


def _decode(files: DataFrame, staging: Staging) -> dict[str, DataFrame]:
    lines = staging.hold("lines", decode_lines(files))
    records = filter_valid_records(lines).drop("line_length")
    return {
        RECORDS_TABLE: records,
        QUARANTINE: get_parse_errors(lines, "line_length"),
        ARCHIVE: records,
        RUN_TOTALS: summarise(
            records,
            TOTAL_KEYS,
            record_count="count(*)",
            amount="sum(amount)",
            fee="sum(fee)",
        ),
    }


def _decode_details(files: DataFrame, staging: Staging) -> dict[str, DataFrame]:
    return {
        DETAILS_TABLE: filter_valid_records(decode_lines(files, FULL_LAYOUT)).drop(
            "line_length"
        )
    }


CLEARING_LOAD = FileLoad("clearing", (FEED,), _decode, units=each_piece_once)
DETAILS_LOAD = FileLoad(DETAILS_TABLE, (FEED,), _decode_details, units=each_piece_once)


def load_clearing_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new clearing files, and return the clearing table."""
    warehouse = CLEARING_LOAD.run_on_landed_files(spark, data_dir, warehouse_dir)
    return CLEARING_LOAD.loaded(warehouse, RECORDS_TABLE).drop("load_run")


def validate_clearing_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new clearing files, and return the quarantine table of rejected files and lines."""
    warehouse = CLEARING_LOAD.run_on_landed_files(spark, data_dir, warehouse_dir)
    return CLEARING_LOAD.loaded(warehouse, QUARANTINE).drop("load_run")


def load_clearing_details(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new clearing files with the full typed schema, for reports that need fields not in the clearing table."""
    warehouse = DETAILS_LOAD.run_on_landed_files(spark, data_dir, warehouse_dir)
    return DETAILS_LOAD.loaded(warehouse, DETAILS_TABLE).drop("load_run")
