"""Load each card scheme email once, and parse the rejected clearing messages from reject emails."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.loading.ingest import FileLoad, Staging
from tillbook.operators.columns import derive, project
from tillbook.sources import rejects, settlement

MESSAGES = "mail_messages"
BODIES = "mail_bodies"
REJECT_REPORTS = "reject_reports"
REJECT_ERRORS = "reject_errors"
REJECT_DETAILS = "reject_message_details"
REJECT_ARCHIVE = "reject_archive"


def _decode_messages(files: DataFrame, staging: Staging) -> dict[str, DataFrame]:
    messages = derive(
        files, message_id="path", folder="feed", body=r"replace(content, '\r\n', '\n')"
    )
    metadata_columns = ("message_id", "folder", "received_at", "subject", "sender")
    return {
        MESSAGES: project(
            messages, *metadata_columns, body_chars="bigint(length(body))"
        ),
        BODIES: project(messages, "message_id", "body"),
    }


def _decode_rejects(files: DataFrame, staging: Staging) -> dict[str, DataFrame]:
    lines = staging.hold(
        "lines", rejects.extract_page_lines(staging.spread(files, "path"))
    )
    return {
        REJECT_REPORTS: rejects.parse_rejected_messages(lines),
        REJECT_ERRORS: rejects.parse_message_errors(lines),
        REJECT_DETAILS: rejects.parse_message_details(lines),
        REJECT_ARCHIVE: files,
    }


MAIL_LOAD = FileLoad("mail", (settlement.MAIL_FEED, rejects.FEED), _decode_messages)
REJECT_LOAD = FileLoad("rejects", (rejects.FEED,), _decode_rejects)


def load_mail_messages(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new scheme emails and return the message table."""
    return MAIL_LOAD.loaded(
        MAIL_LOAD.run_on_landed_files(spark, data_dir, warehouse_dir), MESSAGES
    )


def _load_reject_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, table: str
) -> DataFrame:
    return REJECT_LOAD.loaded(
        REJECT_LOAD.run_on_landed_files(spark, data_dir, warehouse_dir), table
    ).drop("load_run")


def load_reject_reports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new reject emails and return the table of rejected clearing messages."""
    return _load_reject_table(spark, data_dir, warehouse_dir, REJECT_REPORTS)


def load_reject_errors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new reject emails and return the table of errors that caused the rejections."""
    return _load_reject_table(spark, data_dir, warehouse_dir, REJECT_ERRORS)


def load_reject_message_details(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load new reject emails and return the table of the rejected messages' field values."""
    return _load_reject_table(spark, data_dir, warehouse_dir, REJECT_DETAILS)
