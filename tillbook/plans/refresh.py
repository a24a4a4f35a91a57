"""Nightly rebuild of the stored marts and reports."""

import logging
import threading
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.defaults import AS_OF
from tillbook.loading.clearing import load_clearing_files
from tillbook.operators.columns import create_literal_df
from tillbook.plans import (
    cases,
    direct,
    finance,
    managers,
    mastercard_return,
    pricing,
    reconciliation,
    revenue,
    visa_return,
)
from tillbook.session import run_concurrently
from tillbook.sources.clearing import clearing_records
from tillbook.sources.inputs import Inputs
from tillbook.storage.warehouse import Warehouse

# Within a chain, each output reads the previous output's table. Chains are independent of each other.
DEPENDENCY_CHAINS = (
    ("financial_report_records", "combined_revenue_report"),
    ("interchange_reconciliation_grouped",),
    ("mastercard_quarterly_summary",),
    ("pricing_profitability",),
    ("direct_daily_transactions",),
    ("visa_quarterly_summary",),
    ("chargeback_status_report",),
    ("primary_managers_by_business",),
)
OUTPUTS = tuple(name for chain in DEPENDENCY_CHAINS for name in chain)

_log = logging.getLogger(__name__)


def _make_builders(
    data_dir: str, warehouse: Warehouse, as_of: date, visa_window: tuple[date, date]
) -> dict[str, Callable[[], DataFrame]]:
    source_args = (warehouse.spark, data_dir)
    inputs = Inputs(*source_args)

    def load_clearing_records() -> DataFrame:
        """Load the clearing records. A persistent warehouse stores them decoded, so each run decodes only new files."""
        return (
            clearing_records(inputs)
            if warehouse.is_scratch
            else load_clearing_files(*source_args, warehouse.root.path)
        )

    return {
        "financial_report_records": lambda: finance.financial_report_records(
            *source_args
        ),
        "combined_revenue_report": lambda: revenue.report_from_mart(
            warehouse.read("financial_report_records"), inputs, as_of
        ),
        "interchange_reconciliation_grouped": lambda: reconciliation.summarise_variances_from_inputs(
            load_clearing_records(), inputs
        ),
        "mastercard_quarterly_summary": lambda: mastercard_return.mastercard_quarterly_summary(
            *source_args
        ),
        "pricing_profitability": lambda: pricing.pricing_profitability(*source_args),
        "direct_daily_transactions": lambda: direct.direct_daily_transactions(
            *source_args
        ),
        "visa_quarterly_summary": lambda: visa_return.visa_quarterly_summary(
            *source_args, *visa_window
        ),
        "chargeback_status_report": lambda: cases.chargeback_status_report(
            *source_args, as_of
        ),
        "primary_managers_by_business": lambda: managers.primary_managers_by_business(
            *source_args
        ),
    }


def _select_chains(outputs: Sequence[str]) -> list[tuple[str, ...]]:
    """Return the dependency chains containing any of ``outputs``, each truncated after its last requested output."""
    if unknown := sorted(set(outputs) - set(OUTPUTS)):
        raise ValueError(f"unknown outputs: {', '.join(unknown)}")
    end_indices = [
        max((n for n, name in enumerate(chain, start=1) if name in outputs), default=0)
        for chain in DEPENDENCY_CHAINS
    ]
    return [chain[:end] for chain, end in zip(DEPENDENCY_CHAINS, end_indices) if end]


def refresh_reporting_tables(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    outputs: Sequence[str] = OUTPUTS,
    warehouse_dir: str | None = None,
    visa_first_day: date = visa_return.FIRST_DAY,
    visa_last_day: date = visa_return.LAST_DAY,
) -> DataFrame:
    """Rebuild the requested reporting tables (all by default) and their dependencies, and return their row counts.

    An interrupted run resumes where it stopped when rerun with the same input directory and dates.
    """
    chains = _select_chains(outputs)
    warehouse = Warehouse(spark, warehouse_dir)
    builders = _make_builders(
        data_dir, warehouse, as_of, (visa_first_day, visa_last_day)
    )
    journal = warehouse.journal("refresh_reporting_tables")
    run_params = [
        str(argument) for argument in (data_dir, as_of, visa_first_day, visa_last_day)
    ]
    if journal.entry.get("running") != run_params:
        journal.record(running=run_params, built={})
    journal_lock = threading.Lock()

    def build_chain(chain: tuple[str, ...]) -> None:
        for name in chain:
            if name not in journal.entry["built"]:
                row_count = warehouse.replace(name, builders[name]()).count()
                _log.info("%s: rebuilt with %d rows", name, row_count)
                with journal_lock:
                    journal.record(built={**journal.entry["built"], name: row_count})

    run_concurrently(spark, build_chain, chains)
    journal.record(running=None)
    row_counts = [
        (name, journal.entry["built"][name]) for chain in chains for name in chain
    ]
    return create_literal_df(spark, row_counts, "output_name string, row_count bigint")
