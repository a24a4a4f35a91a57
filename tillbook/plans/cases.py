"""Chargeback and dispute cases: sales joined to their case stages, with a won, lost or pending status.

Duplicate ledger stages and repeated authorisations are not deduplicated. Each produces its own
row, so that every event can be traced.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.defaults import AS_OF
from tillbook.functions.literals import literal, is_in
from tillbook.functions.money import from_minor_units, or_zero
from tillbook.functions.payments import CHARGEBACK_STAGES, DISPUTE_STAGES, SALE_EVENT
from tillbook.functions.periods import days_between
from tillbook.operators.columns import derive, project
from tillbook.operators.joins import skew_join, salted_join, find_hot_keys
from tillbook.sources.inputs import Inputs
from tillbook.storage.scratch import materialise

# Transaction type for sale dispute reasons in the lookup tables.
DISPUTED_SALE = 45

# Card scheme deadlines, in calendar days.
ANSWER_DAYS = 45
FOLLOW_UP_DAYS = 30
REVERSAL_DAYS = 60

CHARGEBACK_CASE_KEYS = (
    "sale_id",
    *(f"{stage}_id" for stage in CHARGEBACK_STAGES),
    "principalid",
    "mid",
)
DISPUTE_CASE_KEYS = (
    "sale_id",
    *(f"{stage}_id" for stage in DISPUTE_STAGES),
    "principalid",
    "mid",
)

_HAS_DESCRIPTION = "description IS NOT NULL"


def _build_cases(ledger: DataFrame, stages: Mapping[str, int]) -> DataFrame:
    """Return every sale with each stage's id, time, reference, description and ``noted`` (has a description) flag.

    Case events are a small subset of the ledger. They are materialised once and pivoted by stage,
    so that the sales are joined only once.
    """
    fields = {
        "id": "transaction_id",
        "time": "transaction_time",
        "reference": "external_ref",
        "note": "description",
    }
    filtered = ledger.filter(
        f"{is_in('event_type_id', stages.values())} AND txn_first_id IS NOT NULL"
    )
    events = materialise(
        project(filtered, "event_type_id", *fields.values(), sale_id="txn_first_id")
    )
    has_hot_keys = bool(find_hot_keys(events, "sale_id"))
    stages_by_sale = events.select("sale_id").distinct()
    for stage, event_type in stages.items():
        columns = {f"{stage}_{name}": column for name, column in fields.items()} | {
            f"{stage}_noted": _HAS_DESCRIPTION
        }
        stage_events = project(
            events.filter(f"event_type_id = {event_type}"), "sale_id", **columns
        )
        stages_by_sale = salted_join(
            stages_by_sale, stage_events, "sale_id", has_hot_keys
        )
    sales = project(
        ledger.filter(f"event_type_id = {SALE_EVENT}"),
        sale_id="transaction_id",
        transactionid="external_ref",
        mid="source_ref",
        sale_amount=from_minor_units(or_zero("amount_minor_units")),
        sale_time="transaction_time",
        sale_note="description",
        sale_noted=_HAS_DESCRIPTION,
    )
    return salted_join(sales, stages_by_sale, "sale_id", has_hot_keys)


def chargeback_cases(ledger: DataFrame, authorisations: DataFrame) -> DataFrame:
    """Return every sale, charged back or not, with its chargeback stages and customer details."""
    customers = project(authorisations, "transactionid", "principalid", "cust_email")
    return salted_join(
        _build_cases(ledger, CHARGEBACK_STAGES), customers, "transactionid"
    )


def with_reason(
    authorisations: DataFrame, reason_codes: DataFrame, fraud: bool
) -> DataFrame:
    """Filter authorisations to either fraud or non-fraud disputes and add the ``reason`` column."""
    reasons = reason_codes.filter(
        f"tran_type = {DISPUTED_SALE} AND contains(lower(description), 'fraud') = {fraud}"
    )
    return authorisations.join(
        project(reasons, dispute_reason="reason_code", reason="description"),
        "dispute_reason",
    )


def filter_known_conditions(
    authorisations: DataFrame, reason_sub_codes: DataFrame
) -> DataFrame:
    """Keep the authorisations whose dispute reason and condition match the sub-code lookup."""
    conditions = project(
        reason_sub_codes.filter(f"tran_type = {DISPUTED_SALE}"),
        dispute_reason="reason_code",
        dispute_condition="reason_sub_code",
    )
    return authorisations.join(conditions, ["dispute_reason", "dispute_condition"])


def build_dispute_cases(ledger: DataFrame, disputed_auths: DataFrame) -> DataFrame:
    """Return sales and their stages where the dispute has a description and an authorisation from ``with_reason``."""
    customers = project(
        disputed_auths, "transactionid", "principalid", "cust_email", "reason"
    )
    return skew_join(
        _build_cases(ledger, DISPUTE_STAGES).filter("dispute_noted"),
        customers,
        "transactionid",
        "inner",
    )


def _stage_age_exprs(as_of: date, *stages: str) -> dict[str, str]:
    return {
        f"{stage}_age": days_between(f"{stage}_time", literal(as_of))
        for stage in stages
    }


def _no_description_expr(*stages: str) -> str:
    return " AND ".join(f"{stage}_noted IS NOT TRUE" for stage in stages)


def _status_expr(won: list[str], lost: list[str], pending: list[str]) -> str:
    """Build a CASE expression that returns the first outcome with a matching condition, or null."""
    outcomes = {"Won": won, "Lost": lost, "Pending": pending}
    branches = (
        f"WHEN {condition} THEN '{name}'"
        for name, conditions in outcomes.items()
        for condition in conditions
    )
    return f"CASE {' '.join(branches)} END"


def with_chargeback_status(cases: DataFrame, as_of: date) -> DataFrame:
    """Filter to sales with a description and add a ``status``. The party that misses its deadline loses."""
    with_durations = derive(
        cases.filter("sale_noted"),
        second_days=days_between("representment_time", "second_chargeback_time"),
        reversal_days=days_between(
            "second_chargeback_time", "coalesce(reversal_time, second_chargeback_time)"
        ),
        **_stage_age_exprs(as_of, "chargeback", "representment", "second_chargeback"),
    )
    second_chargeback_on_time = f"second_days BETWEEN 1 AND {ANSWER_DAYS}"
    no_representment = _no_description_expr("representment")
    status = _status_expr(
        won=[
            f"{second_chargeback_on_time} AND reversal_days BETWEEN 1 AND {FOLLOW_UP_DAYS}",
            f"second_days IS NULL AND representment_age > {ANSWER_DAYS}",
        ],
        lost=[
            f"second_days >= 1 AND reversal_days = 0 AND second_chargeback_age > {FOLLOW_UP_DAYS}",
            f"{no_representment} AND chargeback_age > {ANSWER_DAYS}",
        ],
        pending=[
            f"{second_chargeback_on_time} AND reversal_days = 0 AND second_chargeback_age < {FOLLOW_UP_DAYS}",
            f"second_days IS NULL AND representment_age <= {ANSWER_DAYS}",
            f"{no_representment} AND chargeback_age <= {ANSWER_DAYS}",
        ],
    )
    return derive(with_durations, status=status)


def judge_by_collaboration(cases: DataFrame, as_of: date) -> DataFrame:
    """Add a dispute ``status`` under the collaboration workflow, where each party has 30 days to respond."""
    with_durations = derive(
        cases,
        pre_arbitration_days=days_between("response_time", "pre_arbitration_time"),
        **_stage_age_exprs(as_of, "dispute", "response", "pre_arbitration"),
    )
    is_escalated = "response_id IS NOT NULL AND pre_arbitration_id IS NOT NULL"
    no_follow_up = _no_description_expr("response", "pre_arbitration", "reversal")
    status = _status_expr(
        won=[
            "reversal_noted",
            f"response_age > {FOLLOW_UP_DAYS} AND pre_arbitration_id IS NULL AND reversal_id IS NULL",
        ],
        lost=[
            f"{is_escalated} AND reversal_id IS NULL AND pre_arbitration_age > {FOLLOW_UP_DAYS}",
            f"{no_follow_up} AND dispute_age > {FOLLOW_UP_DAYS}",
        ],
        pending=[
            f"{is_escalated} AND pre_arbitration_age <= {FOLLOW_UP_DAYS}",
            f"{no_follow_up} AND dispute_age <= {FOLLOW_UP_DAYS}",
            f"{_no_description_expr('pre_arbitration', 'reversal')} AND response_age <= {FOLLOW_UP_DAYS}",
        ],
    )
    return derive(with_durations, status=status)


def judge_by_reversal(cases: DataFrame, as_of: date) -> DataFrame:
    """Add a dispute ``status`` based on reversal. The merchant loses if there is no reversal after 60 days."""
    with_durations = derive(
        cases,
        dispute_to_reversal_days=days_between("dispute_time", "reversal_time"),
        pre_arbitration_to_reversal_days=days_between(
            "pre_arbitration_time", "reversal_time"
        ),
        **_stage_age_exprs(as_of, "dispute"),
    )
    status = _status_expr(
        won=[
            "reversal_noted",
            f"pre_arbitration_noted AND pre_arbitration_to_reversal_days <= {FOLLOW_UP_DAYS}",
        ],
        lost=[f"reversal_id IS NULL AND dispute_age > {REVERSAL_DAYS}"],
        pending=[f"reversal_id IS NULL AND dispute_age <= {REVERSAL_DAYS}"],
    )
    return derive(with_durations, status=status)


def read_chargeback_cases(inputs: Inputs) -> DataFrame:
    """Build ``chargeback_cases`` from the input tables."""
    return chargeback_cases(
        inputs.table("ledger_events"), inputs.table("authorisations")
    )


def _read_non_fraud_disputes(inputs: Inputs) -> DataFrame:
    disputed_auths = with_reason(
        inputs.table("authorisations"), inputs.lookup("reason_codes"), fraud=False
    )
    matched_auths = filter_known_conditions(
        disputed_auths, inputs.lookup("reason_sub_codes")
    )
    return build_dispute_cases(inputs.table("ledger_events"), matched_auths)


def chargeback_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sale's chargeback, representment, second chargeback and reversal times."""
    time_columns = (f"{stage}_time" for stage in CHARGEBACK_STAGES)
    columns = (
        *CHARGEBACK_CASE_KEYS,
        "sale_amount",
        "sale_time",
        "chargeback_reference",
        *time_columns,
        "cust_email",
    )
    return project(read_chargeback_cases(Inputs(spark, data_dir)), *columns)


def dispute_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stages of each non-fraud dispute."""
    time_columns = (
        "dispute_time",
        "response_time",
        "pre_arbitration_time",
        "reversal_time",
    )
    columns = (
        *DISPUTE_CASE_KEYS,
        "sale_amount",
        "sale_time",
        "dispute_reference",
        *time_columns,
        "reason",
        "cust_email",
    )
    return project(_read_non_fraud_disputes(Inputs(spark, data_dir)), *columns)


def chargeback_status_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report each chargeback as won, lost or pending. Sales without a chargeback have a null status."""
    with_status = with_chargeback_status(
        read_chargeback_cases(Inputs(spark, data_dir)), as_of
    )
    return project(
        with_status,
        *CHARGEBACK_CASE_KEYS,
        "sale_amount",
        "second_days",
        "reversal_days",
        "status",
    )


def collaboration_status_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report each non-fraud dispute as won, lost or pending under the collaboration workflow."""
    with_status = judge_by_collaboration(
        _read_non_fraud_disputes(Inputs(spark, data_dir)), as_of
    )
    duration_columns = ("dispute_age", "response_age", "pre_arbitration_days")
    return project(
        with_status, *DISPUTE_CASE_KEYS, "sale_amount", *duration_columns, "status"
    )


def dispute_status_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report each non-fraud dispute as won, lost or pending based on whether it was reversed."""
    with_status = judge_by_reversal(
        _read_non_fraud_disputes(Inputs(spark, data_dir)), as_of
    )
    duration_columns = (
        "dispute_age",
        "dispute_to_reversal_days",
        "pre_arbitration_to_reversal_days",
    )
    return project(
        with_status, *DISPUTE_CASE_KEYS, "sale_amount", *duration_columns, "status"
    )


def _build_statement(
    cases: DataFrame, stages: Mapping[str, int], store: str | None, *extra_columns: str
) -> DataFrame:
    event_columns = (
        f"{event}_{field}"
        for event in ("sale", *stages)
        for field in ("id", "time", "note")
    )
    filtered = cases if store is None else cases.filter(f"mid = {literal(str(store))}")
    return project(
        filtered,
        "mid",
        "principalid",
        "sale_amount",
        *event_columns,
        *extra_columns,
        "status",
    )


def chargeback_statement(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, store: str | None = None
) -> DataFrame:
    """Report each chargeback's ledger details and elapsed days per stage, optionally for one store."""
    with_status = with_chargeback_status(
        read_chargeback_cases(Inputs(spark, data_dir)).filter(
            "chargeback_id IS NOT NULL"
        ),
        as_of,
    )
    duration_columns = (
        "second_days",
        "reversal_days",
        "chargeback_age",
        "representment_age",
        "second_chargeback_age",
    )
    return _build_statement(
        with_status, CHARGEBACK_STAGES, store, "chargeback_reference", *duration_columns
    )


def dispute_statement(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, store: str | None = None
) -> DataFrame:
    """Report each non-fraud dispute's stage history and collaboration workflow status, optionally for one store."""
    with_status = judge_by_collaboration(
        _read_non_fraud_disputes(Inputs(spark, data_dir)), as_of
    )
    duration_columns = (
        "pre_arbitration_days",
        "dispute_age",
        "response_age",
        "pre_arbitration_age",
    )
    return _build_statement(
        with_status,
        DISPUTE_STAGES,
        store,
        "dispute_reference",
        "reason",
        *duration_columns,
    )
