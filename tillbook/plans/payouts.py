"""Payout routing: payout currencies, paying account groups and bank accounts."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.literals import is_in_ignore_case
from tillbook.functions.parsing import parse_digits
from tillbook.operators.columns import project
from tillbook.operators.joins import skew_join
from tillbook.operators.latest import get_latest_per_key
from tillbook.operators.roots import find_roots
from tillbook.sources.inputs import Inputs

ACQUIRING_GROUP = "A"


def resolve_settlement_currencies(ledger: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the ledger events of acquiring account groups, each with the currency of its paying group."""
    acquiring_stores = stores.filter(
        is_in_ignore_case("account_group_type", [ACQUIRING_GROUP])
    )
    payment_links = project(
        acquiring_stores, "account_group_id", paid_through="payment_account_group_id"
    )
    paying_groups = project(
        stores,
        paid_through="account_group_id",
        settlement_currency="currency_code_alpha3",
    )
    events = skew_join(
        ledger,
        skew_join(payment_links, paying_groups, "paid_through"),
        "account_group_id",
        "inner",
    )
    return project(events, "transaction_id", "external_ref", "settlement_currency")


def resolve_paying_groups(stores: DataFrame) -> DataFrame:
    """Resolve each account group to its root paying group. The root is null if its payment links lead to a cycle."""
    roots = find_roots(
        project(stores, node="account_group_id", parent="payment_account_group_id")
    )
    currencies = project(
        stores, root="account_group_id", currency="currency_code_alpha3"
    )
    return project(
        skew_join(roots, currencies, "root"),
        account_group_id="node",
        root_group_id="root",
        hops="CAST(hops AS int)",
        payout_currency="currency",
        is_circular="root IS NULL",
    )


def get_latest_payees(stores: DataFrame) -> DataFrame:
    """Return the latest payee for each merchant that owns a store with payees.

    ``owner_ref`` is free text and is treated as a merchant ID only if it is entirely numeric.
    """
    with_merchant_id = project(
        stores, "store_id", "payees", merchant_id=parse_digits("owner_ref")
    )
    exploded = with_merchant_id.filter("merchant_id IS NOT NULL").selectExpr(
        "*", "posexplode(payees) AS (position, payee)"
    )
    payees = exploded.selectExpr(
        "merchant_id", "store_id", "position", "payee.*"
    ).filter("payee_id IS NOT NULL")
    return project(
        get_latest_per_key(
            payees, ["merchant_id"], ["payee_id", "store_id", "position"]
        ),
        "merchant_id",
        "payee_id",
        bank_sort_code="translate(bank_sortcode, '- ', '')",
        bank_account_number="bank_account_number",
    )


def transaction_settlement_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settlement currency of each ledger event."""
    inputs = Inputs(spark, data_dir)
    return resolve_settlement_currencies(
        inputs.table("ledger_events"), inputs.table("stores")
    )


def payout_group_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every account group to its root paying group, and flag circular payment links."""
    return resolve_paying_groups(Inputs(spark, data_dir).table("stores"))


def latest_bank_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each merchant's current payout bank account."""
    return get_latest_payees(Inputs(spark, data_dir).table("stores"))
