"""Payment platform constants and predicates: posting types, statuses and source table codes."""

from collections.abc import Iterable

from tillbook.functions.literals import is_in, is_in_ignore_case

# Posting statuses and types.
SETTLED_STATUSES = ("Commissioned", "Paid", "Reserved")
DECLINED_STATUSES = (
    "Rejected",
    "Cancelled",
    "Failed",
    "Expired",
    "Blocked",
    "Declined",
)
SALE_TYPES = ("Sale", "Sale with Cashback")
TRADING_TYPES = (*SALE_TYPES, "Refund", "Representment")

# A transaction's current state is its latest posting, ordered by these columns.
LATEST_POSTING_ORDER = ("postingtime", "datalakeid")

# Codes used in the authorisations, stores, terminals and merchants tables.
SALE_AUTHORISATION = 1
ACTIVE_STORE_STATUS = 2
CLOSED_STORE_STATUS = 0
ACTIVE_TERMINAL_STATUS = 1
COUNTER_CLASS = -2
CARD_NOT_PRESENT_CLASSES = (1, 2, 3)
CREDIT_TRANSFER_CLASS = 6
RETAILER = 6
PAYMENT_FACILITATOR = 15

# Ledger event types: sales, refunds, and the stages of chargeback and dispute cases.
SALE_EVENT = 0
REFUND_EVENT = 1
CHARGEBACK_STAGES = {
    "chargeback": 11,
    "representment": 13,
    "second_chargeback": 61,
    "reversal": 12,
}
DISPUTE_STAGES = {
    "dispute": 71,
    "response": 73,
    "pre_arbitration": 74,
    "reversal": 77,
    "arbitration": 79,
}

# Finance counts a posting as turnover only on an exact, case-sensitive match of type and status.
IS_TURNOVER = f"({is_in('transactiontype', SALE_TYPES)} AND {is_in('transactionstatus', SETTLED_STATUSES)})"

# Scheme and partner reports use case-insensitive matching.
IS_SETTLED = is_in_ignore_case("transactionstatus", SETTLED_STATUSES)


def is_settled(types: Iterable[str], **filters: str) -> str:
    """Build a case-insensitive predicate for settled postings that match the given types and column filters."""
    predicates = (
        is_in_ignore_case(column, [value]) for column, value in filters.items()
    )
    return " AND ".join(
        [*predicates, is_in_ignore_case("transactiontype", types), IS_SETTLED]
    )
