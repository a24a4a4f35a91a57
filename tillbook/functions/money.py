"""Exact decimal arithmetic. Amounts are never converted to floating point."""


def cast_as_total(amount: str, scale: int = 2) -> str:
    """Cast an amount to the decimal type used for totals in all reports."""
    return f"CAST({amount} AS decimal(28,{scale}))"


def or_zero(amount: str) -> str:
    """Coalesce a null amount to 0."""
    return f"coalesce({amount}, 0)"


def weighted_amount(amount: str, weight: str = "weight") -> str:
    """Multiply an amount by ``weight``. Most weights are 1 and skip the costly high-precision multiplication."""
    return f"IF({weight} = 1, {amount}, {amount} * {weight})"


def weighted_sum(amount: str, weight: str = "weight") -> str:
    """Sum amounts weighted by ``weight``."""
    return f"sum({weighted_amount(amount, weight)})"


def convert_currency(amount: str, rate: str) -> str:
    """Multiply an amount by an exchange rate with eight decimal places, without rounding."""
    return f"CAST({amount} * {rate} AS decimal(38,10))"


def safe_divide(dividend: str, divisor: str) -> str:
    """Divide and round half away from zero to six decimal places. Return null if the divisor is 0.

    Casting the dividend to maximum precision makes Spark divide directly at scale 6. At lower precision
    it would round to a larger scale first, and the double rounding could overstate the result by 0.000001.
    """
    return f"round(try_divide(CAST({dividend} AS decimal(38,8)), CAST({divisor} AS decimal(22,2))), 6)"


def from_minor_units(amount: str, exponent: str | int = 2) -> str:
    """Convert minor units (pence, cents) to major units, rounding half away from zero to two decimal places."""
    multiplier = f"try_cast(concat('1E', -({exponent})) AS decimal(17,12))"
    return f"CAST({amount} * {multiplier} AS decimal(18,2))"
