"""Decimal parsing, and arithmetic that stays exact at thresholds and rounding ties."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    count,
    lit,
    regexp_extract,
    signum,
    try_divide,
    when,
)

_SPACE = r"\p{IsWhite_Space}*+"
_EXPONENT = r"(?:[eE][+-]?[0-9]++)?"
_NONZERO = rf"\A{_SPACE}([+-]?(?=[0.]*+[1-9])(?:[0-9]++\.?[0-9]*+|\.[0-9]++){_EXPONENT}){_SPACE}\z"
_ZERO = rf"\A{_SPACE}[+-]?(?:0++\.?0*+|\.0++){_EXPONENT}{_SPACE}\z"

# Anything smaller rounds to zero at every decimal scale that Spark supports.
_UNDERFLOW_THRESHOLD = 1e-40


def extract_nonzero_numeral(text: Column) -> Column:
    """Return the trimmed text if it is a nonzero decimal number, otherwise ''."""
    return regexp_extract(text, _NONZERO, 1)


def is_zero_numeral(text: Column) -> Column:
    return text.rlike(_ZERO)


def to_decimal(numeral: Column, data_type: str) -> Column:
    """Cast a numeric string to decimal, rounding half away from zero. Return null if it is empty or overflows."""
    # Rescaling a value such as 1e-99999999 would stall the task computing a huge power of ten.
    is_underflow = F.abs(numeral.try_cast("double")) < _UNDERFLOW_THRESHOLD
    return when(numeral != "", when(is_underflow, "0").otherwise(numeral)).try_cast(
        data_type
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid the rounding of decimal division. Return null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(column: Column | str) -> Column:
    """Aggregate a column to its unrounded mean. Spark's ``avg`` of a decimal keeps only four extra digits."""
    return ratio(F.sum(column), count(column))


def relative_change(value: Column, base: Column) -> Column:
    return ratio(value - base, base)


def percent_change(value: Column, base: Column) -> Column:
    return ratio((value - base) * 100, base)


def exact(number: float | Decimal) -> Column:
    """Build a decimal literal from the number's string representation, so 0.05 is exactly 5%."""
    return lit(Decimal(str(number)))


def exceeds_share(amount: Column, base: Column, share: float) -> Column:
    """Check whether ``amount`` is strictly greater than ``base * share``, using decimal arithmetic."""
    return amount > base * exact(share)


def divide_half_even(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide integers or decimals exactly, rounding half to even. The denominator must be positive.

    Dividing first and rounding afterwards would cause double rounding, which could turn a near tie into a tie.
    """
    dividend = F.abs(numerator).cast("decimal(28,4)") * (2 * 10**scale) + denominator
    divisor = denominator.cast("decimal(28,4)") * 2
    half_up = call_function("div", dividend, divisor)
    tie_rounded_to_odd = dividend % (divisor * 2) == divisor
    unscaled_value = (half_up - tie_rounded_to_odd.cast("long")) * signum(
        numerator
    ).cast("long")
    return unscaled_value * lit(Decimal(1).scaleb(-scale))


def format_percent(part: Column, total: Column) -> Column:
    """Format ``part / total`` as a percentage with one decimal place, e.g. '62.5%'."""
    percentage = divide_half_even(part, total, 3) * 100
    return concat(percentage.cast("decimal(24,1)").cast("string"), lit("%"))
