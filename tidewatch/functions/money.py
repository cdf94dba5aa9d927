"""Exact decimal arithmetic. Amounts keep 18 decimal places and results are rounded exactly once.

Amounts of any magnitude can be counted and compared. A total that overflows is null rather than
truncated or partial.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    floor,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    rtrim,
    struct,
    translate,
    try_sum,
    when,
)

from tidewatch.functions.json import JsonValue
from tidewatch.schemas import MONEY, EXACT_DECIMAL


def as_amount(value: JsonValue) -> Column:
    """Parse a number or numeric string as a :data:`.schemas.AMOUNT`; otherwise return null."""
    approx = value.number("double") + 0.0
    exact = value.number(EXACT_DECIMAL.simpleString())
    sort_key = when(exact.isNull(), _numeric_sort_key(value.tagged)).otherwise("0")
    fields = approx.alias("rough"), sort_key.alias("digits"), exact.alias("exact")
    return when(approx.isNotNull(), struct(*fields))


def total(amount: Column | str, sign: Column | None = None) -> Column:
    """Aggregate amounts into an exact sum: 0 if every amount is null, and null on overflow.

    A ``sign`` of 0 skips the row, and -1 retracts an equal amount added by another row.
    """
    amount = col(amount) if isinstance(amount, str) else amount
    exact = amount["exact"]
    sign = lit(1) if sign is None else sign
    signed_amount = when(sign > 0, exact).when(sign < 0, -exact)
    overflow_count = F.sum(when(amount.isNotNull() & exact.isNull(), sign).otherwise(0))
    return when(
        overflow_count == 0,
        try_sum(coalesce(signed_amount, lit(0).cast(EXACT_DECIMAL))),
    )


def sum_subtotals(subtotal_column: str) -> Column:
    """Aggregate results of :func:`total` into a sum that is null if any subtotal is null."""
    return when(F.count(subtotal_column) == F.count("*"), try_sum(subtotal_column))


def round_to_cents(amount: Column) -> Column:
    """Round a decimal to two places, half away from zero; null beyond 13 integer digits."""
    return amount.try_cast(MONEY)


def divide_to_cents(amount: Column, count: Column) -> Column:
    """Return ``amount / count`` rounded to two decimal places, half away from zero.

    Spark's decimal division rounds its result, which could push it across a half-cent boundary.
    Truncating to three decimal places avoids this double rounding.
    """
    truncated = when(amount < 0, ceil(amount, 3)).otherwise(floor(amount, 3))
    thousandths = when(
        F.abs(truncated) / count < 1e14, call_function("div", truncated * 1000, count)
    )
    return round_to_cents(thousandths.cast("decimal(19,0)") / 1000)


def _numeric_sort_key(number: Column) -> Column:
    """Encode a large number's sign, magnitude and digits as a string that sorts numerically.

    Negative numbers sort before "0" and positive numbers after it.
    """
    mantissa = regexp_replace(number, r"[eE].*|\D", "")
    digits = regexp_replace(mantissa, r"^0++", "")
    exponent = coalesce(regexp_extract(number, r"[eE](.*)", 1).try_cast("int"), lit(0))
    magnitude = (
        length(digits) - length(regexp_extract(number, r"\.(\d*)", 1)) + exponent
    )
    positive_key = concat(
        lpad(magnitude.cast("string"), 10, "0"), rtrim(digits, lit("0"))
    )
    negative_key = concat(
        lit("-"), translate(positive_key, "0123456789", "9876543210"), lit("~")
    )
    return when(number.rlike("^ ?-"), negative_key).otherwise(positive_key)
