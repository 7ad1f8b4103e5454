"""Decimal-exact sums and rounding for amounts that are stored as doubles.

Floating-point sums are order-dependent, so a mean that falls exactly on half a cent could round up
in one run and down in the next. Each amount is therefore interpreted as its printed decimal value
and split into four integer-valued components that sum exactly: a multiple of 2**20, units,
millionths, and a remainder in steps of 1e-18. The first and last are summed as doubles to avoid
overflow and the loss of tiny amounts. Only amounts that have those components incur the string
conversion behind a double-to-decimal cast.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.binding import let

_MILLION = 1e6
_LARGE_AMOUNT_THRESHOLD = 2.0**20
_STEPS_PER_MILLIONTH = 1e12


def _parts(amount: Column) -> dict[str, Column]:
    """Split an amount into its four components, which are all null unless it is finite."""
    magnitude = F.abs(amount)
    is_small = magnitude < _LARGE_AMOUNT_THRESHOLD
    low = F.when(is_small, amount).when(
        magnitude < float("inf"), amount % _LARGE_AMOUNT_THRESHOLD
    )
    units = low.cast("bigint")
    millionths = F.rint((low - units) * _MILLION).cast("bigint")
    fraction = (amount.try_cast("decimal(38,22)") % 1).cast("decimal(22,22)")
    is_tiny = (magnitude < 1e-7) & (fraction.cast("double") != amount)
    remainder = (
        F.when(is_small & (F.rint(amount * _MILLION) / _MILLION == amount), 0.0)
        .when(is_tiny, amount * (_MILLION * _STEPS_PER_MILLIONTH))
        .otherwise(((fraction * 10**6 - millionths) * 10**6 * 10**6).cast("double"))
    )
    return {
        "high": amount - low,
        "units": units,
        "millionths": millionths,
        "steps": remainder,
    }


def _partial_sums(amount: Column, weight: Column | None) -> list[Column]:
    parts = _parts(amount).items()
    return [
        F.sum(part if weight is None else part * weight).alias(name)
        for name, part in parts
    ]


def _to_millionths(sums: Column) -> Column:
    """Return the sum in millionths as a decimal, excluding ``steps``; null once it reaches 1e24."""
    units = sums["high"].try_cast("decimal(24,0)") + sums["units"]
    return units * 10**6 + sums["millionths"]


def _as_double(sums: Column) -> Column:
    exact = (_to_millionths(sums) / 10**6).cast("double")
    subtotal = F.coalesce(exact, sums["high"] + sums["units"])
    return subtotal + F.zeroifnull(sums["steps"]) / (_MILLION * _STEPS_PER_MILLIONTH)


def exact_sum(amount: Column, weight: Column | None = None) -> Column:
    """Aggregate function: return the unrounded sum as a double, optionally weighted by ``weight``.

    Ignores nulls and non-finite values, and returns null if no values remain.
    """
    return let(F.struct(*_partial_sums(amount, weight)), _as_double)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers, returning a double rounded half away from zero to two decimal places.

    The remainder is subtracted first, because decimal division would otherwise cause double
    rounding. Returns null unless the denominator is positive.
    """
    divisor = denominator.cast("decimal(28,0)")
    scaled = F.abs(numerator).cast("decimal(34,0)") * 200 + divisor
    magnitude = ((scaled - scaled % (divisor * 2)) / (divisor * 200)).cast("double")
    return F.when(denominator > 0, magnitude * F.signum(numerator) + 0.0)


def finite_count(amount: Column) -> Column:
    """Aggregate function: count the finite values, i.e. those included in this module's sums."""
    return F.count_if(F.abs(amount) < float("inf"))


def rounded_sum_ratios(
    pairs: Iterable[tuple[Column, Column]], weight: Column | None = None
) -> Column:
    """Aggregate function: return an array of ``sum(amount) / count`` per ``(amount, count)`` pair.

    Rounding uses :func:`rounded_ratio`, a large expression that is planned only once for all pairs.
    """

    def compute_ratio(sums: Column) -> Column:
        count = sums["count"]
        remainder = F.zeroifnull(sums["steps"]) / _STEPS_PER_MILLIONTH
        # A sum between two consecutive millionths rounds to the same cent as their midpoint.
        half_millionths = (
            _to_millionths(sums) * 2 + F.floor(remainder) + F.ceil(remainder)
        )
        exact = rounded_ratio(half_millionths, count.cast("decimal(19,0)") * 2_000_000)
        return F.coalesce(
            exact, F.when(count > 0, (sums["high"] + sums["units"]) / count)
        )

    totals = (
        F.struct(*_partial_sums(amount, weight), count.alias("count"))
        for amount, count in pairs
    )
    return F.transform(F.array(*totals), compute_ratio)


def rounded_sum_ratio(
    amount: Column, count: Column, weight: Column | None = None
) -> Column:
    """Aggregate function: divide the exact sum by ``count``, rounded like :func:`rounded_ratio`."""
    return rounded_sum_ratios([(amount, count)], weight)[0]


def rounded_sum(amount: Column) -> Column:
    """Aggregate function: return the exact sum, rounded like :func:`rounded_ratio`."""
    return rounded_sum_ratio(amount, F.lit(1))


def rounded_mean(amount: Column) -> Column:
    """Aggregate function: return the exact mean, rounded like :func:`rounded_ratio`."""
    return rounded_sum_ratio(amount, finite_count(amount))


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents, rounding half away from zero (1.005 becomes 101)."""
    magnitude = F.abs(amount)
    floor_cents = (magnitude * 100).try_cast("bigint")
    # The quotient is the double nearest to the half cent, which is how such an amount is stored.
    rounds_up = magnitude >= (floor_cents + 0.5) / 100
    return (floor_cents + rounds_up.cast("bigint")) * F.when(amount < 0, -1).otherwise(
        1
    )
