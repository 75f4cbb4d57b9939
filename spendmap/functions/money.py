"""Price and spend expressions. Sums use integer cents, so they do not depend on row order."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendmap.functions.columns import ColumnOrName, as_column

PRICE_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"

# Data type for partial sums of cents persisted between jobs.
CENTS_TYPE = "decimal(38,0)"

# Below this amount, a double has ample precision to distinguish all whole-cent values.
_EXACT_CENTS_LIMIT = 1e12


def is_finite(number: ColumnOrName) -> Column:
    """Check whether a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < math.inf


def parse_price(text: ColumnOrName) -> Column:
    """Parse a finite number, allowing a sign, exponent and surrounding spaces; null if invalid."""
    text = as_column(text)
    # Modulo infinity preserves finite values and turns overflows into NaN without parsing twice.
    finite_price = F.nanvl(text.try_cast("double") % math.inf, F.lit(None))
    return F.when(text.rlike(PRICE_PATTERN), finite_price)


def format_price(price: ColumnOrName) -> Column:
    """Format to two decimals (half away from zero) regardless of locale; null if not finite."""
    price = as_column(price)
    without_negative_zero = F.when(price == 0, 0.0).otherwise(price)
    return F.when(is_finite(price), F.format_string("%.2f", without_negative_zero))


def to_cents(price: ColumnOrName = "price") -> Column:
    """Convert a price to integer cents, rounding half up; null if it does not fit ``decimal(18,2)``.

    Spark casts a double to a decimal via a string. Nearly all prices are already whole cents,
    and skipping the cast for them halves the cost of aggregating spend.
    """
    price = as_column(price)
    rounded_cents = F.rint(price * 100)
    is_whole_cents = (F.abs(price) < _EXACT_CENTS_LIMIT) & (
        rounded_cents / 100 == price
    )
    cents_via_decimal = (price.try_cast("decimal(18,2)") * 100).cast("bigint")
    return F.when(is_whole_cents, rounded_cents.cast("bigint")).otherwise(
        cents_via_decimal
    )


def sum_cents(price: ColumnOrName = "price") -> Column:
    """Sum prices in exact cents; null if none is valid. Partial sums re-aggregate exactly."""
    return F.sum(to_cents(price).cast("decimal(18,0)"))


def cents_to_amount(total_cents: ColumnOrName) -> Column:
    """Convert cents to the double nearest to the exact amount."""
    one_cent = F.lit("0.01").cast("decimal(2,2)")
    return (as_column(total_cents).cast("decimal(35,0)") * one_cent).cast("double")


def sum_spend(price: ColumnOrName = "price") -> Column:
    """Sum prices exactly and return the total as a double, or null if no price is valid."""
    return cents_to_amount(sum_cents(price))
