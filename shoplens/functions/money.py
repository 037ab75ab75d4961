"""Money arithmetic on exact decimals.

A line's net amount is quantity x unit_price x (1 - discount), its cost is
quantity x cost_price and its gain is net - cost.  All three stay exact
decimals (no doubles), and are null when an input is null.  Rounding is
half away from zero to two places, applied exactly where a report rounds.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unit_net(unit_price="unit_price", discount="discount") -> Column:
    """Price per unit after discount, exact."""
    return col(unit_price) * (F.lit(Decimal("1")) - col(discount))


def net(quantity="quantity", unit_price="unit_price", discount="discount") -> Column:
    """Line revenue before rounding: quantity x unit_price x (1 - discount)."""
    return col(quantity).cast("decimal(10,0)") * unit_net(unit_price, discount)


def cost(quantity="quantity", cost_price="cost_price") -> Column:
    """Line cost before rounding: quantity x cost_price."""
    return col(quantity).cast("decimal(10,0)") * col(cost_price)


def gain(quantity="quantity", unit_price="unit_price", discount="discount",
         cost_price="cost_price") -> Column:
    """Line profit before rounding: net - cost."""
    return net(quantity, unit_price, discount) - cost(quantity, cost_price)


def gross(quantity="quantity", unit_price="unit_price") -> Column:
    """Quantity x unit price with no discount, exact."""
    return col(quantity).cast("decimal(10,0)") * col(unit_price)


def r2(x) -> Column:
    """Round half away from zero to 2 places and type as decimal(38,2)."""
    return F.round(col(x), 2).cast(MONEY)


def ratio_r2(numerator, denominator, scale: int = 1) -> Column:
    """r2(numerator / denominator * scale) computed exactly.

    Decimal division in Spark keeps a limited number of digits, which can
    move a result that sits near a half cent.  Instead the rounded value is
    obtained by exact integer division:
    round_half_up(q, 2) = sign * ((2|a|*100*scale + |b|) div (2|b|)) / 100.
    Null when the denominator is 0 or null, or the numerator is null.
    """
    a = col(numerator)
    b = col(denominator)
    cents = F.call_function(
        "div",
        F.abs(a) * F.lit(Decimal(200 * scale)) + F.abs(b),
        F.abs(b) * F.lit(Decimal(2)),
    )
    signed = F.when((a < 0) != (b < 0), -cents).otherwise(cents)
    return F.when(b != 0, (signed.cast("decimal(38,0)") * F.lit(Decimal("0.01"))).cast(MONEY))


def safe_ratio(numerator, denominator, scale: float = 1.0) -> Column:
    """numerator / denominator * scale as a double.

    0 when the denominator is 0 or null; a null numerator counts as 0.
    """
    a = F.coalesce(col(numerator).cast("double"), F.lit(0.0))
    b = col(denominator).cast("double")
    return F.when(F.coalesce(b, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(a / b * F.lit(scale))


def growth_pct(current, prior) -> Column:
    """(current - prior) / prior x 100, null read as 0, and 0 when prior is 0."""
    c = F.coalesce(col(current).cast("double"), F.lit(0.0))
    p = F.coalesce(col(prior).cast("double"), F.lit(0.0))
    return F.when(p == 0, F.lit(0.0)).otherwise((c - p) / p * F.lit(100.0))
