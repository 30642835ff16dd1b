"""Monetary measures derived from sales, using exact decimal arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL = "DECIMAL(28, 4)"

COST_PRICE = "sales - profit"
# Sales are net of discount, so the discount amount is sales / (1 - discount) - sales. A single
# division with a widened divisor keeps 17 decimal places until the one rounding step.
AMOUNT_DISCOUNT = "CAST(try_divide(sales * discount, CAST(1 - discount AS DECIMAL(10, 2))) AS DECIMAL(25, 10))"

# Row-level SQL expression for each measure in the profit mart.
PROFIT_MEASURES = {
    "profit": "profit",
    "cost_price": COST_PRICE,
    "sales": "sales",
    "amount_discount": AMOUNT_DISCOUNT,
}


def row_measures() -> dict[str, Column]:
    """Return row-level ``cost_price`` and ``amount_discount``; the latter is null at discount 1."""
    return {
        "cost_price": F.expr(COST_PRICE),
        "amount_discount": F.expr(AMOUNT_DISCOUNT),
    }


def profit_sums() -> list[Column]:
    """Sum the four profit measures without rounding, ignoring nulls per measure."""
    return [F.expr(f"sum({expr}) AS {name}") for name, expr in PROFIT_MEASURES.items()]


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column and keep its name, e.g. to roll up partial aggregates."""
    return [F.expr(f"sum({name}) AS {name}") for name in columns]


def total(expr: str) -> Column:
    """Sum a monetary expression, ignoring nulls; null if there are no non-null values."""
    return F.expr(f"CAST(sum({expr}) AS {TOTAL})")


def sum_or_zero(expr: str) -> Column:
    """Sum a monetary expression, treating nulls as 0."""
    return F.expr(f"CAST(coalesce(sum({expr}), 0) AS {TOTAL})")


def rounded_measures(money_type: str) -> list[Column]:
    """Round the aggregated profit measures once, half away from zero; null on overflow."""
    return [
        F.expr(f"try_cast({name} AS {money_type}) AS {name}")
        for name in PROFIT_MEASURES
    ]


def overflowing_measures(money_type: str) -> Column:
    """Return the names of the measures that overflow in ``rounded_measures``; null if none do."""
    overflow_exprs = (
        f"if({name} IS NOT NULL AND try_cast({name} AS {money_type}) IS NULL, '{name}', NULL)"
        for name in PROFIT_MEASURES
    )
    return F.expr(f"nullif(concat_ws(', ', {', '.join(overflow_exprs)}), '')")


def safe_divide(dividend: str, divisor: str) -> Column:
    """Divide two expressions as doubles; null if the divisor is 0."""
    return F.expr(f"try_divide(CAST({dividend} AS DOUBLE), CAST({divisor} AS DOUBLE))")
