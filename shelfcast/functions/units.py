"""Expressions for units, prices and the log transform used in training."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_price(net_value: str = "net_value", qty: str = "qty") -> Column:
    """Return net value per unit, falling back to the net value if the week's net quantity is not positive."""
    return F.expr(f"double({net_value}) / if({qty} > 0, {qty}, 1)")


def log_units(qty: str = "qty") -> Column:
    """Compute the training label, ``ln(1 + units)``, clipping net returns to zero. Nulls are preserved."""
    return F.expr(f"log1p(if({qty} < 0, 0, {qty}))")


def expected_units(score: str = "log_score") -> Column:
    """Convert a log score back to unrounded units, clipped at zero. Nulls are preserved."""
    return F.expr(f"if({score} < 0, 0, exp({score}) - 1)")


def round_units(units: str) -> Column:
    """Round units half to even for output, clipping at zero. Nulls are preserved."""
    return F.expr(f"bigint(if({units} < 0, 0, rint({units})))")


def forecast_units(score: str = "log_score") -> Column:
    """Convert a log score to whole units."""
    return round_units(f"exp({score}) - 1")
