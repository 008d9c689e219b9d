"""Forecast error metrics as aggregate expressions, built from sums to allow partial aggregation before a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total_absolute_error(actual: str, predicted: str) -> Column:
    """Sum the absolute errors between actual and predicted units."""
    return F.expr(f"sum(abs({actual} - ({predicted})))")


def wmape(actual: str, predicted: str) -> Column:
    """Return total absolute error divided by total absolute actual units, or null if nothing was sold."""
    return F.expr(f"try_divide(sum(abs({actual} - ({predicted}))), sum(abs({actual})))")


def bias(actual: str, predicted: str) -> Column:
    """Return net over-forecast divided by total absolute actual units, or null if nothing was sold."""
    return F.expr(f"try_divide(sum({predicted}) - sum({actual}), sum(abs({actual})))")


def mean_absolute_error(actual: str, predicted: str) -> Column:
    """Return the mean absolute error between two columns. For the label and log score, this is the training loss."""
    return F.expr(f"avg(abs({actual} - ({predicted})))")


def divide_if_positive(numerator: str, denominator: str) -> Column:
    """Divide if the denominator is positive, otherwise return null. Product returns can make it zero or negative."""
    return F.expr(
        f"if({denominator} > 0, try_divide({numerator}, {denominator}), NULL)"
    )
