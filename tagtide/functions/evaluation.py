"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a single-row generator so Spark cannot inline it into downstream filters."""
    return F.explode(F.array(expr))
