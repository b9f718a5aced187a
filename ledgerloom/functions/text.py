"""Convert values of any type to strings so that different columns can be counted in one aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, FloatType, StructField


def to_canonical_string(field: StructField) -> Column:
    """Cast a column to string so that equal values give equal strings. Adding zero normalises -0.0 to 0.0."""
    value = col(field.name)
    return (
        value + 0.0 if isinstance(field.dataType, (DoubleType, FloatType)) else value
    ).cast("string")


def literal_text(value: object) -> str:
    """Format a string, integer or boolean to match Spark's cast to string."""
    return str(value).lower() if isinstance(value, bool) else str(value)
