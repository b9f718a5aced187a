"""Contingency tables and Pearson's chi-square test of independence, with Cramér's V as the effect size.

Tests use only non-empty cells, so cost is bounded by the row count even for high-cardinality columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from ledgerloom.functions.numeric import coalesce_zero
from ledgerloom.functions.tails import chi_square_tail
from ledgerloom.operators.joins import broadcast_if_small, null_safe_join, salted_join
from ledgerloom.operators.ranking import with_row_positions
from ledgerloom.session import materialize


def contingency(df: DataFrame, row: str, column: str) -> DataFrame:
    """Return observed and expected counts for every value pair of two columns, including empty cells.

    ``row_position`` numbers the values of ``row`` in ascending order, for previews of a long table.
    """
    both_not_null = col(row).isNotNull() & col(column).isNotNull()
    cells = materialize(
        df.where(both_not_null).groupBy(row, column).agg(F.count("*").alias("observed"))
    )
    row_totals, _ = with_row_positions(
        cells.groupBy(row).agg(F.sum("observed").alias("row_total")), [row]
    )
    column_totals, num_columns = with_row_positions(
        cells.groupBy(column).agg(F.sum("observed").alias("column_total")), [column]
    )

    # Build the full grid by exploding each row into column indices, then joining on the index.
    column_lookup = broadcast_if_small(
        column_totals.select(
            column, "column_total", col("row_position").alias("_column")
        ),
        num_columns,
    )
    grid = row_totals.withColumn(
        "_column", explode(sequence(lit(1), lit(num_columns)))
    ).join(column_lookup, "_column")
    grand_total = cells.select(F.sum("observed")).scalar()
    return grid.join(cells, [row, column], "left").select(
        row,
        column,
        coalesce_zero("observed").alias("observed"),
        "row_total",
        "column_total",
        (col("row_total").cast("double") * col("column_total") / grand_total).alias(
            "expected"
        ),
        "row_position",
    )


def chi_square_tests(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run one test per ``keys`` group from the ``observed`` count of each ``row_label`` and ``column_label``.

    ``cells`` is read several times and should be materialized. See ``conclude`` for the output columns.
    """
    row_keys = [*keys, "row_label"]
    column_keys = [*keys, "column_label"]
    row_totals = cells.groupBy(*row_keys).agg(
        F.sum("observed").alias("row_total"), F.min("column_label").alias("opener")
    )
    column_totals = cells.groupBy(*column_keys).agg(
        F.sum("observed").alias("column_total")
    )
    grand_totals = column_totals.groupBy(*keys).agg(
        F.sum("column_total").alias("n"), F.count("*").alias("n_columns")
    )
    cells_with_totals = salted_join(
        null_safe_join(cells, row_totals, row_keys),
        null_safe_join(column_totals, grand_totals, keys),
        column_keys,
        "row_label",
    )

    # Each empty cell contributes its expected count. These sum to n minus the expected counts of non-empty cells.
    n = col("n")
    marginal_product = _to_decimal(col("row_total")) * _to_decimal(col("column_total"))
    expected = marginal_product.cast("double") / n
    deviation = F.abs(col("observed") - expected)
    empty_cell_term = (_to_decimal(n) * _to_decimal(n) - F.sum(marginal_product)).cast(
        "double"
    ) / n
    return conclude(
        cells_with_totals.groupBy(*keys, "n", "n_columns").agg(
            count_if(col("column_label") == col("opener")).alias("n_rows"),
            (F.sum(deviation * deviation / expected) + empty_cell_term).alias(
                "pearson"
            ),
            F.max(deviation).alias("deviation"),
        )
    )


def two_by_two_tests(
    df: DataFrame, keys: Sequence[str], row_condition: Column, column_condition: Column
) -> DataFrame:
    """Test two conditions for independence per ``keys`` group, using four counts from a single aggregation."""
    counts = df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        count_if(row_condition).cast("double").alias("a"),
        count_if(column_condition).cast("double").alias("b"),
        count_if(row_condition & column_condition).alias("ab"),
    )
    return conclude(
        counts.selectExpr(
            *keys,
            "n",
            "if(a in (0, n), 1, 2) as n_rows",
            "if(b in (0, n), 1, 2) as n_columns",
            "abs(ab - a * b / n) as deviation",
            "try_divide(power(ab - a * b / n, 2) * power(n, 3), a * (n - a) * b * (n - b)) as pearson",
        )
    )


def conclude(summaries: DataFrame) -> DataFrame:
    """Compute unrounded ``statistic``, ``dof``, ``p_value`` and ``effect_size`` from contingency table summaries.

    Each row gives a table's ``n``, ``n_rows``, ``n_columns`` and uncorrected ``pearson`` statistic. In a
    two-by-two table all cells have the same absolute ``deviation`` from their expected count, which Yates'
    correction reduces by 0.5.
    """
    dof = col("dof")
    deviation = col("deviation")
    statistic = col("statistic")
    yates_factor = when(dof > 1, 1.0).when(
        (dof == 1) & (deviation > 0.5), F.pow(1 - 0.5 / deviation, 2)
    )
    scale = col("n").cast("double") * (least("n_rows", "n_columns") - 1)
    return (
        summaries.withColumn("dof", (col("n_rows") - 1) * (col("n_columns") - 1))
        .withColumn("statistic", coalesce_zero(col("pearson") * yates_factor))
        .withColumns(
            {
                "dof": dof.try_cast("int"),
                "p_value": chi_square_tail(statistic, dof),
                "effect_size": sqrt(try_divide(statistic, scale)),
            }
        )
        .drop("pearson", "deviation")
    )


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(18,0)")
