import math
import random
from decimal import ROUND_HALF_UP, Decimal
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import avg, col, expr, ntile, row_number

from ledgerloom.functions.numeric import mean_money_sql, rounded_rate
from ledgerloom.operators import selection
from ledgerloom.operators.joins import null_safe_join, salted_join
from ledgerloom.operators.ranking import with_ranks, with_running_totals, with_ntiles
from ledgerloom.operators.selection import SortKey, select_rows_at_ranks
from tests.support import assert_same_rows, frame, records


def make_skewed_df(spark, num_rows):
    """Build a DataFrame where one value and one group each cover about half the rows, with nulls in both columns."""
    rng = random.Random(num_rows)
    values = [rng.choice([7, 7, 7, None, rng.randrange(50)]) for _ in range(num_rows)]
    data = [
        {"id": f"r{n}", "value": v, "group": rng.choice(["a", "a", "b", None])}
        for n, v in enumerate(values)
    ]
    return frame(spark, data, "id string, value int, group string")


@pytest.mark.parametrize("rows", [0, 1, 4, 5, 13, 402])
def test_ntiles_match_builtin_ntile(spark, many_ranges, rows):
    df = make_skewed_df(spark, rows)
    orderings = {
        "up": SortKey("value"),
        "down": SortKey("value", descending=True),
        "text": SortKey("group"),
    }
    expected = {
        name: ntile(5).over(Window.orderBy(key.order(), "id"))
        for name, key in orderings.items()
    }
    assert_same_rows(with_ntiles(df, orderings, "id", 5), df.withColumns(expected))


def test_rank_selection_matches_full_sort_and_sorts_only_small_bins(spark, monkeypatch):
    rng, sorted_bin_sizes = random.Random(5), []
    rows = [
        {
            "id": f"a long common prefix {rng.choice(['', 'é', '🙂'])}{n}",
            "tied": rng.choice([7, 7, 7, None, 8]),
            "huge": 2**62 + rng.randrange(40),
            "real": rng.choice(
                [math.nan, math.inf, -math.inf, 0.0, 1e-300 * n, -1 - n * 1e-9, None]
            ),
            "money": Decimal(10**20 + rng.randrange(300)) / 100,
        }
        for n in range(600)
    ]
    df = frame(
        spark, rows, "id string, tied int, huge long, real double, money decimal(28,2)"
    )
    keys = [
        SortKey("tied", True),
        SortKey("huge"),
        SortKey("real", True),
        SortKey("money"),
        SortKey("id", True),
    ]
    orderings = [(key, SortKey("id")) for key in keys]
    ranks = [1, 230, 400, 600]

    def pick_spy(input_df, orderings, bins, ranks, original_pick=selection._pick):
        sorted_bin_sizes.extend(histogram_bin.rows for histogram_bin in bins)
        return original_pick(input_df, orderings, bins, ranks)

    monkeypatch.setattr(selection, "MAX_SORTED_ROWS", 20)
    monkeypatch.setattr(selection, "_pick", pick_spy)
    for ordering, selected in zip(
        orderings, select_rows_at_ranks(df, orderings, lambda size: [*ranks[:-1], size])
    ):
        sorted_rows = df.orderBy(*[key.order() for key in ordering]).collect()
        assert [row.id for row in selected] == [
            sorted_rows[rank - 1].id for rank in ranks
        ]
    assert max(sorted_bin_sizes) <= 20


@pytest.mark.parametrize("rows", [0, 3, 257])
def test_ranks_match_builtin_window_functions(spark, many_ranges, rows):
    df = make_skewed_df(spark, rows)
    key = SortKey("value")
    window = Window.orderBy(key.order(), "id")
    expected_df = df.withColumn("row_position", row_number().over(window)).withColumns(
        {
            "mid_rank": avg("row_position").over(Window.partitionBy("value")),
            "tile": ntile(10).over(window),
        }
    )
    assert_same_rows(with_ranks(df, key, "id", 10), expected_df)


def test_running_totals_carry_across_range_partitions(spark, many_ranges):
    rows = records(
        with_running_totals(make_skewed_df(spark, 300), ["group"], ["id"], ["value"]),
        "id",
    )
    for group in ("a", "b", None):
        group_rows = [row for row in rows if row["group"] == group]
        *prefix_sums, total = accumulate(
            (row["value"] or 0 for row in group_rows), initial=0
        )
        assert [(row["value_before"], row["value_total"]) for row in group_rows] == [
            (s, total) for s in prefix_sums
        ]
    assert len(rows) == 300


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    fact_df = make_skewed_df(spark, 300)
    dim_rows = [
        {"group": "a", "name": "one"},
        {"group": "a", "name": "two"},
        {"group": None, "name": "none"},
    ]
    dim_df = frame(spark, dim_rows, "group string, name string")
    salted_df = salted_join(fact_df, dim_df, ["group"], "id", how, rows_per_salt=20)
    assert_same_rows(salted_df, null_safe_join(fact_df, dim_df, ["group"], how))


def test_rates_round_half_away_from_zero(spark):
    cases = [
        (57, 800),
        (-57, 800),
        (1, 32),
        (1, 3),
        (0, 5),
        (2**31 * 10**6 + 1, 10**6),
        (1, 20_001),
        (1, 20_000),
    ]
    df = frame(
        spark, [{"a": a, "b": b} for a, b in [*cases, (None, 0)]], "a bigint, b bigint"
    )
    rates = [
        row["rate"]
        for row in records(df.select(rounded_rate(col("a"), col("b")).alias("rate")))
    ]
    assert rates == [
        float((Decimal(a) / b).quantize(Decimal("0.0001"), ROUND_HALF_UP))
        for a, b in cases
    ] + [0.0]


def test_mean_money_is_rounded_only_once(spark):
    cases = [
        ("499.99", 100_000),
        ("500.00", 100_000),
        ("-0.03", 2),
        ("19999999999999999.97", 2),
        (None, 0),
    ]
    df = frame(
        spark,
        [{"a": a and Decimal(a), "b": b} for a, b in cases],
        "a decimal(28,2), b bigint",
    )
    means = [
        row["mean"]
        for row in records(df.select(expr(mean_money_sql("a", "b")).alias("mean")))
    ]
    assert means == [
        Decimal("0.00"),
        Decimal("0.01"),
        Decimal("-0.02"),
        Decimal("9999999999999999.99"),
        None,
    ]
