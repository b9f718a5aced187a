import json
import math
import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from ledgerloom.marts.staging import read_staged
from ledgerloom.stats.battery import chi_square, mann_whitney, run_test_plan
from ledgerloom.stats.rank_sums import count_values, rank_sum_tests
from tests.support import collect_by_key, frame, records


def make_two_sample_df(spark, first, second):
    rows = [
        {"x": x, "side": side}
        for side, values in enumerate((first, second))
        for x in values
    ]
    return frame(spark, rows, "x double, side int")


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ([[10, 20], [30, 40]], (0.4464, 1, 0.504036, 0.0668)),
        ([[10, 10], [10, 11]], (0.0, 1, 1.0, 0.0)),
        ([[30, 10], [20, 20], [10, 30]], (20.0, 2, 0.000045, 0.4082)),
        ([[5, 0], [5, 5], [0, 5]], (10.0, 2, 0.006738, 0.7071)),
        ([[3], [4]], (0.0, 0, 1.0, None)),
    ],
)
def test_chi_square_matches_known_values(spark, counts, expected):
    rows = [
        {"a": a, "b": b}
        for a, row in enumerate(counts)
        for b, count in enumerate(row)
        for _ in range(count)
    ]
    (result,) = records(
        chi_square(frame(spark, [*rows, {"a": 0}], "a int, b int"), "a", "b")
    )
    assert (
        result["statistic"],
        result["dof"],
        result["p_value"],
        result["effect_size"],
    ) == expected
    assert result["table_shape"] == [len(counts), len(counts[0])]


@pytest.mark.parametrize(
    ("first", "second", "expected", "stats"),
    [
        (
            [1, 2, 3],
            [4, 5, 6, 7],
            (0.0, 0.057143, 1.0),
            [(3, 2.0, 2.0, 1.0, 0.8165), (4, 5.5, 5.5, 1.5, 1.118)],
        ),
        (
            [1, 2, 2, 4, 8, None],
            [2, 4, 5, 9, 9, 10, math.nan],
            (5.5, 0.095705, 0.6333),
            [(5, 2.0, 3.4, 2.0, 2.498), (6, 7.0, 6.5, 4.75, 2.9861)],
        ),
    ],
)
def test_mann_whitney_matches_known_values(
    spark, many_ranges, first, second, expected, stats
):
    (result,) = records(
        mann_whitney(make_two_sample_df(spark, first, second), "x", "side")
    )
    assert (result["statistic"], result["p_value"], result["effect_size"]) == expected
    assert [tuple(group.values()) for group in result["group_stats"]] == [
        ("0", *stats[0]),
        ("1", *stats[1]),
    ]


def test_mann_whitney_raises_on_empty_group(spark):
    with pytest.raises(ValueError, match="empty"):
        mann_whitney(make_two_sample_df(spark, [1, 2], []), "x", "side")


@pytest.mark.parametrize(
    ("side_type", "groups"), [("double", (0, 1)), ("boolean", (False, True))]
)
def test_mann_whitney_supports_non_integer_group_columns(spark, side_type, groups):
    df = make_two_sample_df(spark, [3, 4], [1, 2, 5]).withColumn(
        "side", col("side").cast(side_type)
    )
    assert mann_whitney(df, "x", "side", groups).first().statistic == 4


def test_u_statistic_and_exact_p_value_match_brute_force(spark, many_ranges):
    def compute_u(first, second):
        return sum((a > b) + (a == b) / 2 for a in first for b in second)

    rng = random.Random(1)
    samples = {
        "tied": (
            [rng.randrange(40) for _ in range(300)],
            [rng.randrange(50) for _ in range(200)],
        )
    }
    samples["on the limit"] = ([0], list(range(1, 40)))
    for m, n in [(1, 1), (2, 2), (3, 9), (6, 2), (8, 5)]:
        values = rng.sample(range(100), m + n)
        samples[f"{m} and {n}"] = (values[:m], values[m:])
    rows = [
        {"test": t, "side": side, "x": x}
        for t, pair in samples.items()
        for side in (0, 1)
        for x in pair[side]
    ]
    counts_df = count_values(
        frame(spark, rows, "test string, side int, x int"),
        ["test"],
        "x",
        col("side") == 0,
    )
    results = collect_by_key(rank_sum_tests(counts_df, ["test"]), "test")

    for test, (first, second) in samples.items():
        u, pooled = compute_u(first, second), {*first, *second}
        assert results[test]["statistic"] == u
        if test != "tied":
            permuted_u = [
                compute_u(subset, pooled - set(subset))
                for subset in combinations(pooled, len(first))
            ]
            tail_count = min(
                sum(value <= u for value in permuted_u),
                sum(value >= u for value in permuted_u),
            )
            assert results[test]["p_value"] == min(
                1.0, 2 * tail_count / len(permuted_u)
            )
    assert results["on the limit"]["p_value"] == 0.05


def test_plan_skips_inapplicable_tests_and_report_serializes_to_json(
    spark, awkward_dir, caplog
):
    transactions_df = (
        read_staged(spark, awkward_dir).where("churn_flag = 0").drop("ltv_segment")
    )
    report = json.loads(
        json.dumps(
            run_test_plan(transactions_df, alpha=0.01).as_dict(), allow_nan=False
        )
    )
    assert [test["value_column"] for test in report["chi_square_results"]] == [
        "merchant_category",
        "channel",
    ]
    (rank_test,) = report["mann_whitney_results"]
    assert (rank_test["group_column"], rank_test["alpha"]) == ("default_flag", 0.01)
    assert sum(group["n"] for group in rank_test["group_stats"]) == rank_test["n"]
    assert caplog.text.count("Skipping test") == 2


def test_plan_returns_empty_report_when_all_tests_are_skipped(spark):
    assert run_test_plan(spark.range(3)).as_dict() == {
        "chi_square_results": [],
        "mann_whitney_results": [],
    }
