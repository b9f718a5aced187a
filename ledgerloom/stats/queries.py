"""Predefined statistical queries over the staged transactions in a data directory."""

from __future__ import annotations

from datetime import timedelta
from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, lit, stack, trunc

from ledgerloom.domain import (
    CATEGORY_COLUMNS,
    CREDIT_TIERS,
    FLAG_COLUMNS,
    FLAG_VALUES,
    RISK_WINDOW_DAYS,
)
from ledgerloom.marts.staging import read_staged, stage
from ledgerloom.operators.ranking import with_ranks
from ledgerloom.operators.selection import SortKey
from ledgerloom.reporting import AS_OF
from ledgerloom.session import create_scratch_folder
from ledgerloom.sources.landing import accepted_rows
from ledgerloom.sources.tables import read_table, overwrite_parquet
from ledgerloom.stats import sketches
from ledgerloom.stats.battery import (
    CHI_SQUARE,
    RESULT_COLUMNS,
    MANN_WHITNEY,
    Analysis,
    Hypothesis,
    read_plan,
    run_test_plan,
)
from ledgerloom.stats.descriptives import describe_groups
from ledgerloom.stats.drift import drift_tests
from ledgerloom.stats.independence import contingency, two_by_two_tests
from ledgerloom.stats.rank_sums import count_values, rank_sum_tests
from ledgerloom.stats.results import add_significance

_CHI_SQUARE_COLUMNS = (
    "n",
    "statistic as chi2_stat",
    "dof",
    "p_value",
    "effect_size as cramers_v",
    "is_significant",
)
_RANK_TEST_COLUMNS = (
    "n0",
    "n1",
    "statistic as u_statistic",
    "p_value",
    "effect_size as rank_biserial_r",
    "is_significant",
)


def hypothesis_test_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five standard tests and write the full report, with per-group descriptive statistics, as JSON."""
    analysis = run_test_plan(read_staged(spark, data_dir))
    analysis.report().write.json(f"{create_scratch_folder(spark, 'analysis')}/report")
    return analysis.results.where("status = 'ok'").select(
        "test", "value_column", "group_column", *RESULT_COLUMNS
    )


def hypothesis_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full report of the five standard tests, with table dimensions or per-group descriptive statistics."""
    return run_test_plan(read_staged(spark, data_dir)).report()


def configured_test_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the manually maintained analysis plan, marking tests that cannot run as skipped."""
    plan = read_plan(read_table(spark, data_dir, "analysis_plan"))
    analysis = Analysis(
        read_staged(spark, data_dir),
        plan,
        (*CATEGORY_COLUMNS, *FLAG_COLUMNS),
        ("amount",),
    )
    return analysis.results.select("test_id", "status", *RESULT_COLUMNS)


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and expected counts by merchant category and default flag."""
    return contingency(
        read_staged(spark, data_dir), "merchant_category", "default_flag"
    )


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each categorical attribute for independence from default and from churn."""
    plan = [
        Hypothesis(CHI_SQUARE, *columns)
        for columns in product(CATEGORY_COLUMNS, FLAG_COLUMNS)
    ]
    results = run_test_plan(read_staged(spark, data_dir), plan=plan).results.where(
        "status = 'ok'"
    )
    return results.selectExpr(
        "value_column as col_categorical",
        "group_column as col_binary",
        *_CHI_SQUARE_COLUMNS,
    )


def chi_square_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test default and churn for independence within each merchant category and month."""
    default_flag = col("default_flag")
    churn_flag = col("churn_flag")
    valid_df = (
        _read_categorised_transactions(spark, data_dir)
        .where(default_flag.isin(*FLAG_VALUES) & churn_flag.isin(*FLAG_VALUES))
        .withColumn("txn_month", trunc("txn_date", "month"))
    )
    keys = ["merchant_category", "txn_month"]
    return add_significance(
        two_by_two_tests(valid_df, keys, default_flag == 1, churn_flag == 1)
    ).selectExpr(*keys, *_CHI_SQUARE_COLUMNS)


def mann_whitney_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare amounts between each pair of credit tiers."""
    plan = [
        Hypothesis(MANN_WHITNEY, "amount", "credit_tier", tiers)
        for tiers in combinations(CREDIT_TIERS, 2)
    ]
    results = run_test_plan(read_staged(spark, data_dir), plan=plan).results.where(
        "status = 'ok'"
    )
    return results.selectExpr("first_group", "second_group", *_RANK_TEST_COLUMNS)


def customer_spend_shift_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each customer's amounts in the risk window differ from their earlier amounts."""
    is_before_window = col("txn_date") < AS_OF - timedelta(days=RISK_WINDOW_DAYS)
    counts = count_values(
        read_staged(spark, data_dir), ["customer_id"], "amount", is_before_window
    )
    return add_significance(rank_sum_tests(counts, ["customer_id"])).selectExpr(
        "customer_id", *_RANK_TEST_COLUMNS
    )


def batch_drift_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each incoming batch for drift from historical amounts, channels, tiers and categories."""
    batches = stage(
        accepted_rows(read_table(spark, data_dir, "incoming_transactions")),
        within=["batch_date"],
    )
    return drift_tests(
        read_staged(spark, data_dir),
        batches,
        "amount",
        ["channel", "credit_tier", "merchant_category"],
    )


def group_descriptives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics of amounts by default flag and, separately, by churn flag."""
    unpivoted_df = read_staged(spark, data_dir).select(
        "amount",
        stack(
            lit(len(FLAG_COLUMNS)),
            *[arg for flag in FLAG_COLUMNS for arg in (lit(flag), flag)],
        ),
    )
    valid_df = unpivoted_df.toDF("amount", "col_group", "group_value").where(
        col("group_value").isin(*FLAG_VALUES)
    )
    return describe_groups(valid_df, ["col_group", "group_value"], "amount")


def transaction_amount_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's exact row number, tie-averaged rank and percentile bucket by amount."""
    amounts = (
        read_staged(spark, data_dir)
        .select("transaction_id", "amount")
        .where(col("amount").isNotNull())
    )
    return with_ranks(amounts, SortKey("amount"), "transaction_id", tiles=100)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per month and category from stored sketches, with a monthly ALL rollup."""
    stored_sketches = overwrite_parquet(
        sketches.customer_sketches(read_staged(spark, data_dir)),
        create_scratch_folder(spark, "sketches"),
    )
    rollup_categories = explode(array_compact(array("merchant_category", lit("ALL"))))
    exploded_df = stored_sketches.withColumn("merchant_category", rollup_categories)
    return sketches.merge_sketches(exploded_df, ["txn_month", "merchant_category"])


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of amounts per merchant category and default flag."""
    probabilities = {"q25": 0.25, "median": 0.5, "q75": 0.75, "q99": 0.99}
    keys = ["merchant_category", "default_flag"]
    return sketches.approximate_quantiles(
        _read_categorised_transactions(spark, data_dir), keys, "amount", probabilities
    )


def approx_rank_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rank-biserial correlation between amount and default flag per merchant category."""
    default_flag = col("default_flag")
    valid_df = _read_categorised_transactions(spark, data_dir).where(
        default_flag.isin(*FLAG_VALUES)
    )
    return sketches.approximate_rank_effects(
        valid_df, ["merchant_category"], "amount", default_flag == 0
    )


def _read_categorised_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staged(spark, data_dir).where(col("merchant_category").isNotNull())
