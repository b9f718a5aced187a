"""Run a plan of hypothesis tests in a single pass over the input table."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    FractionalType,
    NumericType,
    StructField,
    StructType,
)

from ledgerloom.functions.text import literal_text, to_canonical_string
from ledgerloom.session import materialize
from ledgerloom.sources.tables import empty_table, literal_table
from ledgerloom.stats.independence import chi_square_tests
from ledgerloom.stats.rank_sums import conclude, rank_sums_with_descriptives
from ledgerloom.stats.results import ALPHA, add_significance, round_results

log = logging.getLogger(__name__)

CHI_SQUARE = "chi_square"
MANN_WHITNEY = "mann_whitney_u"

RESULT_COLUMNS = ("n", "statistic", "dof", "p_value", "effect_size", "is_significant")

_PLAN_SCHEMA = (
    "test_id bigint, test string, value_column string, group_column string,"
    " first_group string, second_group string, alpha double"
)
_DESCRIPTIVES_TYPE = (
    "struct<n: bigint, median: double, mean: double, iqr: double, std: double>"
)
_RESULT_SCHEMA = (
    "test_id bigint, n bigint, statistic double, dof int, p_value double, effect_size double,"
    f" n_rows bigint, n_columns bigint, n0 bigint, n1 bigint, first {_DESCRIPTIVES_TYPE}, second {_DESCRIPTIVES_TYPE}"
)


@dataclass(frozen=True)
class Hypothesis:
    """A chi-square test of two categorical columns, or a Mann-Whitney U test of a measure between two ``groups``.

    Group labels are compared with ``group_column`` as strings, or numerically if it has a fractional type.
    """

    kind: str
    value_column: str
    group_column: str
    groups: tuple[str, str] = ("0", "1")
    alpha: float = ALPHA

    def problem(self, labels: Collection[str], measures: Collection[str]) -> str | None:
        """Validate the test against the given columns and return an error message, or None if it is valid."""
        if self.kind not in (CHI_SQUARE, MANN_WHITNEY):
            return "the kind of test is unknown"
        if self.value_column not in (labels if self.kind == CHI_SQUARE else measures):
            return "the value column does not suit it"
        if self.group_column not in labels:
            return "the group column does not suit it"
        if self.kind == MANN_WHITNEY and self.groups[0] == self.groups[1]:
            return "both groups have the same label"
        return None


STANDARD_PLAN = (
    Hypothesis(CHI_SQUARE, "merchant_category", "default_flag"),
    Hypothesis(CHI_SQUARE, "channel", "churn_flag"),
    Hypothesis(CHI_SQUARE, "ltv_segment", "default_flag"),
    Hypothesis(MANN_WHITNEY, "amount", "default_flag"),
    Hypothesis(MANN_WHITNEY, "amount", "churn_flag"),
)


class Analysis:
    """Run a test plan, keyed by test ID, on one DataFrame. Tests that cannot run are logged and skipped.

    ``labels`` and ``measures`` restrict the categorical and numeric columns that tests may use. They default
    to all columns and all numeric columns, respectively.
    """

    def __init__(
        self,
        df: DataFrame,
        plan: Mapping[int, Hypothesis],
        labels: Collection[str] | None = None,
        measures: Collection[str] | None = None,
    ) -> None:
        labels = labels or df.columns
        measures = measures or [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        self._frame = df
        self._plan = plan
        self._problems = {
            test_id: test.problem(labels, measures) for test_id, test in plan.items()
        }
        self._runnable = {
            test_id: test
            for test_id, test in plan.items()
            if not self._problems[test_id]
        }

    @cached_property
    def results(self) -> DataFrame:
        """One row per planned test, with ``status`` (ok or skipped) and ``RESULT_COLUMNS`` (null if skipped).

        Chi-square tests include the contingency table's ``n_rows`` and ``n_columns``. Mann-Whitney U tests include
        the group sizes ``n0`` and ``n1`` and descriptive statistics for the ``first`` and ``second`` groups.
        """
        spark = self._frame.sparkSession
        kinds = {test.kind for test in self._runnable.values()}
        result_dfs = [empty_table(spark, StructType.fromDDL(_RESULT_SCHEMA))]
        if CHI_SQUARE in kinds:
            result_dfs.append(
                chi_square_tests(self._counts.where("value is null"), ["test_id"])
            )
        if MANN_WHITNEY in kinds:
            mann_whitney_df = conclude(
                rank_sums_with_descriptives(
                    self._counts.where("value is not null"), ["test_id"]
                )
            )
            result_dfs.append(mann_whitney_df.withColumn("n", col("n0") + col("n1")))
        combined_df = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), result_dfs
        )

        plan_rows = [
            (i, t.kind, t.value_column, t.group_column, *t.groups, t.alpha)
            for i, t in self._plan.items()
        ]
        joined_df = literal_table(spark, plan_rows, _PLAN_SCHEMA).join(
            combined_df, "test_id", "left"
        )
        status = when(col("n").isNull(), "skipped").otherwise("ok")
        results = materialize(
            round_results(add_significance(joined_df, col("alpha"))).withColumn(
                "status", status
            )
        )
        for (test_id,) in sorted(
            results.where("status = 'skipped'").select("test_id").collect()
        ):
            log.warning(
                "Skipping test %s, %s: %s",
                test_id,
                self._plan[test_id],
                self.why_skipped(test_id),
            )
        return results

    def why_skipped(self, test_id: int) -> str:
        """Return the reason a test was skipped."""
        return self._problems[test_id] or "the table or one of its groups is empty"

    def report(self) -> DataFrame:
        """Return one self-contained row per completed test, ready to be written as JSON."""
        group_structs = [
            struct(col(f"{group}_group").alias("group"), f"{group}.*")
            for group in ("first", "second")
        ]
        group_stats = when(col("test") == MANN_WHITNEY, array(*group_structs)).alias(
            "group_stats"
        )
        table_shape = when(
            col("test") == CHI_SQUARE, array("n_rows", "n_columns")
        ).alias("table_shape")
        plan_columns = ("test_id", "test", "value_column", "group_column", "alpha")
        return self.results.where("status = 'ok'").select(
            *plan_columns, *RESULT_COLUMNS, table_shape, group_stats
        )

    def as_dict(self) -> dict[str, list[dict[str, Any]]]:
        """Collect ``report`` as plain Python values, grouped by test kind and sorted by test ID."""
        rows = sorted(self.report().collect(), key=lambda row: row.test_id)
        return {
            "chi_square_results": [
                row.asDict(recursive=True) for row in rows if row.test == CHI_SQUARE
            ],
            "mann_whitney_results": [
                row.asDict(recursive=True) for row in rows if row.test == MANN_WHITNEY
            ],
        }

    @cached_property
    def _counts(self) -> DataFrame:
        """Counts for all tests: per contingency cell for chi-square, per distinct value for Mann-Whitney U."""
        test_inputs = [
            _build_test_input(test_id, test, self._frame.schema)
            for test_id, test in self._runnable.items()
        ]
        return materialize(
            self._frame.select(
                inline(
                    array(*test_inputs or [_test_input_struct(0, usable=lit(False))])
                )
            )
            .where("usable")
            .groupBy("test_id", "row_label", "column_label", "value")
            .agg(count("*").alias("observed"), count_if("in_first").alias("first"))
            .withColumn("second", col("observed") - col("first"))
        )


def run_test_plan(
    df: DataFrame, alpha: float = ALPHA, plan: Sequence[Hypothesis] = STANDARD_PLAN
) -> Analysis:
    """Return an ``Analysis`` that runs every test in ``plan`` at significance level ``alpha``."""
    return Analysis(
        df,
        {
            test_id: replace(test, alpha=alpha)
            for test_id, test in enumerate(plan, start=1)
        },
    )


def read_plan(plan_df: DataFrame) -> dict[int, Hypothesis]:
    """Read tests from a manually maintained plan table. Null groups default to 0 and 1, and null alpha to ``ALPHA``."""
    filled_df = plan_df.fillna(
        {"first_group": "0", "second_group": "1", "alpha": ALPHA}
    )
    return {
        row.test_id: Hypothesis(
            row.test_kind,
            row.value_column,
            row.group_column,
            (row.first_group, row.second_group),
            row.alpha,
        )
        for row in filled_df.collect()
    }


def chi_square(
    df: DataFrame, category_column: str, outcome_column: str, alpha: float = ALPHA
) -> DataFrame:
    """Run a chi-square test of independence and return its ``Analysis.report`` row. Raises if it cannot run."""
    return _run_single_test(
        df, Hypothesis(CHI_SQUARE, category_column, outcome_column, alpha=alpha)
    )


def mann_whitney(
    df: DataFrame,
    value_column: str,
    group_column: str,
    groups: tuple[Any, Any] = (0, 1),
    alpha: float = ALPHA,
) -> DataFrame:
    """Run a Mann-Whitney U test and return its ``Analysis.report`` row. Raises if either group is empty."""
    first, second = map(literal_text, groups)
    return _run_single_test(
        df, Hypothesis(MANN_WHITNEY, value_column, group_column, (first, second), alpha)
    )


def _run_single_test(df: DataFrame, test: Hypothesis) -> DataFrame:
    analysis = Analysis(df, {1: test})
    if analysis.results.first().status != "ok":
        raise ValueError(f"Cannot run {test}: {analysis.why_skipped(1)}")
    return analysis.report().drop("test_id")


def _build_test_input(test_id: int, test: Hypothesis, schema: StructType) -> Column:
    """Build a test's per-row input: the contingency cell, or the value and group membership."""
    value = schema[test.value_column]
    group = schema[test.group_column]
    if test.kind == CHI_SQUARE:
        usable = _is_present(value) & _is_present(group)
        return _test_input_struct(
            test_id,
            usable,
            row_label=to_canonical_string(value),
            column_label=to_canonical_string(group),
        )
    in_first, in_second = (_has_label(group, label) for label in test.groups)
    return _test_input_struct(
        test_id,
        _is_present(value) & (in_first | in_second),
        value=col(value.name),
        in_first=in_first,
    )


def _is_present(field: StructField) -> Column:
    not_null = col(field.name).isNotNull()
    return (
        not_null & ~isnan(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType))
        else not_null
    )


def _has_label(field: StructField, label: str) -> Column:
    if isinstance(field.dataType, FractionalType):
        return col(field.name) == lit(label).try_cast("double")
    return col(field.name).cast("string") == label


def _test_input_struct(test_id: int, usable: Column, **fields: Column) -> Column:
    """Build an input struct with a common schema for both test kinds. Omitted fields default to null."""
    default_types = {
        "row_label": "string",
        "column_label": "string",
        "value": "tinyint",
        "in_first": "boolean",
    }
    null_fields = {
        name: lit(None).cast(data_type) for name, data_type in default_types.items()
    }
    all_fields = {
        "test_id": lit(test_id).cast("bigint"),
        "usable": usable,
        **null_fields,
        **fields,
    }
    return struct(*[column.alias(name) for name, column in all_fields.items()])
