"""Declarative column rules, evaluated in one scan per table regardless of the number of rules."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnan, lit, struct, when
from pyspark.sql.types import (
    AtomicType,
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from ledgerloom.functions.text import literal_text, to_canonical_string
from ledgerloom.sources.tables import literal_table

log = logging.getLogger(__name__)

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
BETWEEN = "between"

_SUPPORTED_COLUMN_TYPES = {
    NOT_NULL: DataType,
    UNIQUE: AtomicType,
    ACCEPTED_VALUES: (StringType, IntegralType, BooleanType),
    BETWEEN: NumericType,
}


class QualityError(RuntimeError):
    """Raised when one or more data-quality rules fail."""


@dataclass(frozen=True)
class Rule:
    """An expectation on a single column. Nulls violate only ``not_null``; case and whitespace are significant.

    ``not_null`` and ``between`` count failing rows; ``unique`` and ``accepted_values`` count distinct
    failing values.
    """

    column: str
    kind: str
    accepted: tuple[str, ...] | None = None
    min_value: float | None = None
    max_value: float | None = None

    def problem(self, schema: StructType) -> str | None:
        """Return the reason the rule cannot be evaluated against ``schema``, or None if it can."""
        if self.kind not in _SUPPORTED_COLUMN_TYPES:
            return f"unknown kind {self.kind!r}"
        if self.column not in schema.names:
            return f"unknown column {self.column!r}"
        if not isinstance(
            schema[self.column].dataType, _SUPPORTED_COLUMN_TYPES[self.kind]
        ):
            return f"{self.kind} does not apply to the type of {self.column}"
        if self.kind == ACCEPTED_VALUES and self.accepted is None:
            return "no list of accepted values"
        return None

    def suspects(self) -> Column:
        """Return a predicate matching rows that violate the rule or, for ``unique``, all rows with a non-null value."""
        value = col(self.column)
        if self.kind == NOT_NULL:
            return value.isNull()
        if self.kind == UNIQUE:
            return value.isNotNull()
        if self.kind == ACCEPTED_VALUES:
            return value.isNotNull() & ~value.cast("string").isin(*self.accepted)
        return self.range_violation().isNotNull()

    def range_violation(self) -> Column:
        """Return the violation type for a value outside the inclusive bounds, else null. NaN bounds are ignored."""
        value = col(self.column)
        violation = when(isnan(value), "not_a_number")
        if self.min_value is not None and not math.isnan(self.min_value):
            violation = violation.when(value < self.min_value, "below_min")
        if self.max_value is not None and not math.isnan(self.max_value):
            violation = violation.when(value > self.max_value, "above_max")
        return violation


def not_null(column: str) -> Rule:
    """Create a rule requiring the column to have no nulls."""
    return Rule(column, NOT_NULL)


def unique(column: str) -> Rule:
    """Create a rule requiring the column to have no duplicate values."""
    return Rule(column, UNIQUE)


def accepted_values(column: str, values: Iterable[str | int | bool | None]) -> Rule:
    """Create a rule requiring every value in the column to be one of ``values``."""
    return Rule(column, ACCEPTED_VALUES, _to_literal_strings(values))


def between(
    column: str, min_value: float | None = None, max_value: float | None = None
) -> Rule:
    """Create a rule requiring every value in the column to be a number within the inclusive bounds."""
    return Rule(column, BETWEEN, min_value=min_value, max_value=max_value)


def check_tables(
    tables: Mapping[str, DataFrame], suite: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Evaluate ``suite`` on ``tables`` and return one row per rule, with its ``failures`` and whether it ``passed``."""
    table_rules = [(name, rule) for name, rules in suite.items() for rule in rules]
    for name, rule in table_rules:
        if error := rule.problem(tables[name].schema):
            raise ValueError(f"Cannot check {name}: {error}")
    candidates = reduce(
        DataFrame.unionByName,
        [
            _find_candidate_violations(
                tables[name],
                {
                    index: rule
                    for index, (table_name, rule) in enumerate(table_rules)
                    if table_name == name
                },
            )
            for name, rules in suite.items()
            if rules
        ],
    )
    rule_metadata = literal_table(
        candidates.sparkSession,
        [
            (index, name, rule.column, rule.kind)
            for index, (name, rule) in enumerate(table_rules)
        ],
        "number int, table_name string, column_name string, rule string",
    )
    return (
        rule_metadata.join(
            _count_failures(candidates, [rule for _, rule in table_rules]),
            "number",
            "left",
        )
        .drop("number")
        .fillna(0, "failures")
        .withColumn("passed", col("failures") == 0)
    )


def check_configured_rules(df: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Evaluate a manually maintained rule table. Rules that cannot be evaluated are logged and marked invalid."""
    rule_indices: dict[Rule, int] = {}
    rule_rows = []
    for row in rule_table.collect():
        accepted = None if row.accepted is None else _to_literal_strings(row.accepted)
        rule = Rule(
            row.column_name, row.rule_kind, accepted, row.min_value, row.max_value
        )
        if error := rule.problem(df.schema):
            log.warning("Rule %s is invalid: %s", row.rule_id, error)
        rule_rows.append(
            (
                row.rule_id,
                None if error else rule_indices.setdefault(rule, len(rule_indices)),
            )
        )

    results = literal_table(df.sparkSession, rule_rows, "rule_id bigint, number int")
    if rule_indices:
        candidates = _find_candidate_violations(df, dict(enumerate(rule_indices)))
        results = results.join(
            _count_failures(candidates, list(rule_indices)), "number", "left"
        )
    else:
        results = results.withColumn("failures", lit(None).cast("bigint"))
    return results.selectExpr(
        "rule_id",
        "case when number is null then 'invalid' when failures > 0 then 'failed' else 'passed' end as status",
        "if(number is null, null, coalesce(failures, 0)) as failures",
    )


def verdict(report: DataFrame, strict: bool = False) -> bool:
    """Return whether every rule in a ``check_tables`` report passed. Log failures, or raise if ``strict``."""
    failed_rules = sorted(
        report.where("not passed")
        .select("table_name", "column_name", "rule", "failures")
        .collect()
    )
    if failed_rules:
        details = "; ".join(
            f"{table}.{column} {rule} ({count})"
            for table, column, rule, count in failed_rules
        )
        message = f"{len(failed_rules)} quality rules failed: {details}"
        if strict:
            raise QualityError(message)
        log.warning(message)
    return not failed_rules


def _to_literal_strings(values: Iterable[str | int | bool | None]) -> tuple[str, ...]:
    return tuple(literal_text(value) for value in values if value is not None)


def _find_candidate_violations(df: DataFrame, rules: Mapping[int, Rule]) -> DataFrame:
    """Return one row per input row and rule it may violate, including the value only for rules that count values."""
    entries = []
    for index, rule in rules.items():
        value = (
            to_canonical_string(df.schema[rule.column])
            if rule.kind in (UNIQUE, ACCEPTED_VALUES)
            else lit("")
        )
        entries.append(
            when(
                rule.suspects(),
                struct(lit(index).alias("number"), value.alias("value")),
            )
        )
    return (
        df.select(explode(array(*entries)).alias("entry"))
        .where("entry is not null")
        .select("entry.*")
    )


def _count_failures(candidates: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count failures for each rule with candidate violations. Rules are identified by their index in ``rules``."""

    def is_rule_kind(kind: str) -> Column:
        return col("number").isin(
            [index for index, rule in enumerate(rules) if rule.kind == kind]
        )

    row_count = col("count")
    failure_count = (
        when(is_rule_kind(UNIQUE), (row_count > 1).cast("int"))
        .when(is_rule_kind(ACCEPTED_VALUES), 1)
        .otherwise(row_count)
    )
    return (
        candidates.groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(F.sum(failure_count).alias("failures"))
    )
