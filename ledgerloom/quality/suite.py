"""The standard rules for the landing table, the staging models and the marts."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerloom import domain
from ledgerloom.marts.publishing import (
    CHURN_MART,
    CUSTOMERS,
    HISTORY_MART,
    RISK_MART,
    TRANSACTIONS,
)
from ledgerloom.quality.rules import (
    Rule,
    accepted_values,
    between,
    check_tables,
    not_null,
    unique,
    verdict,
)
from ledgerloom.sources.tables import overwrite_parquet

LANDING = "landed_transactions"

REQUIRED_RULES = tuple(not_null(name) for name in domain.REQUIRED_COLUMNS)
AMOUNT_RULE = between("amount", domain.MIN_AMOUNT, domain.MAX_AMOUNT)
FLAG_RULES = tuple(
    accepted_values(name, domain.FLAG_VALUES) for name in domain.FLAG_COLUMNS
)
SEGMENT_RULE = accepted_values("ltv_segment", domain.LTV_SEGMENTS)


def _primary_key_rules(column: str) -> tuple[Rule, Rule]:
    return not_null(column), unique(column)


def _categorical_rules(column: str, values: tuple) -> tuple[Rule, Rule]:
    return not_null(column), accepted_values(column, values)


STANDARD_SUITE = {
    LANDING: (
        *REQUIRED_RULES,
        unique("transaction_id"),
        AMOUNT_RULE,
        *FLAG_RULES,
        SEGMENT_RULE,
    ),
    TRANSACTIONS: (*REQUIRED_RULES, unique("transaction_id")),
    CUSTOMERS: _primary_key_rules("customer_id"),
    RISK_MART: (
        *_primary_key_rules("customer_id"),
        *_categorical_rules("risk_bucket", domain.RISK_BUCKETS),
    ),
    CHURN_MART: (
        *_primary_key_rules("customer_id"),
        *_categorical_rules("churn_risk_label", domain.CHURN_LABELS),
    ),
    HISTORY_MART: (
        *_primary_key_rules("surrogate_key"),
        not_null("customer_id"),
        *_categorical_rules("ltv_segment", domain.LTV_SEGMENTS),
        *_categorical_rules("is_current", (True, False)),
    ),
}


class QualityReport(NamedTuple):
    """Per-rule results and the overall pass/fail status."""

    rules: DataFrame
    passed: bool


def run_suite(
    landed: DataFrame,
    models: Mapping[str, DataFrame],
    output_dir: str,
    strict: bool = False,
) -> QualityReport:
    """Evaluate all standard rules and write the report to ``output_dir``. If ``strict``, then raise on any failure."""
    report = overwrite_parquet(
        check_tables({LANDING: landed, **models}, STANDARD_SUITE),
        f"{output_dir}/quality_report",
    )
    return QualityReport(report, verdict(report, strict))
