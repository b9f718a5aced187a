"""The audit step of write-audit-publish: validate a mart build before it becomes visible to readers.

Column rules cannot detect that a wrong input path dropped half of the customers, or that a wrong date moved most of
them to another risk bucket, because each row is still valid. Comparing against the published build catches both.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ledgerloom.marts.publishing import CHURN_MART, HISTORY_MART, MARTS, RISK_MART
from ledgerloom.quality.rules import QualityError, check_tables, verdict
from ledgerloom.quality.suite import STANDARD_SUITE
from ledgerloom.session import side_by_side
from ledgerloom.sources.tables import overwrite_parquet

# For each mart, the filter that selects a customer's current row and the name of the label column.
MART_LABEL_SPECS = {
    RISK_MART: ("true", "risk_bucket"),
    CHURN_MART: ("true", "churn_risk_label"),
    HISTORY_MART: ("is_current", "ltv_segment"),
}


class Limits(NamedTuple):
    """The maximum fraction of affected customers allowed by each mart check.

    ``missing`` customers are in another mart of the new build but not in this one. ``lost`` customers are in the
    published mart but not in the new one; a few are expected when transactions are corrected. ``relabelled``
    customers are in both, with different labels.
    """

    missing: float = 0.0
    lost: float = 0.01
    relabelled: float = 0.5


def compare_builds(
    before: Mapping[str, DataFrame],
    after: Mapping[str, DataFrame],
    limits: Limits = Limits(),
) -> DataFrame:
    """Return the in-scope ``customers``, the ``affected`` count and the result for each ``mart`` and ``check_name``.

    A mart absent from ``before`` is treated as empty. With no customers in scope, ``share`` is null and the check
    passes. Ids and labels from all six tables are aggregated to one row per customer in a single shuffle, with no joins.
    """
    builds = {"old": before, "new": after}
    label_columns = [f"{side}_{mart}" for side in builds for mart in MARTS]
    label_dfs = [
        _select_label_hashes(tables[mart], side, mart)
        for side, tables in builds.items()
        for mart in MARTS
        if mart in tables
    ]
    customers = (
        reduce(DataFrame.union, label_dfs)
        .groupBy("customer_id")
        .agg(
            *[
                F.max(when(col("slot") == column, col("label"))).alias(column)
                for column in label_columns
            ]
        )
    )
    in_new_build = coalesce(*[f"new_{mart}" for mart in MARTS]).isNotNull()
    checks = []
    for mart in MARTS:
        old_label = col(f"old_{mart}")
        new_label = col(f"new_{mart}")
        conditions = {
            "missing": (in_new_build, new_label.isNull()),
            "lost": (old_label.isNotNull(), new_label.isNull()),
            "relabelled": (
                old_label.isNotNull() & new_label.isNotNull(),
                old_label != new_label,
            ),
        }
        checks += [
            struct(
                lit(mart).alias("mart"),
                lit(name).alias("check_name"),
                count_if(in_scope).alias("customers"),
                count_if(in_scope & is_affected).alias("affected"),
                lit(float(getattr(limits, name))).alias("max_share"),
            )
            for name, (in_scope, is_affected) in conditions.items()
        ]
    return (
        customers.agg(array(*checks).alias("checks"))
        .select(inline("checks"))
        .withColumn("share", try_divide("affected", "customers"))
        .withColumn("passed", coalesce(col("share") <= col("max_share"), lit(True)))
    )


@dataclass(frozen=True)
class MartAudit:
    """An ``Audit`` that rejects a build if any mart violates a standard rule or exceeds one of the ``limits``.

    Both reports are first written to ``folder``, partitioned by build number, whether or not the audit passes.
    """

    folder: str
    limits: Limits = Limits()

    def __call__(
        self,
        build: int,
        before: Mapping[str, DataFrame],
        after: Mapping[str, DataFrame],
    ) -> None:
        suite = {mart: STANDARD_SUITE[mart] for mart in MARTS}
        rule_results, comparison = side_by_side(
            after[RISK_MART].sparkSession,
            lambda: overwrite_parquet(
                check_tables(after, suite), f"{self.rules_path}/build={build}"
            ),
            lambda: overwrite_parquet(
                compare_builds(before, after, self.limits),
                f"{self.comparison_path}/build={build}",
            ),
        )
        verdict(rule_results, strict=True)
        if failed_checks := sorted(comparison.where("NOT passed").collect()):
            details = "; ".join(
                f"{row.mart} {row.check_name} ({row.affected} of {row.customers})"
                for row in failed_checks
            )
            raise QualityError(
                f"Build {build} is not published, as it affects too many customers: {details}"
            )

    @property
    def rules_path(self) -> str:
        """The Parquet directory of rule results, partitioned by ``build``."""
        return f"{self.folder}/rules"

    @property
    def comparison_path(self) -> str:
        """The Parquet directory of ``compare_builds`` results, partitioned by ``build``."""
        return f"{self.folder}/comparison"


def _select_label_hashes(df: DataFrame, side: str, mart: str) -> DataFrame:
    """Select each customer's current label as a hash, so null counts as a label and the aggregation stays numeric."""
    current_filter, label_column = MART_LABEL_SPECS[mart]
    pivot_key = lit(f"{side}_{mart}").alias("slot")
    return df.where(current_filter).select(
        "customer_id", pivot_key, xxhash64(label_column).alias("label")
    )
