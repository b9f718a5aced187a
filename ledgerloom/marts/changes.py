"""Row-level change feed between mart builds, for downstream consumers that replicate the marts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, struct, when

from ledgerloom.marts.publishing import CHURN_MART, HISTORY_MART, RISK_MART
from ledgerloom.sources.warehouse import Warehouse, WarehouseError

ROW_KEYS = {
    RISK_MART: "customer_id",
    CHURN_MART: "customer_id",
    HISTORY_MART: "surrogate_key",
}


def mart_changes(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per ``mart`` and ``row_key`` that was inserted, updated or deleted between two builds.

    Updates list their ``changed_columns`` in schema order. The comparison is null-safe and ignores the build timestamp.
    """
    return reduce(
        DataFrame.unionByName,
        [_diff_mart(mart, before[mart], after[mart]) for mart in ROW_KEYS],
    )


def last_rebuild_changes(warehouse: Warehouse) -> DataFrame:
    """Return the ``mart_changes`` between the last two published builds of the marts."""
    builds = warehouse.builds_of(RISK_MART)
    if len(builds) < 2:
        raise WarehouseError(f"The marts in {warehouse.root} have not been rebuilt yet")
    return mart_changes(*map(warehouse.snapshot, builds[-2:]))


def _diff_mart(mart: str, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    compare_cols = [name for name in after_df.columns if name != "mart_updated_at"]
    old_df, new_df = (
        df.select(
            col(ROW_KEYS[mart]).alias("row_key"), struct(*compare_cols).alias(side)
        )
        for df, side in ((before_df, "old"), (after_df, "new"))
    )
    old, new = col("old"), col("new")
    changed_cols = array_compact(
        array(*[when(~old[name].eqNullSafe(new[name]), name) for name in compare_cols])
    )
    return (
        old_df.join(new_df, "row_key", "full")
        .where(~old.eqNullSafe(new))
        .select(
            lit(mart).alias("mart"),
            "row_key",
            coalesce(new["customer_id"], old["customer_id"]).alias("customer_id"),
            when(old.isNull(), "inserted")
            .when(new.isNull(), "deleted")
            .otherwise("updated")
            .alias("change_type"),
            when(old.isNotNull() & new.isNotNull(), changed_cols)
            .otherwise(array())
            .alias("changed_columns"),
        )
    )
