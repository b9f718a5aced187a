from math import nan

import pytest

from ledgerloom.quality.gate import (
    ShortBatchError,
    check_daily_row_counts,
    require_min_rows,
)
from ledgerloom.quality.rules import (
    QualityError,
    accepted_values,
    between,
    check_configured_rules,
    check_tables,
    not_null,
    unique,
    verdict,
)
from ledgerloom.sources.schemas import INCOMING_SCHEMA, QUALITY_RULES_SCHEMA
from tests.support import delivered, frame, records


def test_rules_count_failing_rows_or_distinct_values(spark):
    rows = zip(
        [0.0, -0.0, nan, nan, 5.0, None, None], ["a", "b", "b", "B", "a ", None, "a"]
    )
    df = frame(
        spark, [{"x": x, "label": label} for x, label in rows], "x double, label string"
    )
    rules = [
        not_null("x"),
        unique("x"),
        between("x", 0, 4),
        accepted_values("label", ["a", None]),
    ]
    report_df = check_tables({"t": df}, {"t": rules})
    failures = {row["rule"]: row["failures"] for row in records(report_df)}
    assert failures == {"not_null": 2, "unique": 2, "between": 3, "accepted_values": 3}
    assert not verdict(report_df)
    with pytest.raises(
        QualityError, match=r"4 quality rules failed.*t\.x unique \(2\)"
    ):
        verdict(report_df, strict=True)
    assert verdict(check_tables({"t": df.limit(0)}, {"t": rules}), strict=True)


def test_rule_on_unknown_column_raises(spark):
    with pytest.raises(ValueError, match="unknown column 'ID'"):
        check_tables({"t": spark.range(1)}, {"t": [not_null("ID")]})


def test_rule_table_with_only_invalid_rules_reports_them(spark, caplog):
    rules_df = frame(
        spark,
        [{"rule_id": 7, "column_name": "id", "rule_kind": "accepted_values"}],
        QUALITY_RULES_SCHEMA,
    )
    assert records(check_configured_rules(spark.range(1), rules_df)) == [
        {"rule_id": 7, "status": "invalid", "failures": None}
    ]
    assert "Rule 7 is invalid" in caplog.text


def test_min_row_count_is_inclusive(spark):
    assert require_min_rows(spark.range(500_000)) == 500_000
    with pytest.raises(
        ShortBatchError, match="499999 rows, below the minimum of 500000"
    ):
        require_min_rows(spark.range(499_999))


def test_strict_daily_row_count_check_raises_on_missing_day(spark):
    with pytest.raises(ShortBatchError, match="2024-01-02 has 0 rows"):
        check_daily_row_counts(
            frame(spark, [delivered(day=1), delivered(day=3)], INCOMING_SCHEMA),
            min_rows=1,
            strict=True,
        )
