"""Input table schemas and helpers to validate and align DataFrame columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _transaction_fields(
    date_type: DataType, amount_type: DataType, flag_type: DataType
) -> dict[str, DataType]:
    return {
        "transaction_id": StringType(),
        "customer_id": StringType(),
        "txn_date": date_type,
        "amount": amount_type,
        "merchant_category": StringType(),
        "channel": StringType(),
        "credit_tier": StringType(),
        "default_flag": flag_type,
        "churn_flag": flag_type,
        "ltv_segment": StringType(),
        "ingested_at": TimestampNTZType(),
    }


# Transaction schemas for the incoming, landing and staging layers.
INCOMING_SCHEMA = _build_schema(
    batch_date=DateType(),
    **_transaction_fields(TimestampNTZType(), DoubleType(), LongType()),
)
LANDED_SCHEMA = _build_schema(
    **_transaction_fields(DateType(), DoubleType(), IntegerType())
)
STAGED_SCHEMA = _build_schema(
    **_transaction_fields(DateType(), DecimalType(18, 2), IntegerType())
)

READINGS_SCHEMA = _build_schema(
    series_id=LongType(),
    ds=TimestampNTZType(),
    y=DoubleType(),
    ingested_at=TimestampNTZType(),
)

ESTIMATES_SCHEMA = _build_schema(
    series_id=LongType(),
    planner=StringType(),
    origin=TimestampNTZType(),
    ds=TimestampNTZType(),
    yhat=DoubleType(),
    ingested_at=TimestampNTZType(),
)

FORECAST_REQUESTS_SCHEMA = _build_schema(
    request_id=LongType(),
    series_id=LongType(),
    periods=IntegerType(),
    freq=StringType(),
    additive_weight=DoubleType(),
    arima_weight=DoubleType(),
    arima_order=_build_schema(p=IntegerType(), d=IntegerType(), q=IntegerType()),
    changepoint_prior_scale=DoubleType(),
    daily_seasonality=BooleanType(),
)

QUALITY_RULES_SCHEMA = _build_schema(
    rule_id=LongType(),
    column_name=StringType(),
    rule_kind=StringType(),
    accepted=ArrayType(StringType()),
    min_value=DoubleType(),
    max_value=DoubleType(),
)

ANALYSIS_PLAN_SCHEMA = _build_schema(
    test_id=LongType(),
    test_kind=StringType(),
    value_column=StringType(),
    group_column=StringType(),
    first_group=StringType(),
    second_group=StringType(),
    alpha=DoubleType(),
)

TABLE_SCHEMAS = {
    "landed_transactions": LANDED_SCHEMA,
    "incoming_transactions": INCOMING_SCHEMA,
    "demand_series": READINGS_SCHEMA,
    "planner_estimates": ESTIMATES_SCHEMA,
    "forecast_requests": FORECAST_REQUESTS_SCHEMA,
    "quality_rules": QUALITY_RULES_SCHEMA,
    "analysis_plan": ANALYSIS_PLAN_SCHEMA,
}


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of the named columns (case-insensitive)."""
    present = {column.lower() for column in df.columns}
    missing = [name for name in names if name.lower() not in present]
    if missing:
        raise ValueError(f"The input has missing columns: {', '.join(missing)}")


def align_columns(
    df: DataFrame, schema: StructType, required: Iterable[str]
) -> DataFrame:
    """Check required columns, lowercase column names and add missing optional columns as nulls."""
    require_columns(df, required)
    names = [column.lower() for column in df.columns]
    if names != df.columns:
        df = df.toDF(*names)
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in names
    }
    return df.withColumns(missing_columns) if missing_columns else df
