"""Infer each series' frequency and extend its time axis. Time zones and holidays are not handled."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_and,
    coalesce,
    col,
    count,
    create_map,
    date_add,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    explode,
    expr,
    floor,
    least,
    lit,
    month,
    pmod,
    sequence,
    trunc,
    unix_date,
    weekday,
    when,
    year,
)

from ledgerloom.forecasting.series import SeriesSet
from ledgerloom.functions.dates import start_of_day

FIXED_STEPS = {
    "hour": timedelta(hours=1),
    "day": timedelta(days=1),
    "week": timedelta(weeks=1),
}

# Quarterly and yearly frequencies, with their length in months. They can be set explicitly but are never inferred.
PERIOD_STEPS = {"quarter_start": 3, "quarter_end": 3, "year_start": 12, "year_end": 12}
CALENDAR_STEPS = ("month_start", "month_end", "business_day", *PERIOD_STEPS)

# 1970-01-01 was a Thursday, three days after a Monday.
_EPOCH_WEEKDAY = 3


def with_previous_time(series: SeriesSet) -> SeriesSet:
    """Number the observations and add the previous observation's timestamp as ``ds_lag1``."""
    return series.observations().numbered().with_lags("ds", 1)


def summarise_axes(
    observations: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate ``with_previous_time`` output to one row per series with its time axis and extra ``aggregates``.

    The axis columns are ``n_obs``, ``first_ds``, ``last_ds``, ``min_gap``, ``frequency`` and ``step_length``.
    A series with no recognised frequency is marked ``irregular`` and extended in daily steps.
    """
    day = col("ds").cast("date")
    gap = col("ds") - col("ds_lag1")

    def is_consecutive(
        on_calendar: Column, to_index: Callable[[Column], Column]
    ) -> Column:
        """Check for consecutive midnights on a calendar. Timestamps are distinct, so a count detects any gaps."""
        has_no_gaps = to_index(F.max(day)) - to_index(F.min(day)) == count("*") - 1
        return (
            bool_and(col("ds") == start_of_day(day))
            & bool_and(on_calendar)
            & has_no_gaps
        )

    frequency = (
        when(count("*") < 3, "irregular")
        .when(is_consecutive(dayofmonth(day) == 1, _month_index), "month_start")
        .when(is_consecutive(day == F.last_day(day), _month_index), "month_end")
        .when(F.min(gap) == F.max(gap), "fixed")
        .when(is_consecutive(weekday(day) < 5, _business_day_index), "business_day")
        .otherwise("irregular")
    )
    axes = observations.groupBy(*keys).agg(
        count("*").alias("n_obs"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.min(gap).alias("min_gap"),
        frequency.alias("frequency"),
        *aggregates,
    )
    return axes.withColumn(
        "step_length", expr("if(frequency = 'fixed', min_gap, interval 1 day)")
    )


def infer_time_axes(series: SeriesSet) -> DataFrame:
    """Infer the time axis of every series with at least one observation."""
    return with_previous_time(series).gather(lambda df: summarise_axes(df, series.keys))


def with_frequency(axes: DataFrame, freq: str | timedelta | Column | None) -> DataFrame:
    """Override the inferred frequency with a name, a step length or a step-length column. None is a no-op."""
    if freq is None:
        return axes
    if isinstance(freq, str):
        if freq in CALENDAR_STEPS:
            return axes.withColumn("frequency", lit(freq))
        if freq not in FIXED_STEPS:
            raise ValueError(
                f"Unknown frequency {freq!r}; choose from {(*FIXED_STEPS, *CALENDAR_STEPS)}"
            )
        freq = FIXED_STEPS[freq]
    return axes.withColumns({"frequency": lit("fixed"), "step_length": lit(freq)})


def future_time(step: Column) -> Column:
    """Return the timestamp ``step`` periods after the end of a row's time axis."""
    frequency = col("frequency")
    last_day = col("last_ds").cast("date")
    calendar_day = (
        when(frequency == "month_start", add_months(trunc(last_day, "month"), step))
        .when(
            frequency == "month_end",
            F.last_day(add_months(date_add(last_day, 1), step - 1)),
        )
        .when(
            frequency == "business_day",
            _business_day_from_index(_business_day_index(last_day) + step),
        )
    )
    boundary = start_of_day(_period_boundary(last_day, step)) + (
        col("last_ds") - start_of_day(last_day)
    )
    return coalesce(
        start_of_day(calendar_day), boundary, col("last_ds") + col("step_length") * step
    )


def validate_periods(periods: int | Column) -> Column:
    """Return the number of forecast steps as a column; an integer argument must be positive."""
    if isinstance(periods, int) and periods < 1:
        raise ValueError(f"The number of periods must be at least 1, not {periods}")
    return lit(periods)


def with_future_steps(
    axes: DataFrame, periods: int, freq: str | timedelta | None = None
) -> DataFrame:
    """Explode each row into ``step`` 1 to ``periods``, with each step's timestamp in ``ds``."""
    steps = explode(sequence(lit(1), validate_periods(periods)))
    return (
        with_frequency(axes, freq)
        .withColumn("step", steps)
        .withColumn("ds", future_time(col("step")))
    )


def _period_boundary(day: Column, step: Column) -> Column:
    """Return the ``step``-th period start or end after ``day``; null if the frequency is not in ``PERIOD_STEPS``."""
    frequency = col("frequency")
    months = create_map(
        *[lit(item) for entry in PERIOD_STEPS.items() for item in entry]
    )[frequency]
    # A period ends on the day before the next one starts.
    day_offset = frequency.endswith("_end").cast("int")
    month_start = trunc(date_add(day, day_offset), "month")
    return date_sub(
        add_months(month_start, months * step - (month(month_start) - 1) % months),
        day_offset,
    )


def _month_index(day: Column) -> Column:
    return year(day) * 12 + month(day)


def _business_day_index(day: Column) -> Column:
    """Return a sequential index over Monday to Friday. Weekend days map to the preceding Friday."""
    days_since_monday = unix_date(day) + _EPOCH_WEEKDAY
    return floor(days_since_monday / 7) * 5 + least(weekday(day), lit(4))


def _business_day_from_index(index: Column) -> Column:
    days_since_monday = floor(index / 5) * 7 + pmod(index, lit(5))
    return date_from_unix_date((days_since_monday - _EPOCH_WEEKDAY).cast("int"))
