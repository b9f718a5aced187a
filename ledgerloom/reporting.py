"""Parameters for the predefined queries, which report on the 2023 year-end close.

The underlying functions accept each of these as an argument.
"""

from datetime import date, datetime, timezone

from ledgerloom.functions.dates import month_ends

AS_OF = date(2023, 12, 31)
BUILT_AT = datetime(2024, 1, 1, tzinfo=timezone.utc)

# The nightly run follows the first week of deliveries after the close.
NIGHTLY_AS_OF = date(2024, 1, 8)
MIN_ROWS = 20

MONTH_ENDS = month_ends(date(2022, 1, 1), AS_OF)
QUARTER_ENDS = MONTH_ENDS[2::3]

# Scores are computed as of this date and backtested against later outcomes.
VALIDATION_CUTOFF = date(2023, 9, 30)

# The default-risk model trains on transactions before this date and scores those on or after it.
SCORING_START = date(2023, 7, 1)

# (p, d, q) orders: random walk, local linear trend, 7-day AR and MA lags, and 14-day MA lags.
ARIMA_ORDERS = ((0, 1, 0), (0, 2, 2), (7, 1, 7), (0, 0, 14))
