"""Business-defined labels and thresholds."""

from datetime import date

# Credit tiers from best to worst, and life-cycle segments in their intended order.
CREDIT_TIERS = ("PRIME", "NEAR_PRIME", "SUBPRIME", "DEEP_SUBPRIME")
LTV_SEGMENTS = ("STARTER", "GROWTH", "LOYAL", "CHAMPION", "CHURNED")

# Mart labels from lowest to highest risk.
RISK_BUCKETS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
CHURN_LABELS = ("VERY_LOW", "LOW", "MEDIUM", "HIGH", "VERY_HIGH")

# Transaction columns grouped by role.
REQUIRED_COLUMNS = ("transaction_id", "customer_id", "txn_date", "amount")
CATEGORY_COLUMNS = ("merchant_category", "channel", "credit_tier", "ltv_segment")
FLAG_COLUMNS = ("default_flag", "churn_flag")

FLAG_VALUES = (0, 1)
MIN_AMOUNT, MAX_AMOUNT = 0.0, 1_000_000.0
MIN_BATCH_ROWS = 500_000

# Lookback window of the risk mart, and the forward-looking outcome window used to validate it.
RISK_WINDOW_DAYS = 90
OUTCOME_DAYS = 90

# Sentinel end date for history rows that are still current.
OPEN_END_DATE = date(9999, 12, 31)

# Placeholder for a missing credit tier in reports. Staged tiers are upper case, so it cannot collide.
UNKNOWN_TIER = "unknown"
