from datetime import date, datetime

import numpy as np
import pytest

from ledgerloom.sources.schemas import LANDED_SCHEMA
from ledgerloom.sources.synthetic import generate_transactions
from tests.support import assert_same_rows

FIXED_TIMESTAMP = datetime(2024, 1, 1)


def test_generated_transactions_match_expected_distributions(spark):
    generated_df = generate_transactions(spark, 80_000)
    assert generated_df.schema.simpleString() == LANDED_SCHEMA.simpleString()
    sample = generated_df.toArrow().to_pandas()
    assert sample.notna().all().all() and sample.transaction_id.nunique() == 80_000
    assert sample.transaction_id.str.fullmatch(
        r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    ).all()
    assert 9_950 < sample.customer_id.nunique() <= 10_000
    assert (sample.txn_date.min(), sample.txn_date.max()) == (
        date(2022, 1, 1),
        date(2023, 12, 31),
    )
    assert (np.log(sample.amount).mean(), np.log(sample.amount).std()) == pytest.approx(
        (3.8, 1.2), abs=0.02
    )
    assert (sample.default_flag.mean(), sample.churn_flag.mean()) == pytest.approx(
        (0.06, 0.18), abs=0.005
    )
    assert (
        sample.merchant_category.nunique(),
        sample.channel.nunique(),
        sample.ltv_segment.nunique(),
    ) == (10, 5, 5)
    tier_shares = {
        "PRIME": 0.45,
        "NEAR_PRIME": 0.30,
        "SUBPRIME": 0.18,
        "DEEP_SUBPRIME": 0.07,
    }
    assert sample.credit_tier.value_counts(normalize=True).to_dict() == pytest.approx(
        tier_shares, abs=0.01
    )


def test_generated_transactions_depend_on_seed_but_not_partitioning(spark):
    baseline_df = generate_transactions(spark, 200, 1, FIXED_TIMESTAMP, partitions=1)
    assert_same_rows(
        generate_transactions(spark, 200, 1, FIXED_TIMESTAMP, partitions=7), baseline_df
    )
    assert baseline_df.intersect(
        generate_transactions(spark, 200, 2, FIXED_TIMESTAMP)
    ).isEmpty()
