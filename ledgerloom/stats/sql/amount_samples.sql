-- Each amount with its side, for a test of every two credit tiers.
-- uses: stage_transactions
WITH tiers(tier, place) AS (VALUES ('PRIME', 1), ('NEAR_PRIME', 2), ('SUBPRIME', 3), ('DEEP_SUBPRIME', 4))
SELECT [a.tier, b.tier] AS test, amount, credit_tier = a.tier AS in_first
FROM tiers a JOIN tiers b ON a.place < b.place JOIN stage_transactions ON credit_tier IN (a.tier, b.tier)
