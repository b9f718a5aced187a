-- Repeated transaction ids, exactly as stored.
SELECT transaction_id, count(*) AS occurrences FROM landed_transactions GROUP BY ALL HAVING occurrences > 1
