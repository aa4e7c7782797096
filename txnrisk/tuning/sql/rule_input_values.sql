-- All the values whose quantiles are estimated, in ascending order.
-- uses: detection/scored_ledger
SELECT account_type, measure_name, list(value ORDER BY value) AS sorted_values
FROM (
    SELECT account_type, amount::DOUBLE AS amount, txn_count_10m::DOUBLE AS txn_count_10m, gap / 1e6 AS gap_seconds
    FROM scored_ledger JOIN accounts USING (account_id)
) UNPIVOT (value FOR measure_name IN (amount, txn_count_10m, gap_seconds))
GROUP BY ALL
