-- uses: detection/scored_ledger
SELECT account_id, count(*) AS txn_count, min(txn_time) AS first_txn_time, max(txn_time) AS last_txn_time,
    sum(amount)::DECIMAL(25, 2) AS total_amount, max(gap) AS longest_gap_micros
FROM scored_ledger
GROUP BY ALL
