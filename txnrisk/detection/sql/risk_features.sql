-- uses: detection/scored_ledger
SELECT transaction_id, account_id, txn_count_10m, avg_amount_30_txns, prev_city, prev_txn_time,
    flagged_txn_count_7d, round_txn_count_24h
FROM scored_ledger
