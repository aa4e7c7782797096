-- uses: detection/scored_ledger
SELECT transaction_id, account_id, amount, txn_time, 'AMOUNT ANOMALY' AS rule_triggered
FROM scored_ledger
WHERE amount > 3 * avg_amount_30d
