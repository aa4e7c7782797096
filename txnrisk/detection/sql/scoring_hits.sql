-- One row per payment and rule of the score that hits it.
-- uses: detection/scored_ledger
SELECT transaction_id, account_id, amount, txn_time, unnest(labels) AS rule_triggered FROM scored_ledger
