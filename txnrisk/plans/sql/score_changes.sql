-- uses: detection/scored_ledger as earlier
-- uses: detection/stored_and_new_payments as payments, detection/scored_payments as later
SELECT transaction_id, later.account_id, earlier.total_risk_score AS old_score, later.total_risk_score AS new_score,
    later.rules_triggered
FROM later LEFT JOIN earlier USING (transaction_id)
WHERE later.rules_triggered IS DISTINCT FROM earlier.rules_triggered
