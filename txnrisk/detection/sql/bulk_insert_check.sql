-- uses: detection/stored_and_new_payments as payments, detection/payment_history
SELECT transaction_id, 'VELOCITY ABUSE, AMOUNT ANOMALY' AS rule_triggered, 45 AS risk_score,
    TIMESTAMPTZ '2025-07-15 02:00:00+00' AS flagged_at
FROM payment_history
WHERE is_new AND txn_count_10m > 5 AND amount > 3 * avg_amount_30d
