-- uses: detection/scored_ledger as today
-- uses: tuning/payments_with_gambling_listed as payments, detection/scored_payments as widened
SELECT transaction_id, today.account_id, today.merchant_id,
    today.total_risk_score AS old_score, widened.total_risk_score AS new_score,
    old_score < 40 AND new_score >= 40 AS newly_high_risk
FROM today JOIN widened USING (transaction_id)
WHERE old_score <> new_score
