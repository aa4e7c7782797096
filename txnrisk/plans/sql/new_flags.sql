-- The flags that the rows of "scored" call for, without their generated ids.
SELECT transaction_id, rules_triggered AS rule_triggered, least(total_risk_score, 100) AS risk_score,
    TIMESTAMPTZ '2025-07-15 02:00:00+00' AS flagged_at
FROM scored ANTI JOIN fraud_flags USING (transaction_id)
WHERE total_risk_score >= 40
