-- uses: tuning/payments_with_scenarios as payments, detection/scored_payments
SELECT account_id, txn_time, scenario::INT AS scenario, amount, total_risk_score, rules_triggered
FROM scored_payments
WHERE scenario IS NOT NULL
