-- uses: detection/scored_ledger
SELECT transaction_id, account_id, total_risk_score, rules_triggered,
    count(*) OVER stratum AS stratum_size, stratum_size / least(stratum_size, 50) AS sample_weight
FROM scored_ledger ANTI JOIN fraud_flags USING (transaction_id)
WHERE total_risk_score < 40
WINDOW stratum AS (PARTITION BY total_risk_score)
QUALIFY row_number() OVER (stratum ORDER BY sha256(transaction_id)) <= 50
