-- uses: detection/scored_ledger
SELECT transaction_id, account_id, total_risk_score, rules_triggered FROM scored_ledger WHERE total_risk_score >= 40
