-- uses: detection/scored_ledger as complete, detection/scored_unreviewed as scanned
SELECT transaction_id, account_id, complete.total_risk_score AS full_score, complete.rules_triggered AS full_rules,
    scanned.total_risk_score AS scan_score, scanned.rules_triggered AS scan_rules
FROM complete JOIN scanned USING (transaction_id, account_id)
WHERE full_rules <> scan_rules
