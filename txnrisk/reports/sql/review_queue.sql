SELECT flag_id, transaction_id, rule_triggered, risk_score, flagged_at FROM fraud_flags WHERE NOT reviewed
