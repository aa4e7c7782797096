-- uses: detection/scored_ledger
SELECT transaction_id, account_id,
    rules[1].points AS score_velocity, rules[2].points AS score_amount, rules[3].points AS score_geo,
    rules[4].points AS score_merchant, rules[5].points AS score_dormancy, rules[6].points AS score_round,
    total_risk_score, rules_triggered
FROM scored_ledger
