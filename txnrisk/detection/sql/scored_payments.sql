-- Each row of "payments" with the points of the six rules, in label order.
-- uses: detection/payment_history
WITH judged AS (
    SELECT *, [
        {label: 'VELOCITY ABUSE', points: if(txn_count_10m > 5, 25, 0)},
        {label: 'AMOUNT ANOMALY', points: if(amount > 3 * avg_amount_30_txns, 20, 0)},
        {label: 'GEOGRAPHIC IMPOSSIBILITY', points: if(location_city <> prev_city AND gap <= 1800000000, 30, 0)},
        {label: 'FLAGGED MERCHANT REPEAT', points: if(flagged_txn_count_7d > 2, 15, 0)},
        {label: 'DORMANT ACCOUNT SPIKE', points: if(gap > 60 * 86400000000 AND amount > 10000, 20, 0)},
        {label: 'ROUND AMOUNT CLUSTERING', points: if(round_txn_count_24h >= 3, 10, 0)}
    ] AS rules
    FROM payment_history
)
SELECT *,
    [rule.label FOR rule IN rules IF rule.points > 0] AS labels,
    list_sum([rule.points FOR rule IN rules])::INT AS total_risk_score,
    coalesce(array_to_string(labels, ', '), '') AS rules_triggered
FROM judged
