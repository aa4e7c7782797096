-- uses: detection/scored_ledger
WITH named (place, label) AS (
    VALUES (1, 'VELOCITY ABUSE'), (2, 'AMOUNT ANOMALY'), (3, 'GEOGRAPHIC IMPOSSIBILITY'),
        (4, 'FLAGGED MERCHANT REPEAT'), (5, 'DORMANT ACCOUNT SPIKE'), (6, 'ROUND AMOUNT CLUSTERING')
)
SELECT a.label AS rule_a, b.label AS rule_b, count(transaction_id) AS payments, count(DISTINCT account_id) AS accounts,
    count(*) FILTER (total_risk_score >= 40) AS high_risk,
    count(*) FILTER (list_has_all([a.label, b.label], labels)) AS exclusive
FROM named a
JOIN named b ON a.place <= b.place
LEFT JOIN scored_ledger ON list_contains(labels, a.label) AND list_contains(labels, b.label)
GROUP BY ALL
