-- uses: plans/accepted_feed_rows as arrivals, streaming/arrival_features
SELECT transaction_id, 'VELOCITY ABUSE, AMOUNT ANOMALY' AS rule_triggered, 45 AS risk_score, received_at AS flagged_at
FROM arrival_features
WHERE txn_count_10m > 5 AND amount > 3 * avg_amount_30d
