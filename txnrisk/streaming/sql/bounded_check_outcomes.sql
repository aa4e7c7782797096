-- uses: detection/new_payments, streaming/timely_payments as arrivals, streaming/arrival_features
SELECT transaction_id, txn_count_10m, avg_amount_30d,
    CASE
        WHEN txn_count_10m IS NULL THEN 'late'
        WHEN txn_count_10m > 5 AND amount > 3 * avg_amount_30d THEN 'flagged'
        ELSE 'clear'
    END AS outcome
FROM new_payments LEFT JOIN arrival_features USING (transaction_id, amount)
