SELECT transaction_id, first(is_fraud ORDER BY review_id DESC NULLS LAST) AS verdict
FROM fraud_flags LEFT JOIN flag_reviews USING (flag_id)
GROUP BY ALL
