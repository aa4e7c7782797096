-- uses: reports/review_queue
SELECT flag_id,
    (row_number() OVER (PARTITION BY flag_id ORDER BY e.txn_time DESC, e.transaction_id DESC))::INT AS steps_back,
    e.transaction_id, e.txn_time, e.amount, e.merchant_id, e.location_city
FROM review_queue
JOIN txns flagged USING (transaction_id)
JOIN txns e
    ON e.account_id = flagged.account_id
    AND (e.txn_time, e.transaction_id) < (flagged.txn_time, flagged.transaction_id)
WHERE e.status = 'success'
QUALIFY steps_back <= 5
