SELECT customer_id,
    CASE
        WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown'
        WHEN count(transaction_id) > 0 THEN 'refused'
        ELSE 'deleted'
    END AS outcome,
    if(count(transaction_id) = 0, count(account_id), 0) AS accounts_deleted,
    count(transaction_id) AS blocking_txns
FROM (SELECT DISTINCT customer_id FROM delete_requests WHERE kind = 'customer' AND customer_id IS NOT NULL)
LEFT JOIN accounts USING (customer_id)
LEFT JOIN txns USING (account_id)
GROUP BY customer_id
