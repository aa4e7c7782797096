-- uses: reports/review_queue
WITH gaps AS (
    SELECT *, epoch_us(txn_time) - lag(epoch_us(txn_time)) OVER (PARTITION BY customer_id ORDER BY txn_time) AS gap
    FROM review_queue JOIN txns USING (transaction_id) JOIN accounts USING (account_id)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 86400000000) OVER (PARTITION BY customer_id ORDER BY txn_time) AS case_no,
        row_number() OVER (PARTITION BY transaction_id) = 1 AS first_of_payment
    FROM gaps
)
SELECT customer_id, min(txn_time) AS case_start, max(txn_time) AS case_end, count(*) AS flags,
    count(DISTINCT transaction_id) AS payments, count(DISTINCT account_id) AS accounts,
    (sum(amount) FILTER (first_of_payment))::DECIMAL(25, 2) AS total_amount, max(risk_score) AS top_score,
    first(flag_id ORDER BY risk_score DESC, flag_id) AS lead_flag_id
FROM numbered
GROUP BY customer_id, case_no
