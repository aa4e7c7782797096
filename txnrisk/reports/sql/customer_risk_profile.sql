WITH activity AS (
    SELECT * FROM accounts LEFT JOIN txns USING (account_id) LEFT JOIN fraud_flags USING (transaction_id)
),
commonest AS (
    SELECT customer_id, rule_triggered AS most_common_rule
    FROM activity
    WHERE flag_id IS NOT NULL
    GROUP BY customer_id, rule_triggered
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, rule_triggered) = 1
),
totals AS (
    SELECT customer_id, count(transaction_id) AS n, count(flag_id) AS flags, max(risk_score) AS top
    FROM activity
    GROUP BY ALL
)
SELECT customer_id, full_name, n AS total_transactions, flags AS total_flagged_transactions,
    top AS highest_risk_score, most_common_rule,
    if(10 * flags > n OR top >= 80, 'HIGH', if(20 * flags > n OR top >= 40, 'MEDIUM', 'LOW')) AS risk_level
FROM totals JOIN customers USING (customer_id) LEFT JOIN commonest USING (customer_id)
