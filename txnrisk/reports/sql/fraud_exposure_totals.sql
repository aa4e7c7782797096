-- uses: reports/placed_flags
SELECT grouping(month, category, account_type)::INT AS rolled_up, month, category, account_type,
    count(*) AS total_flags, count(DISTINCT customer_id) AS flagged_customers,
    sum(amount)::DECIMAL(25, 2) AS total_flagged_amount,
    (((200 * sum(risk_score) + count(*)) // (2 * count(*)))::INT * 0.01)::DECIMAL(5, 2) AS average_risk_score
FROM placed_flags JOIN accounts USING (account_id)
GROUP BY CUBE (month, category, account_type)
HAVING count(*) > 0
