-- uses: reports/placed_flags
SELECT month, category AS merchant_category, count(*) AS total_flags,
    sum(amount)::DECIMAL(25, 2) AS total_flagged_amount,
    (((200 * sum(risk_score) + count(*)) // (2 * count(*)))::INT * 0.01)::DECIMAL(5, 2) AS average_risk_score
FROM placed_flags
WHERE category IS NOT NULL
GROUP BY ALL
