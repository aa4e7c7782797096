-- uses: reports/placed_flags
SELECT category, count(*) AS total_flags,
    (((200 * sum(risk_score) + count(*)) // (2 * count(*)))::INT * 0.01)::DECIMAL(5, 2) AS average_risk_score,
    sum(amount)::DECIMAL(25, 2) AS total_flagged_amount
FROM placed_flags
WHERE category IS NOT NULL
GROUP BY ALL
