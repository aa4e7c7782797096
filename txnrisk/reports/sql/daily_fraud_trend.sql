SELECT timezone('UTC', flagged_at)::DATE AS flag_day, count(*) AS daily_flag_count,
    (((200 * sum(risk_score) + count(*)) // (2 * count(*)))::INT * 0.01)::DECIMAL(5, 2) AS daily_avg_risk_score,
    (((200 * sum(count(*)) OVER week + count(*) OVER week) // (2 * count(*) OVER week))::BIGINT * 0.01)
        ::DECIMAL(20, 2) AS rolling_7d_avg_flags
FROM fraud_flags
GROUP BY flag_day
WINDOW week AS (ORDER BY flag_day NULLS LAST ROWS 6 PRECEDING)
