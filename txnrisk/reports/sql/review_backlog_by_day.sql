WITH lives AS (
    SELECT timezone('UTC', flagged_at)::DATE AS opens,
        min(greatest(timezone('UTC', reviewed_at), timezone('UTC', flagged_at))::DATE) FILTER (r.reviewed) AS closes
    FROM fraud_flags LEFT JOIN flag_reviews r USING (flag_id)
    WHERE flagged_at IS NOT NULL
    GROUP BY flag_id, flagged_at
),
calendar AS (
    SELECT unnest(generate_series(min(opens), max(greatest(opens, closes)), INTERVAL 1 DAY))::DATE AS backlog_day
    FROM lives
)
SELECT backlog_day, count(*) FILTER (opens = backlog_day) AS opened, count(*) FILTER (closes = backlog_day) AS closed,
    count(*) FILTER (closes IS NULL OR closes > backlog_day) AS backlog
FROM calendar JOIN lives ON opens <= backlog_day
GROUP BY backlog_day
