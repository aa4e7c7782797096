-- uses: plans/reviewed_flags
SELECT flag_id, transaction_id, risk_score, flagged_at, count(DISTINCT review_id) AS reviews
FROM reviewed_flags LEFT JOIN flag_reviews USING (flag_id)
WHERE NOT reviewed_flags.reviewed
GROUP BY ALL
