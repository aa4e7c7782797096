-- uses: detection/scored_ledger
WITH compared AS (
    SELECT transaction_id, count(flag_id) AS stored_flags, max(risk_score) AS stored_score,
        max(total_risk_score) AS current_score
    FROM fraud_flags FULL JOIN scored_ledger USING (transaction_id)
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN stored_flags = 0 THEN 'missing'
        WHEN coalesce(current_score, 0) < 40 THEN 'unsupported'
        WHEN stored_score < current_score THEN 'understated'
        WHEN stored_score > current_score THEN 'overstated'
        ELSE 'agrees'
    END AS finding
FROM compared
WHERE stored_flags > 0 OR current_score >= 40
