WITH labelled AS (SELECT DISTINCT flag_id, unnest(string_split(rule_triggered, ', ')) AS rule_label FROM fraud_flags),
verdicts AS (SELECT flag_id, first(is_fraud ORDER BY review_id DESC) AS verdict FROM flag_reviews GROUP BY ALL)
SELECT rule_label, count(*) AS flags, count(*) FILTER (verdict) AS confirmed, count(*) FILTER (NOT verdict) AS cleared,
    confirmed / nullif(confirmed + cleared, 0) AS fraud_precision
FROM labelled LEFT JOIN verdicts USING (flag_id)
WHERE rule_label <> ''
GROUP BY rule_label
