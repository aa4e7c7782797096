-- uses: detection/scored_ledger
WITH months AS (
    SELECT date_trunc('month', timezone('UTC', txn_time))::DATE AS txn_month,
        count(*) FILTER (total_risk_score = 0) AS zero_count,
        count(*) FILTER (total_risk_score BETWEEN 1 AND 39) AS low_count,
        count(*) FILTER (total_risk_score BETWEEN 40 AND 79) AS medium_count,
        count(*) FILTER (total_risk_score >= 80) AS high_count,
        count(*) AS n
    FROM scored_ledger
    GROUP BY ALL
),
shares AS (
    SELECT *, [(c + 0.5)::DOUBLE / (n + 2) FOR c IN [zero_count, low_count, medium_count, high_count]] AS p FROM months
)
SELECT * EXCLUDE (n, p, q), list_sum([(p[i] - q[i]) * ln(p[i] / q[i]) FOR i IN range(1, 5)]) AS stability_index
FROM (SELECT *, lag(p) OVER (ORDER BY txn_month) AS q FROM shares)
