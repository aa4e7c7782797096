-- uses: detection/scored_ledger
SELECT timezone('UTC', txn_time)::DATE AS txn_day, count(*) AS payments,
    count(*) FILTER (on_arrival AND by_score) AS caught_by_both,
    count(*) FILTER (on_arrival AND NOT by_score) AS light_only,
    count(*) FILTER (by_score AND NOT on_arrival) AS full_only,
    count(*) FILTER (on_arrival AND total_risk_score > 45) AS understated
FROM (
    SELECT *, (txn_count_10m > 5 AND amount > 3 * avg_amount_30d) IS TRUE AS on_arrival,
        total_risk_score >= 40 AS by_score
    FROM scored_ledger
)
GROUP BY ALL
