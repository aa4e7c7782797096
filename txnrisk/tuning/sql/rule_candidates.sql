-- uses: detection/scored_ledger, reports/claimed_payments
WITH RECURSIVE used AS (
    SELECT claimed_at IS NOT NULL AS fraud, labels || [
        if(hour(timezone('UTC', p.txn_time)) < 6, 'night', NULL), if(gap <= 600000000, 'rapid', NULL),
        'category=' || m.category, 'account_type=' || a.account_type,
        'txn_type=' || p.txn_type, 'location_country=' || p.location_country
    ] AS traits
    FROM claimed_payments p
    JOIN scored_ledger s ON s.transaction_id = p.transaction_id
    LEFT JOIN merchants m ON m.merchant_id = p.merchant_id
    LEFT JOIN accounts a ON a.account_id = p.account_id
    WHERE total_risk_score < 40
),
subsets AS (
    SELECT fraud, traits, []::TEXT[] AS chosen FROM used
    UNION ALL
    SELECT fraud, traits, chosen || [trait]
    FROM (SELECT *, unnest(traits) AS trait FROM subsets)
    WHERE trait > coalesce(chosen[-1], '')
)
SELECT array_to_string(chosen, ' & ') AS traits, count(*) AS payments, count(*) FILTER (fraud) AS frauds,
    frauds / payments / (SELECT count(*) FILTER (fraud) / count(*) FROM used) AS lift
FROM subsets
WHERE len(chosen) > 0
GROUP BY chosen
HAVING frauds >= 5 AND 100 * frauds >= (SELECT count(*) FILTER (fraud) FROM used)
