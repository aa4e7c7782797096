WITH fates AS (
    SELECT account_id, txn_time,
        (SELECT count(*) FROM fraud_flags f WHERE f.transaction_id = t.transaction_id) AS flags,
        EXISTS (
            FROM delete_requests r WHERE kind = 'purge' AND r.account_id = t.account_id AND t.txn_time > after_time
        ) AS purged
    FROM txns t
)
SELECT account_id, count(*) FILTER (purged) AS txns_deleted, sum(if(purged, flags, 0))::BIGINT AS flags_deleted,
    count(*) FILTER (NOT purged) AS txns_left, sum(if(purged, 0, flags))::BIGINT AS flags_left,
    max(txn_time) FILTER (NOT purged) AS last_txn_time
FROM fates
GROUP BY ALL
