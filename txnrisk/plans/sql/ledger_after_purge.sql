SELECT * FROM txns t
WHERE NOT EXISTS (
    FROM delete_requests r WHERE kind = 'purge' AND r.account_id = t.account_id AND t.txn_time > after_time
)
