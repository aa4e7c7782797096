-- The successful payments, with the time of their first fraud claim if they have one.
SELECT *, date_trunc('month', timezone('UTC', txn_time))::DATE AS txn_month,
    (SELECT min(raised_at) FROM chargebacks c WHERE reason = 'fraud' AND c.transaction_id = t.transaction_id) AS claimed_at
FROM txns t
WHERE status = 'success'
