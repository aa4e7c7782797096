SELECT * FROM txns
WHERE txn_time >= TIMESTAMPTZ '2025-03-10 12:00:00+00' AND txn_time < TIMESTAMPTZ '2025-04-09 12:00:00+00'
