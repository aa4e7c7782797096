-- The ledger's successful rows, marked if their merchant is on the watchlist.
SELECT transaction_id, account_id, merchant_id, amount, txn_time, location_city, is_flagged IS TRUE AS listed
FROM txns LEFT JOIN merchants USING (merchant_id)
WHERE status = 'success'
