-- The true payment count and share of every account, merchant, device and address.
SELECT entity_type, entity_key, count(*) AS payments, count(*) / (SELECT count(*) FROM txns) AS share
FROM (SELECT account_id::TEXT AS account_id, merchant_id::TEXT AS merchant_id, device_id, ip_address FROM txns)
UNPIVOT (entity_key FOR entity_type IN (account_id, merchant_id, device_id, ip_address))
WHERE entity_key <> ''
GROUP BY entity_type, entity_key
