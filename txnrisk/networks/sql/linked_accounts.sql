WITH used AS (SELECT DISTINCT account_id, device_id FROM txns WHERE device_id <> '')
SELECT DISTINCT one.account_id, other.account_id AS neighbour FROM used one JOIN used other USING (device_id)
