-- uses: detection/located_payments
SELECT p.transaction_id, p.account_id, p.txn_time, p.location_city, count(*) AS conflicts
FROM located_payments p
JOIN located_payments other
    ON other.account_id = p.account_id
    AND other.location_city <> p.location_city
    AND abs(epoch_us(other.txn_time) - epoch_us(p.txn_time)) <= 1800000000
GROUP BY ALL
