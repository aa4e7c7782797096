-- uses: detection/new_payments
WITH clocks AS (SELECT DISTINCT statement_id, max(received_at) OVER (ORDER BY statement_id) AS clock FROM txn_feed)
SELECT * FROM new_payments JOIN clocks USING (statement_id)
WHERE epoch_us(clock) - epoch_us(txn_time) <= 48 * 3600000000
