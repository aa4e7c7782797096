SELECT timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS received_hour,
    count(*) AS delivered_rows, count(DISTINCT (statement_id, row_no)) AS distinct_rows,
    count(DISTINCT statement_id) AS statements,
    count(DISTINCT (statement_id, row_no)) FILTER (delay > 600000000) AS late_rows, max(delay) AS max_delay_micros
FROM (SELECT *, epoch_us(received_at) - epoch_us(txn_time) AS delay FROM txn_feed)
GROUP BY ALL
