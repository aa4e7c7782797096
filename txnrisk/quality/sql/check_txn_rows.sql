SELECT DISTINCT statement_id, row_no, column_name, violation
FROM (
    SELECT statement_id, row_no,
        if(transaction_id IS NULL, 'required', NULL) AS transaction_id,
        if(account_id IS NULL, 'required', NULL) AS account_id,
        CASE WHEN amount IS NULL THEN 'required' WHEN amount <= 0 THEN 'range' END AS amount,
        if(length(currency) > 3, 'length', NULL) AS currency,
        if(txn_time IS NULL, 'required', NULL) AS txn_time,
        CASE WHEN txn_type IS NULL THEN 'required'
            WHEN txn_type NOT IN ('debit', 'credit', 'reversal') THEN 'list' END AS txn_type,
        if(length(device_id) > 100, 'length', NULL) AS device_id,
        if(length(location_city) > 100, 'length', NULL) AS location_city,
        if(length(location_country) > 100, 'length', NULL) AS location_country,
        CASE WHEN status IS NULL THEN 'required'
            WHEN status NOT IN ('success', 'failed', 'pending', 'reversed') THEN 'list' END AS status
    FROM txn_feed
) UNPIVOT (violation FOR column_name IN (COLUMNS(* EXCLUDE (statement_id, row_no))))
