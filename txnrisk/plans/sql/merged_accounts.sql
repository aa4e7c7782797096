WITH latest AS (
    SELECT DISTINCT ON (account_id) * FROM account_changes
    WHERE op = 'DELETE' OR op IN ('INSERT', 'UPDATE') AND new_row IS NOT NULL
    ORDER BY account_id, change_id DESC
)
SELECT * FROM accounts ANTI JOIN latest USING (account_id)
UNION ALL
SELECT account_id, unnest(new_row) FROM latest WHERE op <> 'DELETE'
