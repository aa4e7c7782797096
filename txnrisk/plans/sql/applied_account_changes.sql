-- Each account is played through its changes one by one. The entries come without their generated ids and JSON.
WITH RECURSIVE changes AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY change_id) AS turn,
        coalesce(
            new_row.customer_id IN (SELECT customer_id FROM customers) AND new_row.balance >= 0
            AND new_row.account_type IN ('savings', 'current', 'wallet') AND coalesce(length(new_row.currency), 0) <= 3,
            false
        ) AS sound,
        account_id IN (SELECT account_id FROM txns) AS pays
    FROM (SELECT DISTINCT * FROM account_changes)
),
stored AS (
    SELECT account_id, struct_pack(customer_id, account_type, balance, currency, is_active, opened_at) AS state
    FROM accounts
),
played AS (
    SELECT account_id, 0::BIGINT AS turn, state, state AS earlier, NULL::BIGINT AS audited
    FROM stored FULL JOIN (SELECT DISTINCT account_id FROM changes) USING (account_id)
    UNION ALL
    SELECT c.account_id, c.turn,
        CASE
            WHEN sound AND op = if(state IS NULL, 'INSERT', 'UPDATE') THEN new_row
            WHEN op <> 'DELETE' OR pays THEN state
        END,
        state,
        if(sound AND op = 'UPDATE' AND state IS NOT NULL, change_id, NULL)
    FROM played p JOIN changes c ON c.account_id = p.account_id AND c.turn = p.turn + 1
),
final AS (SELECT DISTINCT ON (account_id) account_id, state FROM played ORDER BY account_id, turn DESC),
entries AS (
    SELECT account_id, audited AS change_id, earlier.balance AS old_balance, state.balance AS new_balance
    FROM played
    WHERE audited IS NOT NULL
)
SELECT account_id, change_id, old_balance, new_balance, unnest(state)
FROM final LEFT JOIN entries USING (account_id)
WHERE state IS NOT NULL OR change_id IS NOT NULL
