-- The ledger with a scenario planted on every account. Planted rows have no id, which sorts them last.
-- uses: detection/ledger_payments
WITH steps (scenario, minutes, amount, location_city) AS (
    SELECT 0, i - 5 * 1440, 50, 'A' FROM range(1, 8) r (i)
    UNION ALL SELECT 1, -(10 + i) * 1440, if(i = 0, 5000, 100), 'A' FROM range(6) r (i)
    UNION ALL VALUES (2, -15 * 1440, 500, 'A'), (2, 10 - 15 * 1440, 600, 'B')
    UNION ALL SELECT 3, (i - 20) * 1440, 100, 'A' FROM range(1, 5) r (i)
    UNION ALL VALUES (4, -65 * 1440, 50, 'A'), (4, -1440, 15000, 'A')
    UNION ALL SELECT 5, 120 * i - 25 * 1440, 2000, 'A' FROM range(1, 5) r (i)
),
targets AS (SELECT account_id, (account_id % 6 + 6) % 6 AS scenario FROM accounts)
SELECT * FROM ledger_payments
WHERE txn_time <= TIMESTAMPTZ '2025-04-27 00:00:00+00'
    OR account_id NOT IN (SELECT account_id FROM targets WHERE scenario = 4)
UNION ALL BY NAME
SELECT account_id, scenario, amount, location_city, scenario = 3 AS listed,
    TIMESTAMPTZ '2025-07-01 00:00:00+00' + to_minutes(minutes) AS txn_time
FROM targets JOIN steps USING (scenario)
