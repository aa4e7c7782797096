-- uses: plans/appended_payments
SELECT * FROM txns UNION ALL SELECT * FROM appended_payments
