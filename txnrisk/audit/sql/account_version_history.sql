-- uses: audit/account_versions
SELECT record_id, version_no, valid_from, valid_to, customer_id, account_type, balance, currency, is_active
FROM account_versions
