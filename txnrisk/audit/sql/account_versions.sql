-- uses: audit/account_images
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY record_id ORDER BY changed_at, log_id) - (side = 'old')::INT AS version_no
    FROM account_images
    WHERE changed_at IS NOT NULL
)
SELECT *, if(side = 'new', changed_at, NULL) AS valid_from,
    lead(changed_at) OVER (PARTITION BY record_id ORDER BY version_no) AS valid_to
FROM numbered
WHERE side = 'new' OR version_no = 0
