-- uses: plans/accepted_feed_rows
SELECT * EXCLUDE (statement_id, row_no, received_at) FROM accepted_feed_rows
