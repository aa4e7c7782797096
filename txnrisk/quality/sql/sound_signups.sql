-- uses: quality/signup_lines, quality/check_master_rows
SELECT * FROM signup_lines ANTI JOIN check_master_rows USING (line_id)
