WITH latest AS (SELECT DISTINCT ON (flag_id) * FROM flag_reviews ORDER BY flag_id, review_id DESC)
SELECT f.* REPLACE (
    if(review_id IS NULL, f.reviewed, latest.reviewed) AS reviewed,
    if(review_id IS NULL, f.reviewer_notes, latest.reviewer_notes) AS reviewer_notes
)
FROM fraud_flags f LEFT JOIN latest USING (flag_id)
