-- The flagged payments that the triage model rates, without their probabilities.
-- uses: reports/payment_verdicts
SELECT transaction_id, verdict,
    CASE
        WHEN verdict IS NULL THEN 'unlabelled'
        WHEN txn_time < TIMESTAMPTZ '2025-05-15 00:00:00+00' THEN 'train'
        ELSE 'test'
    END AS split_name
FROM payment_verdicts JOIN txns USING (transaction_id)
