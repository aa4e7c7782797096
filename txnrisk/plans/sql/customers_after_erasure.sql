-- uses: plans/erasure_decisions
SELECT * FROM customers ANTI JOIN (FROM erasure_decisions WHERE outcome = 'deleted') USING (customer_id)
