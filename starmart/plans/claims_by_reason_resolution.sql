-- Claim count, total and mean reimbursement by reason and resolution.
SELECT claim_reason, resolution, count(*) AS claims, sum(reimbursed_amount) AS reimbursed,
       avg(CAST(reimbursed_amount AS DOUBLE)) AS avg_reimbursed
FROM warranty_claims GROUP BY 1, 2
