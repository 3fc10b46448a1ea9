-- Claims, approvals, pending claims and reimbursement per month of claim date.
SELECT CAST(date_trunc('month', claim_date) AS DATE) AS claim_month, count(*) AS claims,
       count(*) FILTER (WHERE resolution = 'Approved') AS approved,
       count(*) FILTER (WHERE resolution IS NULL) AS pending,
       coalesce(sum(reimbursed_amount), 0) AS reimbursed
FROM warranty_claims GROUP BY 1
