-- uses: prior_payroll_audit
-- Prior payroll results per pay date and status.
SELECT pay_date, status, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT entity) AS BIGINT) AS entities,
       CAST(sum(source_amount) AS DECIMAL(38,4)) AS source_total,
       CAST(sum(target_amount) AS DECIMAL(38,4)) AS target_total
FROM prior_payroll_audit GROUP BY pay_date, status
