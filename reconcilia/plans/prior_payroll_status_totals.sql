-- uses: prior_payroll_audit
-- The prior payroll audit's total and one count per status.
SELECT m.metric, CAST(COALESCE(c.value, 0) AS BIGINT) AS value
FROM (VALUES ('total'), ('MATCH'), ('MISMATCH'), ('VALUE_MISSING_TARGET'), ('VALUE_MISSING_SOURCE'),
             ('ENTITY_MISSING_TARGET'), ('ENTITY_MISSING_SOURCE')) AS m(metric)
LEFT JOIN (SELECT status AS metric, count(*) AS value FROM prior_payroll_audit GROUP BY status
           UNION ALL SELECT 'total', count(*) FROM prior_payroll_audit) AS c ON c.metric = m.metric
