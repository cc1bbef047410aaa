-- The posted rows, once for each fiscal period that applies.
-- uses: posted, company_periods
SELECT l.*, p.* EXCLUDE (source_relation, company_id)
FROM posted l
LEFT JOIN company_periods p ON p.source_relation = l.source_relation AND p.company_id = l.company_id
    AND l.accounting_date BETWEEN p.fiscal_month_start_date AND p.fiscal_month_end_date
