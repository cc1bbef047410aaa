-- uses: live_headers, company_periods
SELECT h.source_relation, h.journal_entry_id, h.company_id, h.accounting_date,
    p.* EXCLUDE (source_relation, company_id)
FROM live_headers h
LEFT JOIN company_periods p ON p.source_relation = h.source_relation AND p.company_id = h.company_id
    AND h.accounting_date BETWEEN p.fiscal_month_start_date AND p.fiscal_month_end_date
WHERE h.journal_entry_status = 'POSTED'
