-- uses: posted
SELECT l.source_relation, company_id, ledger_currency_id, ledger_id, fiscal_schedule_id, fiscal_year_name,
    ledger_account_code, grouping(ledger_account_code) = 1 AS is_retained_earnings,
    greatest(sum(ledger_net_amount) * if(is_retained_earnings, 1, -1), 0)::DOUBLE AS debit_amount,
    greatest(sum(ledger_net_amount) * if(is_retained_earnings, -1, 1), 0)::DOUBLE AS credit_amount
FROM posted l
JOIN company c ON c.source_relation = l.source_relation AND c.id = l.company_id AND c._deleted IS NOT TRUE
JOIN fiscal_year y ON y.source_relation = l.source_relation AND y.fiscal_schedule_code = c.fiscal_schedule_code
    AND y._deleted IS NOT TRUE AND accounting_date BETWEEN fiscal_year_start_date AND fiscal_year_end_date
WHERE account_class IN ('income', 'expense')
GROUP BY l.source_relation, company_id, ledger_currency_id, ledger_id, fiscal_schedule_id, fiscal_year_name,
    ROLLUP (ledger_account_code)
HAVING sum(ledger_net_amount) <> 0
