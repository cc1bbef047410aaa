-- uses: posted
SELECT source_relation, company_id, ledger_currency_id, fiscal_schedule_id, fiscal_year_name, fiscal_year_end_date,
    sum(if(heading = 'asset', amount, 0))::DOUBLE AS assets,
    sum(if(heading = 'liability', amount, 0))::DOUBLE AS liabilities,
    sum(if(heading = 'equity', amount, 0))::DOUBLE AS equity,
    sum(if(heading = 'retained', amount, 0))::DOUBLE AS retained_earnings,
    sum(if(heading = 'current', amount, 0))::DOUBLE AS current_earnings,
    sum(if(heading = 'unclassified', amount, 0))::DOUBLE AS unclassified
FROM (
    SELECT l.source_relation, l.company_id, l.ledger_currency_id, l.ledger_net_amount AS amount,
        y.fiscal_schedule_id, y.fiscal_year_name, y.fiscal_year_end_date,
        CASE
            WHEN accounting_date > fiscal_year_end_date THEN 'later'
            WHEN account_class NOT IN ('income', 'expense') THEN account_class
            WHEN accounting_date < fiscal_year_start_date THEN 'retained'
            ELSE 'current'
        END AS heading
    FROM posted l
    JOIN company c ON c.source_relation = l.source_relation AND c.id = l.company_id AND c._deleted IS NOT TRUE
    JOIN fiscal_year y ON y.source_relation = l.source_relation AND y.fiscal_schedule_code = c.fiscal_schedule_code
    WHERE accounting_date IS NOT NULL AND y._deleted IS NOT TRUE
        AND fiscal_year_start_date IS NOT NULL AND fiscal_year_end_date IS NOT NULL)
GROUP BY ALL
