-- uses: posted_fiscal
WITH periods AS (
    SELECT source_relation, company_id, ledger_currency_id, fiscal_schedule_id, fiscal_year_name,
        fiscal_posting_interval_id, fiscal_month_start_date,
        sum(if(account_class = 'income', -ledger_net_amount, 0))::DOUBLE AS income,
        sum(if(account_class = 'expense', ledger_net_amount, 0))::DOUBLE AS expenses,
        sum(if(account_class = 'unclassified', ledger_net_amount, 0))::DOUBLE AS unclassified,
        sum(if(account_class IN ('income', 'expense'), -ledger_net_amount, 0)) AS profit
    FROM posted_fiscal
    WHERE fiscal_schedule_id IS NOT NULL
    GROUP BY ALL
)
SELECT p.* REPLACE (p.profit::DOUBLE AS profit),
    (sum(o.profit) FILTER (o.fiscal_year_name = p.fiscal_year_name
        AND o.fiscal_month_start_date <= p.fiscal_month_start_date))::DOUBLE AS profit_year_to_date,
    (sum(o.profit) FILTER (o.fiscal_posting_interval_id = p.fiscal_posting_interval_id
        AND p.fiscal_month_start_date - o.fiscal_month_start_date BETWEEN 350 AND 380))::DOUBLE AS prior_year_profit
FROM periods p
JOIN periods o ON o.source_relation = p.source_relation AND o.company_id = p.company_id
    AND o.ledger_currency_id IS NOT DISTINCT FROM p.ledger_currency_id AND o.fiscal_schedule_id = p.fiscal_schedule_id
GROUP BY ALL
