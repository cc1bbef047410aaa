-- uses: budget_rows
SELECT source_relation, company_id, ledger_account_id, currency_id, fiscal_schedule_id, fiscal_year_name,
    fiscal_posting_interval_id, ledger_account_name, actual_amount::DOUBLE AS actual_amount,
    NOT EXISTS (
        FROM budget_rows b
        WHERE b.has_budget AND b.source_relation = r.source_relation AND b.company_id = r.company_id
            AND b.ledger_account_id = r.ledger_account_id) AS never_budgeted
FROM budget_rows r
WHERE NOT has_budget AND actual_amount <> 0
