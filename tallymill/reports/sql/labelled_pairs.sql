-- Labels, variance and year-to-date totals for whatever the using file calls paired.
-- uses: numbered_periods, single_accounts
SELECT r.*,
    p.* EXCLUDE (source_relation, fiscal_schedule_id, fiscal_year_name, fiscal_posting_interval_id, year_number),
    r.company_id IS NOT NULL AS has_company,
    if(r.company_id IS NULL, 'Unassigned', c.organization_name) AS company_name,
    c.organization_code AS company_code,
    a.name AS ledger_account_name,
    a.type AS ledger_account_type,
    actual_amount - budget_amount AS variance_amount,
    (actual_amount - budget_amount)::DOUBLE / nullif(abs(budget_amount), 0)::DOUBLE AS variance_percent,
    sum(budget_amount) OVER so_far AS budget_amount_year_to_date,
    sum(actual_amount) OVER so_far AS actual_amount_year_to_date,
    sum(actual_amount - budget_amount) OVER so_far AS variance_amount_year_to_date
FROM paired r
JOIN numbered_periods p USING (source_relation, fiscal_schedule_id, fiscal_year_name, fiscal_posting_interval_id)
LEFT JOIN company c ON c.source_relation = r.source_relation AND c.id = r.company_id AND c._deleted IS NOT TRUE
LEFT JOIN single_accounts a ON a.source_relation = r.source_relation AND a.id = r.ledger_account_id
WINDOW so_far AS (
    PARTITION BY r.source_relation, r.company_id, r.ledger_account_id, r.currency_id, r.fiscal_year_name,
        cost_center_reference_id, spend_category_id, revenue_category_id
    ORDER BY p.fiscal_month_start_date NULLS LAST, r.fiscal_schedule_id, r.fiscal_posting_interval_id)
