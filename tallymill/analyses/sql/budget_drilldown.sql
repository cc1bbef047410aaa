-- uses: budget_detail
SELECT * EXCLUDE (region_reference_id, budget_amount, ledger_net_amount, planned, spent),
    planned::DOUBLE AS budget_amount, spent::DOUBLE AS actual_amount, ledger_net_amount::DOUBLE AS ledger_net_amount
FROM (
    SELECT *, coalesce(sum(budget_amount) OVER same_key, 0) AS planned, sum(ledger_net_amount) OVER same_key AS spent
    FROM budget_detail
    WINDOW same_key AS (
        PARTITION BY source_relation, company_id, ledger_account_id, currency_id, fiscal_schedule_id,
            fiscal_year_name, fiscal_posting_interval_id, cost_center_reference_id, spend_category_id,
            revenue_category_id))
WHERE journal_entry_id IS NOT NULL AND spent - planned > 1000
