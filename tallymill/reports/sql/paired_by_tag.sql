-- The keys, flags and exact amounts of the budget report with its three standard tags.
-- uses: budget_detail
SELECT source_relation, company_id, ledger_account_id, currency_id, fiscal_schedule_id, fiscal_year_name,
    fiscal_posting_interval_id, cost_center_reference_id, spend_category_id, revenue_category_id,
    count(budget_amount) > 0 AS has_budget,
    count(ledger_net_amount) > 0 AS has_actuals,
    coalesce(sum(budget_amount), 0) AS budget_amount,
    coalesce(sum(ledger_net_amount), 0) AS actual_amount
FROM budget_detail
GROUP BY ALL
