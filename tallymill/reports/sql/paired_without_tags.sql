-- The same with every tag blanked out.
-- uses: paired_by_tag
SELECT source_relation, company_id, ledger_account_id, currency_id, fiscal_schedule_id, fiscal_year_name,
    fiscal_posting_interval_id,
    NULL::TEXT AS cost_center_reference_id, NULL::TEXT AS spend_category_id, NULL::TEXT AS revenue_category_id,
    bool_or(has_budget) AS has_budget, bool_or(has_actuals) AS has_actuals,
    sum(budget_amount) AS budget_amount, sum(actual_amount) AS actual_amount
FROM paired_by_tag
GROUP BY ALL
