-- Live plan lines with exact amounts and the greatest value of each tag type that some query uses.
-- uses: plan_line_values
SELECT line_number, source_relation, business_plan_detail_id, business_plan_detail_index,
    business_plan_entry_line_index, ledger_account_id, budget_amount,
    max(worktag_value) FILTER (lower(worktag_type) = 'cost_center_reference_id') AS cost_center_reference_id,
    max(worktag_value) FILTER (lower(worktag_type) = 'spend_category_id') AS spend_category_id,
    max(worktag_value) FILTER (lower(worktag_type) = 'revenue_category_id') AS revenue_category_id,
    max(worktag_value) FILTER (lower(worktag_type) = 'region_reference_id') AS region_reference_id,
    max(worktag_value) FILTER (lower(worktag_type) = 'project_reference_id') AS project
FROM plan_line_values
GROUP BY ALL
