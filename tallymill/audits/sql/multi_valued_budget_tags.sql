-- uses: plan_line_values
SELECT source_relation, business_plan_detail_id, business_plan_detail_index, business_plan_entry_line_index,
    worktag_type, count(DISTINCT worktag_value) AS distinct_worktag_values
FROM plan_line_values
WHERE lower(worktag_type) IN ('cost_center_reference_id', 'spend_category_id', 'revenue_category_id')
GROUP BY ALL
HAVING distinct_worktag_values > 1
