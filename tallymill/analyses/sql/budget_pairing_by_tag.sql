-- uses: budget_detail
SELECT source_relation, candidate,
    count(*) FILTER (plan_lines > 0 AND ledger_lines > 0) AS paired_rows,
    count(*) FILTER (ledger_lines = 0) AS budget_only_rows,
    count(*) FILTER (plan_lines = 0) AS actual_only_rows,
    paired_rows / count(*) AS paired_share
FROM (
    SELECT source_relation, company_id, ledger_account_id, currency_id, fiscal_schedule_id, fiscal_year_name,
        fiscal_posting_interval_id, candidate, tag,
        count(budget_amount) AS plan_lines, count(ledger_net_amount) AS ledger_lines
    FROM (
        SELECT *,
            unnest(['none', 'cost_center_reference_id', 'spend_category_id', 'revenue_category_id',
                'region_reference_id']) AS candidate,
            unnest([NULL, cost_center_reference_id, spend_category_id, revenue_category_id, region_reference_id]) AS tag
        FROM budget_detail)
    GROUP BY ALL)
GROUP BY source_relation, candidate
