-- uses: live_plan_lines, stage_business_plan_detail, numbered_periods
SELECT source_relation, currency_id,
    CASE
        WHEN NOT has_plan THEN 'no plan'
        WHEN plan_year = 0 THEN 'project plan'
        WHEN ledger_account_id IS NULL THEN 'no account'
        WHEN periods = 0 THEN 'no period'
        WHEN coalesce(company_id, '') = '' THEN 'unassigned'
        ELSE 'placed'
    END AS outcome,
    count(*) AS line_count,
    sum(budget_amount)::DOUBLE AS amount,
    sum(if(ledger_account_id IS NULL, 0, budget_amount * periods::INTEGER))::DOUBLE AS reported_amount
FROM (
    SELECT *, d.synced_at IS NOT NULL AS has_plan, (
        SELECT count(*) FROM numbered_periods p
        WHERE p.source_relation = d.source_relation AND p.year_number = d.plan_year
            AND p.fiscal_posting_interval_id = d.fiscal_time_interval_id) AS periods
    FROM live_plan_lines
    LEFT JOIN stage_business_plan_detail d USING (source_relation, business_plan_detail_id, business_plan_detail_index))
GROUP BY ALL
