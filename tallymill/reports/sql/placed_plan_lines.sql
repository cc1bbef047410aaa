-- Plan lines on their fiscal periods, with exact amounts.
-- uses: plan_lines_with_tags, stage_business_plan_detail, numbered_periods
SELECT l.* EXCLUDE (line_number, project), d.company_id, d.currency_id,
    p.fiscal_schedule_id, p.fiscal_year_name, p.fiscal_posting_interval_id
FROM plan_lines_with_tags l
JOIN stage_business_plan_detail d USING (source_relation, business_plan_detail_id, business_plan_detail_index)
JOIN numbered_periods p ON p.source_relation = d.source_relation
    AND p.fiscal_posting_interval_id = d.fiscal_time_interval_id AND p.year_number = d.plan_year
WHERE l.ledger_account_id IS NOT NULL
