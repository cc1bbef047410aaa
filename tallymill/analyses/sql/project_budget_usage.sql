-- uses: plan_lines_with_tags, stage_business_plan_detail, posted_tagged
SELECT source_relation, project, currency_id, planned::DOUBLE AS budget_amount,
    coalesce(spent, 0)::DOUBLE AS actual_amount, (planned - coalesce(spent, 0))::DOUBLE AS remaining,
    coalesce(spent, 0)::DOUBLE / nullif(planned, 0)::DOUBLE AS used_ratio
FROM (
    SELECT source_relation, project, currency_id, sum(budget_amount) AS planned
    FROM plan_lines_with_tags
    JOIN stage_business_plan_detail USING (source_relation, business_plan_detail_id, business_plan_detail_index)
    WHERE plan_year = 0
    GROUP BY ALL)
LEFT JOIN (
    SELECT source_relation, project, ledger_currency_id AS currency_id, sum(ledger_net_amount) AS spent
    FROM posted_tagged GROUP BY ALL
) USING (source_relation, project, currency_id)
