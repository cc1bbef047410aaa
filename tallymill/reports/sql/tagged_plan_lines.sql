-- uses: plan_lines_with_tags
SELECT * EXCLUDE (line_number, region_reference_id, project) REPLACE (budget_amount::DOUBLE AS budget_amount)
FROM plan_lines_with_tags
