-- uses: paired_by_tag
SELECT * EXCLUDE (has_budget, has_actuals, actual_amount) REPLACE (budget_amount::DOUBLE AS budget_amount)
FROM paired_by_tag
WHERE has_budget
