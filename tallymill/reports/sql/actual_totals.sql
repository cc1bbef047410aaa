-- uses: paired_by_tag
SELECT * EXCLUDE (has_budget, has_actuals, budget_amount) REPLACE (actual_amount::DOUBLE AS actual_amount)
FROM paired_by_tag
WHERE has_actuals
