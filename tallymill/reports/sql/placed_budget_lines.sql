-- uses: placed_plan_lines
SELECT * EXCLUDE (region_reference_id) REPLACE (budget_amount::DOUBLE AS budget_amount) FROM placed_plan_lines
