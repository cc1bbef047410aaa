-- uses: live_plan_lines
SELECT * NOT LIKE '%_amount', COLUMNS('(debit|credit)_amount$')::DOUBLE FROM live_plan_lines
