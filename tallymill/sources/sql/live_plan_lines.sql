-- Live plan lines under their staged names, with exact amounts.
SELECT *, coalesce(debit_amount, 0) - coalesce(credit_amount, 0) AS budget_amount
FROM (
    SELECT * EXCLUDE ("index", line_memo, _deleted, _synced) REPLACE (
            try_cast(debit_amount::TEXT AS DECIMAL(19, 4)) AS debit_amount,
            try_cast(credit_amount::TEXT AS DECIMAL(19, 4)) AS credit_amount),
        "index" AS business_plan_entry_line_index,
        line_memo AS business_plan_entry_line_memo,
        _synced AS synced_at
    FROM business_plan_entry_line
    WHERE _deleted IS NOT TRUE)
