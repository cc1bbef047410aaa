-- uses: budget_rows, balances
SELECT *, (
    SELECT sum(period_ending_balance)::DOUBLE
    FROM balances b
    WHERE b.period_first_day = (SELECT max(period_first_day) FROM balances)
        AND b.source_relation = t.source_relation AND b.ledger_account_code = t.ledger_account_code
        AND b.company_id IS NOT DISTINCT FROM t.company_id
        AND b.ledger_currency_id IS NOT DISTINCT FROM t.currency_id) AS latest_balance
FROM (
    SELECT source_relation, company_id, ledger_account_id AS ledger_account_code, currency_id,
        sum(budget_amount)::DOUBLE AS budget_total, sum(actual_amount)::DOUBLE AS actual_total
    FROM budget_rows
    GROUP BY ALL) t
