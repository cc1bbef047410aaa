-- uses: balances as prod, development_rows as ledger_rows, balances_of_rows as dev
SELECT * EXCLUDE (period_net_change, period_beginning_balance, period_ending_balance),
    COLUMNS('_(change|balance)$')::DOUBLE
FROM (
    SELECT *, 'from prod' AS source FROM (FROM prod EXCEPT FROM dev)
    UNION ALL
    SELECT *, 'from dev' FROM (FROM dev EXCEPT FROM prod))
