-- uses: balances
SELECT * EXCLUDE (period_net_change, period_beginning_balance, period_ending_balance),
    COLUMNS('_(change|balance)$')::DOUBLE,
    md5(array_to_string([coalesce(strlen(part) || ':' || part, '-') FOR part IN
        [source_relation, company_id, ledger_account_id, ledger_currency_id, period_first_day::TEXT]], ''))
        AS general_ledger_by_period_id
FROM balances
