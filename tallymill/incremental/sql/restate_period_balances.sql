-- uses: balances, balances_at_close
SELECT n.source_relation, n.company_id, n.ledger_account_id, n.ledger_currency_id, n.period_first_day,
    coalesce(o.period_net_change, 0)::DOUBLE AS old_net_change, n.period_net_change::DOUBLE AS new_net_change,
    coalesce(o.period_ending_balance, 0)::DOUBLE AS old_ending_balance,
    n.period_ending_balance::DOUBLE AS new_ending_balance
FROM balances n
LEFT JOIN balances_at_close o ON o.period_first_day = n.period_first_day
    AND (o.source_relation, o.company_id, o.ledger_account_id, o.ledger_currency_id)
        IS NOT DISTINCT FROM (n.source_relation, n.company_id, n.ledger_account_id, n.ledger_currency_id)
WHERE n.period_first_day <= DATE '2025-06-01'
    AND (coalesce(o.period_net_change, 0) <> n.period_net_change
        OR coalesce(o.period_ending_balance, 0) <> n.period_ending_balance)
