-- uses: balances
SELECT source_relation, company_id, ledger_account_id, ledger_currency_id, ledger_account_code, period_first_day,
    period_net_change::DOUBLE AS net_change,
    (lag(period_net_change) OVER series)::DOUBLE AS previous_month_change,
    (lag(period_net_change, 12) OVER series)::DOUBLE AS previous_year_change,
    (sum(period_net_change) OVER (series RANGE INTERVAL 11 MONTH PRECEDING))::DOUBLE AS trailing_12_months
FROM balances
WHERE lower(trim(ledger_account_type, ' ')) = 'expense'
WINDOW series AS (
    PARTITION BY source_relation, company_id, ledger_account_id, ledger_currency_id ORDER BY period_first_day)
QUALIFY period_first_day > (SELECT max(period_first_day) FROM balances) - INTERVAL 12 MONTH
