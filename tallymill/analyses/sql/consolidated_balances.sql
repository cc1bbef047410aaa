-- uses: balances, implied_exchange_rates
SELECT source_relation, ledger_account_code, period_first_day,
    round(coalesce(sum((period_ending_balance::DOUBLE / rate)::TEXT::DECIMAL(38, 10)), 0), 2)::DOUBLE AS group_balance,
    count(rate) AS translated_series, count(*) - count(rate) AS untranslated_series
FROM (
    SELECT b.*, if(b.ledger_currency_id = 'AVL', 1, r.implied_rate) AS rate
    FROM balances b
    ASOF LEFT JOIN (FROM implied_exchange_rates WHERE currency_id = 'AVL') r
        ON r.source_relation = b.source_relation AND r.ledger_currency_id = b.ledger_currency_id
        AND b.period_last_day >= r.accounting_date)
GROUP BY ALL
