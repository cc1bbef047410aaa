-- uses: posted
WITH changes AS (
    SELECT source_relation, company_id, ledger_account_code, ledger_currency_id, accounting_date, ledger_net_amount
    FROM posted
    WHERE accounting_date IS NOT NULL AND account_class IN ('asset', 'liability')
), every_day AS (
    SELECT source_relation, company_id, ledger_account_code, ledger_currency_id,
        unnest(generate_series(date_trunc('month', min(accounting_date)),
            (SELECT last_day(max(accounting_date)) FROM posted), INTERVAL 1 DAY))::DATE,
        0
    FROM changes
    GROUP BY source_relation, company_id, ledger_account_code, ledger_currency_id
), days AS (
    SELECT DISTINCT * EXCLUDE (ledger_net_amount), sum(ledger_net_amount) OVER (
        PARTITION BY source_relation, company_id, ledger_account_code, ledger_currency_id
        ORDER BY accounting_date) AS balance
    FROM (FROM changes UNION ALL FROM every_day)
)
SELECT source_relation, company_id, ledger_account_code, ledger_currency_id,
    date_trunc('month', accounting_date)::DATE AS month, sum(balance)::DOUBLE / count(*) AS average_balance,
    min(balance)::DOUBLE AS lowest_balance, max(balance)::DOUBLE AS highest_balance
FROM days
GROUP BY ALL
