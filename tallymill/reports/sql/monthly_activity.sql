-- uses: posted
SELECT source_relation, nullif(company_id, '') AS company_id,
    nullif(ledger_account_id, '') AS ledger_account_id, nullif(ledger_currency_id, '') AS ledger_currency_id,
    month AS period_first_day,
    if(count(DISTINCT [ledger_account_code]) = 1, max(ledger_account_code), NULL) AS ledger_account_code,
    sum(ledger_net_amount)::DOUBLE AS period_net_change
FROM posted
WHERE month IS NOT NULL
GROUP BY ALL
