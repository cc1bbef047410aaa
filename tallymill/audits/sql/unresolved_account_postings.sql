-- uses: posted
SELECT source_relation, ledger_account_code, ledger_currency_id,
    CASE
        WHEN ledger_account_code IS NULL THEN 'no code'
        WHEN matches IS NULL THEN 'unknown'
        WHEN matches > 1 THEN 'ambiguous'
        WHEN retired THEN 'retired'
    END AS problem,
    count(*) AS line_count, sum(ledger_net_amount)::DOUBLE AS net_total,
    min(accounting_date) AS first_date, max(accounting_date) AS last_date
FROM posted
LEFT JOIN (
    SELECT source_relation, id AS ledger_account_code, count(*) AS matches, bool_or(retired) AS retired
    FROM ledger_account WHERE _deleted IS NOT TRUE GROUP BY ALL
) USING (source_relation, ledger_account_code)
WHERE problem IS NOT NULL
GROUP BY ALL
