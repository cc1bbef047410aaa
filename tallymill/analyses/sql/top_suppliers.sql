-- uses: spend_rows
SELECT * EXCLUDE (amount), (row_number() OVER ranked)::INTEGER AS position, amount::DOUBLE AS spend,
    amount::DOUBLE / (sum(amount) OVER everyone)::DOUBLE AS share,
    (sum(amount) OVER ranked)::DOUBLE / (sum(amount) OVER everyone)::DOUBLE AS cumulative_share
FROM (
    SELECT source_relation, company_id, ledger_currency_id, year(accounting_date)::INTEGER AS year, supplier,
        sum(ledger_net_amount) AS amount
    FROM spend_rows
    WHERE accounting_date IS NOT NULL AND supplier IS NOT NULL
    GROUP BY ALL
    HAVING amount > 0)
WINDOW everyone AS (PARTITION BY source_relation, company_id, ledger_currency_id, year),
    ranked AS (PARTITION BY source_relation, company_id, ledger_currency_id, year ORDER BY amount DESC, supplier)
QUALIFY position <= 10
