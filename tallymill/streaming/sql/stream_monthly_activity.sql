-- uses: posted_current
SELECT source_relation, company_id, ledger_account_code, ledger_currency_id, month, count(*) AS line_count,
    sum(ledger_net_amount)::DOUBLE AS net_change
FROM posted_current
GROUP BY ALL
