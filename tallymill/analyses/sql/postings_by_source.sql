-- uses: posted
SELECT source_relation, company_id, ledger_account_code, ledger_currency_id, journal_source_id,
    count(*) AS line_count, count(DISTINCT journal_entry_id) AS entry_count,
    coalesce(sum(ledger_debit_amount), 0)::DOUBLE AS debit_total,
    coalesce(sum(ledger_credit_amount), 0)::DOUBLE AS credit_total,
    sum(ledger_net_amount)::DOUBLE AS net_total
FROM posted
WHERE accounting_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
GROUP BY ALL
