-- uses: posted
SELECT source_relation, ledger_id, book_code, ledger_account_code, ledger_currency_id,
    coalesce(sum(ledger_net_amount) FILTER (year(accounting_date) < 2025), 0)::DOUBLE AS opening_balance,
    coalesce(sum(ledger_debit_amount) FILTER (year(accounting_date) = 2025), 0)::DOUBLE AS debit_total,
    coalesce(sum(ledger_credit_amount) FILTER (year(accounting_date) = 2025), 0)::DOUBLE AS credit_total,
    sum(ledger_net_amount)::DOUBLE AS closing_balance
FROM posted
WHERE year(accounting_date) <= 2025
GROUP BY ALL
