-- uses: posted
SELECT source_relation, company_id, ledger_account_code, ledger_currency_id, accounting_date, journal_entry_id,
    journal_entry_line_index, ledger_net_amount::DOUBLE AS ledger_net_amount,
    (sum(ledger_net_amount) OVER (
        PARTITION BY source_relation, company_id, ledger_account_code, ledger_currency_id
        ORDER BY accounting_date, journal_entry_id, journal_entry_line_index NULLS LAST))::DOUBLE AS running_balance
FROM posted
WHERE accounting_date IS NOT NULL
