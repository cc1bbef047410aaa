-- uses: general_ledger
SELECT source_relation, journal_entry_id, journal_entry_line_index, accounting_date, company_id, company_name,
    ledger_id, journal_source_id, ledger_account_code, ledger_account_name, currency_id, ledger_currency_id,
    net_amount, ledger_net_amount
FROM general_ledger
