-- uses: balances
SELECT source_relation, company_id, ledger_account_id, ledger_currency_id, company_name, ledger_account_code,
    ledger_account_name, lower(trim(ledger_account_type, ' ')) AS account_class,
    period_ending_balance::DOUBLE AS ending_balance
FROM balances
WHERE period_first_day = DATE '2025-06-01' AND account_class IN ('asset', 'liability', 'equity')
