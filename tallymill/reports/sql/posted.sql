-- The general ledger's rows with exact amounts, account class and calendar month.
-- uses: journal_rows
SELECT *,
    CASE
        WHEN lower(trim(ledger_account_type, ' ')) = 'revenue' THEN 'income'
        WHEN lower(trim(ledger_account_type, ' ')) IN ('asset', 'liability', 'equity', 'income', 'expense')
            THEN lower(trim(ledger_account_type, ' '))
        ELSE 'unclassified'
    END AS account_class,
    date_trunc('month', accounting_date)::DATE AS month
FROM journal_rows
WHERE journal_entry_status = 'POSTED'
