-- Each current, posted, dated entry that reverses nothing, with the sorted list of what it books.
-- uses: posted_current
SELECT source_relation, journal_entry_id, company_id, journal_source_id, external_reference_id,
    accounting_date, month, bool_or(net_amount <> 0) AS moves_money,
    list_sort(list({'code': ledger_account_code, 'currency': currency_id, 'net': net_amount})) AS contents
FROM posted_current
WHERE accounting_date IS NOT NULL
    AND coalesce(cancel_reverses_journal_entry_id, functional_reverses_journal_entry_id) IS NULL
GROUP BY ALL
