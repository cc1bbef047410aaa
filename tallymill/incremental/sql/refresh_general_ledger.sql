-- uses: posted_current
SELECT source_relation, journal_entry_id, journal_entry_line_index, accounting_date, company_id, ledger_id,
    ledger_account_code, currency_id, ledger_currency_id, COLUMNS('net_amount$')::DOUBLE, refreshed
FROM posted_current
JOIN (
    SELECT source_relation, journal_entry_id, max(_synced) >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AS refreshed
    FROM (
        SELECT source_relation, journal_entry_id, _synced FROM journal_entry_line
        UNION ALL
        SELECT source_relation, id, _synced FROM journal_entry)
    GROUP BY ALL
) USING (source_relation, journal_entry_id)
