-- The general ledger's columns, with exact amounts, for entries of any status.
-- uses: live_headers, live_lines, single_accounts
SELECT l.* EXCLUDE (synced_at),
    h.* EXCLUDE (source_relation, journal_entry_id, currency_id, ledger_period_id,
        total_ledger_debits, total_ledger_credits, synced_at),
    md5(array_to_string([coalesce(strlen(part) || ':' || part, '-') FOR part IN
        [l.journal_entry_id, l.source_relation, l.journal_entry_line_index::TEXT]], '')) AS general_ledger_id,
    c.organization_name AS company_name,
    c.organization_code AS company_code,
    c.reverse_debit_credit AS is_debit_credit_reversed,
    c.keep_debit_credit_and_reverse_sign AS is_sign_reversed,
    g.ledger_code,
    g.ledger_type,
    o.currency_id AS ledger_currency_id,
    a.name AS ledger_account_name,
    a.type AS ledger_account_type,
    a.account_set_id
FROM live_lines l
JOIN live_headers h ON h.source_relation = l.source_relation AND h.journal_entry_id = l.journal_entry_id
LEFT JOIN company c ON c.source_relation = l.source_relation AND c.id = h.company_id AND c._deleted IS NOT TRUE
LEFT JOIN ledger g ON g.source_relation = l.source_relation AND g.id = h.ledger_id AND g._deleted IS NOT TRUE
LEFT JOIN company o ON o.source_relation = l.source_relation AND o.id = g.company_id AND o._deleted IS NOT TRUE
LEFT JOIN single_accounts a ON a.source_relation = l.source_relation AND a.id = l.ledger_account_code
