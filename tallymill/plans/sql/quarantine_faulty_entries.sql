-- uses: current_headers, current_lines, single_accounts
SELECT source_relation, journal_entry_id, line_count, debits::DOUBLE AS debit_total, credits::DOUBLE AS credit_total,
    nullif(concat_ws(', ',
        if(line_count = 0, 'no lines', NULL),
        if(accounting_date IS NULL, 'no date', NULL),
        if(company IS NULL, 'no company', NULL),
        if(currency IS NULL, 'no currency', NULL),
        if(accounts < line_count, 'no account', NULL),
        if(abs(debits - credits) > 0.01, 'unbalanced', NULL),
        if(greatest(abs(total_ledger_debits - debits), abs(total_ledger_credits - credits)) > 0.01,
            'control total', NULL)), '') AS faults,
    faults IS NULL AS is_released
FROM (
    SELECT h.source_relation, h.journal_entry_id, h.accounting_date, h.total_ledger_debits, h.total_ledger_credits,
        c.id AS company, o.currency_id AS currency, count(l.journal_entry_id) AS line_count, count(a.id) AS accounts,
        coalesce(sum(ledger_debit_amount), 0) AS debits, coalesce(sum(ledger_credit_amount), 0) AS credits
    FROM current_headers h
    LEFT JOIN current_lines l ON l.source_relation = h.source_relation AND l.journal_entry_id = h.journal_entry_id
    LEFT JOIN single_accounts a ON a.source_relation = h.source_relation AND a.id = l.ledger_account_code
    LEFT JOIN company c ON c.source_relation = h.source_relation AND c.id = h.company_id AND c._deleted IS NOT TRUE
    LEFT JOIN ledger g ON g.source_relation = h.source_relation AND g.id = h.ledger_id AND g._deleted IS NOT TRUE
    LEFT JOIN company o ON o.source_relation = h.source_relation AND o.id = g.company_id AND o._deleted IS NOT TRUE
    WHERE journal_entry_status = 'POSTED'
    GROUP BY ALL)
