-- uses: current_headers, current_lines
SELECT source_relation, journal_entry_id, coalesce(lines, 0) AS line_count,
    coalesce(debits, 0)::DOUBLE AS line_debits, coalesce(credits, 0)::DOUBLE AS line_credits,
    CASE
        WHEN synced_at IS NULL THEN 'awaiting header'
        WHEN lines IS NULL THEN 'awaiting lines'
        WHEN total_ledger_debits IS NULL OR total_ledger_credits IS NULL THEN 'unverifiable'
        WHEN greatest(abs(total_ledger_debits - debits), abs(total_ledger_credits - credits)) <= 0.01 THEN 'complete'
        ELSE 'incomplete'
    END AS state
FROM current_headers
FULL JOIN (
    SELECT source_relation, journal_entry_id, count(*) AS lines,
        coalesce(sum(ledger_debit_amount), 0) AS debits, coalesce(sum(ledger_credit_amount), 0) AS credits
    FROM current_lines GROUP BY ALL
) USING (source_relation, journal_entry_id)
