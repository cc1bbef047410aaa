-- uses: live_headers, live_lines
SELECT source_relation, journal_entry_id, journal_entry_status, COLUMNS('^total_ledger_')::DOUBLE,
    coalesce(lines, 0) AS line_count, coalesce(debits, 0)::DOUBLE AS line_debits,
    coalesce(credits, 0)::DOUBLE AS line_credits
FROM live_headers
LEFT JOIN (
    SELECT source_relation, journal_entry_id, count(*) AS lines,
        sum(ledger_debit_amount) AS debits, sum(ledger_credit_amount) AS credits
    FROM live_lines GROUP BY ALL
) USING (source_relation, journal_entry_id)
WHERE abs(total_ledger_debits - coalesce(debits, 0)) > 0.01 OR abs(total_ledger_credits - coalesce(credits, 0)) > 0.01
