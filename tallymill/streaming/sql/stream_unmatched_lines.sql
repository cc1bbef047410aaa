-- uses: live_headers, live_lines
SELECT source_relation, journal_entry_id, journal_entry_line_index, synced_at AS line_synced, ledger_account_code,
    ledger_net_amount::DOUBLE AS ledger_net_amount
FROM live_lines l
WHERE NOT EXISTS (
    FROM live_headers h
    WHERE h.source_relation = l.source_relation AND h.journal_entry_id = l.journal_entry_id
        AND abs(epoch_us(h.synced_at) - epoch_us(l.synced_at)) <= 86400000000)
