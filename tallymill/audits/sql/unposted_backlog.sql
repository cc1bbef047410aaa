-- uses: current_headers
SELECT source_relation, company_id, ledger_id, journal_entry_status,
    date_trunc('month', accounting_date)::DATE AS month, count(*) AS entry_count,
    coalesce(sum(total_ledger_debits), 0)::DOUBLE AS debit_total, min(created_at) AS oldest_created_at
FROM current_headers
WHERE journal_entry_status IS DISTINCT FROM 'POSTED'
GROUP BY ALL
