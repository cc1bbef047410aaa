-- uses: spend_rows, journal_line_tags
SELECT source_relation, company_id, ledger_account_code, ledger_currency_id, month, count(*) AS line_count,
    sum(ledger_net_amount)::DOUBLE AS spend
FROM spend_rows
SEMI JOIN (
    FROM journal_line_tags WHERE lower(worktag_type) = 'organization_reference_id' AND worktag_value = 'Upland'
) USING (source_relation, journal_entry_id, journal_entry_line_index)
GROUP BY ALL
