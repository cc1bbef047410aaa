-- uses: table_keys
WITH uses (source_relation, deleted, reference, parts) AS (
    SELECT source_relation, _deleted, unnest(['entry_company', 'entry_ledger']), unnest([[company_id], [ledger_id]])
    FROM journal_entry
    UNION ALL
    SELECT source_relation, _deleted, unnest(['line_entry', 'line_account']),
        unnest([[journal_entry_id], [ledger_account_code]])
    FROM journal_entry_line
    UNION ALL
    SELECT source_relation, _deleted, unnest(['link_line', 'link_tag']),
        unnest([[journal_entry_id, journal_entry_line_index::TEXT], [worktag_id]])
    FROM journal_entry_line_worktag
    UNION ALL
    SELECT source_relation, _deleted, unnest(['plan_line_plan', 'plan_line_account']),
        unnest([[business_plan_detail_id, business_plan_detail_index::TEXT], [ledger_account_id]])
    FROM business_plan_entry_line
), parents AS (
    SELECT DISTINCT source_relation, reference, parts[first_part:last_part] AS parts, true AS is_found
    FROM table_keys
    JOIN (VALUES
        ('entry_company', 'company', 1, 1),
        ('entry_ledger', 'ledger', 1, 1),
        ('line_entry', 'journal_entry', 1, 1),
        ('line_account', 'ledger_account', 2, 2),
        ('link_line', 'journal_entry_line', 1, 2),
        ('link_tag', 'worktag', 1, 1),
        ('link_tag', 'custom_worktag', 1, 1),
        ('plan_line_plan', 'business_plan_detail', 1, 2),
        ('plan_line_account', 'ledger_account', 2, 2)
    ) AS targets (reference, table_name, first_part, last_part) USING (table_name)
)
SELECT source_relation, reference,
    count(*) AS checked_rows,
    count(*) FILTER (list_count(parts) < len(parts)) AS null_rows,
    count(*) FILTER (list_count(parts) = len(parts) AND is_found IS NULL) AS orphan_rows,
    count(DISTINCT parts) FILTER (list_count(parts) = len(parts) AND is_found IS NULL) AS missing_keys
FROM uses
LEFT JOIN parents USING (source_relation, reference, parts)
WHERE deleted IS NOT TRUE
GROUP BY ALL
