-- The key of every live source row as a list of texts.
-- uses: stage_business_plan_line_worktag
SELECT table_name, source_relation, parts
FROM (
    SELECT 'journal_entry', source_relation, _deleted, [id] FROM journal_entry
    UNION ALL SELECT 'company', source_relation, _deleted, [id] FROM company
    UNION ALL SELECT 'ledger', source_relation, _deleted, [id] FROM ledger
    UNION ALL SELECT 'worktag', source_relation, _deleted, [id, attribute] FROM worktag
    UNION ALL SELECT 'custom_worktag', source_relation, _deleted, [id, worktag_code] FROM custom_worktag
    UNION ALL SELECT 'ledger_account', source_relation, _deleted, [account_set_id, id] FROM ledger_account
    UNION ALL SELECT 'journal_entry_line', source_relation, _deleted, [journal_entry_id, "index"::TEXT]
        FROM journal_entry_line
    UNION ALL SELECT 'journal_entry_line_worktag', source_relation, _deleted,
        [journal_entry_id, journal_entry_line_index::TEXT, worktag_id] FROM journal_entry_line_worktag
    UNION ALL SELECT 'business_plan_detail', source_relation, _deleted, [id, "index"::TEXT]
        FROM business_plan_detail
    UNION ALL SELECT 'business_plan_entry_line', source_relation, _deleted,
        [business_plan_detail_id, business_plan_detail_index::TEXT, "index"::TEXT] FROM business_plan_entry_line
    UNION ALL SELECT 'business_plan_line_worktag', source_relation, false,
        [business_plan_detail_id, business_plan_detail_index::TEXT, business_plan_entry_line_index::TEXT, worktag_id]
        FROM stage_business_plan_line_worktag
    UNION ALL SELECT 'fiscal_year', source_relation, _deleted, [fiscal_schedule_id, fiscal_year_name]
        FROM fiscal_year
    UNION ALL SELECT 'fiscal_period', source_relation, _deleted,
        [fiscal_schedule_id, fiscal_year_name, fiscal_posting_interval_id] FROM fiscal_period
) AS keyed (table_name, source_relation, deleted, parts)
WHERE deleted IS NOT TRUE
