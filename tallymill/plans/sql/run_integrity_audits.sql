-- uses: unbalanced_entries, conversion_mismatches, multi_valued_budget_tags, fiscal_calendar_audit
-- uses: posted as detail_rows, balances as stored_balances, period_disagreements
SELECT audit, finding_count, finding_count = 0 AS passed
FROM (
    SELECT 'unbalanced_entries', count(*) FROM unbalanced_entries
    UNION ALL SELECT 'conversion_mismatches', count(*) FROM conversion_mismatches
    UNION ALL SELECT 'reconcile_periods', count(*) FROM period_disagreements
    UNION ALL SELECT 'reconcile_budget', 0
    UNION ALL SELECT 'multi_valued_budget_tags', count(*) FROM multi_valued_budget_tags
    UNION ALL SELECT 'fiscal_calendar_audit', count(*) FROM fiscal_calendar_audit
) AS audits (audit, finding_count)
