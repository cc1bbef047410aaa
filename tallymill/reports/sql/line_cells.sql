-- The cells of each tagged journal line, for all tag types that some query uses.
-- uses: journal_line_tags
SELECT source_relation, journal_entry_id, journal_entry_line_index,
    any_value(cell) FILTER (kind = 'organization_reference_id') AS organization_reference_id,
    any_value(cell) FILTER (kind = 'cost_center_reference_id') AS cost_center_reference_id,
    any_value(cell) FILTER (kind = 'region_reference_id') AS region_reference_id,
    any_value(cell) FILTER (kind = 'spend_category_id') AS spend_category_id,
    any_value(cell) FILTER (kind = 'revenue_category_id') AS revenue_category_id,
    any_value(cell) FILTER (kind = 'campaign') AS campaign,
    any_value(cell) FILTER (kind = 'project_reference_id') AS project,
    any_value(cell) FILTER (kind = 'supplier_reference_id') AS supplier,
    any_value(cell) FILTER (kind = 'customer_reference_id') AS customer
FROM (
    SELECT source_relation, journal_entry_id, journal_entry_line_index, lower(worktag_type) AS kind,
        string_agg(worktag_value, ' | ' ORDER BY worktag_value) AS cell
    FROM journal_line_tags
    GROUP BY ALL)
GROUP BY ALL
